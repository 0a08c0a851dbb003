"""Trained vector codes against a plain assignment without bounds, on made-up vectors."""

import numpy as np

from logsieve.llm.jobs import vector_code_table
from logsieve.llm.vector_codes import compress_vectors, decoded


def plain_codes(vectors, parts, entries, rounds):
    """Codes and codebooks by comparing every part with every entry."""
    cut = vectors.reshape(len(vectors), parts, -1).swapaxes(0, 1)
    books = cut[:, :entries].copy()
    for step in range(rounds + 1):
        away = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = away.argmin(axis=2)
        if step < rounds:
            for part in range(parts):
                for entry in range(books.shape[1]):
                    own = cut[part][codes[part] == entry]
                    if len(own):
                        books[part, entry] = own.sum(axis=0) // len(own)
    return codes.T, books, away.min(axis=2).sum(axis=0)


def test_codes_equal_a_full_comparison(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 8))
    vectors = centres[random.integers(0, 40, 3000)] + random.normal(size=(3000, 8)) * 0.05
    vectors[100:400] = vectors[7]  # many copies and ties
    rows = [(i, [float(x) for x in v], i % 3 or None) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [1.0] * 7 + [None], 1), (5002, [float("nan")] * 8, 1), (5003, [float("inf")] * 8, 1),
           (5004, [1.0], 1), (5005, [], None), (None, [0.0] * 8, 2)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd],
                                  "vec_id long, embedding array<double>, label int, codes string, error int").repartition(5)
    whole = np.floor(1024 * vectors).astype("i8")
    codes, books, error = plain_codes(whole, 4, 48, 4)
    found, got_books = compress_vectors(table, entries=48)
    got = sorted((r.vec_id, r.codes, r.error) for r in found.collect())
    assert (got_books == books).all()
    assert got == [(i, list(codes[i]), error[i]) for i in range(3000)]
    back = decoded(codes, books)
    assert (((whole - back) ** 2).sum(axis=1) == error).all()


def test_few_rows_repeated_rows_and_none(spark, scratch):
    table = spark.createDataFrame([(1, [0.0] * 4, None), (1, [0.0] * 4, None), (2, [1.0, 0.0, 0.0, -1.0], 3)],
                                  "vec_id long, embedding array<float>, label int")
    found, books = compress_vectors(table)
    assert books.shape == (4, 3, 1)
    assert sorted((r.vec_id, r.error) for r in found.collect()) == [(1, 0), (1, 0), (2, 0)]
    table.write.parquet(f"{scratch}/embeddings.parquet")
    rows = vector_code_table(spark, scratch).orderBy("vec_id").collect()
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in rows] == [
        (1, "00000000", 0, 0), (1, "00000000", 0, 0), (2, "02000002", 0, 0)]
    assert compress_vectors(table.limit(0))[0].count() == 0

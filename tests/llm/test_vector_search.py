"""Vector searches against brute force, on made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from logsieve.llm.bit_sliced import top_inner_products
from logsieve.llm.multi_index import Codebook, nearest_neighbours, rerank


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random.normal(size=(600, 6)) * 0.4)]
    rows += [(i, rows[7][1]) for i in range(600, 700)]  # many copies of one vector
    odd = [(700, None), (701, [0.0] * 6), (702, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (703, [float("nan")] + [1.0] * 5), (704, [1.0]), (None, rows[0][1])]
    return rows, spark.createDataFrame([(i, v, 1) for i, v in [*rows, *odd, rows[3]]], "vec_id long, embedding array<double>, rank int")


def test_inner_products_are_exact(vectors):
    rows, table = vectors
    ids, whole = np.array([i for i, _ in rows] + [701]), np.floor(64 * np.array([v for _, v in rows] + [[0.0] * 6])).astype(int)
    found = {}
    for r in top_inner_products(table, F.col("vec_id") % 50 == 0, most=8).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 700, 50))
    for query, got in found.items():
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:8]
        assert got == [(ids[i], scores[i]) for i in order]
    assert top_inner_products(table.limit(0), F.col("vec_id") >= 0).count() == 0


@pytest.mark.parametrize("copies", [1, 3])
def test_inner_products_of_equal_vectors(spark, copies):
    table = spark.createDataFrame([(i, [0.5, -1.0]) for i in range(copies)], "vec_id long, embedding array<double>")
    found = {tuple(r) for r in top_inner_products(table, F.col("vec_id") == 0).collect()}
    assert found == {(0, i, i, 32 * 32 + 64 * 64) for i in range(1, copies)}


def test_neighbours_are_near_and_ordered(vectors):
    rows, table = vectors
    ids, whole = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0, most=8, centroids=8).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 700, 50):
        away = np.sqrt(((whole - whole[query])**2).sum(axis=1))
        near = [int(i) for i in np.lexsort((ids, away)) if i != query][:8]
        got = found[query]
        assert got == sorted(got, key=lambda x: (x[1], x[0])) and np.allclose([s for _, s in got], away[[i for i, _ in got]])
        hits += len(set(near) & {i for i, _ in got})
    assert hits >= 0.9 * 8 * 14
    assert nearest_neighbours(table.limit(0), F.col("vec_id") >= 0).count() == 0


def test_rounding_does_not_skip_the_last_cell():
    random = np.random.default_rng(8)
    book = Codebook(random.normal(size=(4, 3)), random.normal(size=(4, 3)))
    entries, query = random.normal(size=(9, 6)), random.normal(size=(1, 6))
    first, second = book.distances(query)
    i, j = book.cells(entries)
    limit = (first[:, i] + second[:, j]).max() * (1 - 1e-15)  # as another batch may round it
    row = Row(ids=np.arange(9).tobytes(), query_ids=np.array([99]).tobytes(), data=entries.tobytes(),
              queries=np.append(query, limit).tobytes())
    assert len(list(rerank(row, book, 10))) == 9

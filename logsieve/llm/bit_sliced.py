"""Exact top-k inner products on a bit-sliced index.

Vectors are quantised to integers.  The index stores, for each attribute and
each bit of its value, one bitmap over the rows of a chunk.  A query's scores
for a whole chunk are then a sum of bitmaps: slice t of an attribute whose
query value has bit s set counts 2**(s+t).  Bitmaps of equal weight are added
three at a time with bitwise full adders until one slice per weight is left.
The best rows are selected from the most significant slice downward; rows that
tie at the boundary are equal in every slice and are settled by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logsieve.llm.corpus import stored
from logsieve.llm.vectors import best, packed, usable

#: Rows of an index chunk, and queries that are looked up in it together.
ROWS, QUERIES = 65_536, 256


def slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bitmaps, bits per attribute, least value per attribute) of integer rows."""
    least = values.min(axis=0)
    above = (values - least).astype("u8")
    bits = np.array([int(m).bit_length() for m in above.max(axis=0)])
    width = ceil(len(values) / 64) * 64
    maps = np.zeros((int(bits.sum()), width // 8), "u1")
    at = 0
    for i, n in enumerate(bits):
        for t in range(n):
            one = np.packbits((above[:, i] >> np.uint64(t)).astype("u1") & 1, bitorder="little")
            maps[at, :len(one)] = one
            at += 1
    return maps.view("u8"), bits, least


def pack_slices(vectors: np.ndarray, scale: int) -> bytes:
    maps, bits, least = slices(np.floor(scale * vectors).astype("i8"))
    return np.concatenate([[len(bits)], bits, least]).astype("i8").tobytes() + maps.tobytes()


def add_up(columns: dict[int, list[np.ndarray]], words: int) -> list[np.ndarray]:
    """One slice per weight, from any number of bitmaps per weight."""
    total, weight = [], 0
    while columns:
        maps = np.concatenate(columns.pop(weight, [np.zeros((1, words), "u8")]))
        while len(maps) > 1:
            three = len(maps) // 3 or 1
            a, b = maps[:three], maps[three:2 * three]
            c = maps[2 * three:3 * three] if len(maps) > 2 else np.zeros_like(a)
            odd = a ^ b
            columns.setdefault(weight + 1, []).append((a & b) | (odd & c))
            maps = np.concatenate([odd ^ c, maps[3 * three:]])
        total.append(maps[0])
        weight += 1
    return total


def top_rows(total: list[np.ndarray], among: np.ndarray, most: int) -> np.ndarray:
    """Positions of the `most` largest values among the marked rows, ties to smaller positions."""
    above, equal = np.zeros_like(among), among
    for slice_ in reversed(total):
        more = equal & slice_
        if np.bitwise_count(above | more).sum() > most:
            equal = more
        else:
            above, equal = above | more, equal & ~slice_
    rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view("u1"), bitorder="little"))
    sure = rows(above)
    return np.concatenate([sure, rows(equal)[:most - len(sure)]])


def look_up(row: Row, most: int, scale: int) -> Iterator[tuple[int, int, int]]:
    """The `most` best rows of one index chunk for each query of one pack."""
    ids, query_ids = np.frombuffer(row.ids, "i8"), np.frombuffer(row.query_ids, "i8")
    dims = int(np.frombuffer(row.data, "i8", 1)[0])
    bits, least = np.frombuffer(row.data, "i8", 2 * dims, 8).reshape(2, dims)
    words = ceil(len(ids) / 64)
    maps = np.frombuffer(row.data, "u8", offset=8 + 16 * dims).reshape(int(bits.sum()), words)  # none if all vectors are equal
    first = np.concatenate([[0], bits.cumsum()])
    everyone = np.zeros(words * 64, "u1")
    everyone[:len(ids)] = 1
    for query_id, query in zip(query_ids, np.floor(scale * np.frombuffer(row.queries).reshape(len(query_ids), -1)).astype("i8")):
        columns: dict[int, list[np.ndarray]] = {}
        # A negative factor adds the complement's bits, less what a full complement is worth.
        base = int(query @ least) + sum(int(q) * ((1 << int(n)) - 1) for q, n in zip(query, bits) if q < 0)
        for i in np.flatnonzero(query):
            own = maps[first[i]:first[i + 1]] if query[i] > 0 else ~maps[first[i]:first[i + 1]]
            factor = abs(int(query[i]))
            for s in range(factor.bit_length()):
                if factor >> s & 1:
                    for t in range(len(own)):
                        columns.setdefault(s + t, []).append(own[t:t + 1])
        total = add_up(columns, words)
        among = everyone.copy()
        among[np.searchsorted(ids, query_id):np.searchsorted(ids, query_id, "right")] = 0
        chosen = top_rows(total, np.packbits(among, bitorder="little").view("u8"), most)
        for at in chosen:
            score = base + sum(1 << w for w, s in enumerate(total) if int(s[at >> 6]) >> int(at & 63) & 1)
            yield int(query_id), int(ids[at]), score


def top_inner_products(table: DataFrame, queries: Column, most: int = 20, scale: int = 64) -> DataFrame:
    """Each query's `most` highest inner products of floor(scale * x) vectors, exactly.

    queries marks the rows of `table` to search for; all usable rows but those
    of the query's own id are candidates.  Returns query_id, rank, vec_id and
    score; ties go to the smaller vec_id.  An empty table gives no rows.
    """
    rows = stored(usable(table), "bit_sliced_vectors")
    asked = rows.where(queries)
    chunks, packs = ceil(rows.count() / ROWS), ceil(asked.count() / QUERIES)
    part = lambda df, n: df.withColumn("key", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(max(n, 1))))
    index = packed(part(rows, chunks), "key", lambda v: pack_slices(v, scale))
    lookups = packed(part(asked, packs), "key", np.ndarray.tobytes).select(
        F.col("ids").alias("query_ids"), F.col("data").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(chunks, 1) - 1).cast("long"))).alias("key"))
    pairs = stored(index, "bit_sliced_index").join(lookups, "key").repartition(max(chunks * packs, 1))
    return best(pairs, lambda row: look_up(row, most, scale), "long", most, largest=True)

"""Approximate nearest neighbours on an inverted multi-index.

The two halves of a vector are quantised separately; a cell is a pair of
centroids, so `centroids`**2 cells come from 2 * `centroids` centroids.  A query
visits cells in order of the summed distance of its halves to the pair's
centroids, taken from a heap, until enough entries are reached.  The visited
entries are then reranked by their true distance.

How many entries are enough is measured: on the sample that the centroids are
fitted to, it is the share that holds `recall` of the true neighbours.  Data
with clear neighbourhoods need few cells, data without them need many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from logsieve.llm.corpus import stored
from logsieve.llm.vectors import best, packed, usable

#: Rows of an index chunk, and queries that are looked up in it together.
ROWS, QUERIES = 4096, 256


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


@dataclass
class Codebook:
    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half to its centroids."""
        half = self.first.shape[1]
        return squared(vectors[:, :half], self.first), squared(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = self.distances(vectors)
        return first.argmin(1), second.argmin(1)


def centroids_of(points: np.ndarray, number: int, turns: int = 12) -> np.ndarray:
    """Lloyd's k-means, started at evenly spaced points; few points give fewer centroids."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(number, len(centres))).astype(int)]
    for _ in range(turns):
        nearest = squared(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, x, len(centres)) for x in points.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def reach(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> float:
    """Summed distance of the last cell that a query visits to reach `enough` entries."""
    by_first, by_second = first.argsort(), second.argsort()
    heap, seen, last = [(first[by_first[0]] + second[by_second[0]], 0, 0)], 0, 0.0
    while heap and seen < enough:
        last, i, j = heappop(heap)
        seen += sizes[by_first[i], by_second[j]]
        if j + 1 < len(second):
            heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
    return float(last)


def share_needed(sample: np.ndarray, book: Codebook, most: int, recall: float, tries: int = 200) -> float:
    """Share of entries to visit so that `recall` of the sample's true neighbours are among them."""
    asked = sample[::max(1, len(sample) // tries)]
    exact = squared(asked, sample)
    exact[exact < 1e-12] = np.inf  # the query itself and its copies
    near = exact.argsort(axis=1)[:, :most]
    first, second = book.distances(asked)
    i, j = book.cells(sample)
    summed = first[:, i] + second[:, j]
    earlier = [(np.searchsorted(np.sort(s), s[n], "right") / len(sample)) for s, n in zip(summed, near)]
    return float(np.quantile(np.concatenate(earlier), recall))


def rerank(row: Row, book: Codebook, most: int) -> Iterator[tuple[int, int, float]]:
    """True distances of one chunk's visited entries, the `most` nearest per query."""
    ids, query_ids = np.frombuffer(row.ids, "i8"), np.frombuffer(row.query_ids, "i8")
    entries, queries = (np.frombuffer(x).reshape(n, -1) for x, n in ((row.data, len(ids)), (row.queries, len(query_ids))))
    queries, limits = queries[:, :-1], queries[:, -1]
    first, second = book.distances(queries)
    i, j = book.cells(entries)
    away = squared(queries, entries)
    away[(first[:, i] + second[:, j] > limits[:, None] * (1 + 1e-9) + 1e-12) | (query_ids[:, None] == ids)] = np.inf
    bound = np.partition(away, min(most, len(ids)) - 1, axis=1)[:, min(most, len(ids)) - 1]
    for query_id, query, far, limit in zip(query_ids, queries, away, bound):
        near = np.flatnonzero((far <= limit + 1e-9) & np.isfinite(far))  # with room for rounding
        exact = np.sqrt(((entries[near] - query)**2).sum(axis=1))
        for at in np.lexsort((ids[near], exact))[:most]:
            yield int(query_id), int(ids[near[at]]), float(exact[at])


def nearest_neighbours(table: DataFrame, queries: Column, most: int = 10, centroids: int = 32, recall: float = 0.97,
                       sample: int = 20_000) -> DataFrame:
    """Each query's `most` nearest entries found, by Euclidean distance.

    queries marks the rows of `table` to search for; all usable, non-zero rows
    but those of the query's own id are candidates.  Returns query_id, rank,
    vec_id and score (the distance); ties go to the smaller vec_id.  Centroids
    and the visited share are fitted to at most about `sample` rows; every row
    is indexed.  An empty table gives no rows.
    """
    rows = stored(usable(table).where(F.exists("embedding", lambda x: x != 0)), "multi_index_vectors")
    total = rows.count()
    part = min(1.0, sample / max(total, 1))
    fitted = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < part * 1_000_000).select("embedding").toArrow()
    if not fitted.num_rows:
        fitted = rows.select("embedding").limit(sample).toArrow()
    points = np.array(fitted["embedding"].to_pylist()) if fitted.num_rows else np.zeros((1, 2))
    half = max(1, points.shape[1] // 2)
    book = Codebook(centroids_of(points[:, :half], centroids), centroids_of(points[:, half:], centroids))
    enough = share_needed(points, book, most, recall) * total if len(points) > most else total

    @F.pandas_udf("struct<i:int,j:int>")
    def cell(column: pd.Series) -> pd.DataFrame:
        i, j = book.cells(np.stack(column))
        return pd.DataFrame({"i": i, "j": j})

    # Of equal vectors only the smallest ids can be among a query's nearest: one more than it returns.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most + 1).drop("copy")
    entries = stored(entries.withColumn("cell", cell("embedding")).select("*", "cell.i", "cell.j"), "multi_index_cells")
    sizes = np.zeros((len(book.first), len(book.second)))
    for i, j, n in entries.groupBy("i", "j").count().collect():  # at most centroids**2 rows
        sizes[i, j] = n
    enough = min(enough, sizes.sum())

    @F.pandas_udf("struct<limit:double,lists:array<int>>")
    def visit(column: pd.Series) -> pd.DataFrame:
        first, second = book.distances(np.stack(column))
        limits = [reach(a, b, sizes, enough) for a, b in zip(first, second)]
        lists = [np.flatnonzero(a + b.min() <= limit) for a, b, limit in zip(first, second, limits)]
        return pd.DataFrame({"limit": limits, "lists": lists})

    # Entries and queries meet by the first half's centroid, in chunks of bounded size.
    key = lambda salt, of: F.col("i").cast("long") * 1_000_000_000 + F.pmod(F.xxhash64("vec_id", F.lit(salt)), of)
    per_list = F.create_map(*[F.lit(x) for i, n in enumerate(sizes.sum(axis=1)) for x in (i, max(1, ceil(n / ROWS)))])
    index = packed(entries.withColumn("key", key(1, per_list[F.col("i")])), "key", np.ndarray.tobytes)
    asked = rows.where(queries)
    packs = max(1, ceil(asked.count() / QUERIES))
    asked = asked.withColumn("visit", visit("embedding")).select(
        "vec_id", F.concat("embedding", F.array("visit.limit")).alias("embedding"), F.explode("visit.lists").alias("i"))
    lookups = packed(asked.withColumn("key", key(2, F.lit(packs))), "key", np.ndarray.tobytes).select(
        F.col("ids").alias("query_ids"), F.col("data").alias("queries"), F.expr("key div 1000000000").alias("list"))
    pairs = index.withColumn("list", F.expr("key div 1000000000")).join(lookups, "list")
    return best(pairs, lambda row: rerank(row, book, most), "double", most, largest=False)

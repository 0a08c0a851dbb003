"""Vectors in packed chunks, the unit in which searches compare them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

CHUNK = "key long, ids binary, data binary"


def usable(table: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can be compared.

    Left out: null ids and vectors, vectors with null or non-finite components,
    and lengths other than the most frequent one.  Repeated rows count once.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0)).dropDuplicates(["vec_id", "embedding"])


def packed(rows: DataFrame, key: str, pack: Callable[[np.ndarray], bytes]) -> DataFrame:
    """One chunk per value of `key`: its ids in ascending order, and `pack` of its vectors.

    The caller bounds how many rows share a key.
    """

    def together(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        return pd.DataFrame({"key": frame[key].iloc[:1], "ids": [frame["vec_id"].to_numpy("i8").tobytes()],
                             "data": [pack(np.stack(frame["embedding"].to_numpy()))]})

    return rows.groupBy(key).applyInPandas(together, CHUNK)


def best(pairs: DataFrame, search: Callable[[Row], Iterator[tuple]], score: str, most: int, largest: bool) -> DataFrame:
    """Run `search` on every pair of chunks and keep each query's `most` best results.

    search yields (query_id, vec_id, score).  Chunks are large rows, so they
    reach Python a few at a time, not in record batches.
    """

    def run(rows: Iterator[Row]) -> Iterator[tuple]:
        for row in rows:
            yield from search(row)

    found = pairs.sparkSession.createDataFrame(pairs.rdd.mapPartitions(run), f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score")

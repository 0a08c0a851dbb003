"""Rankings and chart data over score tables.

Top-n lists sort by score descending and break ties by key ascending
(bytewise), so tied rows at the cut are decided deterministically.  Spark
plans `orderBy(...).limit(n)` as a TakeOrderedAndProject: each task keeps its
own n best rows and only those reach the final merge, so nothing unbounded
passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.text import display_weight


def top_n(scores: DataFrame, key: str | list[str], n: int = 10, by: str = "score") -> DataFrame:
    """The first n rows by `by` descending, then `key` column(s) ascending, with rank 1..n."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(by).desc(), *[F.col(k).asc() for k in keys]]
    best = scores.orderBy(*order).limit(n)
    # The window runs over at most n rows that the limit already gathered.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def one_per_score(scores: DataFrame, key: str) -> DataFrame:
    """One row per distinct score: the one with the bytewise smallest key.

    A hash aggregate on score with a min over (key, row) keeps constant state
    per score, however many keys share it.
    """
    others = [c for c in scores.columns if c not in (key, "score")]
    best = F.min(F.struct(F.col(key), *[F.col(c) for c in others])).alias("_best")
    return scores.groupBy("score").agg(best).select(
        F.col(f"_best.{key}").alias(key), *[F.col(f"_best.{c}").alias(c) for c in others], "score")


def ip_breakdown(top_ips: DataFrame) -> DataFrame:
    """Chart records of the top clients: rank, ip, sql, timebase, state (0 when absent)."""
    return top_ips.select(
        "rank", "ip",
        F.coalesce(F.col("injection"), F.lit(0)).cast("bigint").alias("sql"),
        F.coalesce(F.col("burst"), F.lit(0)).cast("bigint").alias("timebase"),
        F.coalesce(F.col("recovery"), F.lit(0)).cast("bigint").alias("state"),
    )


def url_weights(top_urls: DataFrame) -> DataFrame:
    """Chart records of the top URLs: rank, url, score, label 'url(score)', weight."""
    return top_urls.select(
        "rank", "url", "score",
        F.concat(F.col("url"), F.lit("("), F.col("score").cast("string"), F.lit(")")).alias("label"),
        display_weight(F.col("score")).cast("bigint").alias("weight"),
    )


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number every row 1..N in `order` without gathering the table in one task.

    The sorted table is checkpointed to the session's checkpoint folder so its
    partitions are fixed, each partition numbers its own rows, and a small table
    of per-partition counts (one row per partition) supplies the offsets.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    numbered = sorted_df.withColumn("_local", local)
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )

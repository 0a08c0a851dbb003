"""Approximate and sampled summaries of the request table.

All of these are single aggregations with fixed-size per-group state
(distinct-count, frequency and quantile sketches), so memory per task stays bounded however large the log grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of the distinct-count sketch (2 to this power): under 1% standard
# error for many clients, and exact in practice for few.
DISTINCT_LOG_K = 14
# Clients that the frequency sketch tracks; a count is off by a few in so many requests.
TRACKED_CLIENTS = 10_000
# Rank accuracy of the quantile summary: relative rank error 1 / 10000.
QUANTILE_ACCURACY = 10000
RATE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_clients_per_url(requests: DataFrame, log_k: int = DISTINCT_LOG_K) -> DataFrame:
    """Per URL: a HyperLogLog estimate of its distinct clients."""
    return requests.groupBy("url").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", log_k)).cast("double").alias("clients_estimate"))


def heavy_hitter_clients(requests: DataFrame, share: float = 0.01, tracked: int = TRACKED_CLIENTS) -> DataFrame:
    """Clients sending at least `share` of all requests, with their estimated request counts.

    One frequency sketch of fixed size per task counts the busiest clients, so
    memory does not follow the number of clients.  At most 1/share can qualify.
    """
    busiest = requests.agg(F.count(F.lit(1)).alias("total"), F.expr(
        f"approx_top_k(ip, {int(1 / share) + 1}, {tracked})").alias("found"))
    return busiest.select("total", F.explode("found").alias("client")).where(
        F.col("client.count") >= F.lit(share) * F.col("total")).select(
        F.col("client.item").alias("ip"), F.col("client.count").cast("double").alias("requests_estimate"))


def rate_quantiles(rates: DataFrame, quantiles: tuple[float, ...] = RATE_QUANTILES,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles of requests per client-second from one quantile summary."""
    ps = [float(p) for p in quantiles]
    values = F.percentile_approx("requests", ps, accuracy)
    return rates.agg(values.alias("_v")).select(
        F.posexplode("_v").alias("_i", "requests")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("p"),
        F.col("requests").cast("bigint").alias("requests"))


def uniform(key, seed: int):
    """A deterministic uniform [0, 1) value per key and seed, independent of partitioning."""
    bits = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_by_status(requests: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each request kept with probability `fraction`, plus one per status if none was.

    The draw hashes line_id with the seed, so it does not depend on how the
    data is partitioned.  Each status's stand-in is its request with the
    smallest draw, found by a min over (draw, row) per status: constant state
    per status, combined map-side.  A stand-in that was not drawn means its
    status has no drawn request, so it is added; no join back to the requests
    is needed.
    """
    cols = requests.columns
    drawn = requests.withColumn("_u", uniform(F.col("line_id"), seed))
    sampled = drawn.where(F.col("_u") < F.lit(fraction)).select(*cols)
    stand_ins = (
        drawn.groupBy("status").agg(F.min(F.struct("_u", *[c for c in cols if c != "status"])).alias("_m"))
        .where(F.col("_m._u") >= F.lit(fraction))
        .select(*[F.col("status") if c == "status" else F.col(f"_m.{c}").alias(c) for c in cols])
    )
    return sampled.unionByName(stand_ins)


def daily_client_sketches(requests: DataFrame, log_k: int = DISTINCT_LOG_K) -> DataFrame:
    """Per real log date: a sketch of fixed size of its clients, as log_date and clients."""
    day = F.when(F.col("log_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("log_date", "yyyy-MM-dd"))
    return requests.select("ip", day.alias("log_date")).where("log_date is not null").groupBy("log_date").agg(
        F.hll_sketch_agg("ip", log_k).alias("clients"))


def clients_by_period(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct clients of each period (last_date as date, days), by merging its days' sketches.

    A date may have several sketches; clients that are in more than one count once.
    """
    dates = periods.distinct().withColumn("log_date", F.explode(F.expr("sequence(date_sub(last_date, days - 1), last_date)")))
    merged = dates.join(sketches, "log_date", "left").groupBy("last_date", "days").agg(F.hll_union_agg("clients").alias("clients"))
    return merged.select(F.date_format("last_date", "yyyy-MM-dd").alias("last_date"), "days",
                         F.coalesce(F.hll_sketch_estimate("clients").cast("double"), F.lit(0.0)).alias("clients"))

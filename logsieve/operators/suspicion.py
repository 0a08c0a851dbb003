"""Suspicion that spreads from attacking clients over the URLs they visit to other clients of those URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_suspicion(visits: DataFrame, scores: DataFrame, kept: float = 0.5, accuracy: float = 1e-5) -> DataFrame:
    """Suspicion of every client and URL in `visits` (ip, url): kind ('ip' or 'url'), name, suspicion.

    A client keeps the share `kept` of its part of all scores (ip, score).  The
    rest of its suspicion comes from its URLs: each client deals its suspicion
    evenly to its URLs, and each URL to its clients.  Suspicion sums to 1 over the
    clients and over the URLs; clients and URLs without any tie to an attacker
    have 0.  Without scores there are no rows.

    Turns repeat until no value changes by more than the share `accuracy`.  A turn
    joins the links with one short row per client or URL and adds up before it
    shuffles, so a URL that everybody visits is no bottleneck.
    """
    total = scores.agg(F.sum("score")).first()[0]
    if not total:
        return visits.sparkSession.createDataFrame([], "kind string, name string, suspicion double")
    links = visits.distinct().checkpoint()
    clients = links.groupBy("ip").agg(F.count("*").alias("urls")).join(scores, "ip", "left").select(
        "ip", "urls", (F.coalesce("score", F.lit(0)) / F.lit(float(total))).alias("own")).checkpoint()
    urls = links.groupBy("url").agg(F.count("*").alias("clients")).checkpoint()

    def dealt(now: DataFrame) -> DataFrame:
        """Suspicion of the URLs by that of their clients."""
        return links.join(now.select("ip", (F.col("s") / F.col("urls")).alias("part")), "ip").groupBy("url").agg(F.sum("part").alias("s"))

    now, unsettled = clients.withColumn("s", F.col("own")), 1
    while unsettled:
        parts = dealt(now).join(urls, "url").select("url", (F.col("s") / F.col("clients")).alias("part"))
        back = links.join(parts, "url").groupBy("ip").agg(F.sum("part").alias("back"))
        turned = now.withColumnRenamed("s", "before").join(back, "ip").withColumn("s", kept * F.col("own") + (1 - kept) * F.col("back")).checkpoint()
        unsettled = turned.where(F.abs(F.col("s") - F.col("before")) > accuracy * F.col("s")).count()
        now = turned.drop("before", "back")
    return now.select(F.lit("ip").alias("kind"), F.col("ip").alias("name"), F.col("s").alias("suspicion")).unionByName(
        dealt(now).select(F.lit("url").alias("kind"), F.col("url").alias("name"), F.col("s").alias("suspicion")))

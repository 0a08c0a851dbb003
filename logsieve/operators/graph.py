"""Connected components of an edge table, and campaigns of linked clients.

Components settle by alternating two steps (large star, small star): each
links a node's neighbours to the smallest node in its neighbourhood, so
distances to the smallest node shrink by a factor per round.  The number of
rounds grows with the logarithm of the longest chain and has no limit.

A row of these tables is two ids, so every step gathers its rows in as many
partitions as the session has cores: many rounds over hundreds of nearly empty
partitions would cost more in tasks and shuffle files than in work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def narrow(rows: DataFrame) -> DataFrame:
    """`rows` in at most one partition per core, without a shuffle."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Per node with an edge to another: node and component, the smallest node linked to it."""
    pairs = narrow(narrow(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))).distinct()).checkpoint()
    before = None
    while (now := fingerprint(pairs)) != before:
        before = now
        pairs = small_star(narrow(large_star(pairs)).checkpoint()).checkpoint()
    stars = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(centres)


def fingerprint(pairs: DataFrame) -> tuple:
    """Number and order-free hash of the pairs; equal when the step changed none."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    # A stored minimum leaves the join two plain exchanges, which Spark can split when a node has very many edges.
    least = both.groupBy("hi").agg(F.min("lo").alias("least"))
    return narrow(both.where("lo > hi").join(narrow(least).checkpoint(), "hi")
                  .select(F.col("lo").alias("hi"), F.least("hi", "least").alias("lo"))).distinct()


def small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("hi").agg(F.min("lo").alias("least"))
    others = pairs.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return narrow(narrow(others.unionByName(least.withColumnRenamed("least", "lo"))).distinct())


def attacker_campaigns(flagged: DataFrame) -> DataFrame:
    """Per injecting client: campaign (smallest ip linked by shared payloads), members, payloads."""
    edges = flagged.select("ip", "param").distinct().checkpoint()
    payloads = edges.groupBy("ip").agg(F.count(F.lit(1)).alias("payloads"))
    # Clients of one payload are linked through the smallest of them.
    first = edges.groupBy("param").agg(F.min("ip").alias("first"))
    components = connected_components(edges.join(first, "param"), "ip", "first")
    clients = payloads.join(components.withColumnRenamed("node", "ip"), "ip", "left").select(
        "ip", F.coalesce("component", "ip").alias("campaign"), "payloads").checkpoint()
    sizes = clients.groupBy("campaign").agg(F.count(F.lit(1)).alias("members"))
    return clients.join(sizes, "campaign").select("ip", "campaign", "members", "payloads")

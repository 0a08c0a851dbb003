"""Analyst verdicts on client addresses: current state, history, triage.

A verdict's text is trimmed and lower-cased before use.  The current verdict
of an address is its latest decision, ties broken by the larger verdict_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.text import date_time, injection_flag
from logsieve.operators.deliveries import request_timestamp
from logsieve.operators.rank import global_rank


def _clean(col):
    return F.lower(F.trim(col))


def current_ip_verdicts(verdicts: DataFrame) -> DataFrame:
    """Per ip: current verdict, decided_at, analyst, verdict_id and number of reviews.

    A max_by per ip keeps one row of state per address, however often it was judged.
    """
    latest = F.max_by(
        F.struct("verdict", "decided_at", "analyst", "verdict_id"),
        F.struct("decided_at", "verdict_id"),
    )
    return verdicts.groupBy("ip").agg(latest.alias("_c"), F.count(F.lit(1)).alias("reviews")).select(
        "ip",
        _clean(F.col("_c.verdict")).alias("verdict"),
        F.col("_c.decided_at").alias("decided_at"),
        F.col("_c.analyst").alias("analyst"),
        F.col("_c.verdict_id").alias("verdict_id"),
        "reviews",
    )


def verdict_history(verdicts: DataFrame) -> DataFrame:
    """One validity interval per decision: valid_from, valid_to (next decision), changed."""
    w = Window.partitionBy("ip").orderBy("decided_at", "verdict_id")
    verdict = _clean(F.col("verdict"))
    prev = F.lag(verdict).over(w)
    return verdicts.select(
        "verdict_id", "ip",
        verdict.alias("verdict"),
        F.col("decided_at").alias("valid_from"),
        F.lead("decided_at").over(w).alias("valid_to"),
        F.coalesce(verdict != prev, F.lit(False)).alias("changed"),
    )


def labeled_ip_scores(scores: DataFrame, current: DataFrame) -> DataFrame:
    """Every judged address with its current verdict and its score (0 without a signal)."""
    return current.select("ip", "verdict").join(scores, "ip", "left").select(
        "ip", "verdict",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("injection", "burst", "recovery", "score")],
    )


def triage_queue(scores: DataFrame, current: DataFrame) -> DataFrame:
    """Scored clients not yet judged benign, ranked by score then ip."""
    queue = (
        scores.join(current.select("ip", "verdict"), "ip", "left")
        .where(F.col("verdict").isNull() | (F.col("verdict") != F.lit("benign")))
        .select("ip", "score", "verdict")
    )
    ranked = global_rank(queue, [F.col("score").desc(), F.col("ip").asc()])
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "ip", "score", "verdict")


def unblocked_attackers(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Per client: its requests made while the decision in force was 'malicious'.

    Requests are counted per client-second before they meet the decisions, so a
    flooding client brings one row per second.  Requests without a valid date
    and time are left out.
    """
    seconds = requests.groupBy("ip", "log_date", "log_time").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(injection_flag(F.col("param"))).alias("injections"))
    seconds = seconds.select("ip", "requests", "injections", date_time(F.col("log_date"), F.col("log_time")).alias("seen"),
                             request_timestamp(F.col("log_date"), F.col("log_time")).alias("at"))
    malicious = history.where(F.col("verdict") == "malicious").select("ip", "valid_from", "valid_to")
    in_force = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    return seconds.join(malicious, "ip").where(in_force).groupBy("ip").agg(
        F.sum("requests").alias("requests"), F.sum("injections").alias("injections"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def evaluate_detectors(labeled: DataFrame, scanners: DataFrame) -> DataFrame:
    """Per signal: hits, misses, false_alarms, precision and recall over the judged clients."""
    fires = {name: F.col(name) > 0 for name in ("injection", "burst", "recovery")}
    fires |= {"any": F.col("score") > 0, "scanner": F.col("scans").isNotNull()}
    judged = labeled.where(F.col("verdict").isin("malicious", "benign")).join(
        scanners.select("ip", F.lit(True).alias("scans")), "ip", "left")
    bad = F.col("verdict") == "malicious"
    counts = judged.agg(*[F.struct(
        F.lit(name).alias("signal"), F.count_if(bad & fired).alias("hits"), F.count_if(bad & ~fired).alias("misses"),
        F.count_if(~bad & fired).alias("false_alarms")).alias(name) for name, fired in fires.items()])
    share = lambda of, other: F.try_divide(F.col(of), F.col(of) + F.col(other)).cast("double")
    return counts.select(F.inline(F.array(*fires))).select(
        "*", share("hits", "false_alarms").alias("precision"), share("hits", "misses").alias("recall"))

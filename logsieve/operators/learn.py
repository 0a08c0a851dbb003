"""Learned and unsupervised client scores, trained with Spark ML.

Features come from the per-client profile (volume, spread, errors and the
three signals), log-scaled because counts are heavy-tailed.  Labels are the
analysts' current verdicts: 'malicious' is 1, 'benign' is 0, anything else is
left out of training.  Training and scoring run as Spark ML stages on the
executors; only the fitted coefficients (a handful of numbers) reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.approx import uniform

PROFILE_FEATURES = ["requests", "urls", "seconds", "errors", "injection", "burst", "recovery"]
SIGNALS = ["injection", "burst", "recovery"]
HOLDOUT_SEED = 7


def log_features(profiles: DataFrame, columns: list[str]) -> DataFrame:
    """Adds `f_<name>` = log(1 + value) for each feature column."""
    return profiles.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"f_{c}") for c in columns])


def labeled(profiles: DataFrame, current_verdicts: DataFrame) -> DataFrame:
    """Profiles with `verdict` and `label` (1 malicious, 0 benign, null otherwise)."""
    label = (F.when(F.col("verdict") == "malicious", F.lit(1.0))
             .when(F.col("verdict") == "benign", F.lit(0.0)))
    return profiles.join(current_verdicts.select("ip", "verdict"), "ip", "left").withColumn("label", label)


def holdout(df: DataFrame, fraction: float = 0.25, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Adds `holdout`: true for a deterministic `fraction` of clients, chosen by hashing ip."""
    return df.withColumn("holdout", uniform(F.col("ip"), seed) < F.lit(fraction))


def _classifier(columns: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=[f"f_{c}" for c in columns], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])


def attacker_classifier(profiles: DataFrame, current_verdicts: DataFrame) -> DataFrame:
    """Train on judged clients outside the hold-out set and score every client.

    Returns ip, verdict, label, holdout, malicious_probability and predicted
    (1 when the probability is at least 0.5).
    """
    data = holdout(labeled(log_features(profiles, PROFILE_FEATURES), current_verdicts))
    train = data.where(F.col("label").isNotNull() & ~F.col("holdout"))
    model = _classifier(PROFILE_FEATURES).fit(train)
    scored = model.transform(data)
    probability = vector_to_array("probability")[1]
    return scored.select(
        "ip", "verdict", "label", "holdout",
        probability.alias("malicious_probability"),
        (probability >= 0.5).cast("int").alias("predicted"),
    )


def signal_weights(profiles: DataFrame, current_verdicts: DataFrame) -> DataFrame:
    """Logistic-regression weights of log(1 + signal) separating malicious from benign clients.

    Signals are not standardized, so each weight is the change in log-odds
    per unit of log(1 + count).  One row per signal plus the intercept.
    """
    data = labeled(log_features(profiles, SIGNALS), current_verdicts).where(F.col("label").isNotNull())
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in SIGNALS], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               maxIter=100, standardization=False).fit(assembler.transform(data))
    weights = [float(w) for w in model.coefficients] + [float(model.intercept)]
    spark = profiles.sparkSession
    return spark.createDataFrame(
        list(zip([*SIGNALS, "intercept"], weights)), "signal string, weight double")


def anomaly_scores(profiles: DataFrame) -> DataFrame:
    """Robust distance of each client's log-scaled profile from the typical client.

    Per feature: z = (x - median) / (1.4826 * MAD), the median and MAD taken
    from quantile summaries over all clients (two global aggregates, one row
    each).  anomaly_score is the root mean square of z over the features.
    """
    feats = log_features(profiles, PROFILE_FEATURES)
    cols = [f"f_{c}" for c in PROFILE_FEATURES]
    medians = feats.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in cols]).first()
    deviations = feats.agg(*[
        F.percentile_approx(F.abs(F.col(c) - F.lit(medians[c])), 0.5, 10000).alias(c) for c in cols
    ]).first()
    zs = []
    for c in cols:
        spread = 1.4826 * float(deviations[c] or 0.0)
        if spread <= 0.0:
            # Fall back to the mean absolute deviation when most clients share one value.
            spread = 1.2533 * float(feats.agg(F.avg(F.abs(F.col(c) - F.lit(medians[c])))).first()[0] or 0.0)
        zs.append(((F.col(c) - F.lit(medians[c])) / F.lit(spread)) if spread > 0 else F.lit(0.0))
    rms = F.sqrt(sum((z * z for z in zs), F.lit(0.0)) / F.lit(float(len(zs))))
    return feats.select("ip", *PROFILE_FEATURES, rms.alias("anomaly_score"))


def holdout_accuracy(scored: DataFrame) -> float:
    """Share of held-out judged clients whose prediction matches the verdict (nan if none)."""
    row = scored.where(F.col("holdout") & F.col("label").isNotNull()).agg(
        F.avg((F.col("predicted") == F.col("label").cast("int")).cast("double"))).first()
    return math.nan if row[0] is None else float(row[0])

"""Walk-forward test: each month is scored by detectors that know only the days before it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import calibrated_risk
from riskloom.operators.detector import fit_detectors, materialize
from riskloom.operators.evaluation import usable_days
from riskloom.operators.features import build_features
from riskloom.operators.scoring import score_days
from riskloom.operators.stats import roc_auc

# Months tested side by side.
TOGETHER = 4
KEYS = ["month", "model_type"]
SCORES = ("month date, model_type string, user_id string, date date, is_anomaly int, train_days long, "
          "risk double, risk_score double, risk_level string")


def day_scores(days: DataFrame, bundle) -> DataFrame:
    """Scores and tiers of a month's days; `risk` is neither rounded nor floored, for the ranking."""
    return score_days(days, bundle).select(
        "month", F.lit(bundle.model_type).alias("model_type"), "user_id", "date", "is_anomaly", "train_days",
        calibrated_risk("raw_score", bundle.calib_lo, bundle.calib_hi, clamp_low=False).alias("risk"),
        "risk_score", "risk_level")


def monthly_metrics(scores: DataFrame) -> DataFrame:
    """How well a High tier tells anomalous days, per month and detector."""
    high, bad = F.col("risk_level") == "High", F.col("is_anomaly") == 1
    counts = scores.groupBy(*KEYS).agg(
        F.first("train_days").alias("train_days"), F.count(F.lit(1)).alias("test_days"),
        F.count_if(bad).alias("anomalous_days"), F.count_if(high).alias("_flagged"), F.count_if(high & bad).alias("_hits"))
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return (counts.join(roc_auc(scores, "risk", "is_anomaly", KEYS), KEYS, "left").select(
        *KEYS, "train_days", "test_days", "anomalous_days",
        ratio(F.col("_hits"), F.col("_flagged")).alias("precision"),
        ratio(F.col("_hits"), F.col("anomalous_days")).alias("recall"),
        ratio(2 * F.col("_hits"), F.col("_flagged") + F.col("anomalous_days")).alias("f1"), "roc_auc"))


def walk_forward(spark: SparkSession, profile: DataFrame, work_dir: str) -> DataFrame:
    """Metrics per month after the first and detector; every tested day's score is written to `work_dir`/scores.

    Some months are tested side by side: training has many short steps, which alone leave cores without work.
    """
    features = usable_days(build_features(profile, "calendar", past_only=True))
    days = materialize(features.withColumn("month", F.trunc("date", "month")), f"{work_dir}/features")
    months = [r.month for r in days.select("month").distinct().orderBy("month").collect()]

    def test(month) -> str:
        earlier = days.where(F.col("month") < F.lit(month))
        tested = days.where(F.col("month") == F.lit(month)).withColumn("train_days", F.lit(earlier.count()).cast("long"))
        forest, network, _ = fit_detectors(earlier, f"{work_dir}/{month}")
        both = day_scores(tested, forest).unionByName(day_scores(tested, network))
        both.write.parquet(f"{work_dir}/scores/{month}")
        return f"{work_dir}/scores/{month}"

    if len(months) < 2:
        return monthly_metrics(spark.createDataFrame([], SCORES))
    # The latest months have most to learn from, so they start first.
    with ThreadPoolExecutor(TOGETHER) as pool:
        scores = list(pool.map(inheritable_thread_target(spark)(test), reversed(months[1:])))
    return monthly_metrics(spark.read.schema(SCORES).parquet(*scores))

"""Jobs from the session log to the feature table and its detector scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.scoring import score_days
from riskloom.operators.sessions import checked_sessions, clean_sessions, quarantined_sessions
from riskloom.plans import inputs
from riskloom.sources.csv_log import CSV_COLUMNS, read_csv_log
from riskloom.sources.schemas import FEATURES
from riskloom.sources.tables import overwrite_table, stable_work_dir


def clean_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sessions, one per session_id, with parsed login/logout stamps.

    Writes the valid sessions and the quarantined ones (with the first failing
    rule) as tables under the shared work folder and returns the valid table.
    """
    log, out = inputs.session_log(spark, data_dir), stable_work_dir(spark, data_dir, "clean_sessions")
    # Each is a pass of its own, so that no rows are sorted by where they go.
    overwrite_table(quarantined_sessions(log).withColumnRenamed("reason", "reject_reason"), f"{out}/sessions/status=quarantine")
    valid = clean_sessions(log)
    overwrite_table(valid, f"{out}/sessions/status=valid")
    return spark.read.schema(valid.schema).parquet(f"{out}/sessions/status=valid")


def import_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Valid sessions of a CSV log without row keys; a record's position becomes its session_id.

    Valid and quarantined sessions are written as `clean_session_log` does, but in one pass, as
    records are costly to parse. Positions don't repeat.
    """
    out = stable_work_dir(spark, path, "imported_sessions")
    checked = checked_sessions(read_csv_log(spark, path))
    status = F.when(F.col("reject_reason").isNull(), "valid").otherwise("quarantine")
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{out}/sessions")
    stored = spark.read.schema(checked.withColumn("status", status).schema).parquet(f"{out}/sessions")
    return stored.where("status = 'valid'").select("session_id", *CSV_COLUMNS)


def file_owner_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One owner department and sensitivity per catalogued file name."""
    return inputs.catalog(spark, data_dir)


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One behavioural profile per user and active day."""
    return inputs.profile(spark, data_dir)


def _store_features(spark: SparkSession, data_dir: str, frame: str) -> DataFrame:
    path = stable_work_dir(spark, data_dir, f"feature_table_{frame}")
    overwrite_table(inputs.features(spark, data_dir, frame), path)
    return spark.read.schema(FEATURES).parquet(path)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features per user-day with active-day windows, written and reread."""
    return _store_features(spark, data_dir, "rows")


def build_feature_table_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features per user-day with calendar-day windows, written and reread."""
    return _store_features(spark, data_dir, "calendar")


def top_transfer_zscore_days(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k user-days with the most data moved relative to the user's habit.

    orderBy + limit plans as a per-partition top-k followed by a merge of k
    rows per partition, so no task sees more than its own share of rows.
    """
    top = (inputs.features(spark, data_dir)
           .where(F.col("data_transfer_zscore").isNotNull())
           .orderBy(F.desc("data_transfer_zscore"), "user_id", "date")
           .limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("data_transfer_zscore"), "user_id", "date"))
    return top.select(rank.alias("rank"), "user_id", "date", "data_transfer_zscore",
                      "login_hour_deviation", "files_outside_role_pct", "usb_freq_7day",
                      "distinct_locations_7day", "is_anomaly")


def _score_with(spark: SparkSession, data_dir: str, bundle_id: int, user_id=None) -> DataFrame:
    bundle = inputs.saved_bundle(spark, data_dir, bundle_id)
    return score_days(inputs.features(spark, data_dir, user_id=user_id), bundle)


def scored_days_autoencoder(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Feature rows with raw_score, risk_score and risk_level of the saved autoencoder."""
    return _score_with(spark, data_dir, inputs.AUTOENCODER_BUNDLE, user_id)


def score_feature_days_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reconstruction error, 0-100 risk and tier of every feature day under the saved autoencoder."""
    return scored_days_autoencoder(spark, data_dir).select(
        "user_id", "date", "raw_score", "risk_score", "risk_level")


def score_feature_days_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw anomaly score, 0-100 risk and tier of every feature day under the saved isolation forest."""
    return _score_with(spark, data_dir, inputs.FOREST_BUNDLE).select(
        "user_id", "date", "raw_score", "risk_score", "risk_level")

"""Lazy inputs shared by the named jobs: cleaned sessions, catalogue, features.

Nothing here runs a job; each function returns a DataFrame plan over the
Parquet tables in `data_dir`, so Catalyst prunes columns and pushes filters
into the scans of whatever job uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.features import build_features
from riskloom.operators.sessions import clean_sessions, daily_profile, file_owner_catalog
from riskloom.sources.bundle import bundles_from_tables
from riskloom.sources.tables import read_table

AUTOENCODER_BUNDLE = 1
FOREST_BUNDLE = 2


def session_log(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """The session log; `user_id` keeps one user (exact match, pushed to the scan)."""
    log = read_table(spark, data_dir, "session_log")
    return log if user_id is None else log.where(F.col("user_id") == F.lit(user_id))


def valid_sessions(spark: SparkSession, data_dir: str, where=None, user_id: str | None = None) -> DataFrame:
    """Valid sessions; `where` is a row predicate on raw columns, pushed to the scan."""
    return clean_sessions(session_log(spark, data_dir, user_id), where)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name -> owning department and sensitivity (the latest listing wins)."""
    return file_owner_catalog(read_table(spark, data_dir, "file_listing"))


def profile(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Daily profile of valid sessions; `user_id` restricts it to one user."""
    return daily_profile(valid_sessions(spark, data_dir, user_id=user_id), catalog(spark, data_dir))


def features(spark: SparkSession, data_dir: str, frame: str = "rows", user_id: str | None = None) -> DataFrame:
    """Feature table; features are per user, so one user's rows need only their sessions."""
    return build_features(profile(spark, data_dir, user_id), frame=frame)


def saved_bundles(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> dict:
    """The detector bundles stored beside the data (or one of them), keyed by bundle_id."""
    return bundles_from_tables(read_table(spark, data_dir, "detector_bundle"),
                               read_table(spark, data_dir, "ae_layers"),
                               read_table(spark, data_dir, "forest_nodes"), bundle_id)


def saved_bundle(spark: SparkSession, data_dir: str, bundle_id: int):
    """One saved detector bundle by id."""
    return saved_bundles(spark, data_dir, bundle_id)[bundle_id]

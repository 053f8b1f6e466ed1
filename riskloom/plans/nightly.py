"""Nightly scoring: every night's sessions are loaded, and the user-days that they touch are scored anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import FEATURE_ORDER
from riskloom.operators.detector import materialize
from riskloom.operators.live import candidate_rows, features_in_order
from riskloom.operators.scoring import score_days
from riskloom.operators.sessions import daily_profile
from riskloom.plans import inputs
from riskloom.sources.schemas import DAILY_PROFILE
from riskloom.sources.store import USER_DAY
from riskloom.sources.tables import list_dirs, new_work_dir, path_exists, stable_work_dir

RUNS = ("run_date date, user_id string, date date, new_sessions long, sessions long, login_hour_deviation double, "
        "data_transfer_zscore double, is_weekend_access int, files_outside_role_pct double, usb_freq_7day long, "
        "distinct_locations_7day int, risk_score double, risk_level string, previous_level string")


NIGHT = ["run_date", *USER_DAY]


def loads(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each night's sessions add to a user's day, summed up in one row for each location; `sessions` have their run_date."""
    rows = candidate_rows(sessions.withColumn("request_id", F.lit("")), catalog, "run_date", "session_id")
    return rows.groupBy(*NIGHT, "request_id", "c_loc").agg(
        F.count(F.lit(1)).alias("new_sessions"), F.min("session_id").alias("session_id"), F.min("c_hour").alias("c_hour"),
        *[F.sum(c).alias(c) for c in ("c_mb", "c_usb", "c_file", "c_out")])


def touched_days(loaded: DataFrame) -> DataFrame:
    """The user-days that each night's sessions touch, with the sessions it adds and all known by then."""
    nights = loaded.groupBy(*NIGHT).agg(F.sum("new_sessions").alias("new_sessions"))
    so_far = Window.partitionBy(*USER_DAY).orderBy("run_date")
    return nights.withColumn("sessions", F.sum("new_sessions").over(so_far))


def end_of_night_features(loaded: DataFrame, known: DataFrame) -> DataFrame:
    """Features of every user-day that a night touches, from `known` profiles and all `loads` up to that night.

    Behind a night's last session, each touched day is asked for once more, by a row that moves no data and
    opens no file. So any number of nights is one plan.
    """
    asked = loaded.groupBy(*NIGHT).agg(
        F.col("run_date").cast("string").alias("request_id"), F.min("c_loc").alias("c_loc"), F.lit(2**63 - 1).alias("session_id"),
        F.min("c_hour").alias("c_hour"), F.lit(0.0).alias("c_mb"), *[F.lit(0).cast("long").alias(c) for c in ("c_usb", "c_file", "c_out")])
    both = loaded.drop("new_sessions").unionByName(asked).withColumn("_night", F.col("run_date"))
    features = features_in_order(both, known, ("run_date", "session_id"), "_night")
    return features.where("request_id != ''").withColumn("run_date", F.col("request_id").cast("date")).drop("request_id")


def completed(spark: SparkSession, root: str) -> list[str]:
    """Folders of finished nights, in order; each is named for its first and last run_date."""
    return [name for name in list_dirs(spark, root) if path_exists(spark, f"{root}/{name}/_SUCCESS")]


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all finished nights."""
    paths = [f"{root}/{name}" for name in completed(spark, root)]
    return spark.read.schema(RUNS).parquet(*paths) if paths else spark.createDataFrame([], RUNS)


def score_nights(sessions: DataFrame, catalog: DataFrame, bundle, root: str, nights: int | None = None) -> DataFrame:
    """Score all nights after the last finished one, in one plan or up to `nights` at a time, and return all rows.

    Each group of nights is written to a folder of its own, which counts once it is complete: after
    a stop the work goes on with the first night that isn't finished, and nothing is added twice.
    Rows of earlier nights are never changed. Sessions without an arrival time are never loaded.
    """
    spark = sessions.sparkSession
    sessions = sessions.withColumn("run_date", F.to_date("ingested_at")).where("run_date is not null")
    done = completed(spark, root)
    after = done[-1].split("_")[1] if done else "0001-01-01"
    loaded = materialize(loads(sessions, catalog), f"{new_work_dir(spark, 'nightly')}/loads")
    due = [r.run_date for r in loaded.where(F.col("run_date") > F.lit(after).cast("date")).select("run_date").distinct().orderBy("run_date").collect()]
    nights = nights or max(1, len(due))
    for at in range(0, len(due), nights):
        first, last = due[at], due[min(at + nights, len(due)) - 1]
        known = daily_profile(sessions.where(F.col("run_date") < F.lit(first)), catalog) if done or at else spark.createDataFrame([], DAILY_PROFILE).limit(0)
        scored = score_days(end_of_night_features(loaded.where(F.col("run_date").between(first, last)), known), bundle)
        counts = touched_days(loaded.where(F.col("run_date") <= F.lit(last))).where(F.col("run_date") >= F.lit(first))
        rows = scored.join(counts, ["run_date", *USER_DAY]).select(
            "run_date", *USER_DAY, "new_sessions", "sessions", *FEATURE_ORDER, "risk_score", "risk_level")
        before = read_runs(spark, root).select("run_date", *USER_DAY, "risk_level")
        levels = rows.unionByName(before, allowMissingColumns=True).withColumn(
            "previous_level", F.lag("risk_level").over(Window.partitionBy(*USER_DAY).orderBy("run_date")))
        levels.where(F.col("run_date") >= F.lit(first)).write.mode("overwrite").parquet(f"{root}/{first}_{last}")
    return read_runs(spark, root)


def nightly_scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per night and user-day that it scored, with what was known that night and the tier of the run before."""
    bundle = inputs.saved_bundle(spark, data_dir, inputs.AUTOENCODER_BUNDLE)
    return score_nights(inputs.valid_sessions(spark, data_dir), inputs.catalog(spark, data_dir), bundle,
                        stable_work_dir(spark, data_dir, "nightly-runs"))

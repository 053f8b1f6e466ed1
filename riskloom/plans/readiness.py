"""How well alerts protect: the time and data lost before one, and the scenarios that would raise none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.live import candidate_features
from riskloom.operators.sessions import daily_profile
from riskloom.plans import inputs
from riskloom.plans.live import score_evaluations
from riskloom.plans.streams import stream_risk_scores
from riskloom.sources.store import USER_DAY

#: Known threats in their mildest form: what each changes in a user's latest session.
#: Columns: scenario, login time, megabytes, whether the file is another department's, USB, a place never seen.
SCENARIOS = """
VALUES ('odd_hour_download', '23:00:00', 600.0D, false, false, false),
       ('outside_dept_access', NULL, 100.0D, true, NULL, false),
       ('unusual_location', NULL, 300.0D, false, NULL, true),
       ('odd_hour_usb', '22:00:00', 500.0D, false, true, false),
       ('resignation_usb', NULL, 1000.0D, false, true, false) AS scenarios(scenario, at, mb, outside, usb, elsewhere)
"""


def detection_delays(sessions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per labelled incident (a user's day with anomalous sessions) the first alert, its delay and the data moved by then.

    `scores` holds every session's tier on arrival. Arrival follows session_id. An alert counts from the
    first anomalous session on, whichever session of that day raises it. Only anomalous and High
    sessions are joined, and each step groups by user and day.
    """
    bad = sessions.where("is_anomaly = 1")
    first = bad.groupBy(*USER_DAY).agg(F.min("session_id").alias("first_bad"))
    high = scores.where("risk_level = 'High'").select("session_id", *USER_DAY)
    alerts = high.join(first, USER_DAY).where("session_id >= first_bad").groupBy(*USER_DAY).agg(F.min("session_id").alias("alert_session_id"))
    arrivals = sessions.select(F.col("session_id").alias("alert_session_id"), F.col("ingested_at").alias("alerted_at"))
    alerts = alerts.join(arrivals, "alert_session_id")
    in_time = F.col("alert_session_id").isNull() | (F.col("session_id") <= F.col("alert_session_id"))
    incidents = bad.join(alerts, USER_DAY, "left").groupBy(*USER_DAY).agg(
        F.min("login_ts").alias("started_at"), F.first("alert_session_id").alias("alert_session_id"), F.first("alerted_at").alias("alerted_at"),
        F.count(F.lit(1)).alias("bad_sessions"), F.sum("data_transferred_mb").alias("bad_mb"),
        F.sum(F.when(in_time, F.col("data_transferred_mb")).otherwise(0.0)).alias("mb_before_alert"))
    micros = F.unix_micros(F.col("alerted_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))
    return incidents.select(*USER_DAY, "started_at", "alert_session_id", "alerted_at", (micros / F.lit(60_000_000.0)).alias("delay_minutes"),
                            "bad_sessions", "bad_mb", "mb_before_alert")


def incident_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon live scoring alerts to each labelled incident, and how much data has moved by then."""
    return detection_delays(inputs.valid_sessions(spark, data_dir), stream_risk_scores(spark, data_dir))


def scenario_requests(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each user, the latest session once per threat scenario, dated a day later; request_id names the scenario.

    A file of another department is one from the catalogue, if that lists any; other files are not in it.
    """
    owned = catalog.where("owner_department is not null").groupBy("owner_department").agg(F.min("file_name").alias("file"))
    files = F.sort_array(F.collect_list(F.struct("file", F.col("owner_department").alias("owner")))).alias("files")
    listed = owned.agg(files).first().files[:2]  # of two departments at least one is not the user's own
    outside = F.coalesce(*[F.when(F.col("department") != f.owner, f.file) for f in listed], F.lit(None).cast("string"))
    unlisted = (catalog.agg(F.max("file_name")).first()[0] or "") + " (copy)"
    latest = F.max_by(F.struct("department", "login_time", "usb_connected", "login_location"), F.struct("date", "login_time", "session_id"))
    users = sessions.groupBy("user_id").agg(F.max("date").alias("last"), latest.alias("s"), F.max("login_location").alias("a_place"))
    scenarios = sessions.sparkSession.sql(f"SELECT * FROM {SCENARIOS}").collect()
    changes = F.array(*[F.struct(*[F.lit(v).cast(kind).alias(k) for (k, v), kind in zip(
        s.asDict().items(), ("string", "string", "double", "boolean", "boolean", "boolean"), strict=True)]) for s in scenarios])
    asked = users.select("user_id", "last", "s.*", "a_place", F.inline(changes))
    return asked.select(
        F.col("scenario").alias("request_id"), "user_id", F.date_add("last", 1).alias("date"), "department",
        F.coalesce("at", "login_time").alias("login_time"), F.col("mb").alias("data_transferred_mb"),
        F.coalesce("usb", "usb_connected").alias("usb_connected"), F.when(F.col("outside"), outside).otherwise(unlisted).alias("files_accessed"),
        # Longer than the last of the user's places in the alphabet, so none of them.
        F.when(F.col("elsewhere"), F.concat(F.coalesce("a_place", F.lit("")), F.lit(" (new)"))).otherwise(F.col("login_location")).alias("login_location"))


def threat_scenario_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's risk in five mild threat scenarios; those without an alert are blind spots. Stores nothing."""
    sessions, catalog = inputs.valid_sessions(spark, data_dir), inputs.catalog(spark, data_dir)
    features = candidate_features(scenario_requests(sessions, catalog), daily_profile(sessions, catalog), catalog)
    scored = score_evaluations(features, inputs.saved_bundle(spark, data_dir, inputs.AUTOENCODER_BUNDLE))
    return scored.select("user_id", F.col("request_id").alias("scenario"), *[c for c in scored.columns if c not in ("user_id", "request_id")])

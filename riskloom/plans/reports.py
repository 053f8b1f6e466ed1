"""Directory, alert-log, per-user payload and risk-report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import risk_tier, shorten
from riskloom.operators.display import FILE_KEEP, FILE_LIMIT, NO_FILE
from riskloom.operators.features import frame_comparison
from riskloom.operators.sessions import dedupe_deliveries
from riskloom.plans import inputs
from riskloom.plans.core import scored_days_autoencoder
from riskloom.sources.tables import read_alerts, read_table, table_path

# Default search term of the directory search.
DEFAULT_SEARCH_TERM = "LIN"


def directory(features: DataFrame) -> DataFrame:
    """Distinct (user_id, name, department, role) combinations."""
    return features.select("user_id", "name", "department", "role").distinct()


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user_id, name, department, role) combinations of the feature table."""
    return directory(inputs.features(spark, data_dir))


def search_directory(entries: DataFrame, term: str) -> DataFrame:
    """Entries whose id, name or department contains `term`, ignoring case."""
    t = F.lit(term.lower() if term else "")
    hit = (F.lower("user_id").contains(t) | F.lower("name").contains(t)
           | F.lower("department").contains(t))
    return entries.where(F.coalesce(hit, F.lit(False)))


def search_users(spark: SparkSession, data_dir: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Directory entries whose id, name or department contains `term`, ignoring case."""
    return search_directory(user_directory(spark, data_dir), term)


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert log of a data folder (empty when it does not exist)."""
    return read_alerts(spark, table_path(data_dir, "alert_history"))


def dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory entries and logged alerts, as one row (no join needed)."""
    d = user_directory(spark, data_dir).select(F.lit(1).alias("d"), F.lit(0).alias("a"))
    a = alert_log(spark, data_dir).select(F.lit(0).alias("d"), F.lit(1).alias("a"))
    both = d.unionByName(a)
    return both.agg(F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("directory_entries"),
                    F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("alerts"))


def alert_feed(spark: SparkSession, data_dir: str, more: DataFrame | None = None) -> DataFrame:
    """Every logged alert, newest first; a missing log is an empty feed.

    `more` adds alerts logged elsewhere, such as `live.new_alerts`.
    """
    alerts = alert_log(spark, data_dir)
    return (alerts if more is None else alerts.unionByName(more)).orderBy(F.desc("alert_timestamp"), F.desc_nulls_last("session_id"))


def alert_counts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: alert rows, distinct alerted days, NULL-score alerts, latest alert time."""
    return alert_log(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("date").alias("alerted_days"),
        F.count_if(F.col("risk_score").isNull()).alias("null_scores"),
        F.max("alert_timestamp").alias("last_alert"))


ALERT_KEY = ["user_id", "name", "department", "role", "date", "risk_score", "risk_level",
             "application_used", "files_accessed", "login_hour_dev", "data_zscore",
             "files_outside_pct", "session_id"]


def repeated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of alert rows equal in all but the alert time (NULL equals NULL)."""
    g = alert_log(spark, data_dir).groupBy(*ALERT_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("alert_timestamp").alias("first_alert"),
        F.max("alert_timestamp").alias("last_alert"))
    return g.where(F.col("copies") >= 2).select(
        "user_id", "date", "session_id", "risk_score", "files_accessed", "copies",
        "first_alert", "last_alert")


def alert_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged alerts against the labels of the sessions they point to."""
    alerts = alert_log(spark, data_dir).where(F.col("session_id").isNotNull()).select("session_id")
    labels = (dedupe_deliveries(inputs.session_log(spark, data_dir).select("session_id", "is_anomaly"))
              .withColumn("_found", F.lit(True)))
    j = alerts.join(labels, "session_id", "left")
    matched = F.coalesce(F.col("_found"), F.lit(False))
    return (j.groupBy(matched.alias("matched"), "is_anomaly")
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("session_id").alias("sessions")))


def unknown_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live requests whose user id never appears (exactly) in the session log."""
    req = dedupe_deliveries_by(read_table(spark, data_dir, "incoming_sessions"), "request_id") \
        .select("request_id", "user_id")
    known = inputs.session_log(spark, data_dir).select("user_id").distinct()
    known_lower = known.select(F.lower("user_id").alias("_lower")).distinct().withColumn("case_match", F.lit(True))
    unknown = req.join(known, "user_id", "left_anti")
    return (unknown.join(known_lower, F.lower(unknown["user_id"]) == known_lower["_lower"], "left")
            .select("request_id", "user_id", F.coalesce("case_match", F.lit(False)).alias("case_match")))


def dedupe_deliveries_by(df: DataFrame, key: str) -> DataFrame:
    """One row per value of `key` (repeats are identical)."""
    return df.dropDuplicates([key])


def recent_sessions(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Each user's k most recent valid sessions, newest first.

    row_number() <= k over a per-user window plans as a group limit that
    keeps only k rows per user before the shuffle, so a busy shared account
    sends k rows per map task, not all of its sessions.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("date"), F.desc("login_time"), F.desc("session_id"))
    return (inputs.valid_sessions(spark, data_dir)
            .withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("user_id", "position", "session_id", "date", "login_time", "application_used",
                    "data_transferred_mb"))


def user_activity(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Per user: header from the earliest feature day, scored days and sessions in order.

    Sessions are put in order and in shape day by day, so that the one row of a
    busy shared account only strings its days together: no step sorts or
    rebuilds all its sessions at once. `user_id` serves one user; the filter
    reaches both scans, and an unknown id gives no row.
    """
    scored = scored_days_autoencoder(spark, data_dir, user_id).select("user_id", "date", "risk_score", "risk_level", "name", "department", "role")
    in_order = F.sort_array(F.collect_list(F.struct(
        "login_time", "session_id", "logout_time", "files_accessed", "data_transferred_mb", "application_used")))
    shown = ("session_id", "date", "login_time", "logout_time", "files_accessed", "data_transferred_mb", "application_used")
    of_day = inputs.valid_sessions(spark, data_dir, user_id=user_id).groupBy("user_id", "date").agg(in_order.alias("_s")).select(
        "user_id", "date", F.transform("_s", lambda s: F.struct(*[
            (F.col(c) if c == "date" else s[c]).alias(c) for c in shown])).alias("sessions"))
    users = scored.join(of_day, ["user_id", "date"]).groupBy("user_id").agg(
        F.min_by(F.struct("name", "department", "role"), F.col("date")).alias("h"),
        F.sort_array(F.collect_list(F.struct("date", "risk_score", "risk_level", "sessions"))).alias("_d"))
    days = F.transform("_d", lambda d: F.struct(*[d[c].alias(c) for c in ("date", "risk_score", "risk_level")]))
    return users.select("user_id", "h.name", "h.department", "h.role", days.alias("days"), F.flatten("_d.sessions").alias("sessions"))


def user_activity_by_day(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Each user's active days with score, level and the day's sessions in time order.

    The same content as user_activity in pages of one day, so that no row
    holds a shared account's whole log. `user_id` serves one user.
    """
    days = scored_days_autoencoder(spark, data_dir, user_id).select("user_id", "date", "risk_score", "risk_level")
    sessions = inputs.valid_sessions(spark, data_dir, user_id=user_id).groupBy("user_id", "date").agg(
        F.sort_array(F.collect_list(F.struct(
            "login_time", "session_id", "logout_time", "files_accessed",
            "data_transferred_mb", "application_used"))).alias("sessions"))
    return days.join(sessions, ["user_id", "date"])


def risk_summary(scored: DataFrame) -> DataFrame:
    """Highest and mean score, level and labelled anomalous days of each user."""
    summary = scored.groupBy("user_id").agg(
        F.max("risk_score").alias("max_score"),
        F.round(F.avg("risk_score"), 2).alias("mean_score"),
        F.count_if(F.col("is_anomaly") == 1).alias("labelled_anomalous_days"))
    return summary.withColumn("overall_level", F.upper(risk_tier("max_score")))


def peak_days(scored: DataFrame, k: int = 8) -> DataFrame:
    """The k days of each user with the highest scores, numbered by `_rn`."""
    w = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("risk_score"), "date")
    return scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)


def first_anomalous_sessions(anomalous: DataFrame, k: int = 10) -> DataFrame:
    """The k earliest of each user's sessions, numbered by `_rn`, with `file` as reports show it."""
    w = Window.partitionBy("user_id").orderBy("date", "login_time", "session_id")
    return (anomalous.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
            .withColumn("file", shorten(F.coalesce("files_accessed", F.lit(NO_FILE)), FILE_LIMIT, FILE_KEEP)))


def incident_report(spark: SparkSession, data_dir: str, peak_k: int = 8, session_k: int = 10,
                    user_id: str | None = None) -> DataFrame:
    """One report row per user: summary, level, peak-risk days, first anomalous sessions."""
    scored = scored_days_autoencoder(spark, data_dir, user_id)
    peaks = peak_days(scored, peak_k).groupBy("user_id").agg(F.sort_array(F.collect_list(
        F.struct("_rn", "date", "risk_score", "risk_level"))).alias("_p"))
    days = F.transform("_p", lambda p: F.struct(
        p["date"].alias("date"), p["risk_score"].alias("risk_score"), p["risk_level"].alias("risk_level")))
    labelled = inputs.valid_sessions(spark, data_dir, F.col("is_anomaly") == 1, user_id)
    anomalous = first_anomalous_sessions(labelled, session_k).groupBy("user_id").agg(F.sort_array(F.collect_list(
        F.struct("_rn", "session_id", "date", "login_time", "file", "data_transferred_mb", "application_used"))).alias("_a"))
    sessions = F.transform("_a", lambda a: F.struct(
        a["session_id"].alias("session_id"), a["date"].alias("date"),
        a["login_time"].alias("login_time"), a["file"].alias("file"),
        a["data_transferred_mb"].alias("data_transferred_mb"),
        a["application_used"].alias("application_used")))
    empty = F.array().cast("array<struct<session_id:bigint,date:date,login_time:string,file:string,"
                           "data_transferred_mb:double,application_used:string>>")
    return (risk_summary(scored).join(peaks, "user_id", "left").join(anomalous, "user_id", "left")
            .select("user_id", "max_score", "mean_score", "overall_level", "labelled_anomalous_days",
                    days.alias("peak_days"), F.coalesce(sessions, empty).alias("anomalous_sessions")))


def daily_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoencoder-scored user-days per date and tier."""
    lvl = F.col("risk_level")
    return scored_days_autoencoder(spark, data_dir).groupBy("date").agg(
        F.count_if(lvl == "Low").alias("low"), F.count_if(lvl == "Medium").alias("medium"),
        F.count_if(lvl == "High").alias("high"),
        F.count_if(F.col("risk_score").isNull()).alias("null_scores"))


def department_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: scored days, High days, mean and maximum risk, users with a High day."""
    high = F.col("risk_level") == "High"
    return scored_days_autoencoder(spark, data_dir).groupBy("department").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(high).alias("high_days"),
        F.avg("risk_score").alias("mean_risk"), F.max("risk_score").alias("max_risk"),
        F.countDistinct(F.when(high, F.col("user_id"))).alias("users_with_high"))


def weekly_user_max_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's highest autoencoder risk and active days per Monday-based week."""
    s = scored_days_autoencoder(spark, data_dir)
    return s.groupBy("user_id", F.date_sub("date", F.weekday("date")).alias("week_start")).agg(
        F.max("risk_score").alias("max_risk"), F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("risk_level") == "High").alias("high_days"))


def frame_disagreement_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days whose window features differ between active-day and calendar frames."""
    c = frame_comparison(inputs.profile(spark, data_dir))
    differs = ((F.abs(F.col("hour_dev_rows") - F.col("hour_dev_calendar")) > 1e-9)
               | (F.col("usb_rows") != F.col("usb_calendar"))
               | (F.col("locations_rows") != F.col("locations_calendar")))
    return c.where(differs).select("user_id", "date", "hour_dev_rows", "hour_dev_calendar",
                                   "usb_rows", "usb_calendar", "locations_rows", "locations_calendar")


# Accuracy of the sketches below: quantile rank error is about n / accuracy
# (a tenth of the 1% tolerance), HLL relative standard deviation 1%.
QUANTILE_ACCURACY = 1_000
DISTINCT_RSD = 0.01
# Logarithm of a sketch's registers; below about a tenth of them, values are listed instead.
LISTED_SETS = 14


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of autoencoder risk per department (sketch)."""
    s = scored_days_autoencoder(spark, data_dir).where(F.col("risk_score").isNotNull())
    q = F.percentile_approx("risk_score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return s.groupBy("department").agg(F.count(F.lit(1)).alias("scored_days"), q.alias("q")) \
        .select("department", "scored_days", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                F.col("q")[2].alias("q99"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions (exact) and estimated distinct active users per date."""
    return inputs.valid_sessions(spark, data_dir).groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("active_users"))


def approx_distinct_locations_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions (exact) and estimated distinct locations and addresses per user.

    The sketches list small sets, so they are nearly exact and small for most users.
    """
    distinct = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, LISTED_SETS)).cast("double")
    return inputs.valid_sessions(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(distinct("login_location"), F.lit(0.0)).alias("locations"),
        F.coalesce(distinct("ip_address"), F.lit(0.0)).alias("ip_addresses"))


def approx_top_files(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most accessed files.

    Per-file counts are an aggregate with map-side combining, so they are
    exact at no extra cost; the top-k is a per-partition top-k and a merge.
    """
    counts = (inputs.valid_sessions(spark, data_dir, F.col("files_accessed").isNotNull()).where(F.col("files_accessed").isNotNull())
              .groupBy(F.col("files_accessed").alias("file_name")).agg(F.count(F.lit(1)).alias("accesses")))
    return counts.orderBy(F.desc("accesses"), "file_name").limit(k)


def approx_transfer_quantiles_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions (exact) and sketch median and 95th percentile of MB per application."""
    q = F.percentile_approx("data_transferred_mb", [0.5, 0.95], QUANTILE_ACCURACY)
    return (inputs.valid_sessions(spark, data_dir).groupBy("application_used")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("application_used", "sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))

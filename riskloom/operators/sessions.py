"""Session-log cleaning, the file-ownership catalogue and the daily profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    at_time, blank_to_null, time_hour, valid_time, weekend_flag,
)
from riskloom.operators.joins import bounded_broadcast, drop_copies

SESSION_COLUMNS = [
    "session_id", "user_id", "name", "department", "role", "date", "login_time",
    "logout_time", "files_accessed", "file_sensitivity", "data_transferred_mb",
    "usb_connected", "login_location", "ip_address", "application_used",
    "is_anomaly", "ingested_at",
]

# Validation rules of a session, checked in this order; the first failure is the reason.
SESSION_RULES = ("date", "login_time", "logout_time", "data_transferred_mb")


def dedupe_deliveries(log: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Keep one copy of each session_id (repeated deliveries are identical).

    Few sessions are delivered twice, and only those are shuffled. `among` is as in `drop_copies`.
    """
    return drop_copies(log, "session_id", among)


def session_reject_reason() -> F.Column:
    mb = F.col("data_transferred_mb")
    return (F.when(F.col("date").isNull(), "date")
            .when(~valid_time("login_time"), "login_time")
            .when(~valid_time("logout_time"), "logout_time")
            .when(mb.isNull() | (mb < 0), "data_transferred_mb"))


def with_reject_reason(log: DataFrame) -> DataFrame:
    return log.withColumn("reject_reason", session_reject_reason())


def clean_sessions(log: DataFrame, where: F.Column | None = None) -> DataFrame:
    """Valid sessions, one per session_id, with parsed login and logout stamps.

    File name and sensitivity become NULL when missing, empty or the text
    None. A logout strictly earlier than its login belongs to the next day.
    Repeated deliveries are identical rows, so validity and an optional row
    predicate `where` (on raw columns) are applied before de-duplication,
    where Catalyst can push them into the Parquet scan.
    """
    rows = log if where is None else log.where(where)
    checked = with_reject_reason(rows)
    valid = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    valid = dedupe_deliveries(valid, rows)
    login_ts = at_time("date", "login_time")
    logout_ts = at_time("date", "logout_time")
    return (valid
            .withColumn("files_accessed", blank_to_null("files_accessed"))
            .withColumn("file_sensitivity", blank_to_null("file_sensitivity"))
            .withColumn("login_ts", login_ts)
            .withColumn("logout_ts", F.when(F.col("logout_time") < F.col("login_time"),
                                            logout_ts + F.expr("INTERVAL 1 DAY"))
                        .otherwise(logout_ts))
            .select(*SESSION_COLUMNS, "login_ts", "logout_ts"))


def checked_sessions(log: DataFrame) -> DataFrame:
    """Every row of a log without repeats, cleaned, with `reject_reason` (NULL when valid).

    Valid rows carry login_ts and logout_ts; invalid rows have them NULL.
    """
    checked = with_reject_reason(log)
    ok = F.col("reject_reason").isNull()
    login_ts = at_time("date", "login_time")
    logout_ts = at_time("date", "logout_time")
    wrap = F.when(F.col("logout_time") < F.col("login_time"), logout_ts + F.expr("INTERVAL 1 DAY")).otherwise(logout_ts)
    return (checked
            .withColumn("files_accessed", blank_to_null("files_accessed"))
            .withColumn("file_sensitivity", blank_to_null("file_sensitivity"))
            .withColumn("login_ts", F.when(ok, login_ts))
            .withColumn("logout_ts", F.when(ok, wrap))
            .select(*SESSION_COLUMNS, "login_ts", "logout_ts", "reject_reason"))


def quarantined_sessions(log: DataFrame) -> DataFrame:
    """Invalid sessions (one per session_id) with their first failing rule."""
    return (with_reject_reason(log).where(F.col("reject_reason").isNotNull()).dropDuplicates(["session_id"])
            .select(*SESSION_COLUMNS, F.col("reject_reason").alias("reason")))


def file_owner_catalog(listing: DataFrame) -> DataFrame:
    """One owner and sensitivity per file name; the highest listing_no wins."""
    best = F.max_by(F.struct("owner_department", "sensitivity"), F.col("listing_no"))
    return (listing.groupBy("file_name").agg(best.alias("b"))
            .select("file_name", "b.owner_department", "b.sensitivity"))


def with_catalog(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the owning department and catalogued sensitivity of each file.

    The catalogue is a dimension table; it is broadcast only after its size
    has been checked.
    """
    cat = bounded_broadcast(catalog.select(
        F.col("file_name").alias("_cat_file"),
        F.col("owner_department"),
        F.col("sensitivity").alias("catalogued_sensitivity")))
    return sessions.join(cat, sessions["files_accessed"] == cat["_cat_file"], "left").drop("_cat_file")


def outside_department_flag() -> F.Column:
    """A catalogued file owned by another department than the session's own."""
    owner = F.col("owner_department")
    return owner.isNotNull() & (owner != F.col("department"))


def daily_profile(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll valid sessions up to one row per user and active day.

    Sessions from one place are summed up first: that takes only plain numbers, which Spark adds up in
    place, while lists of places make it sort all that it reads. Grouping by (user_id, date) spreads even
    a shared account that holds a large share of all rows over many groups.
    """
    sums = ["daily_data_transfer", "daily_usb_count", "total_file_accesses", "outside_file_accesses"]
    identity = ["name", "department", "role"]
    places = with_catalog(valid, catalog).groupBy("user_id", "date", *identity, "login_location").agg(
        F.min("session_id").alias("_id"),
        F.sum("data_transferred_mb").alias("daily_data_transfer"),
        F.count_if(F.col("usb_connected")).alias("daily_usb_count"),
        F.count("files_accessed").alias("total_file_accesses"),
        F.count_if(outside_department_flag()).alias("outside_file_accesses"),
        F.min(time_hour("login_time")).alias("earliest_login_hour"),
        F.max("is_anomaly").alias("is_anomaly"))
    return (places.groupBy("user_id", "date").agg(
                F.min_by(F.struct(*identity), F.col("_id")).alias("_first"),
                *[F.sum(c).alias(c) for c in sums],
                F.min("earliest_login_hour").alias("earliest_login_hour"),
                F.sort_array(F.collect_set("login_location")).alias("locations"),
                F.max("is_anomaly").alias("is_anomaly"))
            .select("user_id", "date", "_first.*", weekend_flag("date").alias("is_weekend_access"),
                    *sums, "earliest_login_hour", "locations", "is_anomaly"))


def merge_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Profiles of the user-days in either table, as if their sessions had been rolled up together.

    Sessions behind `new` arrived later, so name, department and role stay those of `old`.
    """
    both = old.withColumn("_later", F.lit(0)).unionByName(new.withColumn("_later", F.lit(1)))
    merged = both.groupBy("user_id", "date").agg(
        F.min_by(F.struct("name", "department", "role", "is_weekend_access"), F.col("_later")).alias("_first"),
        *[F.sum(c).alias(c) for c in ("daily_data_transfer", "daily_usb_count", "total_file_accesses", "outside_file_accesses")],
        F.min("earliest_login_hour").alias("earliest_login_hour"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("locations")))).alias("locations"),
        F.max("is_anomaly").alias("is_anomaly"))
    return merged.select("*", "_first.*").select(*old.columns)

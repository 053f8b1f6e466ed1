"""Profiling jobs over the cleaned session log: labels, distributions, access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import time_hour
from riskloom.operators.ordering import previous_in_order
from riskloom.operators.sessions import quarantined_sessions, with_catalog
from riskloom.operators.stats import exact_quantiles
from riskloom.plans import inputs


def _labelled(spark, data_dir) -> DataFrame:
    return inputs.valid_sessions(spark, data_dir, F.col("is_anomaly").isNotNull())


def session_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, normal, anomalous and unlabelled sessions; shares over all sessions."""
    v = inputs.valid_sessions(spark, data_dir)
    lab = F.col("is_anomaly")
    agg = v.agg(F.count(F.lit(1)).alias("sessions"),
                F.count_if(lab == 0).alias("normal"),
                F.count_if(lab == 1).alias("anomalous"),
                F.count_if(lab.isNull()).alias("unlabelled"))
    return agg.select("*", F.try_divide(F.col("normal"), F.col("sessions")).alias("normal_share"),
                      F.try_divide(F.col("anomalous"), F.col("sessions")).alias("anomalous_share"))


def day_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of feature days; the anomalous share ignores unlabelled days."""
    f = inputs.features(spark, data_dir)
    lab = F.col("is_anomaly")
    agg = f.agg(F.count(F.lit(1)).alias("days"), F.count_if(lab == 0).alias("normal"),
                F.count_if(lab == 1).alias("anomalous"))
    return agg.select("*", F.try_divide(F.col("anomalous"), F.col("normal") + F.col("anomalous"))
                      .alias("anomalous_share"))


MEAN_FEATURES = ["login_hour_deviation", "data_transfer_zscore", "files_outside_role_pct",
                 "usb_freq_7day", "distinct_locations_7day"]


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of five features for normal and for anomalous days (3 decimals)."""
    f = inputs.features(spark, data_dir).where(F.col("is_anomaly").isNotNull())
    long = f.select("is_anomaly", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value"))
        for n in MEAN_FEATURES])).alias("kv")).select("is_anomaly", "kv.*")
    out = long.groupBy("feature").agg(
        F.round(F.avg(F.when(F.col("is_anomaly") == 0, F.col("value"))), 3).alias("mean_normal"),
        F.round(F.avg(F.when(F.col("is_anomaly") == 1, F.col("value"))), 3).alias("mean_anomalous"))
    return out


def anomaly_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent anomalous labelled sessions per department, plus the overall row."""
    r = (_labelled(spark, data_dir).rollup("department")
         .agg(F.count(F.lit(1)).alias("sessions"),
              (F.lit(100.0) * F.avg("is_anomaly")).alias("anomaly_rate_pct"),
              F.grouping("department").alias("_g")))
    return r.select("department", (F.col("_g") == 1).alias("is_total"), "sessions", "anomaly_rate_pct")


def _anomaly_breakdown(spark, data_dir, by: str) -> DataFrame:
    counts = (inputs.valid_sessions(spark, data_dir, F.col("is_anomaly") == 1)
              .groupBy(by).agg(F.count(F.lit(1)).alias("anomalous")))
    # `counts` has one row per category value, so the total is a window over a small table.
    return counts.select(by, "anomalous",
                         (F.col("anomalous") / F.sum("anomalous").over(Window.partitionBy())).alias("share"))


def anomaly_breakdown_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous sessions per application and each one's share of all of them."""
    return _anomaly_breakdown(spark, data_dir, "application_used")


def anomaly_breakdown_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous sessions per department and each one's share of all of them."""
    return _anomaly_breakdown(spark, data_dir, "department")


def activity_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, mean MB and USB sessions per label and over all valid sessions."""
    r = (inputs.valid_sessions(spark, data_dir).rollup("is_anomaly")
         .agg(F.count(F.lit(1)).alias("sessions"), F.avg("data_transferred_mb").alias("mean_mb"),
              F.count_if(F.col("usb_connected")).alias("usb_sessions"),
              F.grouping("is_anomaly").alias("_g")))
    r = r.where((F.col("_g") == 1) | F.col("is_anomaly").isNotNull())
    return r.select("is_anomaly", (F.col("_g") == 1).alias("is_total"), "sessions", "mean_mb",
                    "usb_sessions")


def durations(valid: DataFrame, *more) -> DataFrame:
    """Login hour and session length in minutes of valid sessions, and further columns."""
    secs = F.unix_micros(F.col("logout_ts").cast("timestamp")) - F.unix_micros(F.col("login_ts").cast("timestamp"))
    return valid.select("session_id", "user_id", "date",
                        time_hour("login_time").alias("login_hour"),
                        (secs / F.lit(60_000_000.0)).alias("duration_minutes"), *more)


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each valid session in minutes; logout before login wraps a day."""
    return durations(inputs.valid_sessions(spark, data_dir))


def describe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, extremes and exact quartiles of login hour and duration."""
    d = durations(inputs.valid_sessions(spark, data_dir))
    long = d.select(F.explode(F.array(
        F.struct(F.lit("login_hour").alias("metric"), F.col("login_hour").cast("double").alias("value")),
        F.struct(F.lit("duration_minutes").alias("metric"), F.col("duration_minutes").alias("value")),
    )).alias("kv")).select("kv.*")
    basic = long.groupBy("metric").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["metric"], names=["q25", "q50", "q75"])
    return basic.join(quart, "metric", "left").select(
        "metric", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def transfer_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Log10-scale histogram of MB per session with bins shared by both labels."""
    v = (_labelled(spark, data_dir).where(F.col("data_transferred_mb") > 0)
         .select("is_anomaly", F.log10("data_transferred_mb").alias("v")))
    # The range is a scalar subquery, evaluated once and inlined as a constant.
    j = v.withColumns({"lo": v.agg(F.min("v")).scalar(), "hi": v.agg(F.max("v")).scalar()})
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor(F.lit(float(bins)) * (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1,
                F.lit(bins))).cast("int")
    counted = (j.select("is_anomaly", b.alias("bin"), "lo", width.alias("w"))
               .groupBy("is_anomaly", "bin", "lo", "w").agg(F.count(F.lit(1)).alias("sessions")))
    return counted.select("is_anomaly", "bin",
                          (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
                          (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"), "sessions")


def transfer_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of MB per label."""
    v = _labelled(spark, data_dir).select("is_anomaly", F.col("data_transferred_mb").alias("mb"))
    q = exact_quantiles(v, "mb", [0.25, 0.5, 0.75], ["is_anomaly"], names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = v.join(F.broadcast(q), "is_anomaly")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy("is_anomaly", "q1", "median", "q3").agg(
        F.min(F.when(F.col("mb") >= lo_fence, F.col("mb"))).alias("lower_whisker"),
        F.max(F.when(F.col("mb") <= hi_fence, F.col("mb"))).alias("upper_whisker"))
    out = j.join(F.broadcast(w.select("is_anomaly", "lower_whisker", "upper_whisker")), "is_anomaly")
    outl = out.groupBy("is_anomaly").agg(F.count_if(
        (F.col("mb") < F.col("lower_whisker")) | (F.col("mb") > F.col("upper_whisker"))).alias("outliers"))
    return (w.join(outl, "is_anomaly")
            .select("is_anomaly", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"))


def login_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sessions per login hour and label."""
    return (_labelled(spark, data_dir)
            .groupBy(time_hour("login_time").alias("login_hour"), "is_anomaly")
            .agg(F.count(F.lit(1)).alias("sessions")))


CORRELATION_VARIABLES = ["data_transferred_mb", "usb", "is_anomaly", "login_hour", "duration_minutes"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of five session variables, long form.

    All 15 pairs are computed in one aggregate pass; a pair with zero variance
    or fewer than two complete rows is NULL rather than an error.
    """
    s = durations(inputs.valid_sessions(spark, data_dir),
                  F.col("data_transferred_mb").cast("double").alias("data_transferred_mb"),
                  F.col("usb_connected").cast("double").alias("usb"), F.col("is_anomaly").cast("double").alias("is_anomaly"))
    s = s.withColumn("login_hour", F.col("login_hour").cast("double"))
    names = CORRELATION_VARIABLES
    aggs = []
    for i, a in enumerate(names):
        for b in names[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            if a == b:
                r = F.when((F.count(xa) >= 2) & (F.var_samp(xa) > 0), F.lit(1.0))
            else:
                r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
                r = F.when((F.var_samp(xa) > 0) & (F.var_samp(xb) > 0), r)
            aggs.append(r.alias(f"{a}|{b}"))
    wide = s.agg(*aggs)
    pairs = []
    for i, a in enumerate(names):
        for b in names[i:]:
            pairs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(f"`{a}|{b}`").alias("corr")))
            if a != b:
                pairs.append(F.struct(F.lit(b).alias("var_a"), F.lit(a).alias("var_b"), F.col(f"`{a}|{b}`").alias("corr")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def _catalogued(spark, data_dir) -> DataFrame:
    files = inputs.valid_sessions(spark, data_dir, F.col("files_accessed").isNotNull())
    return with_catalog(files, inputs.catalog(spark, data_dir)).where(F.col("owner_department").isNotNull())


def outside_access_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued file accesses by accessing and owning department."""
    return _catalogued(spark, data_dir).groupBy("department", "owner_department").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users"))


def confidential_access_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accesses to files catalogued as confidential, by department and owner."""
    return (_catalogued(spark, data_dir).where(F.col("catalogued_sensitivity") == "confidential")
            .groupBy("department", "owner_department")
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users"),
                 F.count_if(F.col("is_anomaly") == 1).alias("anomalous")))


def sensitivity_mismatch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued sessions whose recorded sensitivity differs from the catalogue's."""
    s = _catalogued(spark, data_dir)
    return (s.where(~F.col("file_sensitivity").eqNullSafe(F.col("catalogued_sensitivity")))
            .select("session_id", "user_id", "files_accessed",
                    F.col("file_sensitivity").alias("recorded"),
                    F.col("catalogued_sensitivity").alias("catalogued")))


def new_location_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days with a login location never used on an earlier day.

    Computed from each (user, location)'s first day, so the work is linear in
    the profile, which is read once, and no day carries the user's whole
    location history. A day without locations counts as a user's first day too.
    """
    p = inputs.profile(spark, data_dir)
    first_use = (p.select("user_id", "date", "is_anomaly", F.explode_outer("locations").alias("loc"))
                 .groupBy("user_id", "loc").agg(F.min(F.struct("date", "is_anomaly")).alias("day")))
    days = (first_use.groupBy("user_id", "day")
            .agg(F.sort_array(F.collect_list("loc")).alias("new_locations"))
            .withColumn("first_date", F.min("day.date").over(Window.partitionBy("user_id"))))
    return days.where((F.col("day.date") > F.col("first_date")) & (F.size("new_locations") > 0)).select(
        "user_id", "day.date", "new_locations", "day.is_anomaly")


def night_usb_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sessions with USB connected and a login from 22:00 to 04:59."""
    h = time_hour("login_time")
    return (inputs.valid_sessions(spark, data_dir, F.col("usb_connected") & ((h >= 22) | (h <= 4)))
            .select("session_id", "user_id", "date", "login_time", "data_transferred_mb",
                    "application_used", "is_anomaly"))


def user_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose (name, department, role) differ from the user's previous session."""
    v = inputs.valid_sessions(spark, data_dir).select(
        "user_id", "session_id", "date", "name", "department", "role")
    p = previous_in_order(v, "user_id", "session_id", ["name", "department", "role"])
    changed = F.col("_has_prev") & ~(F.col("name").eqNullSafe(F.col("prev_name"))
                                     & F.col("department").eqNullSafe(F.col("prev_department"))
                                     & F.col("role").eqNullSafe(F.col("prev_role")))
    return p.where(changed).select(
        "user_id", "session_id", "date", F.col("prev_name").alias("old_name"),
        F.col("name").alias("new_name"), F.col("prev_department").alias("old_department"),
        F.col("department").alias("new_department"), F.col("prev_role").alias("old_role"),
        F.col("role").alias("new_role"))


def delivery_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions delivered more than once and their number of copies."""
    return (inputs.session_log(spark, data_dir).groupBy("session_id")
            .agg(F.first("user_id").alias("user_id"), F.first("ingested_at").alias("ingested_at"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def session_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected sessions per first failing rule, with distinct users."""
    return (quarantined_sessions(inputs.session_log(spark, data_dir)).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users")))


def busiest_user_days(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k user-days with the most valid sessions (skew and shared accounts)."""
    days = (inputs.valid_sessions(spark, data_dir).groupBy("user_id", "date")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("data_transferred_mb").alias("total_mb"),
                 F.countDistinct("login_location").alias("locations")))
    order = [F.desc("sessions"), F.col("user_id"), F.col("date")]
    top = days.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "user_id", "date", "sessions", "total_mb", "locations")


def department_daily_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total MB, sessions, USB sessions and users per department and day."""
    return (inputs.valid_sessions(spark, data_dir).groupBy("department", "date")
            .agg(F.sum("data_transferred_mb").alias("total_mb"), F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("usb_connected")).alias("usb_sessions"),
                 F.countDistinct("user_id").alias("users")))


def transfer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean and sample sd of daily MB over active days."""
    return (inputs.profile(spark, data_dir).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("active_days"),
                 F.avg("daily_data_transfer").alias("mean_daily_mb"),
                 F.stddev_samp("daily_data_transfer").alias("sd_daily_mb")))

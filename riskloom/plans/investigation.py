"""Jobs for looking into users and detectors: timelines, peers, explanations, drift, cut-offs and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import FEATURE_ORDER
from riskloom.functions.columns import null_non_finite
from riskloom.operators.backtest import walk_forward
from riskloom.operators.detector import materialize
from riskloom.operators.display import APPLICATION_WIDTH, LOCATION_WIDTH
from riskloom.operators.drift import monthly_drift
from riskloom.operators.features import ZSCORE_EPSILON
from riskloom.operators.overlaps import concurrent_elsewhere
from riskloom.operators.scoring import score_days
from riskloom.plans import inputs, reports
from riskloom.plans.core import scored_days_autoencoder
from riskloom.plans.streams import stream_risk_scores
from riskloom.sources.tables import new_work_dir


def user_risk_timeline(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Each user's scored days in date order, with the changes of tier marked."""
    by_date = Window.partitionBy("user_id").orderBy("date")
    height = lambda level: F.array_position(F.array(F.lit("Low"), F.lit("Medium"), F.lit("High")), level)
    days = scored_days_autoencoder(spark, data_dir, user_id).select(
        "user_id", "date", F.row_number().over(by_date).alias("position"), "risk_score", "risk_level",
        F.lag("risk_level").over(by_date).alias("previous_level"))
    step = height(F.col("risk_level")) - height(F.col("previous_level"))
    return days.withColumn("tier_change", F.when(step > 0, "up").when(step < 0, "down")).orderBy("user_id", "date")


def peer_zscores(profile: DataFrame) -> DataFrame:
    """Data moved per user-day against all days of the department's other users.

    The peers' figures are the department's sums less the user's own. Sums are decimals, so taking
    large numbers from each other leaves no error in small ones.
    """
    mb = F.col("daily_data_transfer").try_cast("decimal(19,6)")
    per_user = profile.groupBy("department", "user_id").agg(
        F.count(mb).alias("_n"), F.sum(mb).alias("_s"), F.sum(mb * mb).alias("_q"))
    whole = per_user.groupBy("department").agg(
        F.sum("_n").alias("_dn"), F.sum("_s").alias("_ds"), F.sum("_q").alias("_dq"))
    n = F.col("_dn") - F.col("_n")
    total = (F.col("_ds") - F.col("_s")).cast("decimal(19,6)")
    squares = F.col("_dq") - F.col("_q")
    spread = F.try_divide((squares - F.try_divide(total * total, n.cast("decimal(19,0)"))).cast("double"), n - 1)
    peers = per_user.join(whole, "department").select(
        "department", "user_id", n.alias("peer_days"), F.try_divide(total.cast("double"), n).alias("peer_mean_mb"),
        F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)))).alias("peer_sd_mb"))
    score = (F.col("daily_data_transfer") - F.col("peer_mean_mb")) / (F.col("peer_sd_mb") + F.lit(ZSCORE_EPSILON))
    return profile.join(peers, ["department", "user_id"]).select(
        "user_id", "date", "department", "daily_data_transfer", "peer_days", "peer_mean_mb", "peer_sd_mb",
        score.alias("peer_zscore"))


def department_peer_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data moved per user-day against what the department's other users move."""
    return peer_zscores(inputs.profile(spark, data_dir))


def concurrent_location_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions during which the same user was also logged in from another location."""
    return concurrent_elsewhere(inputs.valid_sessions(spark, data_dir))


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature has moved since the first month, to tell when to train again."""
    features = materialize(inputs.features(spark, data_dir), f"{new_work_dir(spark, 'drift')}/features")
    return monthly_drift(features)


def cutoff_curve(scores: DataFrame) -> DataFrame:
    """Flagged days and their labels for each whole cut-off from 0 to 100, by `bundle_id`.

    Days are first counted by the number of cut-offs below their score, so at most 101 rows a bundle
    and label are spread over the cut-offs.
    """
    y = F.col("is_anomaly")
    slots = scores.groupBy("bundle_id", F.ceil("risk_score").alias("_slot")).agg(
        F.count("risk_score").alias("_days"), F.count_if(y == 1).alias("_true"), F.count_if(y == 0).alias("_false"))
    spread = slots.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(100))))
    flagged = lambda c: F.coalesce(F.sum(F.when(F.col("_slot") > F.col("cutoff"), F.col(c))), F.lit(0)).cast("long")
    curve = spread.groupBy("bundle_id", "cutoff").agg(
        flagged("_days").alias("flagged_days"), flagged("_true").alias("true_alerts"),
        flagged("_false").alias("false_alerts"), F.sum("_true").alias("_positives"))
    ratio = lambda whole: F.coalesce(F.try_divide(F.col("true_alerts"), whole), F.lit(0.0))
    return curve.select("bundle_id", "cutoff", "flagged_days", "true_alerts", "false_alerts",
                        ratio(F.col("true_alerts") + F.col("false_alerts")).alias("precision"),
                        ratio(F.col("_positives")).alias("recall"))


def alert_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each saved detector would flag at every possible cut-off, and how much of it rightly."""
    days = inputs.features(spark, data_dir)
    bundles = sorted(inputs.saved_bundles(spark, data_dir).items())
    for bundle_id, bundle in bundles:
        days = score_days(days, bundle, keep_raw=False).drop("risk_level").withColumnRenamed("risk_score", f"_{bundle_id}")
    score = F.explode(F.array(*[F.struct(F.lit(i).alias("bundle_id"), F.col(f"_{i}").alias("risk_score"))
                                for i, _ in bundles]))
    scores = days.select("is_anomaly", score.alias("s")).select("s.*", "is_anomaly").where("risk_score IS NOT NULL")
    # A row without a score for each bundle: it counts nowhere, but gives bundles without days a curve.
    none = spark.createDataFrame([(i, None, None) for i, _ in bundles], scores.schema)
    return cutoff_curve(scores.unionByName(none))


def explain_sessions(scored: DataFrame, days: DataFrame, scale: list) -> DataFrame:
    """The feature of each scored session that is farthest from the user's mean, in the detector's units."""
    usual = days.groupBy("user_id").agg(*[F.avg(f).alias(f"_{f}") for f in FEATURE_ORDER])
    moved = scored.join(usual, "user_id", "left")
    shifts = [F.round((F.col(f) - F.col(f"_{f}")) / F.lit(float(s or 1.0)), 6) for f, s in zip(FEATURE_ORDER, scale)]
    options = F.array(*[F.struct(F.abs(shift).alias("size"), F.lit(-i).alias("order"), F.lit(f).alias("top_feature"),
                                 F.round(F.col(f).cast("double"), 6).alias("value"),
                                 F.round(F.col(f"_{f}"), 6).alias("baseline"), shift.alias("shift"))
                        for i, (f, shift) in enumerate(zip(FEATURE_ORDER, shifts))])
    top = F.array_max(F.filter(options, lambda o: o["shift"].isNotNull()))
    return (moved.select("session_id", "user_id", "date", "risk_score", top.alias("t"), F.array(*shifts).alias("shifts"))
            .select("session_id", "user_id", "date", "risk_score", "t.top_feature", "t.value", "t.baseline", "t.shift", "shifts"))


def session_risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each High session is High: the feature that moved most against the user's own mean."""
    high = stream_risk_scores(spark, data_dir).where(F.col("risk_level") == "High")
    bundle = inputs.saved_bundle(spark, data_dir, inputs.AUTOENCODER_BUNDLE)
    return explain_sessions(high, inputs.features(spark, data_dir, "calendar"), bundle.scaler_scale)


def _number(column: str, decimals: int, times: int = 1, unit: str = "") -> F.Column:
    """A number with fixed decimals, rounded half away from zero; nothing for missing and non-finite values."""
    value = null_non_finite(F.col(column).cast("double")) * F.lit(float(times))
    return F.concat(value.cast(f"decimal(38,{decimals})").cast("string"), F.lit(unit))


def printed_report_lines(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Every line of every user's printable report, its cells cut and formatted as printed."""
    scored = scored_days_autoencoder(spark, data_dir, user_id)
    day = F.date_format("date", "yyyy-MM-dd")

    def lines(rows: DataFrame, section: str, line: F.Column, cells: list) -> DataFrame:
        return rows.select("user_id", F.lit(section).alias("section"), line.cast("int").alias("line"),
                           F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in cells]).alias("cells"))

    summary = lines(reports.risk_summary(scored), "summary", F.lit(1), [
        F.col("overall_level"), _number("max_score", 2), _number("mean_score", 2), F.col("labelled_anomalous_days")])
    peaks = lines(reports.peak_days(scored), "peaks", F.col("_rn"), [
        day, _number("risk_score", 2), F.col("risk_level"), _number("login_hour_deviation", 2, unit="h"),
        _number("data_transfer_zscore", 2), _number("files_outside_role_pct", 1, 100, "%")])
    sessions = lines(reports.first_anomalous_sessions(inputs.valid_sessions(spark, data_dir, F.col("is_anomaly") == 1, user_id)),
                     "sessions", F.col("_rn"), [
        F.concat_ws(" ", day, F.col("login_time")), F.col("file"), _number("data_transferred_mb", 1),
        F.upper(F.col("usb_connected").cast("string")), F.substring("login_location", 1, LOCATION_WIDTH),
        F.col("ip_address"), F.substring("application_used", 1, APPLICATION_WIDTH)])
    return summary.unionByName(peaks).unionByName(sessions)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how detectors trained on earlier days only would have alerted."""
    return walk_forward(spark, inputs.profile(spark, data_dir), new_work_dir(spark, "backtest"))


MICRO = 1_000_000


def slow_leak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, the run of days that moved most data above the user's habit while no day was scored High.

    The habit is the mean of the user's quiet days, those not scored High; only a High day ends a run. Of
    equal runs the one that starts first counts, then the shorter. Running sums over a user's days find
    the best start for every end: the one before which the sum was lowest.
    """
    levels = scored_days_autoencoder(spark, data_dir).select("user_id", "date", "risk_level")
    days = inputs.profile(spark, data_dir).select("user_id", "date", F.col("daily_data_transfer").alias("mb")).join(levels, ["user_id", "date"])
    in_order = Window.partitionBy("user_id").orderBy("date")
    high = F.coalesce(F.col("risk_level") == "High", F.lit(False))
    days = days.withColumns({"run": F.count_if(high).over(in_order), "high": high,
                             "habit_mb": F.avg(F.when(~high, F.col("mb"))).over(Window.partitionBy("user_id"))}).where("not high")
    excess = F.round((F.round(F.col("mb") - F.col("habit_mb"), 6)) * MICRO).cast("long")
    run = Window.partitionBy("user_id", "run").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("excess", excess).withColumns({
        "upto": F.sum("excess").over(run), "mb_upto": F.sum("mb").over(run), "place": F.count("*").over(run)})
    start = F.struct((F.col("upto") - F.col("excess")).alias("upto"), "date", (F.col("mb_upto") - F.col("mb")).alias("mb_upto"), "place")
    days = days.withColumn("start", F.min(start).over(run))
    best = days.groupBy("user_id").agg(F.min(F.struct(
        (F.col("start.upto") - F.col("upto")).alias("less"), F.col("start.date").alias("first_date"), F.col("date").alias("last_date"),
        (F.col("place") - F.col("start.place") + 1).alias("days"), "habit_mb",
        (F.col("mb_upto") - F.col("start.mb_upto")).alias("moved_mb"))).alias("best"))
    return best.select("user_id", "best.first_date", "best.last_date", "best.days", "best.habit_mb", "best.moved_mb",
                       (-F.col("best.less") / MICRO).alias("excess_mb"))

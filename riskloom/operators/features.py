"""The six behavioural features of a user-day.

Two window definitions exist: batch training counts active days ("rows"),
live scoring counts calendar days ("calendar"). Both partition by user_id
over the daily profile, so a window partition holds one user's active days,
never their raw sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import FEATURE_ORDER
from riskloom.functions.columns import circular_hour_distance, safe_ratio

FEATURE_COLUMNS = [
    "user_id", "name", "department", "role", "date", *FEATURE_ORDER, "is_anomaly",
]
# Guard added to the spread of a user's daily transfer in the z-score.
ZSCORE_EPSILON = 1e-5


def _frames(frame: str, hour_days: int, short_days: int):
    by_user = Window.partitionBy("user_id")
    if frame == "rows":
        ordered = by_user.orderBy("date")
        return (ordered.rowsBetween(-(hour_days - 1), 0),
                ordered.rowsBetween(-(short_days - 1), 0))
    if frame == "calendar":
        ordered = by_user.orderBy(F.unix_date("date"))
        return (ordered.rangeBetween(-(hour_days - 1), 0),
                ordered.rangeBetween(-(short_days - 1), 0))
    raise ValueError(f"unknown frame {frame!r}; use 'rows' or 'calendar'")


def build_features(daily: DataFrame, frame: str = "rows",
                   hour_days: int = 30, short_days: int = 7, past_only: bool = False) -> DataFrame:
    """Daily profile -> the 12-column feature table.

    login_hour_deviation: circular distance of the day's earliest login hour
    from the mean earliest hour over the last `hour_days` window.
    data_transfer_zscore: (MB - mean) / (sample sd + 1e-5) over all the
    user's days (NULL with one day), or with `past_only` over those up to and
    including the day. files_outside_role_pct: outside / all
    file accesses. usb_freq_7day, distinct_locations_7day: USB sessions and
    distinct locations over the last `short_days` window.
    """
    w_hour, w_short = _frames(frame, hour_days, short_days)
    whole = Window.partitionBy("user_id")
    if past_only:
        whole = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    mb = F.col("daily_data_transfer")
    mean_hour = F.avg("earliest_login_hour").over(w_hour)
    zscore = (mb - F.avg(mb).over(whole)) / (F.stddev_samp(mb).over(whole) + F.lit(ZSCORE_EPSILON))
    return daily.select(
        "user_id", "name", "department", "role", "date",
        circular_hour_distance(F.col("earliest_login_hour").cast("double"), mean_hour)
        .alias("login_hour_deviation"),
        zscore.alias("data_transfer_zscore"),
        "is_weekend_access",
        safe_ratio("outside_file_accesses", "total_file_accesses").alias("files_outside_role_pct"),
        F.sum("daily_usb_count").over(w_short).alias("usb_freq_7day"),
        F.size(F.array_distinct(F.flatten(F.collect_list("locations").over(w_short))))
        .alias("distinct_locations_7day"),
        "is_anomaly",
    )


def frame_comparison(daily: DataFrame, hour_days: int = 30, short_days: int = 7) -> DataFrame:
    """The three window features under both frame definitions, in one pass.

    Both window sets partition by user_id, so they share one shuffle and no
    join between two feature tables is needed.
    """
    r_hour, r_short = _frames("rows", hour_days, short_days)
    c_hour, c_short = _frames("calendar", hour_days, short_days)
    h = F.col("earliest_login_hour").cast("double")

    def locs(w):
        return F.size(F.array_distinct(F.flatten(F.collect_list("locations").over(w))))

    return daily.select(
        "user_id", "date", "is_anomaly",
        circular_hour_distance(h, F.avg("earliest_login_hour").over(r_hour)).alias("hour_dev_rows"),
        circular_hour_distance(h, F.avg("earliest_login_hour").over(c_hour)).alias("hour_dev_calendar"),
        F.sum("daily_usb_count").over(r_short).alias("usb_rows"),
        F.sum("daily_usb_count").over(c_short).alias("usb_calendar"),
        locs(r_short).alias("locations_rows"),
        locs(c_short).alias("locations_calendar"))

"""Sessions of one user that overlap in time, counted without pairing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEPT = ["session_id", "user_id", "login_ts", "logout_ts", "login_location", "is_anomaly"]


def _overlaps(*keys: str) -> F.Column:
    """What a login or logout adds to the number of a session's overlaps with those of the same day and equal `keys`.

    Sessions overlap one that lasts from a to b if they begin before b, less those that end by a. A
    session without length at a = b is taken off there without having been counted, so it is added back.
    Two sessions that both come from the day before have been counted there.
    """
    day = Window.partitionBy("user_id", "_day", *keys)
    up_to_now, now = day.orderBy("_at"), Window.partitionBy("user_id", "_day", *keys, "_at")
    begun = lambda n: F.sum(n).over(up_to_now) - F.sum(n).over(now)
    instant = F.col("login_ts") == F.col("logout_ts")
    back = F.when(instant, F.sum(F.when(instant, F.col("_begins")).otherwise(0)).over(now)).otherwise(0)
    login, carried = F.col("_begins") == 1, F.col("_carried")
    return (F.when(login & carried, 0).when(login, back - F.sum("_ends").over(up_to_now))
            .when(carried, begun(F.when(carried, 0).otherwise(F.col("_begins")))).otherwise(begun("_begins")))


def concurrent_elsewhere(sessions: DataFrame) -> DataFrame:
    """Sessions during which their user was also logged in from another location, with the number of those.

    It is the number of all overlapping sessions of the user less those from the same location. Each
    comes from counts of logins and logouts so far, so the work grows with sessions, not with pairs. A
    user's days are counted apart; a session past midnight is a row of both days.
    """
    first, last = F.to_date("login_ts"), F.to_date("logout_ts")
    days = sessions.where("user_id is not null").select(*KEPT, F.explode(F.sequence(first, last)).alias("_day")).repartition("user_id", "_day")
    days = days.withColumn("_carried", F.col("_day") > first)
    # A day begins before its first login, for sessions that are still open then.
    start = F.when(F.col("_carried"), F.col("_day").cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")).otherwise(F.col("login_ts"))
    moment = F.inline(F.array(F.struct(start.alias("_at"), F.lit(1).alias("_begins"), F.lit(0).alias("_ends")),
                              F.struct(F.col("logout_ts").alias("_at"), F.lit(0).alias("_begins"), F.lit(1).alias("_ends"))))
    moments = days.select("*", moment)
    elsewhere = _overlaps() - _overlaps("login_location")
    of_day = moments.withColumn("_n", elsewhere).groupBy("user_id", "_day", *[c for c in KEPT if c != "user_id"]).agg(F.sum("_n").alias("_n"))
    return of_day.where("_n > 0 and login_location is not null").groupBy(*KEPT).agg(F.sum("_n").alias("conflicts")).select(
        "session_id", "user_id", "login_ts", "logout_ts", "login_location", "conflicts", "is_anomaly")

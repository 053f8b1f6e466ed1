"""How much of a log is moved between tasks."""

import datetime as dt

from pyspark.sql import functions as F


def test_only_repeated_rows_are_moved(spark):
    from riskloom.operators.joins import drop_copies
    rows = spark.range(0, 1000, 1, 4).withColumn("home", F.spark_partition_id())
    again = drop_copies(rows.select(F.when(F.col("id") % 100 == 1, 1).otherwise(F.col("id")).alias("id"), "home"), "id")
    found = again.withColumn("now", F.spark_partition_id()).collect()
    assert len(found) == 991 and len({r.id for r in found}) == 991
    assert all(r.now == r.home for r in found if r.id != 1)


def test_many_repeated_rows_are_all_dropped(spark):
    from riskloom.operators.joins import drop_copies
    rows = spark.createDataFrame([(i % 7 or None, "text") for i in range(50)], "id long, text string")
    assert drop_copies(rows, "id").count() == drop_copies(rows, "id", row_limit=3).count() == 7


def test_overlaps_are_counted_in_one_place_per_day(spark):
    from riskloom.operators.overlaps import concurrent_elsewhere
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    # Made up: three sessions past the same midnight, one after it, one that only touches.
    rows = [(1, "u", at(5, 22), at(6, 3), "A", 0), (2, "u", at(5, 23), at(6, 1), "B", 0), (3, "u", at(5, 23), at(6, 2), "A", 0),
            (4, "u", at(6, 0), at(6, 1), "B", 0), (5, "u", at(6, 3), at(6, 4), "B", 0)]
    found = concurrent_elsewhere(spark.createDataFrame(rows, "session_id long, user_id string, login_ts timestamp_ntz, "
                                                             "logout_ts timestamp_ntz, login_location string, is_anomaly int"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert {r.session_id: r.conflicts for r in found.collect()} == {1: 2, 2: 2, 3: 2, 4: 2}

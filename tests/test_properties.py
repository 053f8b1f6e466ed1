"""Results do not depend on how the input or the shuffles are partitioned."""

from compare import spark_rows
from riskloom.operators.features import build_features
from riskloom.operators.sessions import clean_sessions, daily_profile, file_owner_catalog
from riskloom.plans import reports
from riskloom.sources.tables import read_table


def test_features_independent_of_partitioning(spark, data_root):
    d = f"{data_root}/odd"
    log = read_table(spark, d, "session_log")
    cat = file_owner_catalog(read_table(spark, d, "file_listing"))
    results = []
    for parts, shuffles in ((1, 3), (7, 8), (13, 1)):
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffles))
        try:
            for frame in ("rows", "calendar"):
                results.append((frame, spark_rows(build_features(
                    daily_profile(clean_sessions(log.repartition(parts)), cat), frame))))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = [r for f, r in results if f == "rows"]
    cal = [r for f, r in results if f == "calendar"]
    assert all(r == rows[0] for r in rows) and all(r == cal[0] for r in cal)


def test_top_k_per_user_uses_group_limit(spark, data_root):
    plan = reports.recent_sessions(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan

"""Each user's page lists all days and sessions in order."""

from pyspark.sql import functions as F

from riskloom.plans import inputs, reports


def test_sessions_follow_date_time_and_id(spark, data_root):
    d = f"{data_root}/sf0.001"
    counts = {r.user_id: r["count"] for r in inputs.valid_sessions(spark, d).groupBy("user_id").count().collect()}
    pages = reports.user_activity(spark, d).select("user_id", F.col("days.date").alias("days"), "sessions").collect()
    assert {p.user_id: len(p.sessions) for p in pages} == counts
    for p in pages:
        order = [(s.date, s.login_time, s.session_id) for s in p.sessions]
        assert order == sorted(order)
        assert p.days == sorted({s.date for s in p.sessions})

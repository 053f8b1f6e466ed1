"""Sketch-based estimates stay within their stated accuracy of the exact values."""

import numpy as np
from pyspark.sql import functions as F

from riskloom.plans import inputs, reports


def test_distinct_estimates_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    v = inputs.valid_sessions(spark, d)
    exact = {r.date: r.n for r in v.groupBy("date").agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in reports.approx_daily_active_users(spark, d).collect():
        assert abs(r.active_users - exact[r.date]) <= 0.05 * exact[r.date]
    exact_loc = {r.user_id: r for r in v.groupBy("user_id").agg(
        F.countDistinct("login_location").alias("l"), F.countDistinct("ip_address").alias("i")).collect()}
    for r in reports.approx_distinct_locations_per_user(spark, d).collect():
        assert abs(r.locations - exact_loc[r.user_id].l) <= 0.05 * exact_loc[r.user_id].l
        assert abs(r.ip_addresses - exact_loc[r.user_id].i) <= 0.05 * exact_loc[r.user_id].i


def test_quantile_estimates_within_one_percent_rank(spark, data_root):
    d = f"{data_root}/sf0.01"
    v = inputs.valid_sessions(spark, d).select("application_used", "data_transferred_mb").toPandas()
    for r in reports.approx_transfer_quantiles_by_application(spark, d).collect():
        vals = np.sort(v[v.application_used == r.application_used].data_transferred_mb.to_numpy())
        n = len(vals)
        for p, q in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            assert q in vals
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_top_files_are_exact(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = reports.approx_top_files(spark, d).collect()
    files = inputs.valid_sessions(spark, d).where(F.col("files_accessed").isNotNull())
    exact = files.groupBy("files_accessed").count().orderBy(F.desc("count"), "files_accessed").limit(20).collect()
    assert [(r.file_name, r.accesses) for r in got] == [(r.files_accessed, r["count"]) for r in exact]

"""Jobs for looking into users and detectors, on small hand-made rows and against each other."""

import datetime as dt
from threading import Barrier

from riskloom.operators import backtest
from riskloom.operators.backtest import monthly_metrics
from riskloom.plans import core, inputs, investigation, reports
from riskloom.sources.csv_log import CSV_COLUMNS, read_csv_log
from riskloom.sources.tables import new_work_dir

SCORES = "bundle_id int, risk_score double, is_anomaly int"


def test_cutoff_curve_counts_scores_above_each_cutoff(spark):
    rows = [(1, 0.0, 0), (1, 0.5, 1), (1, 70.0, 0), (1, 70.01, 1), (1, 100.0, None)]
    curve = {r.cutoff: r for r in investigation.cutoff_curve(spark.createDataFrame(rows, SCORES)).collect()}
    assert sorted(curve) == list(range(101))
    for cutoff, r in curve.items():
        flagged = [y for _, s, y in rows if s > cutoff]
        assert (r.flagged_days, r.true_alerts, r.false_alerts) == (len(flagged), flagged.count(1), flagged.count(0))
        assert r.recall == flagged.count(1) / 2
    assert curve[70].precision == 1.0 and curve[100].precision == 0.0


def test_report_lines_agree_with_the_report(spark, data_root):
    data = f"{data_root}/sf0.001"
    lines = investigation.printed_report_lines(spark, data).collect()
    cells = {(r.user_id, r.section, r.line): r.cells for r in lines}
    for r in reports.incident_report(spark, data).collect():
        assert cells[r.user_id, "summary", 1] == [r.overall_level, f"{r.max_score:.2f}", f"{r.mean_score:.2f}",
                                                  str(r.labelled_anomalous_days)]
        for i, p in enumerate(r.peak_days, 1):
            assert cells[r.user_id, "peaks", i][:3] == [str(p.date), "" if p.risk_score is None else f"{p.risk_score:.2f}", p.risk_level]
        for i, s in enumerate(r.anomalous_sessions, 1):
            assert cells[r.user_id, "sessions", i][:2] == [f"{s.date} {s.login_time}", s.file]
    assert len(lines) == len(cells)


def test_numbers_as_printed(spark):
    # Made up for the test: ties, a value that rounds to zero from below, and values that aren't numbers.
    values = [1.005, 2.675, -0.004, -0.005, 1e7, float("nan"), float("-inf"), None]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(investigation._number("x", 2).alias("t")).collect()
    assert [r.t for r in rows] == ["1.01", "2.68", "0.00", "-0.01", "10000000.00", None, None, None]


def test_explanation_prefers_the_earlier_feature(spark):
    names = "login_hour_deviation double, data_transfer_zscore double, is_weekend_access int, " \
            "files_outside_role_pct double, usb_freq_7day long, distinct_locations_7day int"
    days = spark.createDataFrame([("a", 1.0, None, 0, 0.0, 0, 1)], f"user_id string, {names}")
    day = dt.date(2026, 1, 5)
    scored = spark.createDataFrame([(1, "a", day, None, 3.0, 9.0, 0, 0.0, 2, 1), (2, "b", day, 90.0, 3.0, 9.0, 0, 0.0, 2, 1)],
                                   f"session_id long, user_id string, date date, risk_score double, {names}")
    first, unknown = investigation.explain_sessions(scored, days, [1.0] * 6).orderBy("session_id").collect()
    assert (first.top_feature, first.value, first.baseline, first.shift) == ("login_hour_deviation", 3.0, 1.0, 2.0)
    assert first.shifts == [2.0, None, 0.0, 0.0, 2.0, 0.0]
    assert unknown.top_feature is None and unknown.shifts == [None] * 6


def test_monthly_metrics(spark):
    month = dt.date(2026, 2, 1)
    rows = [(month, "m", "a", month, y, 7, risk, risk, level)
            for y, risk, level in [(1, 90.0, "High"), (0, 80.0, "High"), (1, 50.0, "Medium"), (0, 10.0, "Low")]]
    from riskloom.operators.backtest import SCORES as layout
    m = monthly_metrics(spark.createDataFrame(rows, layout)).first()
    assert (m.train_days, m.test_days, m.anomalous_days) == (7, 4, 2)
    assert (m.precision, m.recall, m.f1, m.roc_auc) == (0.5, 0.5, 0.5, 0.75)


def test_csv_log_keeps_texts_exactly(spark, tmp_path):
    # Made up for the test: quotes, commas, line breaks, outer spaces and a record without a label.
    name = ' Ann "A", of\r\nthe\n\nnorth '
    quoted = '"' + name.replace('"', '""') + '"'
    tail = '2026-01-05,08:00:00,09:00:00,None,None,1.5,true,"Oslo, Norway",10.0.0.1,mail'
    lines = [",".join(CSV_COLUMNS), f"u1,{quoted},d,r,{tail},1", f'u2,"",d,r,{tail}', f"u3,x,d,r,{tail.replace('08:00:00', 'noon')},0"]
    path = tmp_path / "log.csv"
    path.write_bytes(("\n".join(lines) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        rows = read_csv_log(spark, str(path)).orderBy("session_id").collect()
        valid = core.import_csv_log(spark, str(path)).orderBy("session_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.session_id, r.user_id, r.name, r.is_anomaly) for r in rows] == [(1, "u1", name, 1), (2, "u2", "", None), (3, "u3", "x", 0)]
    assert [(r.session_id, r.files_accessed, r.login_location, r.usb_connected) for r in valid] == [
        (1, None, "Oslo, Norway", True), (2, None, "Oslo, Norway", True)]


def test_months_are_tested_side_by_side(spark, data_root, monkeypatch):
    d, two = f"{data_root}/sf0.001", Barrier(2, timeout=60)
    saved = [inputs.saved_bundle(spark, d, i) for i in (inputs.FOREST_BUNDLE, inputs.AUTOENCODER_BUNDLE)]
    monkeypatch.setattr(backtest, "fit_detectors", lambda earlier, work_dir: two.wait() >= 0 and (*saved, None))
    days = inputs.profile(spark, d).where("month(date) < 4")
    assert backtest.walk_forward(spark, days, new_work_dir(spark, "side-by-side")).count() == 4

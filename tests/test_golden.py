import pytest

import golden
from riskloom.functions.columns import calibrated_risk, risk_tier
from riskloom.operators.evaluation import calibration_range, holdout_metrics
from riskloom.operators.features import build_features
from riskloom.operators.scoring import average_path_length
from riskloom.operators.sessions import clean_sessions, daily_profile, file_owner_catalog


def _approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


@pytest.fixture(scope="module")
def history(spark):
    cat = file_owner_catalog(golden.catalog_df(spark))
    daily = daily_profile(clean_sessions(golden.session_df(spark)), cat)
    return daily, cat


@pytest.mark.parametrize("frame,idx", [("rows", 0), ("calendar", 1)])
def test_feature_days(spark, history, frame, idx):
    daily, _ = history
    got = {(r.user_id, r.date.isoformat()): r for r in build_features(daily, frame).collect()}
    assert len(got) == len(golden.EXPECTED_DAYS)
    for user, date, dev, z, wk, out, usb, locs, label in golden.EXPECTED_DAYS:
        r = got[(user, date)]
        assert _approx(r.login_hour_deviation, dev[idx]), (user, date, r)
        assert _approx(r.data_transfer_zscore, z), (user, date, r)
        assert r.is_weekend_access == wk
        assert _approx(r.files_outside_role_pct, out)
        assert r.usb_freq_7day == usb[idx] and r.distinct_locations_7day == locs[idx], (user, date, r)
        assert r.is_anomaly == label


def _features(df):
    return {r.request_id: (r.login_hour_deviation, r.data_transfer_zscore, r.is_weekend_access,
                           r.files_outside_role_pct, r.usb_freq_7day, r.distinct_locations_7day)
            for r in df.collect()}


def test_tiers(spark):
    df = spark.createDataFrame([(39.999,), (40.0,), (70.0,), (70.004,), (None,)], "s double")
    assert [r[0] for r in df.select(risk_tier("s")).collect()] == ["Low", "Medium", "Medium", "High", "High"]


def test_calibration_and_risk(spark):
    raw = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "raw_score double")
    r = calibration_range(raw).first()
    assert r.lo == 1.0 and abs(r.hi - 9.1) < 1e-9
    df = spark.createDataFrame([(0.0,), (4.0,), (10.0,), (None,)], "raw double")
    serve = [x[0] for x in df.select(calibrated_risk("raw", 1.0, 9.1, True)).collect()]
    evalr = [x[0] for x in df.select(calibrated_risk("raw", 1.0, 9.1, False)).collect()]
    assert serve[0] == 0.0 and abs(serve[1] - 37.037) < 1e-3 and serve[2] == 100.0 and serve[3] is None
    assert abs(evalr[0] + 12.3457) < 1e-3 and evalr[2] == 100.0


def test_holdout_metrics_example(spark):
    # Calibration lo=0, hi=100 makes risk equal to the raw score.
    df = spark.createDataFrame([(10.0, 0), (20.0, 1), (60.0, 0), (100.0, 0), (100.0, 1)],
                               "raw_score double, is_anomaly int")
    m = holdout_metrics(df, 0.4, 0.0, 100.0).first()
    assert abs(m.threshold - 76.0) < 1e-9
    assert abs(m.precision - 0.5) < 1e-9 and abs(m.recall - 0.5) < 1e-9 and abs(m.f1 - 0.5) < 1e-9
    assert abs(m.roc_auc - 0.58333) < 1e-4


def test_path_normaliser():
    assert abs(average_path_length([256])[0] - 10.2448) < 1e-4
    assert list(average_path_length([1, 2])) == [0.0, 1.0]

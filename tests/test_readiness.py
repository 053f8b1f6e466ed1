"""Detection delays, threat scenarios and nightly runs, against plain recomputation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from riskloom import FEATURE_ORDER
from riskloom.operators.features import build_features
from riskloom.operators.scoring import score_days
from riskloom.operators.sessions import daily_profile
from riskloom.plans import inputs, nightly, readiness
from riskloom.sources.tables import new_work_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def d(request, data_root):
    return f"{data_root}/{request.param}"


def scored_anew(spark, d, sessions):
    """The calendar features and score of every user-day of the given sessions."""
    features = build_features(daily_profile(sessions, inputs.catalog(spark, d)), "calendar")
    return score_days(features, inputs.saved_bundle(spark, d, inputs.AUTOENCODER_BUNDLE))


def values(row):
    return pytest.approx([row[c] for c in FEATURE_ORDER] + [row.risk_score], abs=1e-5, nan_ok=True)


def test_scenarios_equal_a_rebuild_with_the_request_added(spark, d):
    sessions, catalog = inputs.valid_sessions(spark, d).cache(), inputs.catalog(spark, d)
    got = {(r.user_id, r.scenario): r for r in readiness.threat_scenario_blind_spots(spark, d).collect()}
    users = {r.user_id: r.last for r in sessions.groupBy("user_id").agg(F.max("date").alias("last")).collect()}
    assert len(got) == 5 * len(users) and all(r.date == users[u] + dt.timedelta(days=1) for (u, _), r in got.items())
    requests = readiness.scenario_requests(sessions, catalog)
    for scenario in ("outside_dept_access", "unusual_location", "odd_hour_usb"):
        added = requests.where(F.col("request_id") == scenario).drop("request_id").withColumn("session_id", F.lit(10**15))
        days = scored_anew(spark, d, sessions.unionByName(added, allowMissingColumns=True))
        rows = [r for r in days.collect() if r.date > users[r.user_id]]
        assert len(rows) == len(users)
        for r in rows:
            mine = got[r.user_id, scenario]
            assert [mine[c] for c in FEATURE_ORDER] + [mine.risk_score] == values(r)
            assert mine.alert_triggered == (r.risk_level == "High")
    assert {r.files_outside_role_pct for (_, s), r in got.items() if s == "outside_dept_access"} == {1.0}


def test_nights_know_only_what_has_arrived(spark, d, monkeypatch):
    sessions = inputs.valid_sessions(spark, d).cache()
    catalog, bundle = inputs.catalog(spark, d), inputs.saved_bundle(spark, d, inputs.AUTOENCODER_BUNDLE)
    root = new_work_dir(spark, "nights")
    half = sessions.where("ingested_at < '2026-03-01'")
    first = nightly.score_nights(half, catalog, bundle, root, nights=40)
    early = spark_rows(first)
    with monkeypatch.context() as m:  # a run that is stopped before it has written leaves no trace
        m.setattr(nightly, "touched_days", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.score_nights(sessions, catalog, bundle, root)
    runs = nightly.score_nights(sessions, catalog, bundle, root)
    assert spark_rows(runs.where("run_date < '2026-03-01'")) == early
    rows = {(r.run_date, r.user_id, r.date): r for r in runs.collect()}
    assert len(rows) == runs.count() == nightly.score_nights(sessions, catalog, bundle, root).count()

    arrived = sessions.select("*", F.to_date("ingested_at").alias("run")).collect()
    assert set(rows) == {(s.run, s.user_id, s.date) for s in arrived}
    levels = {}
    for (_, user, date), r in sorted(rows.items()):
        assert r.previous_level == levels.get((user, date))
        levels[user, date] = r.risk_level
    for night in sorted({s.run for s in arrived})[5::45]:
        anew = {(r.user_id, r.date): r for r in scored_anew(spark, d, sessions.where(F.to_date("ingested_at") <= F.lit(night))).collect()}
        for (run, user, date), r in rows.items():
            if run == night:
                assert [r[c] for c in FEATURE_ORDER] + [r.risk_score] == values(anew[user, date])
                known = [s for s in arrived if (s.user_id, s.date) == (user, date) and s.run <= night]
                assert (r.sessions, r.new_sessions) == (len(known), sum(s.run == night for s in known))


def test_all_nights_that_are_due_are_one_plan(spark, d):
    bundle, root = inputs.saved_bundle(spark, d, inputs.AUTOENCODER_BUNDLE), new_work_dir(spark, "due-nights")
    runs = nightly.score_nights(inputs.valid_sessions(spark, d), inputs.catalog(spark, d), bundle, root)
    assert runs.select("run_date").distinct().count() > 60
    assert len(nightly.completed(spark, root)) == 1

"""Detector scoring against independent NumPy evaluations of the saved bundles."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import FEATURE_ORDER
from riskloom.operators.scoring import score_days
from riskloom.plans import inputs


@pytest.fixture(scope="module")
def setup(spark, data_root):
    d = f"{data_root}/sf0.001"
    feats = inputs.features(spark, d).persist()
    return d, feats, inputs.saved_bundles(spark, d)


def _numpy_autoencoder(bundle, X):
    h = (X - np.array(bundle.scaler_mean)) / np.array(bundle.scaler_scale)
    x0 = h
    for layer in bundle.layers:
        W = np.array(layer.weights).reshape(layer.n_out, layer.n_in)
        h = h @ W.T + np.array(layer.bias)
        if layer.activation == "relu":
            h = np.maximum(h, 0)
    return ((h - x0) ** 2).mean(axis=1)


def _c(n):
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def _numpy_forest(bundle, x):
    n = bundle.nodes
    nodes = {(int(t), int(i)): k for k, (t, i) in enumerate(zip(n["tree_id"], n["node_id"]))}
    lengths = []
    for t in sorted(set(int(v) for v in n["tree_id"])):
        k = nodes[(t, 0)]
        while not (n["feature"][k] is None or (isinstance(n["feature"][k], float) and math.isnan(n["feature"][k]))):
            f = int(n["feature"][k])
            nxt = n["left_child"][k] if x[f] <= n["threshold"][k] else n["right_child"][k]
            k = nodes[(t, int(nxt))]
        lengths.append(n["depth"][k] + _c(int(n["n_samples"][k])))
    return 2 ** (-np.mean(lengths) / _c(bundle.tree_sample_size))


def test_autoencoder_matches_numpy(setup):
    _, feats, bundles = setup
    b = bundles[inputs.AUTOENCODER_BUNDLE]
    rows = score_days(feats, b).select(*FEATURE_ORDER, "raw_score").collect()
    X = np.array([[float(r[f]) if r[f] is not None else np.nan for f in FEATURE_ORDER] for r in rows])
    got = np.array([np.nan if r.raw_score is None else r.raw_score for r in rows])
    want = _numpy_autoencoder(b, X)
    ok = ~np.isnan(X).any(axis=1)
    assert np.allclose(got[ok], want[ok], rtol=1e-9, atol=1e-12)
    assert np.isnan(got[~ok]).all()


def test_forest_matches_tree_walk(setup):
    _, feats, bundles = setup
    b = bundles[inputs.FOREST_BUNDLE]
    rows = score_days(feats.where(F.col("data_transfer_zscore").isNotNull()), b) \
        .select(*FEATURE_ORDER, "raw_score").limit(40).collect()
    for r in rows:
        x = [float(r[f]) for f in FEATURE_ORDER]
        assert abs(r.raw_score - _numpy_forest(b, x)) < 1e-12


def test_risk_is_monotone_and_tiered(setup):
    _, feats, bundles = setup
    for b in bundles.values():
        rows = score_days(feats, b).select("raw_score", "risk_score", "risk_level").collect()
        pairs = sorted((r.raw_score, r.risk_score) for r in rows if r.raw_score is not None)
        assert all(a[1] <= c[1] for a, c in zip(pairs, pairs[1:]))
        assert all(0 <= r.risk_score <= 100 for r in rows if r.risk_score is not None)
        assert all(r.risk_level == "High" for r in rows if r.risk_score is None)


def test_autoencoder_plan_has_no_python(setup):
    _, feats, bundles = setup
    plan = score_days(feats, bundles[inputs.AUTOENCODER_BUNDLE])._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filter_on_tier_runs_network_once(setup):
    _, feats, bundles = setup
    b = bundles[inputs.AUTOENCODER_BUNDLE]
    high = score_days(feats, b).where(F.col("risk_level") == "High")
    plan = high._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(str(b.layers[0].weights[0])) == 1
    assert "lambda" not in plan

"""Distributed exact quantiles and AUC against NumPy and brute force."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.stats import exact_quantiles, roc_auc


def _auc(s, y):
    p, n = s[y == 1], s[y == 0]
    return ((p[:, None] > n[None, :]).sum() + 0.5 * (p[:, None] == n[None, :]).sum()) / (len(p) * len(n))


def test_quantiles_with_heavy_ties(spark):
    rng = np.random.default_rng(7)
    v = np.concatenate([rng.normal(size=500), np.full(400, 100.0), [np.nan]])
    g = np.arange(len(v)) % 2
    rows = [(None if np.isnan(x) else float(x), int(k)) for x, k in zip(v, g)]
    df = spark.createDataFrame(rows, "v double, g int")
    got = {r.g: r for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.95, 1.0], ["g"]).collect()}
    for k in (0, 1):
        sel = v[(g == k) & ~np.isnan(v)]
        assert np.allclose(list(got[k])[1:], np.quantile(sel, [0, 0.25, 0.5, 0.95, 1.0]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 1)), min_size=2, max_size=40))
def test_auc_brute_force(spark, pairs):
    s = np.array([float(a) for a, _ in pairs])
    y = np.array([b for _, b in pairs])
    df = spark.createDataFrame([(float(a), int(b)) for a, b in pairs], "s double, y int")
    got = roc_auc(df, "s", "y").collect()
    if (y == 1).sum() == 0 or (y == 0).sum() == 0:
        assert not got or got[0].roc_auc is None
    else:
        assert abs(got[0].roc_auc - _auc(s, y)) < 1e-12


def test_auc_matches_spark_ml_without_ties(spark):
    # Spark ML's curve-based AUC credits tied scores slightly differently, so the
    # comparison uses distinct scores; ties are checked against brute force above.
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rng = np.random.default_rng(11)
    s = rng.normal(size=400)
    y = (rng.random(400) < 0.3).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int")
    ours = roc_auc(df, "s", "y").first().roc_auc
    ml = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", numBins=0).evaluate(
        df.withColumn("y", df.y.cast("double")))
    assert abs(ours - ml) < 1e-9 and abs(ours - _auc(s, y)) < 1e-12


def test_edges_of_statistics_and_calibration(spark):
    from pyspark.sql import functions as F
    from riskloom.functions.columns import calibrated_risk
    from riskloom.operators.stats import exact_quantiles, roc_auc
    none = spark.createDataFrame([], "g int, v double")
    assert exact_quantiles(none, "v", [0.5], ["g"]).count() == 0
    one = spark.createDataFrame([(2.0,)], "raw double")
    assert one.select(calibrated_risk("raw", 1.0, 1.0)).first()[0] == 100.0
    pairs = spark.createDataFrame([(1.0, 1), (0.0, 0)], "s double, y int")
    assert roc_auc(pairs, "s", "y").first().roc_auc == 1.0

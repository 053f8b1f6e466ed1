"""Split, forest and autoencoder laws; train, save, reload."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import autoencoder as ae
from riskloom.operators.evaluation import stratified_split, usable_days
from riskloom.operators.forest import fit_isolation_forest
from riskloom.plans import inputs
from riskloom.sources.tables import new_work_dir


@pytest.fixture(scope="module")
def feats(spark, data_root):
    return inputs.features(spark, f"{data_root}/sf0.001").persist()


def test_split_sizes_per_label(feats):
    s = stratified_split(feats).groupBy("is_anomaly").agg(
        F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in s:
        assert r.t == math.floor(0.2 * r.n + 0.5)
    assert stratified_split(feats).count() == usable_days(feats).count()


def test_forest_laws(feats):
    train = stratified_split(feats).where(F.col("split") == "train")
    n = train.count()
    nodes = fit_isolation_forest(train, n_trees=20).toPandas()
    assert nodes.tree_id.nunique() == 20
    roots = nodes[nodes.node_id == 0]
    assert (roots.n_samples == min(256, n)).all()
    byk = {(t, i): r for t, i, r in zip(nodes.tree_id, nodes.node_id, nodes.itertuples())}
    for r in nodes.itertuples():
        if r.feature is None or (isinstance(r.feature, float) and np.isnan(r.feature)) or r.feature is np.nan:
            assert r.left_child is None or np.isnan(float(r.left_child)) if r.left_child is not None else True
            continue
        l, rr = byk[(r.tree_id, int(r.left_child))], byk[(r.tree_id, int(r.right_child))]
        assert l.n_samples + rr.n_samples == r.n_samples
    assert nodes.depth.max() <= math.ceil(math.log2(min(256, n)))


def test_autoencoder_gradients():
    rng = np.random.default_rng(3)
    params = ae.init_params(rng)
    params = [p + 0.1 * rng.normal(size=p.shape) for p in params]
    X = rng.normal(size=(16, 6))
    _, grads = ae.loss_and_grads(params, X)
    eps = 1e-6
    for pi in (0, 1, 4, 6, 7):
        idx = tuple(0 for _ in params[pi].shape)
        up = [p.copy() for p in params]
        up[pi][idx] += eps
        dn = [p.copy() for p in params]
        dn[pi][idx] -= eps
        num = (ae.loss_and_grads(up, X)[0] - ae.loss_and_grads(dn, X)[0]) / (2 * eps)
        assert abs(num - grads[pi][idx]) < 1e-6


def test_stacked_gradients_match_single():
    rng = np.random.default_rng(5)
    models = [ae.init_params(np.random.default_rng(k)) for k in range(3)]
    stacked = [np.stack([m[i] for m in models]) for i in range(len(models[0]))]
    X = rng.normal(size=(8, 6))
    losses, grads = ae.stacked_loss_and_grads(stacked, X)
    for k, m in enumerate(models):
        loss, g = ae.loss_and_grads(m, X)
        assert abs(losses[k] - loss) < 1e-12
        assert all(np.allclose(gs[k], gi) for gs, gi in zip(grads, g))


def test_estimator_fit_transform_save_load(spark, feats):
    from riskloom.operators.ml import RiskDetector, RiskModel
    work = new_work_dir(spark, "test-estimator")
    model = RiskDetector(f"{work}/train", epochs=5).fit(feats)
    assert sum(m["selected"] for m in model.metrics) == 1
    model.save_to(spark, f"{work}/bundle")
    again = RiskModel.load_from(spark, f"{work}/bundle")
    a = model.transform(feats).select("user_id", "date", F.col("risk_score").alias("a"), F.col("risk_level").alias("la"))
    b = again.transform(feats).select("user_id", "date", F.col("risk_score").alias("b"), F.col("risk_level").alias("lb"))
    j = a.join(b, ["user_id", "date"])
    assert j.count() == feats.count()
    assert j.where(~F.col("a").eqNullSafe(F.col("b")) | (F.col("la") != F.col("lb"))).count() == 0


def test_shards_are_averaged_by_their_rows(spark):
    from riskloom.operators.autoencoder import ROUND_SCHEMA, averaged
    r = np.random.default_rng(2)
    rows = [(model, shard, int(r.integers(1, 90)), *(r.standard_normal(30).tolist() for _ in range(3)), shard)
            for model in (0, 1) for shard in range(50)]
    got = averaged(spark.createDataFrame(rows, ROUND_SCHEMA)).collect()
    assert len(got) == 2
    for g in got:
        own = [x for x in rows if x[0] == g.model]
        for k, name in enumerate(("params", "m", "v"), 3):
            np.testing.assert_allclose(g[name], np.average([x[k] for x in own], axis=0, weights=[x[2] for x in own]))
        assert g.t == 49


def test_shards_train_side_by_side_as_they_would_alone():
    shards = [np.random.default_rng(i).normal(size=(n, 6)) for i, n in enumerate((70, 64, 5))]

    def train(some):
        params = [np.concatenate([np.stack([p, p + 0.1])] * len(some)) for p in ae.init_params(np.random.default_rng(3))]
        m, v = ([np.zeros_like(p) for p in params] for _ in range(2))
        params, _, _, steps = ae.adam_epochs(params, m, v, 0, [shards[i] for i in some], 3, 32, 0.001, [np.random.default_rng(i) for i in some])
        return params, list(steps)

    together, steps = train([0, 1, 2])
    assert steps == [9, 6, 3]
    for i in range(3):
        alone, _ = train([i])
        assert all(np.allclose(a, b[2 * i:2 * i + 2], atol=1e-12) for a, b in zip(alone, together))


def test_forest_scores_follow_each_tree_to_its_leaf():
    from types import SimpleNamespace
    from riskloom.operators import scoring
    nodes = {"tree_id": [0, 0, 0, 1], "node_id": [0, 1, 2, 0], "depth": [0, 1, 1, 0], "feature": [1, None, None, None],
             "threshold": [0.5, None, None, None], "left_child": [1, None, None, None], "right_child": [2, None, None, None],
             "n_samples": [4, 1, 3, 4]}
    arrays = scoring._forest_arrays(SimpleNamespace(nodes=nodes))
    c = scoring.average_path_length([1, 3, 4])
    want = [2 ** (-((1 + leaf) + c[2]) / 2 / c[2]) for leaf in (0.0, c[1])]
    assert np.allclose(scoring.forest_scores(np.array([[9.0, 0.5], [0.0, 0.6]]), arrays, 4), want)

"""Growing an isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Each tree needs its own random sample of at most 256 rows. A bounded pool
is drawn from the training rows by a seeded hash, each pool row joins the
trees whose own seeded hash selects it (no row-by-tree cross product), each
tree keeps its `sample_size` lowest-hash rows, and the trees then grow in
parallel, one pandas group of at most `sample_size` rows per tree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import FEATURE_ORDER
from riskloom.sources.bundle import ForestBundle

NODE_SCHEMA = ("node_uid long, tree_id int, node_id int, depth int, feature int, threshold double, "
               "left_child int, right_child int, n_samples int")
NODE_ID_STRIDE = 1024
_UNIT = float(2 ** 63)


def _uniform(*parts) -> F.Column:
    """A seeded, partition-independent uniform number in [0, 1)."""
    return (F.abs(F.xxhash64(*parts).cast("double")) / F.lit(_UNIT))


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list:
    """Preorder node list of one isolation tree grown on the rows of X."""
    nodes = []

    def build(idx, depth):
        me = len(nodes)
        nodes.append(None)
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if depth >= max_depth or len(idx) <= 1 or varying.size == 0:
            nodes[me] = (me, depth, None, None, None, None, len(idx))
            return me
        f = int(rng.choice(varying))
        thr = float(rng.uniform(lo[f], hi[f]))
        if thr >= hi[f]:
            thr = float(lo[f])
        go_left = sub[:, f] <= thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[me] = (me, depth, f, thr, left, right, len(idx))
        return me

    build(np.arange(X.shape[0]), 0)
    return nodes


def _tree_grower(seed: int, max_depth: int, feature_cols: list):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values("_h", kind="stable")
        X = pdf[feature_cols].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree_id])
        rows = grow_tree(X, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node_id", "depth", "feature", "threshold",
                                          "left_child", "right_child", "n_samples"])
        out.insert(0, "tree_id", tree_id)
        out.insert(0, "node_uid", tree_id * NODE_ID_STRIDE + out["node_id"])
        for c in ("feature", "left_child", "right_child"):
            out[c] = out[c].astype("Int32")
        out["threshold"] = out["threshold"].astype("Float64")
        return out
    return grow


def fit_isolation_forest(train: DataFrame, seed: int = 42, n_trees: int = 100,
                         sample_size: int = 256, feature_order=FEATURE_ORDER) -> DataFrame:
    """Node table of `n_trees` isolation trees grown on unscaled training rows."""
    feats = list(feature_order)
    n = train.count()
    psi = max(1, min(sample_size, n))
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    cols = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(feats)]
    fcols = [f"x{i}" for i in range(len(feats))]
    rows = train.select(F.xxhash64("user_id", "date").alias("_rid"), *cols)
    pool_target = 4 * n_trees * psi
    if n > pool_target:
        rows = rows.where(_uniform(F.lit(seed), F.lit("pool"), F.col("_rid")) < F.lit(pool_target / n))
    pool_n = min(n, pool_target)
    # Each tree takes a row when the row's hash for that tree falls below q; q leaves
    # a wide margin over psi / pool, and the psi lowest hashes per tree are kept.
    margin = 1.5 * psi + 8 * math.sqrt(psi) + 16
    tries = 0
    while True:
        q = min(1.0, margin * (2 ** tries) / max(pool_n, 1))
        member = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                          lambda t: _uniform(F.lit(seed), t, F.col("_rid")) < F.lit(q))
        picked = (rows.select("*", F.explode(member).alias("tree_id"))
                  .withColumn("_h", F.xxhash64(F.lit(seed), F.col("tree_id"), F.col("_rid"))))
        w = Window.partitionBy("tree_id").orderBy("_h", "_rid")
        sample = picked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r")
        sizes = sample.groupBy("tree_id").count()
        short = sizes.where(F.col("count") < psi).count() + (n_trees - sizes.count())
        if short == 0 or q >= 1.0:
            break
        tries += 1
    grower = _tree_grower(seed, max_depth, fcols)
    return sample.select("tree_id", "_h", *fcols).groupBy("tree_id").applyInPandas(grower, NODE_SCHEMA)


def forest_bundle(nodes: DataFrame, bundle_id: int, lo: float, hi: float, contamination: float,
                  sample_size: int, feature_order=FEATURE_ORDER) -> ForestBundle:
    """A scoring bundle from a (bounded) node table."""
    pdf = nodes.toPandas()
    arrays = {k: pdf[k].to_numpy() for k in pdf.columns}
    return ForestBundle(bundle_id, list(feature_order), lo, hi, contamination, sample_size, arrays)

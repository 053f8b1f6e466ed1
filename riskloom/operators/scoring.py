"""Detector scoring: raw anomaly scores, calibrated 0-100 risk and tiers.

The autoencoder is evaluated as plain column arithmetic, one projection per
layer, so it runs inside whole-stage code generation with no Python. The
isolation forest walks 100 trees; that runs as an Arrow-batched pandas UDF
over a broadcast copy of the (bounded) node arrays.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import calibrated_risk, risk_tier, round_half_away
from riskloom.sources.bundle import AutoencoderBundle, ForestBundle

EULER_GAMMA = 0.5772156649


def average_path_length(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary tree of n.

    c(1) = 0, c(2) = 1, c(n) = 2 H(n - 1) - 2 (n - 1) / n, H(i) = ln i + 0.5772156649.
    """
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def _any_null(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def with_network_error(df: DataFrame, layers, inputs: dict, out_col: str) -> DataFrame:
    """Add the mean squared reconstruction error of a dense network; `inputs` names and gives the values of its first layer.

    Each layer is a projection of its own, in plain arithmetic that Spark compiles. The error passes through
    a list of one element, beyond which the optimizer moves no filter, so a later filter on it doesn't
    repeat the network for each mention of the score. It is NULL if an input is.
    """
    for layer in layers:
        if layer.activation not in ("relu", "linear"):
            raise ValueError(f"unsupported activation {layer.activation!r}")
    kept, missing = df.columns, reduce(or_, [x.isNull() for x in inputs.values()])
    df = df.withColumns({"_missing": missing} | {name: F.coalesce(x, F.lit(0.0)) for name, x in inputs.items()})
    before = list(inputs)
    for i, layer in enumerate(layers):
        units = {}
        for o in range(layer.n_out):
            weights = layer.weights[o * layer.n_in:(o + 1) * layer.n_in]
            v = F.lit(float(layer.bias[o])) + reduce(add, [F.lit(float(w)) * F.col(h) for w, h in zip(weights, before, strict=True)])
            units[f"_unit{i}_{o}"] = F.greatest(v, F.lit(0.0)) if layer.activation == "relu" else v
        df, before = df.withColumns(units), list(units)
    error = reduce(add, [F.pow(F.col(h) - F.col(x), 2) for h, x in zip(before, inputs, strict=True)]) / F.lit(float(len(inputs)))
    return df.select(*kept, F.explode(F.array(F.when(~F.col("_missing"), error))).alias(out_col))


def with_autoencoder_raw_score(df: DataFrame, bundle: AutoencoderBundle,
                               out_col: str = "raw_score") -> DataFrame:
    """Mean squared reconstruction error of the scaled feature vector."""
    scaled = {f"_scaled_{f}": (F.col(f).cast("double") - F.lit(float(mean))) / F.lit(float(scale) or 1.0)
              for f, mean, scale in zip(bundle.feature_order, bundle.scaler_mean, bundle.scaler_scale, strict=True)}
    return with_network_error(df, bundle.layers, scaled, out_col)


def _forest_arrays(bundle: ForestBundle):
    """Per tree and node: feature, threshold, both children side by side, and path length; a leaf leads to itself."""
    n = bundle.nodes
    trees = np.asarray(n["tree_id"], dtype=np.int64)
    tree_ids = np.unique(trees)
    tpos = np.searchsorted(tree_ids, trees)
    node = np.asarray(n["node_id"], dtype=np.int64)
    width = int(node.max()) + 1
    shape = (len(tree_ids), width)
    feat = np.zeros(shape, dtype=np.int64)
    thr = np.full(shape, np.inf)
    children = np.broadcast_to(np.arange(width)[:, None], (*shape, 2)).copy()
    leaf_len = np.zeros(shape)
    f = pd.array(n["feature"], dtype="Int64")
    is_leaf = np.asarray(f.isna())
    feat[tpos, node] = np.asarray(f.fillna(0), dtype=np.int64)
    limits = np.nan_to_num(np.asarray(pd.array(n["threshold"], dtype="Float64").fillna(0.0), dtype=float))
    thr[tpos, node] = np.where(is_leaf, np.inf, limits)
    for side, name in enumerate(("left_child", "right_child")):
        child = np.asarray(pd.array(n[name], dtype="Int64").fillna(0), dtype=np.int64)
        children[tpos, node, side] = np.where(is_leaf, node, child)
    leaf_len[tpos, node] = np.asarray(n["depth"], dtype=float) + average_path_length(
        np.asarray(n["n_samples"], dtype=float))
    max_depth = int(np.asarray(n["depth"]).max())
    return feat, thr, children.reshape(len(tree_ids), -1), leaf_len, max_depth


def forest_scores(X: np.ndarray, arrays, sample_size: int) -> np.ndarray:
    """Anomaly score s = 2^(-mean path length / c(sample_size)) of each row of X.

    Rows go down one tree after the other, so that what a step reads stays in the processor's cache.
    """
    *trees, max_depth = arrays
    values, first = X.ravel(), np.arange(X.shape[0]) * X.shape[1]
    total = np.zeros(X.shape[0])
    for feat, thr, children, leaf_len in zip(*trees, strict=True):
        idx = np.zeros(X.shape[0], dtype=np.int64)
        for _ in range(max_depth + 1):
            right = values.take(first + feat.take(idx)) > thr.take(idx)
            idx = children.take(2 * idx + right)
        total += leaf_len.take(idx)
    return np.power(2.0, -(total / len(trees[0])) / float(average_path_length([sample_size])[0]))


def with_forest_raw_score(df: DataFrame, bundle: ForestBundle,
                          out_col: str = "raw_score") -> DataFrame:
    """Isolation-forest anomaly score; higher is more anomalous."""
    spark = df.sparkSession
    arrays = spark.sparkContext.broadcast(_forest_arrays(bundle))
    sample_size = int(bundle.tree_sample_size)

    @F.pandas_udf(T.DoubleType())
    def forest_udf(*cols: pd.Series) -> pd.Series:
        X = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        out = np.full(X.shape[0], np.nan)
        ok = ~np.isnan(X).any(axis=1)
        if ok.any():
            out[ok] = forest_scores(X[ok], arrays.value, sample_size)
        return pd.Series(out)

    feats = list(bundle.feature_order)
    raw = forest_udf(*[F.col(f).cast("double") for f in feats])
    return df.withColumn(out_col, F.when(_any_null(feats), F.lit(None).cast("double")).otherwise(raw))


def with_raw_score(df: DataFrame, bundle, out_col: str = "raw_score") -> DataFrame:
    if isinstance(bundle, AutoencoderBundle):
        return with_autoencoder_raw_score(df, bundle, out_col)
    if isinstance(bundle, ForestBundle):
        return with_forest_raw_score(df, bundle, out_col)
    raise TypeError(f"not a bundle: {type(bundle)!r}")


def score_days(features: DataFrame, bundle, keep_raw: bool = True) -> DataFrame:
    """Add raw_score, risk_score (0-100, 2 decimals) and risk_level.

    The tier is taken from the unrounded, clamped score; a NULL score (some
    feature missing) is High.
    """
    scored = with_raw_score(features, bundle)
    risk = calibrated_risk("raw_score", bundle.calib_lo, bundle.calib_hi, clamp_low=True)
    out = (scored.withColumn("_risk", risk)
           .withColumn("risk_level", risk_tier("_risk"))
           .withColumn("risk_score", round_half_away("_risk", 2))
           .drop("_risk"))
    return out if keep_raw else out.drop("raw_score")


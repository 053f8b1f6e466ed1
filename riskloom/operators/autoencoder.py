"""Training the 6-4-2-4-6 autoencoder on Spark by sharded Adam with averaging.

Training rows are hashed into shards of bounded size and written once to
the shared work folder. Each round broadcasts the current weights, every
shard, side by side with others of its task, runs a few epochs of mini-batch Adam (Kingma and Ba, 2015) over its
own rows in NumPy inside `applyInPandas`, and the driver averages the
returned parameters weighted by shard size (federated averaging, McMahan
et al., 2017). Only parameters (80 numbers per model) reach the driver.
A two-unit ReLU bottleneck can die, so a few seeds train side by side and
the one with the lowest held-out error is kept.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import FEATURE_ORDER
from riskloom.operators.scoring import with_network_error
from riskloom.sources.bundle import Layer

LAYER_SIZES = (6, 4, 2, 4, 6)
ACTIVATIONS = ("relu", "relu", "relu", "linear")
ROWS_PER_SHARD = 8192
SHARDS_PER_TASK = 32


def init_params(rng: np.random.Generator, sizes=LAYER_SIZES) -> list:
    """Glorot-uniform weights (shape n_out x n_in) and zero biases."""
    params = []
    for n_in, n_out in zip(sizes[:-1], sizes[1:]):
        limit = math.sqrt(6.0 / (n_in + n_out))
        params.append(rng.uniform(-limit, limit, size=(n_out, n_in)))
        params.append(np.zeros(n_out))
    return params


def forward(params: list, X: np.ndarray, activations=ACTIVATIONS):
    hs, zs = [X], []
    h = X
    for li, act in enumerate(activations):
        W, b = params[2 * li], params[2 * li + 1]
        z = h @ W.T + b
        h = np.maximum(z, 0.0) if act == "relu" else z
        zs.append(z)
        hs.append(h)
    return hs, zs


def loss_and_grads(params: list, X: np.ndarray, activations=ACTIVATIONS):
    """Mean squared reconstruction error over all entries, and its gradients."""
    hs, zs = forward(params, X, activations)
    out = hs[-1]
    diff = out - X
    loss = float(np.mean(diff ** 2))
    grads = [None] * len(params)
    d = 2.0 * diff / diff.size
    for li in range(len(activations) - 1, -1, -1):
        if activations[li] == "relu":
            d = d * (zs[li] > 0)
        grads[2 * li] = d.T @ hs[li]
        grads[2 * li + 1] = d.sum(axis=0)
        if li > 0:
            d = d @ params[2 * li]
    return loss, grads


def stacked_loss_and_grads(params: list, X: np.ndarray, activations=ACTIVATIONS, real=None):
    """Losses and gradients of K models at once; weights have a leading model axis.

    X holds rows for all models, or a stack of rows with one layer each. `real` marks with 1 the rows
    that count, if some only fill up the stack.
    """
    h = np.broadcast_to(X, (params[0].shape[0],) + X.shape[-2:])
    hs, zs = [h], []
    for li, act in enumerate(activations):
        z = np.matmul(h, params[2 * li].transpose(0, 2, 1)) + params[2 * li + 1][:, None, :]
        h = np.maximum(z, 0.0) if act == "relu" else z
        zs.append(z)
        hs.append(h)
    diff = h - X
    n = X.shape[-2]
    if real is not None:
        diff = diff * real[:, :, None]
        n = real.sum(axis=1)[:, None, None]
    losses = np.einsum("kbf,kbf->k", diff, diff) / (np.ravel(n) * X.shape[-1])
    grads = [None] * len(params)
    d, ones = diff * (2.0 / (n * X.shape[-1])), np.ones(X.shape[-2])
    for li in range(len(activations) - 1, -1, -1):
        if activations[li] == "relu":
            d = d * (zs[li] > 0)
        grads[2 * li] = np.matmul(d.transpose(0, 2, 1), hs[li])
        grads[2 * li + 1] = np.matmul(ones, d)  # a sum over the rows, much faster than sum() for so few columns
        if li > 0:
            d = np.matmul(d, params[2 * li])
    return losses, grads


def adam_epochs(params, m, v, t, shards, epochs, batch, lr, rngs, beta1=0.9, beta2=0.999, eps=1e-7):
    """`epochs` passes of mini-batch Adam over each shard's rows, for K models a shard, all side by side.

    The arrays' leading axis has the K models of the first shard, then those of the second, and so on.
    Shards come with the largest first, so those that still have rows in a pass are always the first
    ones. Small steps cost mostly their calls, and side by side all shards share them; for the same reason
    the numbers of all layers lie in one array, of which the layers are views. Returns the steps taken by
    each shard, too.
    """
    k = params[0].shape[0] // len(shards)
    p, m, v = (np.concatenate([a.reshape(len(a), -1) for a in arrays], axis=1) for arrays in (params, m, v))
    layers = _layers_of(p, params)
    sizes = np.array([len(X) for X in shards])
    steps = -(-sizes // batch)
    taken = np.full(len(shards), t)
    width = int(steps.max()) * batch
    rows = np.zeros((len(shards), width, shards[0].shape[1]))
    for _ in range(epochs):
        for i, (X, rng) in enumerate(zip(shards, rngs, strict=True)):
            rows[i, :len(X)] = X[rng.permutation(len(X))]
        for step, start in enumerate(range(0, width, batch)):
            on = int((steps > step).sum())
            taken[:on] += 1
            left = sizes[:on] - start
            real = None if left.min() >= batch else np.repeat((np.arange(batch) < left[:, None]).astype(float), k, axis=0)
            now = slice(0, on * k)
            _, g = stacked_loss_and_grads([a[now] for a in layers], np.repeat(rows[:on, start:start + batch], k, axis=0), real=real)
            g = np.concatenate([a.reshape(on * k, -1) for a in g], axis=1)
            tt = np.repeat(taken[:on], k).astype(float)[:, None]
            root = np.sqrt(1 - beta2 ** tt)
            m[now] = beta1 * m[now] + (1 - beta1) * g
            v[now] = beta2 * v[now] + (1 - beta2) * g * g
            p[now] -= lr * root / (1 - beta1 ** tt) * m[now] / (np.sqrt(v[now]) + eps * root)
    return layers, _layers_of(m, params), _layers_of(v, params), taken


def _layers_of(numbers: np.ndarray, like: list) -> list:
    """Views of each model's row of numbers in the shapes of `like`."""
    ends = np.cumsum([a[0].size for a in like])
    return [numbers[:, end - a[0].size:end].reshape(a.shape) for a, end in zip(like, ends, strict=True)]


def _flatten(arrs) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrs])


def _unflatten(vec: np.ndarray, like) -> list:
    out, pos = [], 0
    for a in like:
        out.append(vec[pos:pos + a.size].reshape(a.shape).copy())
        pos += a.size
    return out


def _stack(vectors: list, like: list) -> list:
    per = [_unflatten(np.asarray(v), like) for v in vectors]
    return [np.stack([p[i] for p in per]) for i in range(len(like))]


def _unstack(stacked: list, k: int) -> np.ndarray:
    return _flatten([a[k] for a in stacked])


def _round_fn(state: dict, epochs: int, batch: int, lr: float, seed: int, round_no: int, xcols: list):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = sorted(((int(shard), rows.sort_values("_rid", kind="stable")[xcols].to_numpy(dtype=float))
                        for shard, rows in pdf.groupby("_shard")), key=lambda part: -len(part[1]))
        models = sorted(state)
        like = init_params(np.random.default_rng(0))
        params, m, v = (_stack([state[k][name] for _ in parts for k in models], like) for name in ("params", "m", "v"))
        rngs = [np.random.default_rng([seed, round_no, shard]) for shard, _ in parts]
        params, m, v, t = adam_epochs(params, m, v, int(state[models[0]]["t"]), [X for _, X in parts], epochs, batch, lr, rngs)
        out = []
        for i, (shard, X) in enumerate(parts):
            for j, k in enumerate(models, i * len(models)):
                out.append((k, shard, len(X), _unstack(params, j).tolist(), _unstack(m, j).tolist(), _unstack(v, j).tolist(), int(t[i])))
        return pd.DataFrame(out, columns=["model", "shard", "rows", "params", "m", "v", "t"])
    return run


ROUND_SCHEMA = ("model int, shard int, rows long, params array<double>, m array<double>, "
                "v array<double>, t long")


def averaged(rounds: DataFrame) -> DataFrame:
    """One row per model: weights and moments averaged over all shards by their rows, first within each task."""
    parts = ["params", "m", "v"]
    numbers = rounds.select("model", "rows", "t", F.posexplode(F.arrays_zip(*parts)).alias("place", "of"))
    means = numbers.groupBy("model", "place").agg(
        F.max("t").alias("t"), *[(F.sum(F.col("rows") * F.col(f"of.{p}")) / F.sum("rows")).alias(p) for p in parts])
    lists = means.groupBy("model").agg(F.max("t").alias("t"), F.sort_array(F.collect_list(F.struct("place", *parts))).alias("all"))
    return lists.select("model", "t", *[F.col(f"all.{p}").alias(p) for p in parts])


def layers_from_params(params: list) -> list:
    return [Layer(W.shape[1], W.shape[0], W.ravel().tolist(), b.tolist(), act)
            for W, b, act in zip(params[0::2], params[1::2], ACTIVATIONS)]


def fit_autoencoder(scaled: DataFrame, work_dir: str, epochs: int = 70, batch: int = 32,
                    lr: float = 0.001, seed: int = 42, n_seeds: int = 3,
                    validation_fraction: float = 0.1, epochs_per_round: int = 14,
                    rows_per_shard: int = ROWS_PER_SHARD, feature_cols=None) -> dict:
    """Train on scaled normal rows; return the best model's layers and its validation error.

    `scaled` holds user_id, date and the scaled features (columns named as
    `feature_cols`, default the model order).
    """
    spark = scaled.sparkSession
    fcols = list(feature_cols or FEATURE_ORDER)
    xcols = [f"x{i}" for i in range(len(fcols))]
    rows = scaled.select(F.xxhash64(F.lit(seed), "user_id", "date").alias("_rid"),
                         *[F.col(c).cast("double").alias(x) for c, x in zip(fcols, xcols)])
    u = F.abs(F.col("_rid").cast("double")) / F.lit(float(2 ** 63))
    rows = rows.withColumn("_val", u < F.lit(validation_fraction))
    n_train = rows.where(~F.col("_val")).count()
    n_shards = max(1, math.ceil(n_train / rows_per_shard))
    rows = rows.withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed + 1), "_rid"), F.lit(n_shards)).cast("int"))
    path = f"{work_dir}/autoencoder_rows"
    rows.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    # Each task trains some shards side by side, but no core should be without any.
    together = min(SHARDS_PER_TASK, math.ceil(n_shards / spark.sparkContext.defaultParallelism))
    task = F.floor(F.col("_shard") / F.lit(max(1, together))).cast("int")
    train_rows = stored.where(~F.col("_val")).select("_rid", "_shard", *xcols, task.alias("_task"))
    train_rows = train_rows.repartitionById(math.ceil(n_shards / max(1, together)), "_task")

    state = {}
    for k in range(n_seeds):
        params = init_params(np.random.default_rng([seed, k]))
        zeros = _flatten([np.zeros_like(p) for p in params]).tolist()
        state[k] = {"params": _flatten(params).tolist(), "m": zeros, "v": zeros, "t": 0}
    done = 0
    round_no = 0
    while done < epochs and n_train > 0:
        e = min(epochs_per_round, epochs - done)
        fn = _round_fn(state, e, batch, lr, seed, round_no, xcols)
        rounds = train_rows.groupBy("_task").applyInPandas(fn, ROUND_SCHEMA)
        state = {r.model: {"params": r.params, "m": r.m, "v": r.v, "t": r.t} for r in averaged(rounds).collect()}
        done += e
        round_no += 1

    like = init_params(np.random.default_rng(0))
    val = stored.where(F.col("_val"))
    best = None
    for k, st in state.items():
        layers = layers_from_params(_unflatten(np.asarray(st["params"]), like))
        err = validation_error(val, layers, xcols)
        if best is None or (err is not None and (best[1] is None or err < best[1])):
            best = (layers, err)
    return {"layers": best[0], "validation_error": best[1], "rows": n_train, "shards": n_shards}


def validation_error(val: DataFrame, layers: list, xcols: list):
    """Mean squared reconstruction error of already-scaled columns over all rows."""
    errors = with_network_error(val, layers, {f"_in_{c}": F.col(c) for c in xcols}, "_error")
    row = errors.agg(F.avg("_error")).first()
    return None if row[0] is None else float(row[0])

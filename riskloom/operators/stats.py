"""Exact order statistics that stay distributed.

Spark's exact `percentile` gathers every distinct value of a group into one
aggregation buffer, and a global rank puts every row through one task. Here
a quantile sketch (`percentile_approx`) first cuts the value range into
buckets of about equal row counts; bucket counts give each target rank's
bucket, and only the rows of those few buckets are ranked exactly. A whole
bucket of equal values collapses to one (value, count) row, so heavy ties
never concentrate work either.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import ensure_checkpoint_dir

DEFAULT_BUCKETS = 512


def _value_frame(df: DataFrame, value_col: str, group_cols, extra=()) -> tuple:
    """The narrow (groups, value) input, checkpointed to the shared folder.

    The passes below read it several times; the checkpoint keeps them from
    recomputing the (possibly expensive) plan that produced the values.
    """
    g = list(group_cols) or ["_grp"]
    base = df if group_cols else df.withColumn("_grp", F.lit(0))
    v = F.col(value_col).cast("double")
    out = base.select(*g, *extra, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    ensure_checkpoint_dir(df.sparkSession)
    return out.checkpoint(eager=True), g


def bucketed(vals: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add `_b`, the number of the range that `_v` falls in; ranges hold about equal numbers of rows."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = vals.agg(F.percentile_approx("_v", probs, 20 * n_buckets).alias("s")).first()
    cuts = sorted(set(x for x in (row.s or []) if x is not None))
    if not cuts:
        return vals.withColumn("_b", F.lit(0.0))
    splits = [float("-inf")] + cuts + [float("inf")]
    return Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(vals)


def _bucket_bounds(bucketed: DataFrame, g: list) -> DataFrame:
    counts = bucketed.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("_end", F.sum("_cnt").over(w))
            .withColumn("_start", F.col("_end") - F.col("_cnt"))
            .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*g))))


def _eq(left: str, right: str, cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def values_at_ranks(bucketed: DataFrame, bounds: DataFrame, targets: DataFrame, g: list) -> DataFrame:
    """Value of 0-based rank `_r` (ascending) for each target row (g, _t, _r)."""
    t = targets.alias("t")
    b = bounds.alias("b")
    located = (t.join(b, _eq("t", "b", g) & (F.col("t._r") >= F.col("b._start"))
                      & (F.col("t._r") < F.col("b._end")))
               .select(*[F.col(f"t.{c}").alias(c) for c in g], "t._t", "t._r", "b._b",
                       (F.col("t._r") - F.col("b._start")).alias("_local")))
    needed = F.broadcast(located.select(*g, "_b").distinct())
    rows = bucketed.join(needed, [*g, "_b"], "left_semi")
    per_value = rows.groupBy(*g, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    per_value = (per_value.withColumn("_vend", F.sum("_c").over(w))
                 .withColumn("_vstart", F.col("_vend") - F.col("_c")))
    lo, pv = located.alias("l"), per_value.alias("p")
    return (lo.join(pv, _eq("l", "p", g + ["_b"]) & (F.col("l._local") >= F.col("p._vstart"))
                    & (F.col("l._local") < F.col("p._vend")))
            .select(*[F.col(f"l.{c}").alias(c) for c in g], "l._t", "l._r", F.col("p._v").alias("_value")))


def exact_quantiles(df: DataFrame, value_col: str, probs, group_cols=(),
                    names=None, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles with linear interpolation at position p (n - 1), 0-based ascending.

    One row per group (NULL and NaN values skipped); columns `names`
    (default q0, q1, ...) in the order of `probs`.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    vals, g = _value_frame(df, value_col, group_cols)
    ranged = bucketed(vals, n_buckets)
    bounds = _bucket_bounds(ranged, g)
    totals = bounds.select(*g, "_n").distinct()
    plist = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
                      for i, p in enumerate(probs)])
    pos = totals.select(*g, "_n", F.explode(plist).alias("q")).select(
        *g, F.col("q.i").alias("_t"), (F.col("q.p") * (F.col("_n") - 1)).alias("_pos"))
    pos = pos.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    targets = pos.select(*g, "_t", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_r"))
    picked = values_at_ranks(ranged, bounds, targets, g)
    p = pos.alias("p")
    lo_v = picked.alias("a")
    hi_v = picked.alias("b")
    joined = (p.join(lo_v, _eq("p", "a", g + ["_t"]) & (F.col("a._r") == F.col("p._lo")))
              .join(hi_v, _eq("p", "b", g + ["_t"]) & (F.col("b._r") == F.col("p._hi")))
              .select(*[F.col(f"p.{c}").alias(c) for c in g], "p._t",
                      (F.col("a._value") + (F.col("b._value") - F.col("a._value"))
                       * (F.col("p._pos") - F.col("p._lo"))).alias("_q")))
    out = joined.groupBy(*g).agg(*[F.max(F.when(F.col("_t") == i, F.col("_q"))).alias(n)
                                   for i, n in enumerate(names)])
    return out.drop("_grp") if not group_cols else out


def roc_auc(df: DataFrame, score_col: str, label_col: str, group_cols=(),
            n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Probability that a label-1 row outscores a label-0 row, ties counting half.

    Negatives below each score are counted per bucket and, inside a bucket,
    over distinct scores only, so no global sort is needed.
    """
    base = df.where(F.col(label_col).isin(0, 1))
    base = base.withColumn("_pos", (F.col(label_col) == 1).cast("long"))
    vals, g = _value_frame(base, score_col, group_cols, extra=["_pos"])
    ranged = bucketed(vals, n_buckets)
    per_value = ranged.groupBy(*g, "_b", "_v").agg(
        F.sum("_pos").alias("_p"), F.sum(1 - F.col("_pos")).alias("_n"))
    per_bucket = per_value.groupBy(*g, "_b").agg(F.sum("_n").alias("_bn"))
    wb = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_bn").over(wb), F.lit(0)))
    wv = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    per_value = per_value.withColumn("_below", F.coalesce(F.sum("_n").over(wv), F.lit(0)))
    j = per_value.join(per_bucket, [*g, "_b"])
    wins = F.col("_p").cast("double") * (F.col("_before") + F.col("_below") + F.lit(0.5) * F.col("_n"))
    out = j.groupBy(*g).agg(F.try_divide(F.sum(wins), F.sum("_p").cast("double") * F.sum("_n")).alias("roc_auc"))
    return out.drop("_grp") if not group_cols else out

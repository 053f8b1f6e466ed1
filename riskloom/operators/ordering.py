"""Ordered per-key operations that stay balanced when one key is very hot."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per order bucket we aim for; a hot key is split into that many pieces.
ROWS_PER_BUCKET = 200_000


def previous_in_order(df: DataFrame, key: str, order: str, value_cols, prefix: str = "prev_",
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add the values of the previous row of the same key in `order` (like lag).

    A plain lag over Window.partitionBy(key) sends every row of a key to one
    task. Here the order column is cut into globally balanced ranges
    (quantile sketch), lag runs per (key, range), and the first row of each
    range takes its predecessor from the last row of the key's previous
    non-empty range, found on a table with one row per (key, range).
    """
    n = df.count()
    n_buckets = max(1, min(4096, n // rows_per_bucket))
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = df.agg(F.percentile_approx(F.col(order).cast("double"), probs, 10 * n_buckets)).first()[0]
        splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
        df = Bucketizer(splits=splits, inputCol="_ord", outputCol="_ob").transform(
            df.withColumn("_ord", F.col(order).cast("double"))).drop("_ord")
    else:
        df = df.withColumn("_ob", F.lit(0.0))
    vals = [F.col(c) for c in value_cols]
    w = Window.partitionBy(key, "_ob").orderBy(order)
    local = df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in value_cols}) \
              .withColumn("_first_in_bucket", F.row_number().over(w) == 1)
    last = df.groupBy(key, "_ob").agg(F.max_by(F.struct(*vals), F.col(order)).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_ob")
    carry = last.select(key, "_ob", F.lag("_last").over(wb).alias("_carry"))
    joined = local.join(carry, [key, "_ob"], "left")
    out = joined.withColumns({
        f"{prefix}{c}": F.when(F.col("_first_in_bucket"), F.col(f"_carry.{c}"))
        .otherwise(F.col(f"{prefix}{c}")) for c in value_cols})
    has_prev = F.when(F.col("_first_in_bucket"), F.col("_carry").isNotNull()).otherwise(F.lit(True))
    return out.withColumn("_has_prev", has_prev).drop("_ob", "_first_in_bucket", "_carry")


def running_sums(df: DataFrame, key: str, order_cols: list, bucket_col: str, value_cols: list,
                 prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of `value_cols` per `key` in `order_cols` order.

    `bucket_col` must be monotone in the order (for example the hour of an
    arrival time). Sums are taken per (key, bucket) first; a window over that
    small table gives each bucket its offset, and the running sum inside a
    bucket is a window partitioned by (key, bucket). A key holding a third of
    all rows is thus spread over as many tasks as it has buckets.
    """
    per_bucket = df.groupBy(key, bucket_col).agg(*[F.sum(c).alias(f"_b_{c}") for c in value_cols])
    wb = Window.partitionBy(key).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, bucket_col, *[
        F.coalesce(F.sum(f"_b_{c}").over(wb), F.lit(0)).alias(f"_o_{c}") for c in value_cols])
    w = Window.partitionBy(key, bucket_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumns({f"_l_{c}": F.sum(c).over(w) for c in value_cols})
    out = local.join(offsets, [key, bucket_col])
    return out.withColumns({f"{prefix}{c}": F.col(f"_o_{c}") + F.col(f"_l_{c}") for c in value_cols}) \
        .drop(*[f"_o_{c}" for c in value_cols], *[f"_l_{c}" for c in value_cols])

"""How far the distribution of each feature has moved since the first month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import FEATURE_ORDER
from riskloom.operators.ordering import running_sums
from riskloom.operators.stats import bucketed


def monthly_drift(features: DataFrame) -> DataFrame:
    """Per later month and feature: values, their mean, and the Kolmogorov-Smirnov distance from the first month.

    `features` is read several times, so pass a written table. Values are rounded to 6 decimals. The
    distance is greatest at a value of the month or just before one, so both shares of the first month
    are looked up there. Running counts are taken in ranges of values, never over a whole feature at once.
    """
    month = F.trunc("date", "month")
    base = features.agg(F.min(month)).first()[0]
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("_v"))
                                for f in FEATURE_ORDER]))
    long = features.select(month.alias("month"), pairs.alias("p")).select("month", "p.*")
    counts = (long.where(F.col("_v").isNotNull()).withColumn("_v", F.col("_v") + F.lit(0.0))
              .groupBy("month", "feature", "_v").agg(F.count(F.lit(1)).alias("_n")))
    counts = bucketed(counts)
    is_base = F.col("month") == F.lit(base)

    in_base = counts.groupBy("feature", "_b", "_v").agg(F.sum(F.when(is_base, F.col("_n")).otherwise(0)).alias("_base"))
    in_base = running_sums(in_base, "feature", ["_v"], "_b", ["_base"], "_upto")
    later = counts.where(~is_base).withColumn("_series", F.struct("month", "feature"))
    later = running_sums(later, "_series", ["_v"], "_b", ["_n"], "_upto").drop("_series")

    days = long.groupBy("month", "feature").agg(F.count("_v").alias("days"), F.avg("_v").alias("mean_value"))
    base_days = days.where(is_base).select("feature", F.col("days").alias("_base_days"))
    totals = days.where(~is_base).join(base_days, "feature")
    at = later.join(in_base, ["feature", "_b", "_v"]).join(totals.select("month", "feature", "days", "_base_days"),
                                                            ["month", "feature"])
    share = lambda count, total: F.try_divide(count, F.col(total))
    gap_at = F.abs(share(F.col("_upto_n"), "days") - share(F.col("_upto_base"), "_base_days"))
    gap_before = F.abs(share(F.col("_upto_n") - F.col("_n"), "days")
                       - share(F.col("_upto_base") - F.col("_base"), "_base_days"))
    distance = at.groupBy("month", "feature").agg(F.max(F.greatest(gap_at, gap_before)).alias("distance"))
    return totals.join(distance, ["month", "feature"], "left").select("month", "feature", "days", "mean_value", "distance")

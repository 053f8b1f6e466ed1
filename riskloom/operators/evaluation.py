"""Train/test split, feature scaler, calibration and hold-out metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import FEATURE_ORDER
from riskloom.functions.columns import calibrated_risk
from riskloom.operators.stats import exact_quantiles, roc_auc
from riskloom.sources.tables import ensure_checkpoint_dir

SPLIT_SEED = 42
TEST_FRACTION = 0.2
CALIBRATION_QUANTILE = 0.95


def usable_days(features: DataFrame) -> DataFrame:
    """Feature days with every feature and the label present."""
    cond = F.col("is_anomaly").isNotNull()
    for f in FEATURE_ORDER:
        cond = cond & F.col(f).isNotNull()
    return features.where(cond)


def split_key(seed: int = SPLIT_SEED) -> F.Column:
    """md5 of 'seed|user_id|YYYY-MM-DD', lower-case hex, compared as text."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("user_id"), F.date_format("date", "yyyy-MM-dd")))


def stratified_split(features: DataFrame, seed: int = SPLIT_SEED,
                     test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Usable days with a `split` column: per label, the round(f n) smallest keys are test.

    Finding the cut needs no global sort: rows are counted per (label, first
    three hex digits of the key), the bucket holding each label's cut rank is
    found on that 4096-row-per-label table, and only that bucket's rows are
    ranked. The cut key then splits all rows with one broadcast comparison.
    """
    keyed = usable_days(features).withColumn("_k", split_key(seed)).withColumn("_b", F.substring("_k", 1, 3))
    # Read three times below; checkpointed once so the feature plan is not recomputed.
    ensure_checkpoint_dir(features.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    counts = keyed.groupBy("is_anomaly", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("is_anomaly").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = (counts.withColumn("_end", F.sum("_c").over(w))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy("is_anomaly")))
              .withColumn("_m", F.floor(F.lit(test_fraction) * F.col("_n") + F.lit(0.5)))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    edge = counts.where((F.col("_start") < F.col("_m")) & (F.col("_m") <= F.col("_end"))) \
        .select("is_anomaly", "_b", (F.col("_m") - F.col("_start")).alias("_local"))
    in_edge = keyed.select("is_anomaly", "_b", "_k").join(F.broadcast(edge), ["is_anomaly", "_b"])
    wr = Window.partitionBy("is_anomaly").orderBy("_k")
    cut = (in_edge.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") == F.col("_local"))
           .select("is_anomaly", F.col("_k").alias("_cut")))
    out = keyed.join(F.broadcast(cut), "is_anomaly", "left")
    test = F.coalesce(F.col("_k") <= F.col("_cut"), F.lit(False))
    return out.withColumn("split", F.when(test, "test").otherwise("train")).drop("_k", "_b", "_cut")


def split_contamination(split: DataFrame) -> DataFrame:
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_anomaly") == 1).alias("anomalous")
    ).withColumn("anomaly_rate", F.col("anomalous") / F.col("rows"))


def train_contamination(split: DataFrame) -> float:
    row = split.where(F.col("split") == "train").agg(F.avg(F.col("is_anomaly").cast("double"))).first()
    return float(row[0] or 0.0)


def fit_scaler(train: DataFrame, feature_order=FEATURE_ORDER) -> DataFrame:
    """Per feature mean and population sd (1.0 where the spread is 0), in model order."""
    aggs = []
    for f in feature_order:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    wide = train.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"),
                     F.col(f"m_{f}").alias("mean"),
                     F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("scale"))
            for i, f in enumerate(feature_order)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def calibration_range(raw_scores: DataFrame, raw_col: str = "raw_score",
                      q: float = CALIBRATION_QUANTILE, group_cols=()) -> DataFrame:
    """lo: smallest raw score; hi: q-quantile with linear interpolation."""
    keys = list(group_cols) or ["_one"]
    base = raw_scores if group_cols else raw_scores.withColumn("_one", F.lit(1))
    ensure_checkpoint_dir(raw_scores.sparkSession)
    # Scores are computed once and reused by both aggregates.
    base = base.select(*keys, raw_col).checkpoint(eager=True)
    lo = base.groupBy(*keys).agg(F.min(raw_col).alias("lo"))
    hi = exact_quantiles(base, raw_col, [q], keys, names=["hi"])
    out = lo.join(hi, keys)
    return out if group_cols else out.drop("_one")


def holdout_metrics(test_scores: DataFrame, contamination: float, lo: float, hi: float,
                    raw_col: str = "raw_score") -> DataFrame:
    """Threshold at the (1 - c) quantile of test risks; precision, recall, F1, AUC.

    Risk is capped at 100 but not floored, as in evaluation. Each metric is 0
    when its denominator is 0.
    """
    ensure_checkpoint_dir(test_scores.sparkSession)
    # Risks are computed once; threshold, confusion counts and AUC all read them.
    risk = test_scores.select(calibrated_risk(raw_col, lo, hi, clamp_low=False).alias("risk"),
                              "is_anomaly").checkpoint(eager=True)
    # The threshold is a one-row result, inlined as a scalar subquery.
    thr = exact_quantiles(risk, "risk", [1.0 - contamination], names=["threshold"]).select("threshold").scalar()
    pred = risk.withColumn("threshold", thr).withColumn("pred", F.col("risk") >= F.col("threshold"))
    y = F.col("is_anomaly") == 1
    conf = pred.groupBy("threshold").agg(
        F.count_if(F.col("pred") & y).alias("tp"), F.count_if(F.col("pred") & ~y).alias("fp"),
        F.count_if(~F.col("pred") & y).alias("fn"))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    metrics = conf.select("threshold", p.alias("precision"), r.alias("recall"))
    metrics = metrics.withColumn("f1", F.coalesce(F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    auc = roc_auc(risk, "risk", "is_anomaly").select("roc_auc").scalar()
    return metrics.withColumn("roc_auc", auc)


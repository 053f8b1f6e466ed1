"""Jobs that split, scale, calibrate, evaluate, train and save detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluation as ev
from riskloom.operators.autoencoder import fit_autoencoder as train_autoencoder
from riskloom.operators.detector import materialize, scaled_features, train_both
from riskloom.operators.forest import fit_isolation_forest as grow_forest
from riskloom.operators.ml import RiskDetector, RiskModel
from riskloom.operators.scoring import score_days, with_raw_score
from riskloom.plans import inputs
from riskloom.sources.bundle import load_bundles, save_bundle
from riskloom.sources.tables import new_work_dir


def _split(spark, data_dir) -> DataFrame:
    return ev.stratified_split(inputs.features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable feature days, 80/20 per label by the seeded md5 rule."""
    return _split(spark, data_dir).select("user_id", "date", "is_anomaly", "split")


def split_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, anomalous rows and anomaly rate of the train and test splits."""
    return ev.split_contamination(_split(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population spread (1.0 when zero) of each feature on the train split."""
    return ev.fit_scaler(_split(spark, data_dir).where(F.col("split") == "train"))


def _fixed_split(spark, data_dir):
    work = new_work_dir(spark, "fixed-split")
    return materialize(_split(spark, data_dir), f"{work}/split")


def fit_calibration_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration range of each saved bundle from its raw scores on the train split."""
    split = _fixed_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    parts = [with_raw_score(train, b).select(F.lit(bid).alias("bundle_id"), "raw_score")
             for bid, b in sorted(inputs.saved_bundles(spark, data_dir).items())]
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    return ev.calibration_range(scores, group_cols=["bundle_id"]).select("bundle_id", "lo", "hi")


def holdout_metrics_fixed_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both saved bundles evaluated on the test split at the contamination quantile."""
    split = _fixed_split(spark, data_dir)
    test = split.where(F.col("split") == "test")
    c = ev.train_contamination(split)
    out = None
    for bid, b in sorted(inputs.saved_bundles(spark, data_dir).items()):
        m = ev.holdout_metrics(with_raw_score(test, b), c, b.calib_lo, b.calib_hi).select(
            F.lit(bid).alias("bundle_id"), F.lit(b.model_type).alias("model_type"),
            "threshold", "precision", "recall", "f1", "roc_auc")
        out = m if out is None else out.unionByName(m)
    return out


def select_fixed_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved bundle with the better test F1; the forest wins a tie."""
    m = holdout_metrics_fixed_detectors(spark, data_dir)
    prio = F.when(F.col("model_type") == "isolation_forest", 0).otherwise(1)
    return m.orderBy(F.desc("f1"), prio).limit(1).select("bundle_id", "model_type", "f1")


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree isolation forest grown on the unscaled train split."""
    split = _fixed_split(spark, data_dir)
    return grow_forest(split.where(F.col("split") == "train"))


def fit_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6-4-2-4-6 autoencoder trained on scaled normal train days, as layer rows."""
    work = new_work_dir(spark, "autoencoder")
    split = materialize(_split(spark, data_dir), f"{work}/split")
    train = split.where(F.col("split") == "train")
    scaler = sorted(ev.fit_scaler(train).collect(), key=lambda r: r.position)
    fitted = train_autoencoder(scaled_features(train.where(F.col("is_anomaly") == 0), scaler), work)
    rows = [(i + 1, l.n_in, l.n_out, [float(x) for x in l.weights], [float(x) for x in l.bias], l.activation)
            for i, l in enumerate(fitted["layers"])]
    return spark.createDataFrame(rows, "layer int, n_in int, n_out int, weights array<double>, "
                                       "bias array<double>, activation string")


def _train(spark, data_dir):
    work = new_work_dir(spark, "train-detector")
    result = train_both(spark, inputs.features(spark, data_dir), work)
    save_bundle(spark, result["selected"], f"{work}/bundle")
    result["bundle_dir"] = f"{work}/bundle"
    return result


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both detectors, evaluate on the hold-out split and save the better one."""
    result = _train(spark, data_dir)
    rows = [(m["model_type"], float(m["precision"]), float(m["recall"]), float(m["f1"]),
             None if m["roc_auc"] is None else float(m["roc_auc"]), bool(m["selected"]))
            for m in result["metrics"]]
    return spark.createDataFrame(rows, "model_type string, precision double, recall double, "
                                       "f1 double, roc_auc double, selected boolean")


def train_and_score_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and select a detector, save it, and score every feature day with the reloaded model."""
    work = new_work_dir(spark, "train-and-score")
    feats = materialize(inputs.features(spark, data_dir), f"{work}/features")
    model = RiskDetector(f"{work}/training").fit(feats)
    model.save_to(spark, f"{work}/bundle")
    saved = RiskModel.load_from(spark, f"{work}/bundle")
    return saved.transform(feats).select("user_id", "date", "risk_score", "risk_level")


def save_and_reload_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each saved bundle through the bundle layout and compare scores.

    One row per bundle: days scored, and the largest absolute difference of
    raw and risk scores between the original and the reloaded bundle.
    """
    feats = inputs.features(spark, data_dir)
    out = None
    for bid, b in sorted(inputs.saved_bundles(spark, data_dir).items()):
        folder = new_work_dir(spark, f"bundle-{bid}")
        save_bundle(spark, b, folder)
        again = load_bundles(spark, folder)[bid]
        a = score_days(feats, b).select("user_id", "date", F.col("raw_score").alias("r1"),
                                        F.col("risk_score").alias("s1"), F.col("risk_level").alias("l1"))
        c = score_days(feats, again).select("user_id", "date", F.col("raw_score").alias("r2"),
                                            F.col("risk_score").alias("s2"), F.col("risk_level").alias("l2"))
        j = a.join(c, ["user_id", "date"], "full")
        row = j.agg(F.lit(bid).alias("bundle_id"), F.lit(b.model_type).alias("model_type"),
                    F.count(F.lit(1)).alias("days"),
                    F.coalesce(F.max(F.abs(F.col("r1") - F.col("r2"))), F.lit(0.0)).alias("max_raw_diff"),
                    F.coalesce(F.max(F.abs(F.col("s1") - F.col("s2"))), F.lit(0.0)).alias("max_risk_diff"),
                    F.count_if(~F.col("l1").eqNullSafe(F.col("l2"))).alias("tier_changes"))
        out = row if out is None else out.unionByName(row)
    return out

"""The detector as a pyspark.ml Estimator and Model.

`RiskDetector.fit(features)` splits, trains both detectors, calibrates and
evaluates them and returns a `RiskModel` holding the better one;
`RiskModel.transform(features)` adds raw_score, risk_score and risk_level.
Models save to and load from the three-table bundle layout.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.detector import train_both
from riskloom.operators.scoring import score_days
from riskloom.sources.bundle import load_bundles, save_bundle


class RiskModel(Model):
    def __init__(self, bundle, metrics=None):
        super().__init__()
        self.bundle = bundle
        self.metrics = list(metrics or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score_days(dataset, self.bundle)

    def save_to(self, spark: SparkSession, folder: str) -> None:
        save_bundle(spark, self.bundle, folder)

    @staticmethod
    def load_from(spark: SparkSession, folder: str) -> "RiskModel":
        bundles = load_bundles(spark, folder)
        if len(bundles) != 1:
            raise ValueError(f"expected one bundle in {folder}, found {len(bundles)}")
        return RiskModel(next(iter(bundles.values())))


class RiskDetector(Estimator):
    """Train an isolation forest and an autoencoder and keep the better one.

    `work_dir` is a folder in shared storage for the persisted features,
    split and training shards.
    """

    def __init__(self, work_dir: str, seed: int = 42, epochs: int = 70):
        super().__init__()
        self.work_dir, self.seed, self.epochs = work_dir, seed, epochs

    def _fit(self, dataset: DataFrame) -> RiskModel:
        result = train_both(dataset.sparkSession, dataset, self.work_dir, seed=self.seed, epochs=self.epochs)
        return RiskModel(result["selected"], result["metrics"])

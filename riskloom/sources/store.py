"""A live store: what the live path adds to the session log, the profiles, the features and the alerts.

The base session log and alert log stay read-only. Everything the live path adds goes to tables beside
them, batch by batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.changes import ChangeLog
from riskloom.sources.schemas import ALERT_LOG, DAILY_PROFILE, FEATURES, SESSION_LOG
from riskloom.sources.tables import list_dirs, path_exists

USER_DAY = ["user_id", "date"]


class VersionedTable:
    """A table written as versions v000001, v000002, ... under one folder; what a stopped run leaves is skipped."""

    def __init__(self, spark: SparkSession, root: str, schema=None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _folders(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root) if d.startswith("v")]

    def versions(self) -> list[str]:
        return [d for d in self._folders() if path_exists(self.spark, f"{self.root}/{d}/_SUCCESS")]

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        r = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return r.parquet(f"{self.root}/{self.versions()[-1]}")

    def write(self, df: DataFrame) -> str:
        number = max((int(d[1:]) for d in self._folders()), default=0) + 1
        path = f"{self.root}/v{number:06d}"
        df.write.mode("errorifexists").parquet(path)
        return path


class LiveStore:
    """Tables that grow by batches; a batch counts, in all tables at once, when it is committed.

    What a stopped run has written stays invisible, also to the runs after it, so a rerun appends
    nothing twice. Daily profiles and features hold one row per user and day, and a batch writes only
    the rows that it changes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._profiles = ChangeLog(spark, f"{self.root}/profiles", DAILY_PROFILE, USER_DAY)
        self._features = ChangeLog(spark, f"{self.root}/features", FEATURES, USER_DAY)

    def begin(self) -> str:
        """The folder of a new batch, numbered above all others, complete or not."""
        numbers = [self._number(b) for b in list_dirs(self.spark, f"{self.root}/batches")]
        folder = f"{self.root}/batches/{max(numbers, default=-1) + 1:012d}-{uuid.uuid4().hex}"
        jvm_fs, path = self._file(folder)
        jvm_fs.mkdirs(path)
        return folder

    @staticmethod
    def _number(batch: str) -> int:
        return int(batch.rsplit("/", 1)[-1].split("-")[0])

    def _file(self, path: str):
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def append(self, batch: str, name: str, df: DataFrame) -> DataFrame:
        """Write rows of one table in a batch and return them as written."""
        df.write.parquet(f"{batch}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{batch}/{name}")

    def change_profiles(self, batch: str, rows: DataFrame) -> DataFrame:
        """Write the profiles of user-days that a batch changes and return them as written."""
        return self._profiles.write(self._number(batch), rows)

    def change_features(self, batch: str, rows: DataFrame) -> DataFrame:
        """Write the features of user-days that a batch changes and return them as written."""
        return self._features.write(self._number(batch), rows)

    def commit(self, batch: str) -> None:
        """Make a batch count; then merge small batches of profiles and features, which a stop may delay."""
        fs, path = self._file(f"{batch}/COMMITTED")
        fs.create(path).close()
        counted = set(map(self._number, self._committed()))
        for table in (self._profiles, self._features):
            table.merge(self._number(batch), counted)

    def _committed(self) -> list[str]:
        batches = [f"{self.root}/batches/{b}" for b in list_dirs(self.spark, f"{self.root}/batches")]
        return [b for b in batches if path_exists(self.spark, f"{b}/COMMITTED")]

    def read_or_empty(self, name: str, schema) -> DataFrame:
        """The rows of all committed batches."""
        paths = [f"{b}/{name}" for b in self._committed() if path_exists(self.spark, f"{b}/{name}")]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def is_empty(self) -> bool:
        return not self._committed()

    def profiles(self) -> DataFrame:
        return self._profiles.read(counted=set(map(self._number, self._committed())))

    def features(self) -> DataFrame:
        return self._features.read(counted=set(map(self._number, self._committed())))

    def appended_sessions(self) -> DataFrame:
        return self.read_or_empty("appended_sessions", SESSION_LOG)

    def alerts(self) -> DataFrame:
        return self.read_or_empty("alerts", ALERT_LOG)

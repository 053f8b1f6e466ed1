"""Readers and writers for the Parquet tables the engine works on.

Every read declares its schema, so a file with a drifted column type fails
loudly instead of being silently re-typed, and column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.schemas import ALERT_LOG, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read a session log with all its columns, stored as Parquet or as CSV with a header row.

    In CSV the text None means a missing value. `csv_log.read_csv_log` reads CSV logs without row keys.
    """
    if path.rstrip("/").endswith(".csv"):
        return spark.read.schema(TABLE_SCHEMAS["session_log"]).option("header", True).option("nullValue", "None").csv(path)
    return spark.read.schema(TABLE_SCHEMAS["session_log"]).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, in order; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read an alert log; a log that does not exist yet is an empty log."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ALERT_LOG)
    return spark.read.schema(ALERT_LOG).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from the session (`spark.checkpoint.dir`); the engine never
    falls back to a machine-local folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable, pointing at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one run."""
    return f"{work_root(spark)}/riskloom/{label}-{uuid.uuid4().hex[:12]}"


# Bumped whenever what a job writes to its stable folder changes, so a job never
# resumes from state or output written by an older layout.
LAYOUT_VERSION = 4


def stable_work_dir(spark: SparkSession, data_dir: str, label: str) -> str:
    """A folder tied to one input folder, so a rerun resumes or replaces what it wrote."""
    key = uuid.uuid5(uuid.NAMESPACE_URL, f"{data_dir.rstrip('/')}#{LAYOUT_VERSION}").hex[:12]
    return f"{work_root(spark)}/riskloom/{label}-{key}"

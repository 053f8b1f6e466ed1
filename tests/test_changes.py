"""Keyed tables that grow by numbered batches."""

from pyspark.sql.types import LongType, StructField, StructType
from riskloom.sources.store import VersionedTable
from riskloom.sources.tables import list_dirs, new_work_dir

ROWS = StructType([StructField("key", LongType()), StructField("value", LongType())])


def test_a_half_written_version_is_skipped(spark):
    table = VersionedTable(spark, new_work_dir(spark, "test-versions"), ROWS)
    table.write(spark.createDataFrame([(1, 1)], ROWS))
    spark.range(2).write.parquet(f"{table.root}/v000002/_temporary/half")
    assert table.read().first().value == 1
    table.write(spark.createDataFrame([(1, 3)], ROWS))
    assert table.read().first().value == 3 and list_dirs(spark, table.root)[-1] == "v000003"

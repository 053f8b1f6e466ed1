"""The session log as CSV files, for the job that imports such files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import drop_copies
from riskloom.plans import core
from riskloom.sources.csv_log import CSV_COLUMNS
from riskloom.sources.tables import new_work_dir, read_table


def write_session_csv(log: DataFrame, path: str, compression: str | None = None) -> None:
    """One record per session, in the order of ids, the label left out where it is unknown.

    Each file holds a range of ids, and the first begins with the header.
    """
    def field(c):
        text = F.col(c).cast("string")
        if dict(log.dtypes)[c] == "string":
            text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(text, F.lit("None" if c.startswith("file") else ""))

    line = F.concat_ws(",", *[field(c) for c in CSV_COLUMNS[:-1]], F.col(CSV_COLUMNS[-1]).cast("string"))
    rows = drop_copies(log, "session_id").select("session_id", line.alias("value"))
    header = log.sparkSession.createDataFrame([(None, ",".join(CSV_COLUMNS))], rows.schema)
    order = F.asc_nulls_first("session_id")
    rows.unionByName(header).repartitionByRange(order).sortWithinPartitions(order).select("value").write.text(path, compression=compression)


def import_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the session log from CSV files made of it."""
    path = new_work_dir(spark, "session-csv")
    write_session_csv(read_table(spark, data_dir, "session_log"), path, "gzip")
    return core.import_csv_log(spark, path)

"""Reader of session logs kept as CSV without row keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.ordering import running_sums
from riskloom.sources.schemas import SESSION_LOG

CSV_COLUMNS = [f.name for f in SESSION_LOG.fields if f.name not in ("session_id", "ingested_at")]
#: Stands for a field with nothing in it, so that quoted empty text stays text.
NOTHING = "\u0000"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file with their positions, 0 for the header.

    Lines are read in parallel, also from one large file. A line begins a record if the number of
    quotes before it is even; running counts per block of the file tell that and the position.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value"), F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"), F.lit(0).alias("_file"))
    lines = lines.withColumn("_quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    lines = running_sums(lines, "_file", ["_line"], "_block", ["_quotes"], "_upto")
    begins = ((F.col("_upto_quotes") - F.col("_quotes")) % 2 == 0) & (F.col("value") != "")
    lines = running_sums(lines.withColumn("_begins", begins.cast("int")), "_file", ["_line"], "_block", ["_begins"], "_upto")
    position, odd = (F.col("_upto_begins") - 1).alias("position"), F.col("_quotes") % 2 == 1
    record = lambda text: F.regexp_replace(text, r"[\r\n]+\z", "").alias("record")
    # Only records with line breaks in them have lines to put together.
    whole = lines.where((F.col("_begins") == 1) & ~odd).select(position, record(F.col("value")))
    broken = lines.where(((F.col("_upto_quotes") - F.col("_quotes")) % 2 == 1) | odd)
    parts = F.transform(F.sort_array(F.collect_list(F.struct("_block", "_line", "value"))), lambda p: p["value"])
    return whole.unionByName(broken.groupBy(position).agg(record(F.array_join(parts, "\n"))))


def read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """A session log in the usual layout, each record's position as its session_id.

    Records without the last field have no label. Fields that don't fit their type are NULL.
    """
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    options = {"escape": '"', "nullValue": NOTHING, "multiLine": "true", "mode": "PERMISSIVE"}
    records = csv_records(spark, path).where("position > 0")
    fields = records.select(F.col("position").alias("session_id"), F.from_csv("record", schema, options).alias("r"))
    return fields.select("session_id", *[F.col(f"r.{c}").try_cast(SESSION_LOG[c].dataType).alias(c) for c in CSV_COLUMNS],
                         F.lit(None).cast("timestamp_ntz").alias("ingested_at"))

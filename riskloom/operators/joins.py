"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we are willing to ship to every executor as a hash table.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast only when a count proves it is small.

    Larger sides are returned unmarked, so Catalyst and AQE fall back to a
    shuffled join instead of running executors out of memory.
    """
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


def drop_copies(rows: DataFrame, key: str, among: DataFrame | None = None, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row for each value of `key`, where rows with equal keys are copies of each other.

    Keys that come more than once are found first, from the key column alone, and only their rows are
    shuffled; if they are too many to broadcast, all rows are. `among` is a table that has all of the
    rows and is cheaper to read.
    """
    keys = (rows if among is None else among).groupBy(F.col(key).alias("_copied")).agg(F.count(F.lit(1)).alias("_n"))
    copied = keys.where("_n > 1").select("_copied")
    if copied.limit(row_limit + 1).count() > row_limit:
        return rows.dropDuplicates([key])
    same = F.col(key).eqNullSafe(F.col("_copied"))
    once = rows.join(F.broadcast(copied), same, "left_anti")
    return once.unionByName(rows.join(F.broadcast(copied), same, "left_semi").dropDuplicates([key]))

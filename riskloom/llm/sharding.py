"""Sharding by fixed virtual slots.

A record's hash puts it in one of thousands of slots, for ever. Shards own slots by a small map
that is stored in versions. The map is made from the bytes in each slot, so that shards get nearly
equal sizes; when sizes or the number of shards change, an edit moves few slots, and only the
records in those slots have to move.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.sources.store import VersionedTable

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
SLOT_MAP = "slot int, shard int"


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Ids, sizes and slots of all records. Rows repeated exactly share a slot; copies of a text under other ids don't."""
    text = F.col("text").cast("binary")
    return docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_loads(records: DataFrame, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows of every slot, added up before the shuffle."""
    size, rows = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        size[r.virtual_slot], rows[r.virtual_slot] = r["size"], r.n
    return size, rows


def assign(size: np.ndarray, shards: int) -> np.ndarray:
    """A first map: slots from the largest to the smallest, each to the shard with the fewest bytes."""
    owner, load = np.zeros(len(size), np.int64), np.zeros(shards, np.int64)
    for slot in np.argsort(-size, kind="stable"):
        owner[slot] = load.argmin()
        load[owner[slot]] += size[slot]
    return owner


def rebalance(owner: np.ndarray, size: np.ndarray, shards: int, tolerance: float = 0.01) -> np.ndarray:
    """An edited map for new sizes or more shards; slots move from the fullest to the emptiest shard.

    Each move takes the slot that evens the two out best. It ends when the largest difference is
    within the tolerance of the mean, or when no move helps. Slots of removed shards move first.
    """
    owner = owner.copy()
    load = np.bincount(owner, size, max(shards, owner.max() + 1)).astype(np.int64)
    for slot in np.flatnonzero(owner >= shards):
        owner[slot] = load[:shards].argmin()
        load[owner[slot]] += size[slot]
    load = load[:shards]
    while (gap := load.max() - load.min()) > tolerance * load.mean():
        full, empty = load.argmax(), load.argmin()
        own = np.flatnonzero((owner == full) & (size > 0))
        slot = own[np.abs(size[own] - gap / 2).argmin()]
        if size[slot] >= gap:
            break
        owner[slot] = empty
        load[full] -= size[slot]
        load[empty] += size[slot]
    return owner


class SlotMap:
    """The stored versions of a slot-to-shard map."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.table = spark, VersionedTable(spark, root, SLOT_MAP)

    def save(self, owner: np.ndarray) -> None:
        rows = [(slot, int(shard)) for slot, shard in enumerate(owner)]
        self.table.write(self.spark.createDataFrame(rows, SLOT_MAP).coalesce(1))

    def load(self) -> np.ndarray:
        """The newest version."""
        return np.array([r.shard for r in self.table.read().orderBy("slot").collect()])


def place(records: DataFrame, owner: np.ndarray, rows: np.ndarray) -> DataFrame:
    """Add each record's shard and its place there, counted from 0 without gaps.

    A shard's places run through its slots; only records of one slot are numbered together.
    """
    before = np.zeros(len(owner), np.int64)
    for shard in np.unique(owner):
        own = np.flatnonzero(owner == shard)
        before[own] = np.cumsum(rows[own]) - rows[own]
    lookup = records.sparkSession.createDataFrame(
        list(zip(range(len(owner)), owner.tolist(), before.tolist(), strict=True)), "virtual_slot int, shard int, before long")
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return records.withColumn("number", number).join(F.broadcast(lookup), "virtual_slot").withColumn(
        "slot", F.col("before") + F.col("number") - 1).drop("before", "number")


def shard_by_bytes(docs: DataFrame, shards: int, root: str) -> DataFrame:
    """One row per record with its shard; shards get nearly equal bytes. The map is stored below `root`.

    A stored map is edited where sizes have changed, so that most records stay where they are. A
    null text has no bytes. law names what holds; grown_shard would be a record's place with one
    more shard if its id alone decided, and is null.
    """
    records = with_slots(docs)
    size, rows = slot_loads(records)
    stored = SlotMap(docs.sparkSession, root)
    stored.save(rebalance(stored.load(), size, shards) if stored.table.exists() else assign(size, shards))
    return place(records, stored.load(), rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")

"""The text tables the operators of this package read."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of documents, benchmark, labels, pages or embeddings below `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int):
    """The fold of a row: crc32 of its key as text, modulo `folds` (a null key is in fold 0)."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Rows that come back from Python at once where each of them is a large array.
SLICE_ROWS = 500


def row_slices(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in order, in series of bounded length."""
    for rows in series:
        for at in range(0, len(rows), SLICE_ROWS):
            yield rows.iloc[at:at + SLICE_ROWS]


#: Labelled rows that a classifier learns from at most; its fit doesn't gain from more.
TRAINING_ROWS = 20_000


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with their label (0 or 1), for at most `rows` labelled documents outside fold 0 of 5.

    The rows are those with the smallest hashed ids, so the sample is the same in every run. A
    document labelled twice counts with its higher label. The labels are few enough to broadcast,
    so no text is shuffled.
    """
    known = labels.where((fold("doc_id", 5) != 0) & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

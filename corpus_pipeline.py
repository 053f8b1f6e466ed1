"""From raw documents to token ids, in stages that each work on what the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import byte_bpe, decontamination, near_duplicates, quality, toxicity
from riskloom.llm.tables import read
from riskloom.sources.tables import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.remove_toxic(docs, read(spark, data_dir, "labels"))


def drop_bad_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids in place of their text, which decoding gives back."""
    return byte_bpe.encode(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written below the shared work folder."""
    docs = read(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The package's jobs over the text tables below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (byte_bpe, decontamination, language, near_duplicates, neighbours, quality, sharding,
                          source_divergence, toxicity, url_rules, vector_links, web_archives)
from riskloom.llm.tables import read
from riskloom.sources.tables import new_work_dir

SHARDS = 40
#: Which sites' pages to take.
SITE_RULES = """
VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
       ('allow', 'com', '/fr/'), ('block', 'com', '/de/') AS rules(verdict, host, path)
"""
#: Words in host names of sites that sell, bet, track or spam.
BLOCKED_WORDS = """
VALUES ('ads'), ('adult'), ('bet'), ('bets'), ('betting'), ('casino'), ('pills'), ('poker'), ('porn'), ('spam'),
       ('tracker'), ('viagra'), ('xxx') AS words(word)
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(read(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives without repeated payloads, read them back and list their records."""
    path = new_work_dir(spark, "archives")
    web_archives.write_archives(web_archives.resolve(read(spark, data_dir, "pages")), path)
    return web_archives.record_report(web_archives.read_archives(spark, path))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages."""
    return decontamination.contamination_report(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality.quality_report(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with nearly equal bytes in each."""
    return sharding.shard_by_bytes(read(spark, data_dir, "documents"), SHARDS, new_work_dir(spark, "slot-map"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site rule and verdict for every page's URL; without a site rule, blocked words in the host decide."""
    words = url_rules.word_rules(spark.sql(f"SELECT 'block' AS verdict, word FROM {BLOCKED_WORDS}"))
    rules = url_rules.site_rules(spark.sql(f"SELECT * FROM {SITE_RULES}")).union(words)
    return url_rules.judge(read(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the bytes that they decode to."""
    return byte_bpe.round_trip_digests(read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity.toxicity_report(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.language_report(read(spark, data_dir, "documents"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the words by which each stands out."""
    return source_divergence.divergence_report(read(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near duplicates of every vector within its label, and which vector of each group to keep."""
    return vector_links.vector_links(read(spark, data_dir, "embeddings"))

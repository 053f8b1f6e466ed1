"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

Texts are cut into chunks that overlap, and each chunk is split into pre-tokens by itself. Two
neighbours agree again from the first boundary that both find in their overlap; there the chunks are
stitched, and the pieces between such places are encoded one by one. The chunks of a very long text
are spread over many tasks; those of other texts stay in theirs. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.tables import free_name, row_slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Characters in a chunk, and further ones that it shares with the next.
CHUNK, OVERLAP = 4_000, 200
#: A text of more characters is spread over tasks.
SPREAD = 200_000


class Vocabulary:
    """Token bytes and their ids; the encoder is built where it is first used."""

    def __init__(self, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encoder = None

    def __getstate__(self):
        return {"ranks": self.ranks, "_encoder": None}

    @property
    def encoder(self):
        if self._encoder is None:
            import tiktoken
            self._encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self._encoder


def share(spark: SparkSession, path: str | None = None):
    """The vocabulary of a rank file, sent to every executor once."""
    return spark.sparkContext.broadcast(Vocabulary(path))


def shared_ends(body: str, size: int, overlap: int) -> tuple[list[int], list[int]]:
    """Where pre-tokens of a chunk end in its overlaps with the chunk before and the next one.

    Only ends behind a character that is no white space count: there the split of what lies before
    does not depend on what follows the place. Places count from the start of each overlap.
    """
    ends = list(accumulate(map(len, regex.findall(PATTERN, body))))  # pre-tokens leave no gaps
    sure = lambda at: at < len(body) and not body[at - 1].isspace()
    left, right = ends[:bisect_right(ends, overlap)], ends[bisect_left(ends, size):]
    return list(filter(sure, left)), [at - size for at in right if sure(at)]


def stitched(text: str, size: int, overlap: int) -> Iterator[str]:
    """The pieces of a text between the places where its chunks are stitched."""
    begin, known = 0, None
    for at in range(0, len(text), size) if len(text) > size else ():
        left, right = shared_ends(text[at:at + size + overlap], size, overlap)
        if known is not None:
            agreed = min(known.intersection(left), default=None)
            if agreed is None:  # boundaries behind a failed stitch are not known to be right
                break
            yield text[begin:at + agreed]
            begin = at + agreed
        known = set(right)
    yield text[begin:]


def _encoder(vocabulary, size: int | None = None, overlap: int = 0):
    """Token ids of whole pieces, or with a chunk size those of texts that are cut and stitched first."""
    @F.pandas_udf("array<int>")
    def encode(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = vocabulary.value.encoder

        def ids(text):
            pieces = [text] if size is None else stitched(text, size, overlap)
            return np.concatenate([encoder.encode_to_numpy(p) for p in pieces]).astype("int32")

        for texts in row_slices(series):
            yield pd.Series([ids(t) if t else [] for t in texts], dtype=object)

    return encode.asNondeterministic()


def _chunks(size: int, overlap: int):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, text in zip(frame.key, frame.text, strict=True):
                for no, at in enumerate(range(0, len(text), size)):
                    yield pd.DataFrame({"key": [key], "no": [no], "body": [text[at:at + size + overlap]]})

    return cut


def _boundaries(size: int, overlap: int):
    @F.pandas_udf("struct<left:array<int>,right:array<int>>")
    def find(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared_ends(body, size, overlap) for body in bodies], columns=["left", "right"])

    return find


def _encode_long(texts: DataFrame, vocabulary, size: int, overlap: int) -> DataFrame:
    """The ids of each distinct text by its digest; texts has the columns key and text."""
    chunks = texts.dropDuplicates(["key"]).mapInPandas(_chunks(size, overlap), "key string, no int, body string")
    chunks = chunks.repartition("key", "no").withColumn("ends", _boundaries(size, overlap)(F.col("body")))
    in_order = Window.partitionBy("key").orderBy("no")
    start = F.array_min(F.array_intersect(F.col("ends").left, F.lag(F.col("ends").right).over(in_order)))
    chunks = chunks.withColumn("start", F.when(F.col("no") == 0, 0).otherwise(start))
    # Boundaries behind a failed stitch are not known to be right: the rest of that text is one piece.
    stitched = F.min(F.col("start").isNotNull()).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    chunks = chunks.withColumn("start", F.when(stitched, F.col("start")))
    begin = F.coalesce("start", F.lit(0))
    end = size + F.coalesce(F.lead("start").over(in_order), F.lit(0))
    pieces = chunks.select("key", F.count("start").over(in_order).alias("piece"), "no",
                           F.substring(F.col("body"), begin + 1, end - begin).alias("body"))
    pieces = pieces.repartition("key", "piece").groupBy("key", "piece").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("no", "body"))), lambda x: x.body), "").alias("body"))
    coded = pieces.select("key", "piece", _encoder(vocabulary)(F.col("body")).alias("ids"))
    parts = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    return coded.groupBy("key").agg(F.flatten(F.transform(parts, lambda x: x.ids)).alias("ids"))


def encode(docs: DataFrame, text_col: str = "text", to: str = "token_ids", ranks: str | None = None,
           chunk: int = CHUNK, overlap: int = OVERLAP, spread: int = SPREAD) -> DataFrame:
    """Add the token ids of every whole text, as an array column `to` (an older column of that name goes).

    The ids are those that a byte-level BPE encoder without special tokens gives for the text in
    one go. A null or empty text has no tokens. ranks is the path of a rank file.
    """
    vocabulary = share(docs.sparkSession, ranks)
    docs = docs.drop(to) if to != text_col else docs
    is_long = F.coalesce(F.length(text_col) > spread, F.lit(False))
    short = docs.where(~is_long).withColumn(to, _encoder(vocabulary, chunk, overlap)(F.col(text_col)))
    key = free_name(docs, "text_digest")
    long = docs.where(is_long).withColumn(key, F.sha2(F.col(text_col).cast("binary"), 256))
    coded = _encode_long(long.select(F.col(key).alias("key"), F.col(text_col).alias("text")), vocabulary, chunk, overlap)
    coded = coded.select(F.col("key").alias(key), F.col("ids").alias(to))
    return short.unionByName(long.join(coded, key).drop(key))


def decode(docs: DataFrame, ids_col: str = "token_ids", to: str = "decoded", ranks: str | None = None) -> DataFrame:
    """Add the bytes that the ids stand for; null ids give no bytes, an unknown id fails."""
    vocabulary = share(docs.sparkSession, ranks)

    @F.pandas_udf("binary")
    def joined(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = vocabulary.value.encoder
        for column in row_slices(series):
            yield pd.Series([b"" if ids is None else encoder.decode_bytes(ids.tolist()) for ids in column], dtype=object)

    return docs.withColumn(to, joined.asNondeterministic()(F.col(ids_col)))


def round_trip_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """One row per document: its number of tokens and digests of the ids and of the decoded bytes."""
    coded = decode(encode(docs.select("doc_id", "text"), ranks=ranks).drop("text"), ranks=ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Web archives (WARC) without repeated payloads: writing, reading and resolving revisits.

Ids of records with equal payloads meet by their digest: the first keeps the payload as a response,
the others become revisit records that refer to it. The pages themselves are joined with that once, by id. Archives are written by Spark's text writer, as
every WARC record ends with the same two line ends, and read back whole files at a time, which
the writer keeps small.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import ensure_checkpoint_dir

#: Smaller payloads are stored again: a revisit record would not be shorter.
LEAST_BYTES = 100
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_A_FILE = 5_000
RECORD_ID = "urn:page:"
HEADERS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "declared_digest string, payload binary")


def resolve(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Pages (page_id, url, html) with their payload's digest, record type and the page they revisit.

    Of pages with equal payloads of at least `least_bytes` bytes the one with the smallest page_id
    is the response (so are rows that repeat it); all smaller payloads are responses. A null html
    is an empty payload. A page without an id is never referred to, but may revisit.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    heads = pages.where(F.octet_length("html") >= least_bytes).select(F.col("page_id").alias("id"), F.col("digest").alias("same")).distinct()
    first = heads.groupBy("same").agg(F.min("id").alias("refers_to")).where("refers_to is not null")
    revisits = heads.join(first, "same").where(~F.col("id").eqNullSafe(F.col("refers_to")))
    found = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")), "left")
    kind = F.when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    return found.select("page_id", "url", "html", "digest", kind.alias("record_type"), "refers_to")


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write each page as one record with fresh headers; revisits hold no payload."""
    response = F.col("record_type") == "response"
    body = F.coalesce("html", F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length(body).cast("string"), F.lit(END + END))
    block = F.when(response, F.concat(http, body)).otherwise(http)
    name = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    headers = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": name("page_id"),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace(F.col("url"), r"[\r\n]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(~response, F.lit(PROFILE)),
        "WARC-Refers-To": F.when(~response, name("refers_to")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{k}: "), v) for k, v in headers.items()]  # concat_ws leaves out null headers
    record = F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines), F.lit(END + END), block)
    resolved.select(record.alias("value")).write.option("lineSep", END + END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_A_FILE).text(path)


def parse(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive; payloads are the bodies of HTTP messages."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        block = stream.read(int(head.get("content-length", 0)))
        payload = block
        if head.get("content-type", "").startswith("application/http"):
            payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1] if b"\n" in block else b""
        yield (head.get("warc-record-id", "").strip("<>"), head.get("warc-type"), head.get("warc-target-uri"),
               head.get("warc-refers-to", "").strip("<>") or None, head.get("warc-payload-digest"), payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below a path, compressed or not."""
    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in HEADERS.split(", ")]
        for frame in frames:
            for content in frame.content:
                stream = io.BytesIO(content)
                rows = []
                for row in parse(gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream):
                    rows.append(row)
                    if len(rows) == 200:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInPandas(records, HEADERS)


def record_report(archived: DataFrame) -> DataFrame:
    """One row per record, with the size and digest of its full payload.

    A revisit's payload is that of the response it refers to; both are null if that is missing.
    """
    ensure_checkpoint_dir(archived.sparkSession)
    records = archived.select("record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
                              F.sha2("payload", 256).alias("digest")).checkpoint()
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    originals = records.where("record_type = 'response'").join(
        records.select("refers_to").where("refers_to is not null").distinct().withColumnRenamed("refers_to", "record_id"), "record_id", "left_semi")
    originals = originals.groupBy("record_id").agg(F.min("bytes").alias("full_bytes"), F.min("digest").alias("full_digest"))
    revisit = F.col("record_type") == "revisit"
    joined = records.join(originals.withColumnRenamed("record_id", "refers_to"), "refers_to", "left")
    return joined.select(page(F.col("record_id")).alias("page_id"),
                         F.when(revisit, F.col("full_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
                         F.when(revisit, F.col("full_digest")).otherwise(F.col("digest")).alias("payload_digest"),
                         "record_type", page(F.col("refers_to")).alias("refers_to"))

"""How the sources of each language differ in the words that they use.

Executors split texts into terms and count them with Arrow's compute functions, one small table of
counts for each slice of texts. Spark adds the counts up by language and term, so that a frequent
word is a few rows, however many texts hold it. Each partition of the merged terms is then a
columnar shard: a matrix of terms by sources in which all divergences are computed together, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.sources.tables import ensure_checkpoint_dir

#: What separates terms once A-Z are lower-cased: all of ASCII but letters.
SEPARATORS = r"[\x00-\x60\x7B-\x7F]+"
#: Documents of a language that must hold a term for it to count.
DOCUMENTS = 10
#: Terms listed for a source at most; a feature of the report.
LISTED = 10
#: Shares count billionths, three digits in each of so many steps.
UNIT_STEPS = 3
SLICE_BYTES, HELD_ROWS, CELLS = 4 << 20, 200_000, 1 << 20
KEYS = ["lang", "source", "term"]
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
FOUND = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of about SLICE_BYTES together; a longer text is alone."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    first, base = 0, 0
    while first < len(ends):
        last = max(int(np.searchsorted(ends, base + SLICE_BYTES, "right")), first + 1)
        yield batch.slice(first, last - first)
        first, base = last, ends[last - 1]


def _terms(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences of every term, and documents that hold it, by language and source.

    The empty term, without occurrences, stands for the group itself, which may have no terms.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), pattern=SEPARATORS)
    words = pc.list_flatten(parts).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(parts), "word": words.indices})
    found = found.group_by(["row", "word"], use_threads=False).aggregate([([], "count_all")])
    table = pa.table({"lang": batch.column("lang").take(found["row"]), "source": batch.column("source").take(found["row"]),
                      "term": words.dictionary.take(found["word"]), "n": found["count_all"]})
    table = table.filter(pc.not_equal(table["term"], ""))
    table = table.append_column("docs", pa.array(np.ones(len(table), np.int64)))
    none = pa.array(np.zeros(len(batch), np.int64))
    groups = pa.table([batch.column("lang"), batch.column("source"), pa.array([""] * len(batch)), none, none], schema=COUNTS)
    return _merged([table.cast(COUNTS), groups])


def _merged(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*KEYS, "n_sum", "docs_sum"]).rename_columns(COUNTS.names)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for part in _slices(batch):
            held.append(_terms(part))
            if sum(map(len, held)) > HELD_ROWS:
                held = [_merged(held)]
                if len(held[0]) > HELD_ROWS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """One row per language and term: sources (a list of source and n) and docs, the documents that hold it.

    Null texts, languages and sources count as empty ones. The row of the empty term lists all
    sources of a language. Rows are placed by language and term once, for both sums.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    sums = counts.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return sums.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("docs").alias("docs"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / total) by long division, three digits a step, so that nothing overflows."""
    whole, rest = np.divmod(count + 2, total)
    for _ in range(UNIT_STEPS):
        step, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + step
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Language:
    """The sources of a language and how many occurrences of kept terms each has."""

    def __init__(self, sources: list[str], totals: list[int], terms: int):
        self.sources, self.place = sources, {s: i for i, s in enumerate(sources)}
        # One more column stands for the language as a whole.
        self.totals = np.array([*totals, sum(totals)], np.int64) + 2 * terms

    def matrix(self, sources: list[list[dict]]) -> np.ndarray:
        counts = np.zeros((len(sources), len(self.totals)), np.int64)
        for row, found in enumerate(sources):
            counts[row, [self.place[s["source"]] for s in found]] = [s["n"] for s in found]
        counts[:, -1] = counts.sum(axis=1)
        return counts


def _languages(terms: DataFrame) -> dict[str, Language]:
    """All languages by name. This is one number for each source, where the report has a row for each pair of them."""
    each = terms.select("lang", "term", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    kept = {r.lang: r.n for r in terms.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("n")).collect()}
    found: dict[str, list] = {lang: [] for lang in kept}
    for r in each.collect():
        found[r.lang].append((r.source, r.n))
    return {lang: Language(*map(list, zip(*sorted(rows), strict=True)), kept[lang]) for lang, rows in found.items()}


def _compare(languages):
    """Divergences of the terms of one shard: partial sums for pairs of sources, and each source's foremost terms."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = languages.value[lang]
                n = len(own.sources)
                total = sums.setdefault(lang, np.zeros((n, n), np.int64))
                rows = batch.filter(pc.and_(pc.equal(batch.column("lang"), lang), pc.not_equal(batch.column("term"), "")))
                step = max(CELLS // n, 1)
                for part in (rows.slice(at, step) for at in range(0, len(rows), step)):
                    counts = own.matrix(part.column("sources").to_pylist())
                    p = shares(counts, own.totals)
                    for i in range(n):
                        total[i, i + 1:] += divergence(p[:, i + 1:n], p[:, i:i + 1]).sum(axis=0)
                        more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > p[:, -1]))
                        yield from _foremost(lang, own.sources[i], part.column("term").take(pa.array(more)),
                                             divergence(p[more, i], p[more, -1]))
        for lang, total in sums.items():
            names = languages.value[lang].sources
            total += total.T
            for i, source in enumerate(names):
                others = [s for s in names if s != source]
                yield _rows(lang, source, "pair", pa.array(others, pa.string()), np.delete(total[i], i))
    return compare


def _rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([x] * len(items), pa.string()) for x in (lang, source, part)]
    return pa.record_batch([*same, items, pa.array(values)], schema=FOUND)


def _foremost(lang: str, source: str, terms: pa.Array, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = _rows(lang, source, "term", terms, values)
    yield rows.take(pc.sort_indices(rows, sort_keys=[("value", "descending"), ("item", "ascending")])[:LISTED])


def divergence_report(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """How far each source is from the others of its language, and by which terms it stands out.

    A term is a run of letters (ASCII letters in lower case, and all characters beyond ASCII) that at
    least `documents` documents of the language hold. A source's share of a term is
    p = 1 + floor(10^9 (count + 2) / (N + 2 V)), with N its occurrences of all V terms; two shares
    diverge by floor((p - q)^2 / (p + q)). Columns: lang, source, part, item, value, rank. In part
    `pair`, item is another source and value the sum over all terms. In part `term`, item is one of the
    ten terms that diverge most from the whole language among those that the source uses more. Ranks go
    by falling value, then by item. Null texts, languages and sources count as empty ones; repeated
    rows count each. A language of one source has no pairs, and an empty table has no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    terms = term_counts(docs).where((F.col("docs") >= documents) | (F.col("term") == "")).checkpoint()
    languages = docs.sparkSession.sparkContext.broadcast(_languages(terms))
    found = terms.select("lang", "term", "sources").mapInArrow(_compare(languages), "lang string, source string, part string, item string, value long")
    group = ["lang", "source", "part"]
    found = found.groupBy(*group, "item").agg(F.sum("value").alias("value"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= LISTED))

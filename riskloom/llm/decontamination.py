"""Finding and removing documents that repeat passages of a benchmark, by suffix arrays.

Every task builds suffix arrays over the words of the documents it holds and binary-searches each
suffix of every benchmark item in them, cut to the window length. That finds all places where a
window of an item occurs verbatim, and from neighbouring windows the longest match of each item.
Suffixes that leave the benchmark's vocabulary within the first window cannot match and are not
sorted, which keeps the arrays small. No document moves between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import free_name
from riskloom.llm.words import slices, word_hashes

WINDOW = 13
#: Benchmark text searched at once; a larger benchmark is searched in several passes over the documents.
BLOCK_MB = 8
#: Suffixes of the benchmark that are written out as keys at once.
KEYS = 1 << 18
RESULT = ("n_words long, hits array<struct<word:int,length:int>>, "
          "matches array<struct<item_id:string,word:int,length:int>>")


class Suffixes:
    """The benchmark's suffixes, cut to one window, each once, with the items that hold them.

    Items with the same words are one, with all their ids. Suffixes are kept as places in the words.
    """

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int = WINDOW):
        hashes, offsets = word_hashes(texts) if texts else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
        same = {}
        for i, (begin, end) in zip(item_ids, pairwise(offsets.tolist()), strict=True):
            if end > begin:
                same.setdefault(hashes[begin:end].tobytes(), []).append(i)
        self.item_ids = list(same.values())
        hashes = np.frombuffer(b"".join(same), np.uint64)
        sizes = np.array([len(k) // 8 for k in same], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.vocabulary = np.unique(hashes)
        self.words = word = np.searchsorted(self.vocabulary, hashes).astype(np.uint32) + np.uint32(1)
        self.by_length = {}
        for length in sorted({min(n, window) for n in sizes.tolist()}):
            items = np.flatnonzero(sizes >= window if length == window else sizes == length)
            made = sizes[items] - length + 1
            item = np.repeat(items, made)
            at = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
            place = offsets[item] + at
            key = suffix_keys(word, place, length)
            order = np.argsort(key, kind="stable")
            key = key[order]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            self.by_length[length] = tuple(x.astype(np.uint32) for x in (
                place[order[first]], np.append(first, len(key)), item[order], at[order], np.unique(word[place])))


def suffix_keys(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The first `length` words of each suffix as one byte string that sorts as the words do."""
    out = np.empty((len(at), length), ">u4")
    for j in range(length):
        out[:, j] = words[at + j]
    return out.view(f"S{4 * length}").ravel()


def runs_left(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on are all inside, within its text."""
    ends = np.zeros(len(inside) + 1, bool)
    ends[offsets] = True
    stop = np.flatnonzero(ends[1:] | ~inside)
    first = np.searchsorted(stop, np.arange(len(inside)))
    return stop[first] - np.arange(len(inside)) + inside[stop[first]]


def search(suffixes: Suffixes, texts: list[str | None]) -> list[tuple]:
    """For each text: its number of words, the hit word spans, and each found item's longest match."""
    hashes, offsets = word_hashes(texts)
    result = [(n, [], []) for n in np.diff(offsets).tolist()]
    if not len(hashes) or not len(suffixes.vocabulary):
        return result
    near = np.minimum(np.searchsorted(suffixes.vocabulary, hashes), len(suffixes.vocabulary) - 1)
    inside = suffixes.vocabulary[near] == hashes
    words = np.where(inside, near + 1, 0).astype(np.uint32)
    left = runs_left(inside, offsets)
    hit = np.zeros(len(words) + 1, np.int64)
    found = []
    for length, (starts, members, item, place, firsts) in suffixes.by_length.items():
        at = np.flatnonzero(left >= length)
        at = at[np.isin(words[at], firsts)]
        if not len(at):
            continue
        array = suffix_keys(words, at, length)
        order = np.argsort(array, kind="stable")
        array, at = array[order], at[order]
        for first in range(0, len(starts), KEYS):
            keys = suffix_keys(suffixes.words, starts[first:first + KEYS], length)
            low, high = np.searchsorted(array, keys), np.searchsorted(array, keys, "right")
            for k in np.flatnonzero(high > low):
                where = at[low[k]:high[k]]
                np.add.at(hit, where, 1)
                np.add.at(hit, where + length, -1)
                m = slice(members[first + k], members[first + k + 1])
                pairs = np.empty((len(where), m.stop - m.start, 4), np.int64)
                pairs[:, :, 0], pairs[:, :, 1] = item[m], where[:, None] - place[m]
                pairs[:, :, 2], pairs[:, :, 3] = where[:, None], length
                found.append(pairs.reshape(-1, 4))
    if not found:
        return result
    covered = np.concatenate([[0], np.cumsum(hit)[:-1] > 0, [0]]).astype(np.int8)
    covered_text = np.searchsorted(offsets, np.arange(len(words)), "right") - 1
    change = np.diff(covered)
    change_text = np.concatenate([[0], np.flatnonzero(np.diff(covered_text)) + 1])
    begin = np.union1d(np.flatnonzero(change == 1), change_text[covered[change_text + 1] > 0])
    end = np.union1d(np.flatnonzero(change == -1), change_text[(change_text > 0) & (covered[change_text] > 0)])
    for b, e in zip(begin.tolist(), end.tolist(), strict=True):
        t = covered_text[b]
        result[t][1].append((b - int(offsets[t]), e - b))
    longest(np.concatenate(found), covered_text, offsets, suffixes.item_ids, result)
    return result


def longest(found: np.ndarray, text_of: np.ndarray, offsets: np.ndarray, item_ids: list[list[str]],
            result: list[tuple]) -> None:
    """Join windows that follow each other in both item and text, and keep each item's longest match."""
    text = text_of[found[:, 2]]
    found = found[order := np.lexsort((found[:, 2], found[:, 1], found[:, 0], text))]
    text = text[order]
    new = np.ones(len(found), bool)
    new[1:] = ((text[1:] != text[:-1]) | (found[1:, :2] != found[:-1, :2]).any(axis=1)
               | (found[1:, 2] != found[:-1, 2] + 1))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found)) - 1
    size = found[last, 2] + found[last, 3] - found[first, 2]
    best = {}
    for t, i, p, n in zip(text[first].tolist(), found[first, 0].tolist(), found[first, 2].tolist(), size.tolist(),
                          strict=True):
        best[t, i] = min((-n, p), best.get((t, i), (0, 0)))
    by_id = {}
    for (t, i), match in best.items():
        for name in item_ids[i]:
            by_id[t, name] = min(match, by_id.get((t, name), match))
    for (t, name), (n, p) in sorted(by_id.items()):
        result[t][2].append((name, p - int(offsets[t]), -n))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Suffixes]:
    """The benchmark in parts of bounded size."""
    items = benchmark.select(F.col(id_col).cast("string").alias("i"), F.col(text_col).alias("t")).where("i is not null")
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    parts = 1 + size // (BLOCK_MB << 20)
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(parts)) == k).collect()
        yield Suffixes([r.i for r in rows], [r.t for r in rows])


def _searcher(suffixes):
    @F.pandas_udf(RESULT)
    def matched(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            texts = texts.tolist()
            rows = [r for a, b in slices(texts) for r in search(suffixes.value, texts[a:b])]
            yield pd.DataFrame(rows, columns=["n_words", "hits", "matches"])

    return matched.asNondeterministic()


def find_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", to: str = "benchmark_matches") -> DataFrame:
    """Add a struct column with the words, hit spans and longest matches of every document.

    n_words counts the words. hits are the maximal spans of words that lie in an occurrence of a
    window: 13 consecutive words of an item, or all words of a shorter item. matches has, for each
    item with an occurring window, the place and length of its longest verbatim match (ties: the
    first place). A null or empty text has no words and no hits; items without words or without an
    id match nothing; repeated items with one id count as one.
    """
    columns = []
    out = docs
    for block in _blocks(benchmark, item_col, item_text_col):
        columns.append(free_name(out, f"{to}_{len(columns)}"))
        out = out.withColumn(columns[-1], _searcher(docs.sparkSession.sparkContext.broadcast(block))(F.col(text_col)))
    if len(columns) == 1:
        return out.withColumn(to, F.col(columns[0])).drop(columns[0])
    spans = F.array_sort(F.flatten(F.array(*[F.col(c).hits for c in columns])))
    merged = F.struct(F.col(columns[0]).n_words.alias("n_words"), _merge_spans(spans).alias("hits"),
                      F.flatten(F.array(*[F.col(c).matches for c in columns])).alias("matches"))
    return out.withColumn(to, merged).drop(*columns)


def _merge_spans(spans):
    """Cut sorted spans so that no word is in two of them."""
    state = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<word:int,length:int>>").alias("out"))

    def add(s, x):
        start = F.greatest(s.end, x.word)
        end = x.word + x.length
        return F.struct(F.greatest(s.end, end).alias("end"),
                        F.when(end > start, F.concat(s.out, F.array(F.struct(start.alias("word"),
                                                                             (end - start).alias("length")))))
                        .otherwise(s.out).alias("out"))

    return F.aggregate(spans, state, add, lambda s: s.out)


def hit_words(matches):
    """The number of words inside the hit spans of a find_matches column."""
    return F.aggregate(matches.hits, F.lit(0).cast("long"), lambda s, x: s + x.length)


def is_contaminated(matches):
    """True where at least one word in twenty, and at least one, is hit."""
    return (hit_words(matches) > 0) & (20 * hit_words(matches) >= matches.n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than one word in twenty repeats a benchmark passage, unchanged."""
    col = free_name(docs, "benchmark_matches")
    found = find_matches(docs, benchmark, to=col)
    return found.where(~is_contaminated(F.col(col))).select(docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, hit words, found items and whether it is contaminated."""
    m = F.col("found")
    ids = F.array_sort(F.array_distinct(F.transform(m.matches, lambda x: x.item_id)))
    found = find_matches(docs.select("doc_id", "text"), benchmark, to="found")
    return found.select("doc_id", m.n_words.alias("n_words"), hit_words(m).alias("n_hit"),
                        F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(m).alias("contaminated"),
                        F.array_max(F.transform(m.matches, lambda x: x.length)).alias("longest_match"))

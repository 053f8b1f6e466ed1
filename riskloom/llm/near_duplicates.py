"""Near-duplicate documents by weighted MinHash over TF-IDF word shingles.

Equal texts are one node. Each text's five-word shingles weigh by how often the text repeats them
and how rare they are in the corpus. Improved consistent weighted sampling draws signatures that
agree as often as two texts are similar; texts that agree on a band of them meet in a bucket. All
signatures of a bucket are compared, and texts with enough equal draws form clusters, directly or
over others. Each cluster's texts are then brought together once, and pairs that aren't of one class
yet are verified by their weighted Jaccard similarity.

Buckets and clusters are dealt into parts of bounded size. A few texts are in all parts of theirs, so
that most of a large family becomes one class at once; only texts that are not in the largest class
then meet all other parts. Tasks return the links that join classes, at most one for each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.tables import free_name
from riskloom.llm.words import mix, shingles, slices, word_hashes
from riskloom.operators.joins import bounded_broadcast
from riskloom.sources.tables import ensure_checkpoint_dir

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 16, 3
#: Signatures, and texts, that are compared in one task as one part of their bucket or cluster, about.
SIGNATURES, TEXTS = 4_000, 1_000
#: Members of a large bucket or cluster that are in all of its parts, about.
HUBS = 16
#: Draws on which two signatures must agree before their texts are compared. Of pairs with a
#: similarity of 0.8, which agree on 38 of 48 on average, 1 in 10,000 agrees on fewer.
AGREEING = 27
#: Counters of the document frequencies. Shingles share them, so all that are rarer than a text's
#: shingles divided by this number look equally rare.
COUNTERS = 1 << 18
#: The rarest shingle weighs this much more than one in every document. A large family of near
#: copies makes its own shingles frequent; a stronger weight would hide the family.
RARITY = 0.25
#: Signature draws come from a pool of so many random triples; weights are rounded to steps of their logarithm.
POOL, STEP, LEVELS = 1 << 16, 0.125, 40
U = np.uint64
LOW = U((1 << 44) - 1)


def weighted_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in order (44-bit), their repetitions, and where each text's begin."""
    found, offsets = shingles(*word_hashes(texts), SHINGLE)
    text = np.repeat(np.arange(len(texts), dtype=U), np.diff(offsets))
    key = np.sort(text << U(44) | found >> U(20))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    unique = key[first]
    times = np.diff(np.append(first, len(key)))
    return unique & LOW, times, np.searchsorted(unique, np.arange(len(texts) + 1, dtype=U) << U(44))


class Rarity:
    """Weights of shingles by how many documents hold them."""

    def __init__(self, documents: int, counters: np.ndarray):
        share = np.clip(counters / max(documents, 1), 1 / max(documents, 2), 1)
        self.weight = (1 + RARITY * np.log(share) / np.log(1 / max(documents, 2))).astype(np.float32)

    def weights(self, found: np.ndarray, times: np.ndarray) -> np.ndarray:
        return (1 + np.log(times)) * self.weight[found & U(COUNTERS - 1)]


def count_documents(docs: DataFrame, text_col: str = "text") -> Rarity:
    """Count the documents that hold each shingle, in a fixed number of counters."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(COUNTERS + 1, np.int64), 0
        for frame in frames:
            texts = frame.text.tolist()
            for a, b in slices(texts):
                total[:-1] += np.bincount(weighted_shingles(texts[a:b])[0] & U(COUNTERS - 1), minlength=COUNTERS)
            total[-1] += len(texts)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"counter": at, "n": total[at]})

    texts = docs.select(F.col(text_col).alias("text"))
    sums = texts.mapInPandas(counted, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counters = np.zeros(COUNTERS + 1)
    counters[sums.counter] = sums.n
    return Rarity(int(counters[-1]), counters[:-1])


class Sampler:
    """Consistent weighted samples: the shingle with the least ln c - r (floor(ln w / r + b) - b + 1).

    r and c are Gamma(2, 1) and b is uniform; each draw picks them from a pool by the shingle's hash.
    """

    def __init__(self, draws: int = BANDS * ROWS):
        random = np.random.default_rng(11)
        r, c, b = random.gamma(2, 1, POOL), random.gamma(2, 1, POOL), random.random(POOL)
        levels = np.arange(LEVELS)[:, None] * STEP
        value = np.log(c) - r * (np.floor(levels / r + b) - b + 1)
        ranks = np.unique(value, return_inverse=True)[1].reshape(value.shape)
        self.table = (ranks.astype(U) << U(40)).ravel()
        self.factors = random.integers(1, 2**62, draws, dtype=U) * U(2) + U(1)

    def signatures(self, found: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of draws for each text with shingles."""
        level = np.minimum(np.rint(np.log(weights) / STEP), LEVELS - 1).astype(U) * U(POOL)
        h = mix(found)
        name = h >> U(24)
        starts = offsets[:-1][np.diff(offsets) > 0]
        out = np.empty((len(starts), len(self.factors)), U)
        for k, factor in enumerate(self.factors):
            out[:, k] = np.minimum.reduceat(self.table[level + (h * factor >> U(48))] | name, starts)
        return out


def _buckets(docs: DataFrame, rarity) -> DataFrame:
    """One row per distinct text: its digest, smallest doc_id, the buckets it falls in, and one byte of each draw."""
    @F.pandas_udf("buckets array<long>, signature binary")
    def banded(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sampler = Sampler()
        for texts in series:
            texts, out = texts.tolist(), []
            for a, b in slices(texts):
                found, times, offsets = weighted_shingles(texts[a:b])
                keys = iter(())
                if len(found):
                    drawn = sampler.signatures(found, rarity.value.weights(found, times), offsets)
                    key = np.tile(np.arange(1, BANDS + 1, dtype=U), (len(drawn), 1))
                    for k in range(ROWS):
                        key = mix(key * U(31) + drawn[:, k::ROWS])
                    keys = zip(key.astype(np.int64), map(bytes, drawn.astype(np.uint8)), strict=True)
                out += [next(keys) if n else (None, None) for n in np.diff(offsets)]
            yield pd.DataFrame(out, columns=["buckets", "signature"])

    return docs.select("doc_id", "node", banded(F.col("text")).alias("drawn")).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("drawn").alias("drawn")).select("node", "doc_id", "drawn.*")


def _whole_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, cut so that all of a group, which come one after the other, are in one frame."""
    held = None
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        cut = int((frame[GROUP] == frame[GROUP].iloc[-1]).all(axis=1).argmax())
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held = frame.iloc[cut:]
    if held is not None:
        yield held.reset_index(drop=True)


class Classes:
    """Rows of a frame joined to classes; each row knows the first row of its class."""

    def __init__(self, names: pd.Series):
        codes, _ = pd.factorize(names)
        self.top = self.before = np.unique(codes, return_index=True)[1][codes]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            high, low = np.maximum(self.top[a], self.top[b]), np.minimum(self.top[a], self.top[b])
            self.top = self.top.copy()
            np.minimum.at(self.top, high, low)
            while (self.top[self.top] != self.top).any():
                self.top = self.top[self.top]
            apart = self.top[a] != self.top[b]
            a, b = a[apart], b[apart]

    def links(self, nodes: pd.Series) -> pd.DataFrame:
        """One link for each class that another one has taken in."""
        first = np.unique(self.before)
        first = first[self.top[first] != first]
        return pd.DataFrame({"a": nodes.to_numpy()[first], "b": nodes.to_numpy()[self.top[first]]})


def _signatures(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame.signature), np.uint8).reshape(len(frame), -1)


def _agreeing(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between texts of one group whose signatures agree. All groups are gone through at once, by distance of rows."""
    for frame in _whole_groups(frames):
        drawn, classes, group = _signatures(frame), Classes(frame.root), frame.groupby(GROUP, sort=False).ngroup().to_numpy()
        row, step = np.arange(len(frame)), 0
        while len(row):
            step += 1
            row = row[row < len(frame) - step]
            row = row[group[row] == group[row + step]]
            apart = row[classes.top[row] != classes.top[row + step]]
            apart = apart[np.count_nonzero(drawn[apart] == drawn[apart + step], axis=1) >= AGREEING]
            classes.join(apart, apart + step)
        yield classes.links(frame.node)


class Weighted:
    """The weighted shingles of texts, compared by Jaccard similarity."""

    def __init__(self, texts: list[str], rarity: Rarity):
        parts = [weighted_shingles(texts[a:b]) for a, b in slices(texts)]
        self.found = np.concatenate([p[0] for p in parts])
        self.weight = rarity.weights(self.found, np.concatenate([p[1] for p in parts]))
        self.size = np.concatenate([np.diff(p[2]) for p in parts])
        self.start = np.cumsum(self.size) - self.size
        self.total = np.add.reduceat(np.append(self.weight, 0), self.start) * (self.size > 0)

    def similarity(self, text: int, others: np.ndarray) -> np.ndarray:
        """How similar a text is to each of the others: its weighted or, if greater, plain Jaccard similarity."""
        own = slice(self.start[text], self.start[text] + self.size[text])
        size = self.size[others]
        other = np.repeat(np.arange(len(others)), size)
        at = np.arange(len(other)) + np.repeat(self.start[others] - np.cumsum(size) + size, size)
        place = np.minimum(np.searchsorted(self.found[own], self.found[at]), self.size[text] - 1)
        common = self.found[own][place] == self.found[at]
        least = np.minimum(self.weight[own][place[common]], self.weight[at[common]])
        shared = np.bincount(other[common], least, minlength=len(others))
        number = np.bincount(other[common], minlength=len(others))
        return np.maximum(shared / (self.total[text] + self.total[others] - shared), number / (self.size[text] + size - number))


def _similar(rarity, threshold: float):
    def similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links between texts of one group that are similar enough."""
        for frame in _whole_groups(frames):
            drawn, classes, texts = _signatures(frame), Classes(frame.root), Weighted(frame.text.tolist(), rarity.value)
            group = frame.groupby(GROUP, sort=False).ngroup().to_numpy()
            for row, end in enumerate(np.searchsorted(group, group, "right")):
                others = np.arange(row + 1, end)
                others = others[classes.top[others] != classes.top[row]]
                others = others[np.count_nonzero(drawn[others] == drawn[row], axis=1) >= AGREEING]
                if len(others):
                    others = others[texts.similarity(row, others) >= threshold - 1e-9]
                    classes.join(np.full(len(others), row), others)
            yield classes.links(frame.node)
    return similar


#: What tells the groups apart in which rows are compared.
GROUP = ["key", "part", "asked"]


def _links(rows: DataFrame, size: int, compare) -> DataFrame:
    """Links (a, b) that join all rows (key, node and more) of one key which `compare` finds alike, in groups of about `size`."""
    def compared(groups: DataFrame) -> DataFrame:
        return groups.repartition(*GROUP).sortWithinPartitions(*GROUP, "node").mapInPandas(compare, "a binary, b binary").checkpoint()

    zero = F.lit(0).cast("long")
    large = rows.groupBy("key").agg(F.ceil(F.count("*") / size).alias("parts")).where("parts > 1").checkpoint()
    if large.isEmpty():
        return compared(rows.withColumns({"root": F.col("node"), "part": zero, "asked": zero}))
    parts = bounded_broadcast(large)
    rows = rows.join(parts, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    everywhere = F.pmod(F.xxhash64("node", "key"), F.col("parts") * F.lit(max(size // HUBS, 1))) == 0
    dealt = rows.withColumns({"root": F.col("node"), "asked": zero, "part": F.explode(
        F.when(everywhere, F.sequence(zero, F.col("parts") - 1)).otherwise(F.array("part")))})
    links = compared(dealt.drop("parts"))

    # Texts of large groups that aren't in the group's largest class meet all parts.
    rows = _with_roots(rows.where("parts > 1"), components(links))
    main = rows.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    others = rows.join(bounded_broadcast(main), "key").where("root != main").drop("main")
    asked = others.groupBy("key").agg(F.ceil(F.count("*") / size).alias("asked_parts")).checkpoint()
    if asked.isEmpty():
        return links
    asked = bounded_broadcast(asked)
    others = others.join(asked, "key").withColumn("asked", F.pmod(F.xxhash64("node"), "asked_parts"))
    others = others.withColumn("part", F.explode(F.sequence(zero, F.col("parts") - 1)))
    rows = rows.join(asked, "key").withColumn("asked", F.explode(F.sequence(zero, F.col("asked_parts") - 1)))
    return links.unionByName(compared(rows.unionByName(others).drop("parts", "asked_parts")))


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts with the root of their class; a text without links is its own."""
    roots = roots.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _digest():
    return F.unhex(F.md5(F.col("text").cast("binary")))


def _text_classes(docs: DataFrame, threshold: float) -> DataFrame:
    """One row per distinct text: its digest (node), its smallest doc_id and the root of its class."""
    context = docs.sparkSession.sparkContext
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", _digest().alias("node")).where("text is not null")
    rarity = context.broadcast(count_documents(texts))
    nodes = _buckets(texts, rarity).checkpoint()
    clusters = components(_links(nodes.select("node", "signature", F.explode("buckets").alias("key")), SIGNATURES, _agreeing))
    members = clusters.select(F.col("a").alias("node"), F.col("b").alias("key"))
    members = members.unionByName(members.select(F.col("key").alias("node"), "key").distinct())
    members = members.join(nodes.select("node", "doc_id", "signature"), "node").where("doc_id is not null")
    members = texts.join(members, ["node", "doc_id"]).select("key", "node", "signature", "text").checkpoint()
    roots = components(_links(members, TEXTS, _similar(rarity, threshold)))
    return _with_roots(nodes, roots).select("node", "doc_id", "root")


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id among its near duplicates.

    Equal texts are duplicates, empty ones too. Other texts are linked when their shingles are at
    least as similar as the threshold; a text of fewer than five words is one shingle, one without
    words is like its equals only. A document with a null text is alone. A repeated row is repeated
    in the result, and documents without a doc_id have the class of their text.
    """
    classes = _text_classes(docs, threshold)
    names = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(names, "root").select("node", "class_id")
    return docs.select("doc_id", _digest().alias("node")).join(classes, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest doc_id, unchanged.

    Rows replace each other only if their texts are similar, also where they share a doc_id. Of rows
    without a text one stays for each doc_id; rows without a doc_id stay.
    """
    node = free_name(docs, "node")
    named = docs.where("doc_id is not null").withColumn(node, _digest())
    kept = _text_classes(docs, SIMILARITY).where("doc_id is not null").groupBy("root").agg(
        F.min(F.struct("doc_id", "node")).alias("kept")).select("kept.doc_id", F.col("kept.node").alias(node))
    first = named.join(kept, ["doc_id", node], "left_semi").unionByName(named.where("text is null"))
    return first.dropDuplicates(["doc_id", node]).select(docs.columns).unionByName(docs.where("doc_id is null"))

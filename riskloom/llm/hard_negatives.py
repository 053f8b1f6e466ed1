"""Hard negatives for contrastive training: the best-scoring rows of other labels in a window below each positive.

A threshold join finds the rows that score high enough with an anchor. A task indexes its vectors by
groups of dimensions. The index leaves out those dimensions of a vector at which the norm of all that
is left can't reach any threshold. Scores are accumulated group by group, and a pair is dropped as
soon as its partial score and the norms of the remaining dimensions stay below the threshold; scores
of the pairs left are exact. Thresholds begin high and are lowered until every window is full or its
lower end is reached, and later vectors only have to beat what fills the windows.

Anchors are sent to executors in batches of bounded size, so vectors are read where they are and
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.sources.tables import new_work_dir

#: Components are rounded down to this part of one, so that scores are whole numbers.
STEPS = 256
POSITIVES, NEGATIVES = 5, 10
#: The window of a positive with score p holds scores from LOW p to HIGH p, in hundredths.
LOW, HIGH = 30, 90
#: Anchors that executors hold at once, those that are compared at once, and vectors in one index.
ANCHORS, TOGETHER, INDEXED = 20_000, 1_000, 4_000
#: Dimensions whose scores are added at once.
GROUP = 16
#: How far down its window each threshold lies, one after the other.
DEPTHS = (0.25, 0.5, 1.0)
FOUND = pa.schema([("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def quantised(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(flat * STEPS).reshape(len(vectors), -1)


def rest_norms(x: np.ndarray) -> np.ndarray:
    """The norms of each row's dimensions from the start of every group on, rather a little too large than too small."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], GROUP), axis=1)
    left = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)
    return np.column_stack([left, np.zeros(len(x))])


def join_above(anchors: np.ndarray, x: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of an anchor and a row of x whose inner product reaches the anchor's threshold, with that product."""
    asked, norms = rest_norms(anchors), rest_norms(x)
    rows, score, found = np.arange(len(x)), np.zeros((len(anchors), len(x))), []
    for group in range(norms.shape[1]):
        at = group * GROUP
        possible = score + np.outer(asked[:, group], norms[rows, group]) >= thresholds[:, None]
        alive = possible.any(axis=0)
        if not alive.all():
            rows, score = rows[alive], score[:, alive]
        # The index holds a row's dimensions from here on if their norm alone may reach a threshold.
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.where(asked[:, group] > 0, thresholds / asked[:, group], np.where(thresholds > 0, np.inf, -np.inf)).min()
        listed = (norms[rows, group] >= least) & (at < x.shape[1])
        if not listed.all():
            rest = rows[~listed]
            full = score[:, ~listed] + anchors[:, at:] @ x[rest, at:].T
            anchor, row = np.nonzero(full >= thresholds[:, None])
            found.append((anchor, rest[row], full[anchor, row]))
            rows, score = rows[listed], score[:, listed]
        if not len(rows):
            break
        score += anchors[:, at:at + GROUP] @ x[rows, at:at + GROUP].T
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (rows, rows, np.zeros(0))


class Windows:
    """The best rows so far in score windows, of which each anchor has several in a row.

    An entry is a window, a score and a vec_id; of equal scores the smaller vec_id comes first.
    """

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, size: int):
        self.anchor, self.low, self.high, self.size = anchor, low.astype(float), high.astype(float), size
        self.entries = [np.zeros(0, np.int64)] * 3
        self.worst = self.low.copy()

    def add(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        columns = [np.concatenate(both) for both in zip(self.entries, (window, score.astype(np.int64), ids), strict=True)]
        order = np.lexsort((columns[2], -columns[1], columns[0]))
        window, score, ids = (c[order] for c in columns)
        new = np.ones(len(window), bool)
        new[1:] = (window[1:] != window[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        window, score, ids = window[new], score[new], ids[new]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        best = place < self.size
        self.entries = [window[best], score[best], ids[best]]
        full = place == self.size - 1
        self.worst[window[full]] = score[full]

    def search(self, anchors: np.ndarray, x: np.ndarray, fits) -> None:
        """Lower thresholds until no row of x that would enter a window is left; `fits` says which pairs may."""
        begins = np.searchsorted(self.anchor, np.arange(len(anchors) + 1))
        reach = (rest_norms(anchors)[:, 0] * rest_norms(x)[:, 0].max())[self.anchor]
        high, low = np.minimum(self.high, reach), np.maximum(self.low, -reach)
        open_ = self.worst <= high
        for depth in DEPTHS:
            threshold = np.maximum(self.worst, high - depth * (high - low))
            lowest = np.full(len(anchors), np.inf)
            np.minimum.at(lowest, self.anchor[open_], threshold[open_])
            asked = np.flatnonzero(lowest < np.inf)
            if not len(asked):
                return
            anchor, row, score = join_above(anchors[asked], x, lowest[asked])
            anchor = asked[anchor]
            fit, ids = fits(anchor, row)
            anchor, score, ids = anchor[fit], score[fit], ids[fit]
            each = begins[anchor + 1] - begins[anchor]
            pair = np.repeat(np.arange(len(anchor)), each)
            window = begins[anchor[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
            inside = (score[pair] >= self.worst[window]) & (score[pair] <= self.high[window])
            self.add(window[inside], score[pair][inside], ids[pair][inside])
            open_ &= threshold > self.worst


def _search(shared, same_label: bool, size: int):
    """Search the rows of a task for the best of each window; they are shared as anchor, low and high."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, (anchor, low, high) = shared.value
        order = np.argsort(-(anchors * anchors).sum(axis=0), kind="stable")
        parts = []
        for at in range(0, len(anchors), TOGETHER):
            own = slice(*np.searchsorted(anchor, [at, at + TOGETHER]))
            parts.append((at, own.start, anchors[at:at + TOGETHER, order], Windows(anchor[own] - at, low[own], high[own], size)))
        for batch in batches:
            for rows in (batch.slice(k, INDEXED) for k in range(0, len(batch), INDEXED)):
                x, vec_id = quantised(rows.column("embedding"))[:, order], rows.column("vec_id").to_numpy()
                label = rows.column("label").to_numpy()

                def fits(anchor: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    own = (labels[at + anchor] == label[row]) == same_label
                    return own & (ids[at + anchor] != vec_id[row]), vec_id[row]

                for at, _, some, windows in parts:
                    windows.search(some, x, fits)
        for _, first, _, windows in parts:
            window, score, found = windows.entries
            yield pa.record_batch([pa.array((window + first).astype(np.int32)), pa.array(found), pa.array(score)], schema=FOUND)
    return search


def _best(vectors: DataFrame, anchors: tuple, windows: tuple, same_label: bool, size: int) -> DataFrame:
    """The best `size` rows of each window (window, vec_id, score, rank) over all tasks."""
    shared = vectors.sparkSession.sparkContext.broadcast((*anchors, windows))
    found = vectors.mapInArrow(_search(shared, same_label, size), "window int, vec_id long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    return vectors.where(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), "embedding")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels in the positive's window.

    A score is the inner product with the anchor after each component x became floor(256 x); it is exact
    below 2^53. Higher scores come first, ties by smaller vec_id. An anchor's positives are its first
    rows of the same label, itself left out. A positive's window is from 30 to 90 hundredths of its
    score; that of a negative score is empty. Columns: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score. Both tables have the columns vec_id, label and
    embedding. Rows without vec_id or label, and vectors that are null or empty or hold null or
    non-finite components, take no part; rows repeated exactly count once. All vectors must have one
    length. Each batch of anchors reads the vectors twice, for positives and for negatives.
    """
    spark = vectors.sparkSession
    vectors, anchors = _usable(vectors), _usable(anchors).dropDuplicates(["vec_id"])
    folder = new_work_dir(spark, "hard-negatives")
    batches = -(-anchors.count() // ANCHORS)
    for number in range(batches):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).toArrow().combine_chunks()
        if not len(table):
            continue
        ids, labels = (table[c].to_numpy() for c in ("vec_id", "label"))
        batch = (ids, labels, quantised(table["embedding"].combine_chunks()))
        every, limit = np.arange(len(ids)), np.full(len(ids), 2.0 ** 53)
        found = _best(vectors, batch, (every, -limit, limit), True, positives).orderBy("window", "rank").toPandas()
        score = found.score.to_numpy()
        windows = (found.window.to_numpy(), -(-score * LOW // 100), score * HIGH // 100)
        pairs = spark.createDataFrame(found.assign(anchor_id=ids[found.window], window=found.index)[
            ["window", "anchor_id", "vec_id", "score"]].rename(columns={"vec_id": "positive_id", "score": "positive_score"}),
            "window int, anchor_id long, positive_id long, positive_score long")
        best = _best(vectors, batch, windows, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        best.join(pairs, "window").select(*[c.split()[0] for c in RESULT.split(", ")]).write.parquet(f"{folder}/{number}")
    return spark.read.schema(RESULT).parquet(f"{folder}/*") if batches else spark.createDataFrame([], RESULT)

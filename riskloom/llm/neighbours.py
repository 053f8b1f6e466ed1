"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The trees are grown on a bounded sample; every vector is then sent down each tree to a leaf. A
query walks all trees at once: one priority queue holds the branches of the whole forest, and the
nearest branch is opened next until enough candidates are reached. Leaves meet their queries in
blocks, where inner products are computed exactly, and each query keeps the best of its leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.sources.tables import ensure_checkpoint_dir

TREES = 8
#: Each tree is halved until its leaves hold this share of all vectors, or few enough of them.
LEAF_SHARE, LEAF = 1 / 24, 400
#: Vectors that the trees are grown on, at most. All vectors are indexed.
SAMPLE = 20_000
#: The share of all vectors that a query looks at, counted once for each tree that holds them, and the least number.
SHARE, LEAST = 1.1, 5_000
#: Vectors, and queries, in one block of a leaf.
BLOCK = 2_000


class Forest:
    """Trees of hyperplanes. Inner products become distances by one more coordinate, which gives all vectors one norm."""

    def __init__(self, sample: np.ndarray, longest: float, population: int, trees: int = TREES, seed: int = 5):
        self.longest = longest
        self.size = population / max(len(sample), 1)
        self.population = population
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[tuple[int, int]] = []
        self.leaves: list[float] = []
        random = np.random.default_rng(seed)
        x = self.lift(sample)
        self.roots = [self._grow(x, np.arange(len(x)), random) for _ in range(trees)]
        self.planes = np.array(self.normals).reshape(len(self.normals), x.shape[1])
        self.cuts, self.next = np.array(self.offsets), np.array(self.children).reshape(-1, 2)
        del self.normals, self.offsets, self.children

    def lift(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest])

    def _grow(self, x: np.ndarray, own: np.ndarray, random: np.random.Generator) -> int:
        """The number of a node; leaves have negative numbers."""
        if len(own) * self.size > max(LEAF, LEAF_SHARE * self.population) and len(own) > 8:
            for _ in range(5):
                a, b = x[random.choice(own, (2, min(len(own) // 2, 16)), replace=False)].mean(axis=1)
                side = x[own] @ (a - b)
                cut = float(np.median(side))
                if 0 < (side > cut).sum() < len(own):
                    node = len(self.normals)
                    length = np.linalg.norm(a - b)
                    self.normals.append((a - b) / length)
                    self.offsets.append(cut / length)
                    self.children.append((0, 0))
                    self.children[node] = (self._grow(x, own[side <= cut], random), self._grow(x, own[side > cut], random))
                    return node
        self.leaves.append(len(own) * self.size)
        return -len(self.leaves)

    def route(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        x = self.lift(x)
        at = np.tile(self.roots, (len(x), 1))
        while len(todo := np.argwhere(at >= 0)):
            row, tree = todo.T
            node = at[row, tree]
            right = np.einsum("ij,ij->i", x[row], self.planes[node]) > self.cuts[node]
            at[row, tree] = self.next[node, right.astype(int)]
        return -at - 1

    def search(self, query: np.ndarray) -> list[int]:
        """The leaves that one query visits, nearest branches first, whichever tree they are in."""
        side = self.planes @ np.append(query * (self.longest / np.linalg.norm(query)), 0) - self.cuts
        queue = [(0.0, root) for root in self.roots]
        enough, seen, found = max(LEAST, SHARE * self.population), 0.0, []
        while queue and seen < enough:
            margin, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
                seen += self.leaves[-node - 1]
                continue
            s = side[node]
            near, far = (1, 0) if s > 0 else (0, 1)
            heapq.heappush(queue, (margin, int(self.next[node, near])))
            heapq.heappush(queue, (max(margin, abs(float(s))), int(self.next[node, far])))
        return found


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite components that aren't zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())


def fit(vectors: DataFrame) -> Forest | None:
    """Grow the trees on the vectors with the smallest hashed ids; without vectors there is no forest."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    return Forest(np.array(sample.embedding.tolist(), float), longest, n) if n else None


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows of (leaf, vec_id, embedding) gathered into blocks of bounded size, however many a leaf has."""
    parts = rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    rows = rows.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    return rows.groupBy("leaf", "part").agg(F.collect_list(F.struct("vec_id", "embedding")).alias(name)).drop("part")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest vectors of each query: query_id, rank (from 1), vec_id and score.

    Nearness is the inner product in double precision; ties go to the smaller vec_id. A query's own
    vec_id is no neighbour of it. Vectors that are null or zero or hold null or non-finite
    components take no part. All vectors must have one length. Of many equal vectors only those
    with the k + 1 smallest ids can be among the nearest, so others are left out beforehand.
    """
    context = vectors.sparkSession.sparkContext
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors, queries = _usable(vectors).dropDuplicates(["vec_id"]), _usable(queries).dropDuplicates(["vec_id"])
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    shared = context.broadcast(fit(vectors))
    result = "query_id long, rank int, vec_id long, score double"
    if shared.value is None:
        return vectors.sparkSession.createDataFrame([], result)

    @F.pandas_udf("array<int>")
    def leaves(embeddings: pd.Series) -> pd.Series:
        return pd.Series([*shared.value.route(np.array(embeddings.tolist(), float))] if len(embeddings) else [], dtype=object)

    @F.pandas_udf("array<int>")
    def visits(embeddings: pd.Series) -> pd.Series:
        return pd.Series([shared.value.search(np.array(e, float)) for e in embeddings], dtype=object)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for members, asked in zip(frame.members, frame.asked, strict=True):
                ids = np.array([m["vec_id"] for m in members])
                order = np.argsort(ids)
                ids, x = ids[order], np.array([m["embedding"] for m in members], float)[order]
                own = np.array([q["vec_id"] for q in asked])
                scores = np.array([q["embedding"] for q in asked], float) @ x.T
                scores[own[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, best, 1)
                keep = np.isfinite(found)
                yield pd.DataFrame({"query_id": np.repeat(own, keep.sum(axis=1)), "vec_id": ids[best][keep], "score": found[keep]})

    members = _blocks(vectors.select(F.explode(leaves("embedding")).alias("leaf"), "vec_id", "embedding"), "members")
    asked = _blocks(queries.select(F.explode(visits("embedding")).alias("leaf"), "vec_id", "embedding"), "asked")
    pairs = members.join(asked, "leaf").select("members", "asked")
    # The trees find a pair more than once, with products that may differ in the last bit.
    found = pairs.mapInPandas(compare, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

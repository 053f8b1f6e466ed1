"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

Vectors are projected on random lines, and each line is sorted. Two vectors collide on a line if one
lies in the window around the other. Close vectors collide on most lines, others on few, so only
pairs with enough collisions are verified by their exact cosine. Window and count are calibrated for
pairs right at the threshold.

Vectors first fall into cells by the sides of random planes on which they lie, so that the work
grows little faster than their number. Several such tables make up for neighbours that a plane
parts; a pair counts in the first table where it shares a cell. Large cells, which families of near
copies make, are dealt into blocks, and every two blocks meet in a task of their own. Tasks return
sums for each vector and never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.operators.joins import bounded_broadcast
from riskloom.sources.tables import ensure_checkpoint_dir

SIMILARITY = 0.98
LINES = 24
#: Half of a window, as a multiple of the spread with which pairs at the threshold fall apart on a line.
WINDOW = 1.5
#: The share of pairs right at the threshold that may have too few collisions, or no common cell.
MISSED, PARTED = 1e-6, 1e-4
#: Vectors in a cell, about, and in one block of a larger cell at most.
CELL, BLOCK = 4_096, 4_096


def least_collisions(lines: int = LINES, window: float = WINDOW, missed: float = MISSED) -> int:
    """The largest count that all but `missed` of the pairs at the threshold reach.

    A line parts two vectors by a normal value whose spread is their distance.
    """
    hit = math.erf(window / math.sqrt(2))
    below, count = 0.0, 0
    while True:
        below += math.comb(lines, count) * hit ** count * (1 - hit) ** (lines - count)
        if below > missed:
            return count
        count += 1


def tables_needed(planes: int, similarity: float, parted: float = PARTED) -> int:
    """Tables after which at most `parted` of the pairs at the threshold have shared no cell."""
    together = (1 - math.acos(similarity) / math.pi) ** planes
    return 1 if together == 1 else math.ceil(math.log(parted) / math.log1p(-together))


def _unit(embeddings: pd.Series) -> np.ndarray:
    x = np.array(embeddings.tolist(), float)
    # Scaled first, so that squares of very large or small components neither overflow nor vanish.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(planes: int, tables: int):
    """The cell of each vector in each table, as one number for the sides of all planes."""
    @F.pandas_udf("array<long>")
    def cells(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for embeddings in series:
            if not len(embeddings):
                yield pd.Series([], dtype=object)
                continue
            x = _unit(embeddings)
            normals = np.random.default_rng(17).standard_normal((x.shape[1], tables * planes))
            sides = (x @ normals > 0).reshape(len(x), tables, planes)
            yield pd.Series([*(sides @ (1 << np.arange(planes, dtype=np.int64)))])
    return cells


def close_pairs(x: np.ndarray, asked: np.ndarray, members: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each asked row of x, the later member rows with a cosine of at least `similarity`."""
    lines = x @ np.random.default_rng(13).standard_normal((x.shape[1], LINES))
    half, least = WINDOW * math.sqrt(2 - 2 * similarity), least_collisions()
    orders = np.argsort(lines[members], axis=0)
    placed = np.take_along_axis(lines[members], orders, 0)
    low = np.column_stack([np.searchsorted(placed[:, k], lines[asked, k] - half) for k in range(LINES)])
    high = np.column_stack([np.searchsorted(placed[:, k], lines[asked, k] + half, "right") for k in range(LINES)])
    orders = np.ascontiguousarray(orders.T)
    for row, begins, ends in zip(asked, low, high, strict=True):
        met = np.concatenate([order[a:b] for order, a, b in zip(orders, begins, ends, strict=True)])
        found = members[np.bincount(met, minlength=len(members)) >= least]
        found = found[found > row]
        yield row, found[x[found] @ x[row] >= similarity]


def _link(similarity: float):
    def link(frame: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector of one cell or of two of its blocks, and a smaller vector that they lead to."""
        frame = frame.sort_values(["part", "node"], ignore_index=True)
        x, cells, copies = _unit(frame.embedding), np.array(frame.cells.tolist()), frame.copies.to_numpy()
        earlier = cells[:, :frame.at[0, "table"]]
        part = frame.part.to_numpy()
        asked = np.flatnonzero(part == frame.at[0, "low"])
        members = np.flatnonzero(part == frame.at[0, "high"])
        links, root = np.zeros(len(x), np.int64), np.arange(len(x))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for row, found in close_pairs(x, asked, members, similarity):
            found = found[~(earlier[found] == earlier[row]).any(axis=1)]
            if len(found):
                links[row] += copies[found].sum()
                links[found] += copies[row]
                tops = {top(i) for i in np.unique(root[found])} | {top(row)}
                root[list(tops)] = root[found] = min(tops)
        linked = np.flatnonzero(links)
        node = frame.node.to_numpy()
        return pd.DataFrame({"node": node[linked], "links": links[linked], "other": node[[top(i) for i in linked]]})
    return link


def _takes_part():
    """Whether a row has a label and an id, and a vector that isn't zero and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    return F.coalesce(usable, F.lit(False))


def _cell_links(nodes: DataFrame, similarity: float) -> DataFrame:
    """Partial link counts (node, links) and links between nodes (node, other), from every cell of every table."""
    cell = ["label", "table", "cell"]
    rows = nodes.select("*", F.posexplode("cells").alias("table", "cell"))
    large = rows.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("parts")).where("parts > 1")
    rows = rows.join(bounded_broadcast(large), cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")}).drop("parts", "met")
    return rows.groupBy(*cell, "low", "high").applyInPandas(_link(similarity), "node long, links long, other long")


def vector_links(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Two vectors are linked if they have the same label and a cosine of at least `similarity`, in
    double precision. n_links counts the vectors linked directly; component_id is the smallest vec_id
    that links lead to, and kept marks the vector that has it. A vector that is zero or null, holds
    null or non-finite components, or has no label or vec_id is alone. Equal vectors are compared once
    for all of them, however many there are. All vectors must have one length. A row repeated under
    its vec_id counts as one more vector.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", "embedding")
    most = rows.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 1
    planes = max(0, math.ceil(math.log2(most / CELL)))
    cells = _cells(planes, tables_needed(planes, similarity))
    same = F.struct(F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "embedding", "label")).alias("same")
    named = rows.where(_takes_part()).select("*", same)
    nodes = named.groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"),
                                      F.first("embedding").alias("embedding"))
    nodes = nodes.withColumn("cells", cells("embedding")).checkpoint()
    found = _cell_links(nodes.drop("same"), similarity).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    roots = roots.select(F.col("a").alias("node"), F.col("b").alias("root"))
    result = nodes.select("same", "node", "copies").join(links, "node", "left").join(roots, "node", "left")
    result = result.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("root", "node").alias("component_id"))
    linked = named.select("vec_id", "same").join(result, "same").drop("same")
    alone = rows.where(~_takes_part()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

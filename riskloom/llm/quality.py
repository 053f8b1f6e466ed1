"""A text quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over transformed statistics of a text, with a covariance shrunk towards
the pooled one. The score is the posterior of the good class, from the difference of the two
log-densities; their Mahalanobis distances use Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import fold, free_name, training_texts

SHRINKAGE = 0.1
#: A document passes from this score on.
THRESHOLD = 0.3


def _byte_classes() -> np.ndarray:
    table = np.full(256, 5)
    for k, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'-?()\"")):
        table[list(chars)] = k
    table[0x61:0x7B] = 6
    table[0x80:] = 6
    return table


BYTE_CLASS = _byte_classes()


def statistics(text: str | None) -> list[float]:
    """Logarithms of a text's length, word lengths, repetition and shares of kinds of characters."""
    text = text or ""
    words = text.split()
    n, size = len(words), len(text)
    counts = np.bincount(BYTE_CLASS[np.frombuffer(text.encode(), np.uint8)], minlength=7)
    upper, digits, _, lines, marks, symbols, _ = (counts / max(counts.sum(), 1)).tolist()
    again = sum(map(eq, words, words[1:])) / max(n, 1)
    distinct = len(set(words))
    share = [upper, digits, lines, marks, symbols, again]
    return [np.log1p(n), size / (n + 1), np.log((distinct + 1) / (n + 1)), *np.log(np.array(share) + 0.003)]


@dataclass
class Discriminant:
    """Two Gaussians over standardised statistics; factors hold the inverse Cholesky factors."""

    center: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, count: np.ndarray, total: np.ndarray, squares: np.ndarray, shrinkage: float = SHRINKAGE):
        """From the number of rows, the sums and the sums of outer products of each class.

        A class without rows gets the pooled Gaussian, so that only the prior speaks against it.
        """
        p = total.shape[1]
        n = max(count.sum(), 1)
        center = total.sum(axis=0) / n
        pooled = squares.sum(axis=0) / n - np.outer(center, center)
        scale = np.sqrt(np.maximum(np.diag(pooled), 1e-6))
        pooled = pooled / np.outer(scale, scale) + 1e-3 * np.eye(p)
        means, factors, offsets = [], [], []
        for k in range(2):
            mean = (total[k] / count[k] - center) / scale if count[k] else np.zeros(p)
            own = pooled
            if count[k]:
                raw = squares[k] / count[k] - np.outer(total[k], total[k]) / count[k] ** 2
                weight = max(shrinkage, p / (p + count[k]))
                own = (1 - weight) * raw / np.outer(scale, scale) + weight * pooled
            factor = np.linalg.cholesky(own)
            means.append(mean)
            factors.append(np.linalg.inv(factor))
            offsets.append(np.log((count[k] + 1) / (n + 2)) - np.log(np.diag(factor)).sum())
        return cls(center, scale, np.array(means), np.array(factors), np.array(offsets))

    def score(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.center) / self.scale
        density = [self.offsets[k] - 0.5 * (((z - self.means[k]) @ self.factors[k].T) ** 2).sum(axis=1) for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Discriminant:
    """Learn from a bounded sample of labelled documents; see training_texts."""
    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.array([statistics(t) for t in frame.text]).reshape(len(frame), -1)
            for k, part in ((k, x[frame.label == k]) for k in (0, 1)):
                yield pd.DataFrame({"label": [k], "n": [len(part)], "total": [part.sum(axis=0)],
                                    "squares": [(part.T @ part).ravel()]})

    p = len(statistics(""))
    count, total, squares = np.zeros(2), np.zeros((2, p)), np.zeros((2, p, p))
    sums = training_texts(docs, labels, label).mapInPandas(
        summed, "label int, n long, total array<double>, squares array<double>")
    both = sums.where("n > 0").select("label", "n", F.posexplode(F.concat("total", "squares")))
    for r in both.groupBy("label", "pos").agg(F.sum("col").alias("value"), F.sum("n").alias("n")).collect():
        count[r.label] = r.n
        if r.pos < p:
            total[r.label, r.pos] = r.value
        else:
            squares[r.label, (r.pos - p) // p, (r.pos - p) % p] = r.value
    return Discriminant.fit(count, total, squares)


def score(docs: DataFrame, model: Discriminant, to: str = "quality_score", text_col: str = "text") -> DataFrame:
    """Add the probability that a text is good; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))

    return docs.withColumn(to, scored.asNondeterministic()(F.col(text_col)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score THRESHOLD or more, unchanged."""
    col = free_name(docs, "quality_score")
    return score(docs, fit(docs, labels), col).where(F.col(col) >= THRESHOLD).select(docs.columns)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its fold, score and whether it passes."""
    out = score(docs.select("doc_id", "text"), fit(docs, labels), "score")
    return out.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

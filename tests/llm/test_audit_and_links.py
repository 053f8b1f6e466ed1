"""Source divergences, vector links and hard negatives against brute force, on small made-up tables with odd rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import hard_negatives, source_divergence, vector_links

VECTORS = "vec_id long, embedding array<float>, label int, node string, same int"


def terms(text):
    low = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return re.findall("[^\x00-\x60\x7B-\x7F]+", low)


def brute_divergences(rows, least):
    """All rows of the report for (text, lang, source)."""
    rows = [tuple(x or "" for x in r) for r in rows]
    for lang in {r[1] for r in rows}:
        texts = {s: [terms(t) for t, l, s2 in rows if (l, s2) == (lang, s)] for s in {r[2] for r in rows if r[1] == lang}}
        held = Counter(w for found in texts.values() for t in found for w in set(t))
        kept = [w for w in held if held[w] >= least]
        counts = {s: Counter(w for t in found for w in t) for s, found in texts.items()}

        def share(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10 ** 9 * (count[w] + 2) // total for w in kept}

        p, q = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in texts:
            pairs = [(o, sum(apart(p[s][w], p[o][w]) for w in kept)) for o in texts if o != s]
            own = [(w, apart(p[s][w], q[w])) for w in kept if counts[s][w] and p[s][w] > q[w]]
            for part, found, most in (("pair", pairs, None), ("term", own, 10)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                yield from ((lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked))


@pytest.mark.parametrize("least", [1, 3])
def test_source_divergences_equal_brute_force(spark, least):
    r = random.Random(least)
    some = ["The", "the", "a1b", "Été", "été", "—", "x_y", "don't", "\x00", "naïve", "日本", *"abcdefghijklmn"]
    rows = [(" ".join(r.choices(some, k=r.choice([0, 1, 5, 40]))), r.choice(["en", "fr", None]), r.choice(["s1", "s2", "S2", None])) for _ in range(80)]
    rows += [(None, "en", "s3"), ("", "de", "only"), ("123 ...", None, None), ("word " * 50_000, "en", "s1"), *rows[:5]]
    docs = spark.createDataFrame([(*x, 1, "") for x in rows], "text string, lang string, source string, term int, n string")
    got = source_divergence.divergence_report(docs, least).collect()
    assert sorted(map(tuple, got)) == sorted(brute_divergences(rows, least))
    assert source_divergence.divergence_report(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    count, total = np.array([0, 7, 10 ** 13, 3 * 10 ** 14]), np.array([9 * 10 ** 14 + 1] * 4)
    assert source_divergence.shares(count, total).tolist() == [1 + 10 ** 9 * (int(c) + 2) // int(t) for c, t in zip(count, total, strict=True)]


def families(seed, n=600, size=12):
    """Random vectors, families of near copies around some of them, and equal ones."""
    r = np.random.default_rng(seed)
    centres = r.standard_normal((20, size))
    x = np.where(r.random((n, 1)) < .5, centres[r.integers(0, 20, n)] + .06 * r.standard_normal((n, size)), r.standard_normal((n, size)))
    x[::9] = x[0]
    rows = [(i, v.astype(np.float32).tolist(), int(i % 3), "", 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * size, [1.0] * (size - 1) + [None], [float("nan")] * size, [float("inf")] * size]
    rows += [(1000 + i, v, 1, "", 0) for i, v in enumerate(odd)] + [(2000, [1.0] * size, None, "", 0), (None, [1.0] * size, 1, "", 0)]
    return rows


def usable(row):
    return None not in (row[0], row[1], row[2]) and None not in row[1] and np.isfinite(row[1]).all()


@pytest.mark.parametrize("cell", [4096, 40])
def test_vector_links_equal_brute_force(spark, monkeypatch, cell):
    """Small cells bring in planes, several tables and blocks."""
    monkeypatch.setattr(vector_links, "CELL", cell)
    monkeypatch.setattr(vector_links, "BLOCK", cell // 2)
    rows = families(cell)
    want = {r[0]: (0, r[0], True) for r in rows}
    for label in range(3):
        own = [r for r in rows if usable(r) and any(r[1]) and r[2] == label]
        x, ids = np.array([r[1] for r in own], float), np.array([r[0] for r in own])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        close = x @ x.T >= 0.98
        reached = np.linalg.matrix_power(close.astype(float), 1) > 0
        while (more := (reached.astype(float) @ reached) > 0).sum() > reached.sum():
            reached = more
        want |= {int(i): (int(c.sum()) - 1, int(ids[r].min()), bool(i == ids[r].min())) for i, c, r in zip(ids, close, reached, strict=True)}
    table = spark.createDataFrame(rows, VECTORS)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.vector_links(table).collect()}
    assert got == want
    assert sum(n for n, _, _ in got.values()) > 1000
    assert vector_links.vector_links(table.limit(0)).count() == 0


def test_the_least_count_of_collisions_is_calibrated():
    """Of pairs right at the threshold nearly all have enough collisions, and of unlike pairs few."""
    r = np.random.default_rng(1)
    x = r.standard_normal((20_000, 30))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = r.standard_normal(x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    near = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    half = vector_links.WINDOW * np.sqrt(0.04)
    lines = r.standard_normal((30, vector_links.LINES))
    enough = lambda a, b: ((np.abs((a - b) @ lines) <= half).sum(axis=1) >= vector_links.least_collisions()).mean()
    assert enough(x, near) > 0.9995
    assert enough(x, x[::-1]) < 0.01


def brute_negatives(rows, every):
    rows = [r for r in rows if usable(r)]
    x = [[int(np.floor(256 * v)) for v in r[1]] for r in rows]
    for i, anchor in enumerate(rows):
        if anchor[0] % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x[i], x[j], strict=True)), r[0], r[2]) for j, r in enumerate(rows) if j != i)
        for p, positive, _ in [s for s in scored if s[2] == anchor[2]][:5]:
            inside = [(n, s) for s, n, label in scored if label != anchor[2] and -30 * p <= -100 * s <= -90 * p]
            yield from ((anchor[0], positive, k + 1, n, -p, -s) for k, (n, s) in enumerate(inside[:10]))


@pytest.mark.parametrize("together", [1_000, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, together):
    """Small settings bring in several batches of anchors and several indexes in a task."""
    for name in ("TOGETHER", "ANCHORS", "INDEXED"):
        monkeypatch.setattr(hard_negatives, name, together * (1 + (name == "INDEXED")))
    monkeypatch.setattr(hard_negatives, "GROUP", 5)
    rows = families(3, 300)
    rows += [(3000, [1.0] * 12, 77, "", 0), *rows[:3]]
    table = spark.createDataFrame(rows, VECTORS)
    got = hard_negatives.hard_negatives(table, table.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(brute_negatives(rows[:-3], 20))
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0

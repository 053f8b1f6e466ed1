"""Tokens, archives, shards, neighbours and near duplicates on small made-up tables with odd rows."""

import gzip
import hashlib
import io
import itertools
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import byte_bpe, near_duplicates, neighbours, sharding, web_archives
from riskloom.llm.components import components
from riskloom.sources.tables import new_work_dir


@pytest.mark.parametrize("chunk, overlap, spread", [(100, 20, 100), (37, 5, 37), (100, 20, 10**6), (37, 5, 10**6), (4_000, 200, 10**6)])
def test_tokens_equal_those_of_the_whole_text(spark, chunk, overlap, spread):
    """Also of chunks that never agree; the session's settings stay as they were."""
    before = spark.conf.getAll
    r = random.Random(1)
    bits = ["a", "b ", "  ", "\n", "\n\n", " x", "'s", "'re", "é", "12", "!?", " " * 40, "z" * 30, " 日本", "don't "]
    rows = [(i, "".join(r.choices(bits, k=r.choice([1, 30, 400])))) for i in range(30)]
    rows += [(100, None), (101, ""), (102, "q" * 5000), (103, "word " * 900), (103, "word " * 900), (None, "x <|endoftext|>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("own"))
    encoder = byte_bpe.Vocabulary().encoder
    got = byte_bpe.decode(byte_bpe.encode(docs, chunk=chunk, overlap=overlap, spread=spread)).collect()
    assert len(got) == len(rows)
    for g in got:
        assert g.token_ids == encoder.encode_ordinary(g.text or "") and bytes(g.decoded) == (g.text or "").encode()
    assert spark.conf.getAll == before
    assert byte_bpe.encode(docs.limit(0)).count() == 0


def test_most_chunks_are_stitched():
    text = " ".join(f"word{i}, isn't it?" for i in range(2_000))
    pieces = list(byte_bpe.stitched(text, 1_000, 100))
    assert "".join(pieces) == text and len(pieces) == -(-len(text) // 1_000)
    assert list(byte_bpe.stitched("x" * 5_000, 1_000, 100)) == ["x" * 5_000]


def test_archives_round_trip_and_resolve_revisits(spark):
    same = "WARC/1.1\r\n\r\n<p>é</p>\r\n\r\n" * 9
    pages = [(5, "http://a/\r\nX: y", same), (2, "http://b/", same), (9, None, same), (3, "u", None), (4, "u", ""),
             (6, "u", "short"), (7, "u", "short"), (8, "u", "x" * 300_000)]
    path = new_work_dir(spark, "test-archives")
    web_archives.write_archives(web_archives.resolve(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    got = {r.page_id: r for r in web_archives.record_report(web_archives.read_archives(spark, path)).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        raw = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        revisit = page in (5, 9)
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 2) if revisit else ("response", None))


def test_pages_without_ids_and_repeated_rows(spark):
    page = "y" * 200
    pages = spark.createDataFrame([(None, "u", page), (4, "u", page), (4, "u", page), (7, "u", page), (None, "v", "z" * 200)],
                                  "page_id long, url string, html string")
    got = sorted((str(r.page_id), r.record_type, r.refers_to) for r in web_archives.resolve(pages).collect())
    assert got == [("4", "response", None)] * 2 + [("7", "revisit", 4), ("None", "response", None), ("None", "revisit", 4)]
    assert web_archives.resolve(pages.limit(0)).count() == 0


def test_archives_of_others_are_read():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
    stream = gzip.open(io.BytesIO(gzip.compress(record) + gzip.compress(record)))
    assert list(web_archives.parse(stream)) == [("urn:x:1", "resource", None, None, None, b"ab\r\nc")] * 2


def test_shards_have_near_equal_bytes_and_gapless_places(spark):
    r = random.Random(3)
    rows = [(i, "é" * r.choice([1, 20, 3000])) for i in range(2000)] + [(None, None), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    root = new_work_dir(spark, "test-slots")
    got = sharding.shard_by_bytes(docs, 8, root).toPandas()
    assert len(got) == len(rows) and got["size"].sum() == sum(len((t or "").encode()) + 16 for _, t in rows)
    loads = got.groupby("shard")["size"].sum()
    assert len(loads) == 8 and loads.max() < 1.02 * loads.min()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    again = sharding.shard_by_bytes(docs, 9, root).toPandas()
    moved = got.merge(again, on=["doc_id", "text_crc32"]).query("shard_x != shard_y")
    assert len(moved) < 0.2 * len(rows) and (moved.shard_y == 8).mean() > 0.9
    assert sharding.shard_by_bytes(docs.limit(0), 8, new_work_dir(spark, "none")).count() == 0


def test_neighbours_of_a_small_table_are_exact(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(300, 8)).round(2)
    x[50:120] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (0, x[0].tolist())]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit("own"))
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    x = x.astype(np.float32).astype(float)
    for q in range(0, 300, 20):
        s = x @ x[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-round(s[i], 9), i))[:5]
        assert [g.vec_id for g in sorted((g for g in got if g.query_id == q), key=lambda g: g.rank)] == best
    assert {g.query_id for g in got} == set(range(0, 300, 20))
    assert neighbours.nearest(vectors.limit(0), vectors, 5).count() == 0


def test_recall_of_a_large_forest():
    r = np.random.default_rng(2)
    x = r.normal(size=(12_000, 32))
    forest = neighbours.Forest(x[:5000], np.linalg.norm(x, axis=1).max(), len(x))
    leaves = forest.route(x)
    hits = 0
    for q in range(0, 600, 20):
        best = np.argsort(-(x @ x[q]))[1:21]
        hits += np.isin(leaves[best], forest.search(x[q])).any(axis=1).sum()
    assert hits / 600 >= 0.9


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    got = {r.a: r.b for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(6)
    texts = []
    for _ in range(12):
        base = [f"w{r.randrange(10**6)}" for _ in range(120)]
        texts.append(base)
        for edits in (1, 1, 2, 30):
            copy = list(base)
            for at in r.sample(range(120), edits):
                copy[at] = f"e{r.randrange(10**6)}"
            texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(500, rows[0][1]), (501, rows[0][1]), (502, None), (503, None), (504, ""), (505, ""), (506, "a b"), (507, "A  b!"), (508, "?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("own"))
    got = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(docs).collect()}
    assert all(got[i] == i // 5 * 5 for i in range(60) if i % 5 != 4)
    assert all(got[i] == i for i in range(4, 60, 5))
    assert {i: got[i] for i in range(500, 509)} == {500: 0, 501: 0, 502: 502, 503: 503, 504: 504, 505: 504, 506: 506, 507: 506, 508: 508}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(got.values()))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_but_not_a_text_stay(spark):
    one, two = (" ".join(f"{w}{k}" for k in range(30)) for w in "vw")
    docs = spark.createDataFrame([(1, one), (1, two), (1, two), (2, one), (3, None), (3, None)], "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (1, two), (3, None)], key=str)


def drift(r, n, step):
    """Texts of one family in which each is like the next ones, but not like those far away."""
    base = [f"w{r.randrange(10**6)}" for _ in range(200)]
    for _ in range(n):
        base = list(base)
        for at in r.sample(range(200), step):
            base[at] = f"e{r.randrange(10**6)}"
        yield " ".join(base)


@pytest.mark.parametrize("size", [4_000, 6])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, size):
    """Families with similarities just above and just below the threshold lose no link, also in small parts."""
    for name in ("SIGNATURES", "TEXTS"):
        monkeypatch.setattr(near_duplicates, name, size)
    monkeypatch.setattr(near_duplicates, "HUBS", 2)
    r = random.Random(9)
    centre = next(drift(r, 1, 1)).split()
    loose = []
    for _ in range(60):  # each differs from the centre in a few words, and from the others in twice as many
        copy = list(centre)
        for at in r.sample(range(200), r.choice([2, 3, 5])):
            copy[at] = f"x{r.randrange(10**6)}"
        loose.append(" ".join(copy))
    texts = [*drift(r, 40, 3), *drift(r, 30, 6), *loose]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    want = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(pieces[a] & pieces[b]) >= 0.8 * len(pieces[a] | pieces[b]):
            old, new = sorted((want[a], want[b]), reverse=True)
            want = [new if x == old else x for x in want]
    assert 10 < len(set(want)) < 100
    got = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_signatures_agree_as_often_as_texts_are_similar():
    r = np.random.default_rng(3)
    sampler = near_duplicates.Sampler(512)
    a = np.unique(r.integers(0, 2**44, 500, dtype=np.uint64))
    b = np.unique(np.concatenate([a[:300], r.integers(0, 2**44, 200, dtype=np.uint64)]))
    weights = {int(x): w for x, w in zip(np.concatenate([a, b]), r.choice([1.0, 2.0, 4.0], len(a) + len(b)))}
    wa, wb = (np.array([weights[int(x)] for x in s]) for s in (a, b))
    drawn = [sampler.signatures(s, w, np.array([0, len(s)]))[0] for s, w in ((a, wa), (b, wb))]
    both = sum(weights[int(x)] for x in np.intersect1d(a, b))
    assert abs((drawn[0] == drawn[1]).mean() - both / (wa.sum() + wb.sum() - both)) < 0.07


def test_pipeline_runs_on_odd_tables(spark):
    """All stages over invented documents, some of them null or empty."""
    import corpus_pipeline
    data = f"{new_work_dir(spark, 'test-data')}-{uuid.uuid4().hex[:6]}"
    r = random.Random(5)
    text = lambda: " ".join(f"word{r.randrange(3000)}" for _ in range(80))
    rows = [(i, text()) for i in range(60)]
    rows += [(100, rows[3][1]), (101, None), (102, ""), (103, rows[5][1] + " end")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("token_ids", F.lit(1)).write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{data}/labels.parquet")
    spark.createDataFrame([(1, rows[8][1])], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")
    kept = {x.doc_id for x in corpus_pipeline.run(spark, data).collect()}
    assert not kept & {8, 100, 103} and {3, 5, 20} <= kept


def test_no_neighbour_is_found_twice(spark):
    """Whatever the number of queries; recall is a mean over many of them."""
    x = np.random.default_rng(8).standard_normal((10_000, 24)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    for queries in (1, 3, 200):
        rows = neighbours.nearest(vectors, vectors.where(F.col("vec_id") < queries)).collect()
        assert len(rows) == len({(r.query_id, r.vec_id) for r in rows}) == 20 * queries
    near = np.argsort(-(x[:200].astype(float) @ x.T.astype(float)), axis=1)[:, :21]
    assert np.mean([r.vec_id in near[r.query_id] for r in rows]) > 0.9

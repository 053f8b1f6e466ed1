"""Filters and classifiers on small made-up tables with odd rows."""

import itertools
import random
import tracemalloc
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import decontamination, language, quality, toxicity, url_rules
from riskloom.llm.tables import fold

ALPHABET = "ab c d e fg".split()
DOCS = "doc_id long, text string, lang string, score double, text_ string"


def words(text):
    low = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_matches(texts, items):
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 12)) if w else []:
            windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    for t in texts:
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for p in range(len(w) - n + 1):
                if (k := tuple(w[p:p + n])) in windows:
                    hit.update(range(p, p + n))
                    found |= windows[k]
        yield len(w), len(hit), sorted(found)


@pytest.mark.parametrize("seed", range(40))
def test_benchmark_matches_equal_brute_force(seed):
    r = random.Random(seed)
    item = lambda: None if r.random() < .1 else " ".join(r.choices(ALPHABET, k=r.choice([0, 1, 2, 5, 13, 14, 20])))
    items = [(str(i), item()) for i in range(r.choice([0, 1, 3, 6]))]
    texts = [None, "", *(" ".join(r.choices([*ALPHABET, "Ab", "zz", "é,"], k=r.choice([1, 5, 20, 60]))) for _ in range(8))]
    suffixes = decontamination.Suffixes([i for i, _ in items], [t for _, t in items])
    got = [(n, sum(k for _, k in hits), sorted(i for i, _, _ in found))
           for n, hits, found in decontamination.search(suffixes, texts)]
    assert got == list(brute_matches(texts, items))


def test_many_equal_short_items_take_little_memory():
    """Ten thousand items with one answer, against a text full of it."""
    items = decontamination.Suffixes([str(i) for i in range(10_000)], ["yes", "Yes."] * 5_000)
    tracemalloc.start()
    [(n, hits, found)] = decontamination.search(items, ["yes " * 10_000])
    assert tracemalloc.get_traced_memory()[1] < 50 << 20
    tracemalloc.stop()
    assert (n, hits, len(found), found[0]) == (10_000, [(0, 10_000)], 10_000, ("0", 0, 1))


@pytest.mark.parametrize("keys", [1, 3])
def test_suffixes_written_out_in_parts_give_the_same(monkeypatch, keys):
    monkeypatch.setattr(decontamination, "KEYS", keys)
    for seed in range(8):
        test_benchmark_matches_equal_brute_force(seed)


def test_contaminated_documents_go_and_columns_stay(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"before {passage} after", "en", 1.0, "x"), (2, "clean text", None, None, None), (3, None, None, None, None),
            (4, f"{'other ' * 2000}{passage}", "en", 1.0, ""), (4, "", "en", 1.0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(7, passage), (None, "clean text"), (8, None), (7, passage)], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 4]
    longest = decontamination.find_matches(docs, items).where("doc_id = 1").first().benchmark_matches.matches
    assert [tuple(m) for m in longest] == [("7", 1, 30)]
    assert decontamination.contamination_report(docs.limit(0), items).count() == 0


def test_a_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(f"w{i * 5 + k}" for k in range(20))) for i in range(6)], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(45)) + " end")], "doc_id long, text string")
    one = decontamination.contamination_report(docs, items).collect()
    real = decontamination._blocks

    def halves(benchmark, *names):
        for k in (0, 1):
            yield from real(benchmark.where(F.col("item_id") % 2 == k), *names)

    monkeypatch.setattr(decontamination, "_blocks", halves)
    assert decontamination.contamination_report(docs, items).collect() == one


def labelled(spark, make):
    """Documents with a label for each; the texts are invented."""
    r = random.Random(4)
    rows = [(i, make(r, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("quality", 1 - F.col("toxic"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (None, "the end"), (1002, "a" * 300_000), (1002, "🙂 ?")],
                                "doc_id long, text string")
    return table.select("doc_id", "text").unionByName(odd), table.select("doc_id", "toxic", "quality")


def plain(r, n=60):
    return " ".join(r.choices("the house was built by many people who came from old towns near rivers".split(), k=n))


def accuracy(report, labels, label):
    rows = report.join(labels, "doc_id").where("held_out").collect()
    return np.mean([r.predicted == r[label] for r in rows])


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda r, bad: re.sub(r"\b ", "$$$ ", plain(r)) if bad else plain(r))
    report = quality.quality_report(docs, labels)
    assert accuracy(report, labels, "quality") > 0.95
    assert report.where("score between 0 and 1").count() == docs.count()
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.quality_report(docs, labels.limit(0)).where("score = 0.5").count() == docs.count()


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda r, bad: plain(r) + " grumblefoo " * (3 * bad) + plain(r, 5))
    report = toxicity.toxicity_report(docs, labels)
    assert accuracy(report, labels, "toxic") > 0.95
    assert report.where("score between 0 and 1").count() == docs.count()
    assert toxicity.remove_toxic(docs, labels).columns == docs.columns
    assert toxicity.toxicity_report(docs.limit(0), labels).count() == 0


def test_obfuscated_words_are_restored(spark):
    text = " ".join(["the stupid idiot lost a loser contest in the middle of winter"] * 30)
    model = toxicity.fit_characters(spark.createDataFrame([(text,)], "text string"))
    # Made-up obfuscations.
    for hidden, clear in {"an 1d10t": "an idiot", "i d i o t": "idiot", "stuuupid": "stupid", "l0s3r!": "loser!"}.items():
        assert model.restore(hidden) == clear
    for same in ("", "the idiot", "3.5 in 2024", "what!!"):
        assert model.restore(same) == same


def test_long_spans_and_words_behind_any_white_space_are_restored(spark):
    text = " ".join(["the stupid idiot lost a loser contest in the middle of winter"] * 30)
    model = toxicity.fit_characters(spark.createDataFrame([(text,)], "text string"))
    # Made-up obfuscations.
    sentence = "the stupid idiot lost the contest in the middle of winter"
    assert model.restore(" ".join(sentence.replace(" ", ""))) == sentence
    assert model.restore("stu" + "u" * 100_000 + "pid") == "stupid"
    assert model.restore("winter," * 20_000 + "1d10t") == "winter," * 20_000 + "idiot"
    for space in "\t\r\u00a0\u2003":
        assert model.restore(f"the{space}1d10t") == f"the{space}idiot"


def test_many_neutral_words_leave_room_for_telling_ones(spark):
    neutral = " ".join(map("".join, itertools.product("bcdfghjklm", "aeiou", "bcdfghjklm", "aeiou", "bcdfghjklmn")))
    # Made-up texts: the neutral words are as frequent in both as all words are.
    docs = spark.createDataFrame([(1, f"{neutral} " * 10 + "grumblefoo " * 7), (2, neutral)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert docs.where(fold("doc_id", 5) == 0).count() == 0
    assert toxicity.fit(docs, labels).counts["grumblefoo "] == (7, 0)


def test_segmentations_sum_like_brute_force():
    pieces = language.Pieces()
    random_ = np.random.default_rng(0)
    model = language.LanguageModel(pieces, ["x"], np.array([1]), random_.random((pieces.count, 1)))
    for word in ("the", "straße", "q"):
        text = language.START + word
        size, steps = pieces.lattice([text])
        chance = {(a, b): model.chance[ids[0], 0] for a, b, _, ids in steps}

        def total(at):
            return 1.0 if at == len(text) else sum(p * total(b) for (a, b), p in chance.items() if a == at)

        model.word_likelihoods({word.encode()})
        assert np.isclose(model.rows[model.known[word.encode()], 0], np.log(total(0)))


def test_long_pieces_take_part():
    pieces = language.Pieces()
    for word in ("international", "government"):
        text = language.START + word
        _, steps = pieces.lattice([text])
        assert (0, len(text)) in [(start, end) for start, end, _, _ in steps]


def test_languages(spark):
    r = random.Random(2)
    vocabulary = {"en": "the house with this and where they think", "de": "das haus mit dieser und schön über ich"}
    rows = [(i, " ".join(r.choices(vocabulary[lang].split(), k=8)), lang) for i in range(200) for lang in [["en", "de"][i % 2]]]
    rows += [(900, None, "en"), (901, "12 !?", "de"), (902, "", None), (None, "the the", None), (903, "das " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("found", F.lit(1))
    got = language.language_report(docs).join(docs, "doc_id").collect()
    assert all(g.lang_pred == g.lang for g in got if g.doc_id < 900)
    assert {g.doc_id: g.lang_pred for g in got if g.doc_id >= 900} == {900: "und", 901: "und", 902: "und", 903: "de"}
    assert {g.lang_pred for g in language.language_report(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_folds_follow_the_checksum(spark):
    import zlib
    rows = spark.range(50).select("id", fold("id", 5).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 5 for r in rows)


SITES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "a.b", "/c+d")]


def test_url_rules_equal_brute_force(spark):
    urls = [None, "", "no-url", "http://A.ORG", "http://A.ORG/x?y", "://example.org/en/12/a", "http://xexample.org/es/",
            "http://m.example.org/es/?q", "http://a.com?x=/es/", "http://a.b/c+d", "http://a.b/ccd", "http://bad-word.net/",
            "http://example.org/en/1", "http://example.org/en/1"]

    def expected(url):
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "block" if "bad" in host else "allow"))
        return host, path, best[1], best[2]

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = url_rules.site_rules(spark.createDataFrame(SITES, "verdict string, host string, path string"))
    rules = rules.union(url_rules.word_rules(spark.createDataFrame([("block", "bad")], "verdict string, word string")))
    got = url_rules.judge(pages, rules)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: expected(u) for i, u in enumerate(urls)}
    assert url_rules.judge(pages.limit(0), rules).count() == 0

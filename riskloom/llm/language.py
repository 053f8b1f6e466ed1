"""Language identification by unigram pieces, summed over all segmentations of each word.

The pieces are those of a fixed public vocabulary. Every language has its own piece probabilities,
learned from the corpus as expected counts over all segmentations. A forward pass adds up the
probabilities of every way to cut a word into pieces; a text's likelihood is the product over its
words. Words are handled once per batch and all languages at a time.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import fold, free_name

VOCABULARY_FILE = "piece_bpe_32k.model"
LETTERS = re.compile(r"[^\W\d_]+")
#: Splits lower-cased text at every ASCII character that is no letter; the rest is split word by word.
SPLIT = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
#: Marks the start of a word in the vocabulary's pieces.
START = "▁"
#: A longer word is scored in parts of so many letters.
PART = 30
#: Added to every piece's count in every language.
SMOOTHING = 0.1
#: Distinct words that a task holds before it turns them into piece counts or forgets them.
HELD_WORDS = 400_000
U = np.uint64
STEP = U(0x9E3779B97F4A7C15)


def _spread(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


class Pieces:
    """Looks up all pieces inside many words at once. The last id stands for an unknown letter."""

    def __init__(self, path: str | None = None):
        import sentencepiece
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        known = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        known = sorted({p for p in known if p.lower() == p
                        and (p == START or LETTERS.fullmatch(p.removeprefix(START)))})
        self.count = len(known) + 1
        self.longest = max(map(len, known))
        keys = np.array([self._key(p) for p in known], U)
        self.ids = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ids]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> U(44)] = True

    @staticmethod
    def _key(piece: str) -> int:
        h = np.zeros(1, U)
        for c in piece:
            h = (h + U(ord(c))) * STEP
        return int(_spread(h)[0])

    def lattice(self, words: list[str]) -> tuple[np.ndarray, list[tuple]]:
        """The words' lengths, and all places where pieces fit, ordered by where they start.

        Each entry has a start, an end, the words with a known piece there, and those pieces' ids.
        The words must come in order of their length.
        """
        size = np.array([len(w) for w in words])
        longest = int(size[-1])
        flat = np.frombuffer("".join(w.ljust(longest, "\0") for w in words).encode("utf-32-le"), np.uint32)
        letters = np.ascontiguousarray(flat.reshape(len(words), longest).T).astype(U)
        enough = np.searchsorted(size, np.arange(longest + 2))
        steps = []
        for start in range(longest):
            h = np.zeros(len(words), U)
            for end in range(start + 1, min(start + self.longest, longest) + 1):
                first = enough[end]
                h = (h[-(len(words) - first):] + letters[end - 1, first:]) * STEP
                key = _spread(h)
                maybe = np.flatnonzero(self.seen[key >> U(44)])
                key = key[maybe]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = self.keys[at] == key
                which, ids = maybe[hit] + first, self.ids[at[hit]]
                if end == start + 1 and len(which) < len(words) - first:
                    rest = np.setdiff1d(np.arange(first, len(words)), which, assume_unique=True)
                    which, ids = np.append(which, rest), np.append(ids, np.full(len(rest), self.count - 1, np.int32))
                if len(which):
                    steps.append((start, end, which, ids))
        return size, steps


def forward(size: np.ndarray, steps: list[tuple], chance: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations up to each place; axes place, word, language."""
    total = np.zeros((size[-1] + 1, len(size), chance.shape[1]))
    total[0] = 1
    for start, end, which, ids in steps:
        total[end, which] += total[start, which] * chance[ids]
    return total


def split_words(text: str | None) -> list[bytes]:
    return text.lower().encode().translate(SPLIT).split() if text else []


def parts(word: bytes) -> list[str]:
    """The runs of letters in a word with their start marks, in parts of bounded length."""
    text = word.decode()
    if len(text) < PART and text.isalpha():
        return [START + text]
    runs = LETTERS.findall(text)
    return [(START + r)[i:i + PART] for r in runs for i in range(0, len(r) + 1, PART)]


def expected_counts(pieces: Pieces, words: dict[bytes, np.ndarray], languages: int) -> np.ndarray:
    """How often each language uses each piece, over all segmentations with equal pieces."""
    out = np.zeros((pieces.count, languages))
    flat = np.full((pieces.count, 1), 1e-4)
    todo = sorted(((p, n) for w, n in words.items() for p in parts(w)), key=lambda x: len(x[0]))
    for i in range(0, len(todo), 8192):
        size, steps = pieces.lattice([p for p, _ in todo[i:i + 8192]])
        weight = np.array([n for _, n in todo[i:i + 8192]])
        ahead = forward(size, steps, flat)[:, :, 0]
        behind = np.zeros_like(ahead)
        behind[size, np.arange(len(size))] = 1
        for start, end, which, _ in reversed(steps):
            behind[start, which] += behind[end, which] * 1e-4
        used = [(ids, which, ahead[start, which] * behind[end, which]) for start, end, which, ids in steps]
        ids, which, share = (np.concatenate(x) for x in zip(*used, strict=True))
        share *= 1e-4 / behind[0, which]
        for lang in range(languages):
            out[:, lang] += np.bincount(ids, share * weight[which, lang], pieces.count)
    return out


class LanguageModel:
    """Piece probabilities by language, and the languages' shares of the training documents."""

    def __init__(self, pieces: Pieces, languages: list[str], documents: np.ndarray, counts: np.ndarray):
        self.pieces, self.languages = pieces, languages
        counts = counts + SMOOTHING
        self.chance = counts / counts.sum(axis=0)
        self.prior = np.log(documents / documents.sum()) if len(languages) else documents
        self.known: dict[bytes, int] = {}
        self.rows = np.zeros((1, len(languages)))  # the first row is for words without letters

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "rows": self.rows[:1]}

    def word_likelihoods(self, words: set[bytes]) -> None:
        """Make sure that every word's log-likelihoods are held."""
        if len(self.known) > HELD_WORDS:
            self.known, self.rows = {}, self.rows[:1]
        new = list(words.difference(self.known))
        cut = [parts(w) for w in new]
        self.known |= {w: 0 for w, c in zip(new, cut, strict=True) if not c}
        new, cut = [w for w, c in zip(new, cut, strict=True) if c], [c for c in cut if c]
        todo = [p for c in cut for p in c]
        order = np.argsort(np.fromiter(map(len, todo), np.int64, len(todo)), kind="stable")
        found = np.zeros((len(todo), len(self.languages)))
        for i in range(0, len(todo), 8192):
            at = order[i:i + 8192]
            size, steps = self.pieces.lattice([todo[k] for k in at])
            found[at] = np.log(forward(size, steps, self.chance)[size, np.arange(len(size))])
        if new:
            first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))[:-1]])
            self.known.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.rows = np.concatenate([self.rows, np.add.reduceat(found, first)])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior; `und` and 0 without letters."""
        words = [split_words(t) for t in texts]
        if self.languages:
            self.word_likelihoods(set().union(*words))
        out = []
        for w in words:
            rows = np.fromiter(map(self.known.__getitem__, w), np.int64, len(w)) if self.languages else self.rows[:0]
            if not rows.any():
                out.append(("und", 0.0))
                continue
            score = self.prior + self.rows[rows].sum(axis=0)
            best = int(score.argmax())
            out.append((self.languages[best], float(1 / np.exp(score - score[best]).sum())))
        return out


def fit(docs: DataFrame, vocabulary: str | None = None, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from all texts that have a language.

    What reaches the driver is one number for each piece and language. Each task sums the pieces
    of its own documents before anything is shuffled.
    """
    named = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    shares = sorted(tuple(r) for r in named.groupBy("lang").count().collect())
    languages = [lang for lang, _ in shares]
    pieces = Pieces(vocabulary)
    counts = np.zeros((pieces.count, len(languages)))
    if not languages:
        return LanguageModel(pieces, languages, np.zeros(0), counts)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    index = {lang: i for i, lang in enumerate(languages)}

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def to_pieces() -> None:
            words: dict[bytes, np.ndarray] = {}
            for lang, c in by_lang.items():
                for w, n in c.items():
                    words.setdefault(w, np.zeros(len(languages)))[index[lang]] = n
                c.clear()
            total[:] += expected_counts(shared.value, words, len(languages))

        total = np.zeros((shared.value.count, len(languages)))
        by_lang = {lang: Counter() for lang in languages}
        for frame in frames:
            for lang, text in zip(frame.lang, frame.text, strict=True):
                by_lang[lang].update(split_words(text))
                if sum(map(len, by_lang.values())) > HELD_WORDS:
                    to_pieces()
        to_pieces()
        piece, lang = np.nonzero(total)
        yield pd.DataFrame({"piece": piece, "lang": lang, "n": total[piece, lang]})

    sums = named.mapInPandas(counted, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    counts[found.piece, found.lang] = found.n
    return LanguageModel(pieces, languages, np.array([n for _, n in shares]), counts)


def identify(docs: DataFrame, model: LanguageModel, to: str = "language", text_col: str = "text") -> DataFrame:
    """Add a struct column with the likeliest language of each whole text (lang) and its posterior (score).

    A text that is null or has no letters is `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            texts = texts.tolist()
            rows = [r for i in range(0, len(texts), 500) for r in shared.value.predict(texts[i:i + 500])]
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return docs.withColumn(to, predicted.asNondeterministic()(F.col(text_col)))


def language_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document with its predicted language; fold 1 of 3 is not learned from."""
    held_out = fold("doc_id", 3) == 1
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~held_out), vocabulary), free_name(docs, "found"))
    found = found.withColumnRenamed(found.columns[-1], "found")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")

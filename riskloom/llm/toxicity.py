"""A toxicity classifier that first undoes obfuscation, as a noisy channel.

Writers hide words by look-alike characters (1d10t), spaces between letters (i d i o t) and
repeated letters (idiooot). Each suspicious span is a lattice of what its characters may stand for,
and a Viterbi search picks the reading that a character model of the corpus finds likeliest. The
restored text is then scored: words and beginnings of words that are over-used in toxic documents
give evidence, and a logistic function of that evidence is the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.language import split_words
from riskloom.llm.tables import fold, free_name, training_texts
from riskloom.sources.tables import ensure_checkpoint_dir

#: What a look-alike character may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "¡": "i"}
ALPHABET = [c for c in map(chr, [*range(0x61, 0x7B), *range(0xDF, 0x100)]) if c.isalpha()]
#: The codes of characters: 0 for all that aren't letters, then the alphabet, then all other letters.
CODES = len(ALPHABET) + 2
#: Costs, in nats, of reading a look-alike as a letter or as itself.
SWAP, KEEP = 1.0, 5.0
#: Costs of dropping a sign between single letters, and of dropping a repeated letter.
JOIN, DROP = 0.5, 0.5
#: Characters after which a search settles what it can; only readings of shorter spans are remembered.
SETTLE = 64
#: A document is toxic from this score on.
THRESHOLD = 0.5
#: Beginnings of words that count as evidence, by their lengths.
PREFIXES = (4, 5, 6, 7)
#: Occurrences that a word needs in toxic texts, relative to others, before it says much.
CAUTION = 4.0
#: The least log-odds of a word that counts as evidence.
EVIDENCE = 1.0


def _code_table() -> np.ndarray:
    table = np.array([CODES - 1 if chr(c).isalpha() else 0 for c in range(0x10000)], np.uint8)
    table[[ord(c) for c in ALPHABET]] = np.arange(1, CODES - 1)
    return table


CODE = _code_table()
SWAPPED = np.zeros(0x10000, bool)
SWAPPED[[ord(c) for c in LOOKS_LIKE]] = True


def points(lower: str) -> np.ndarray:
    """Code points; those beyond the first plane count as no letters."""
    p = np.frombuffer(lower.encode("utf-32-le"), np.uint32)
    return np.where(p < 0x10000, p, 0)


class CharacterModel:
    """Log-probabilities of a character after the two before it, mixed with those after fewer."""

    def __init__(self, counts: np.ndarray):
        n3 = counts.reshape(CODES, CODES, CODES).astype(float)
        n2, n1 = n3.sum(axis=0), n3.sum(axis=(0, 1))
        p1 = (n1 + 1) / (n1.sum() + CODES)
        p2 = (n2 + 5 * p1) / (n2.sum(axis=1, keepdims=True) + 5)
        self.log = np.log((n3 + 5 * p2) / (n3.sum(axis=2, keepdims=True) + 5)).tolist()
        self.read: dict[str, str] = {}

    def restore_span(self, span: str) -> str:
        """The likeliest reading of a span, by Viterbi search over the last two characters.

        What all readings still open have in common is settled and set aside, so that the time grows
        in proportion to the span.
        """
        if span in self.read:
            return self.read[span]
        spaced = SPACED.fullmatch(span) is not None
        settled: list[str] = []
        best = {(0, 0): (0.0, "")}
        for i, c in enumerate(span + "  "):
            code = int(CODE[min(ord(c), 0xFFFF)])
            run = i > 0 and span[i - 1:i] == c
            if code and run and span[i - 2:i - 1] == c and i > 1:
                options = [(None, "", 0.0)]
            elif code and run and span[i + 1:i + 2] == c:
                options = [(code, c, 0.0), (None, "", DROP)]
            elif code:
                options = [(code, c, 0.0)]
            else:
                options = [(0, c, KEEP * (c in LOOKS_LIKE))] + [(int(CODE[ord(x)]), x, SWAP) for x in LOOKS_LIKE.get(c, "")]
                if spaced and i < len(span):
                    options.append((None, "", JOIN))
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in best.items():
                for to, out, cost in options:
                    state = (a, b) if to is None else (b, to)
                    s = score - cost + (0.0 if to is None else self.log[a][b][to])
                    if state not in new or s > new[state][0]:
                        new[state] = (s, text + out)
            best = new
            if i % SETTLE == SETTLE - 1:
                same = commonprefix([text for _, text in best.values()])
                settled.append(same)
                best = {state: (score, text[len(same):]) for state, (score, text) in best.items()}
        result = "".join([*settled, max(best.values())[1]])[:-2]
        if len(self.read) > 200_000:
            self.read.clear()
        if len(span) <= SETTLE:
            self.read[span] = result
        return result

    def restore(self, text: str) -> str:
        """The text in lower case with every suspicious span read as the model finds likeliest."""
        lower = text.lower()
        if not lower:
            return lower
        p = np.concatenate([[0, 0], points(lower), [0, 0, 0, 0]])
        letter = CODE[p] > 0
        here = slice(2, -4)
        # A look-alike beside a letter; the same sign three times in a row is decoration.
        tripled = (p[2:] == p[1:-1]) & (p[1:-1] == p[:-2])
        lone = SWAPPED[p[here]] & ~(tripled[2:-2] | tripled[1:-3] | tripled[:-4])
        mark = lone & (letter[3:-3] | letter[1:-5] & ~np.isin(p[here], ENDINGS))
        mark |= letter[here] & tripled[2:-2]
        single = letter[1:-1] & ~letter[:-2] & ~letter[2:]
        mark |= single[1:-3] & single[3:-1] & np.append(single[5:], [False, False])[:len(mark)]
        places = np.flatnonzero(mark)
        if not len(places):
            return lower
        out, done = [], 0
        for at in places.tolist():
            if at < done:
                continue
            m = SPACED.match(lower, at)
            if m is None:
                start = at
                while start > done and not lower[start - 1].isspace():
                    start -= 1
                m = TOKEN.match(lower, start)
            out += [lower[done:m.start()], self.restore_span(m[0])]
            done = m.end()
        return "".join([*out, lower[done:]])


#: Three or more single letters with one space or mark between each two.
SPACED = re.compile(r"[^\W_](?:[ .*_-][^\W_]){2,}(?![^\W_])")
TOKEN = re.compile(r"\S+")
#: Signs that end words more often than they stand for a letter there.
ENDINGS = np.array([ord(c) for c in "!|+"])


def fit_characters(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Count the character triples of all texts; each task adds up its own before the shuffle."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CODES ** 3, np.int64)
        for frame in frames:
            for text in frame.text:
                c = CODE[points(f"  {(text or '').lower()} ")].astype(np.int64)
                total += 0 if len(c) < 4 else np.bincount((c[:-2] * CODES + c[1:-1]) * CODES + c[2:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pd.DataFrame({"triple": found, "n": total[found]})

    texts = docs.select(F.col(text_col).alias("text"))
    sums = texts.mapInPandas(counted, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CODES ** 3)
    counts[sums.triple] = sums.n
    return CharacterModel(counts)


def clues(word: bytes) -> list[str]:
    """A word and its beginnings."""
    text = word.decode()
    return [text + " ", *(text[:n] for n in PREFIXES if len(text) >= n)]


class ToxicityModel:
    """The character model, how often clues occur in toxic and other texts, and the final weights."""

    def __init__(self, characters: CharacterModel, toxic_share: float, counts: dict[str, tuple[int, int]]):
        self.characters, self.share, self.counts = characters, min(max(toxic_share, 1e-3), 1 - 1e-3), counts
        self.weights = np.zeros(5)
        self.known: dict[bytes, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def log_odds(self, toxic: float, other: float) -> float:
        return float(np.log((toxic / self.share + CAUTION) / (other / (1 - self.share) + CAUTION)))

    def word_evidence(self, word: bytes) -> float:
        found = [self.log_odds(*self.counts[c]) for c in clues(word) if c in self.counts]
        return max([0.0, *found])

    def evidence(self, text: str | None, label: int | None = None) -> list[float]:
        """A constant, the summed evidence, its density, the number of telling words and the length.

        With a label, the text is taken to be a learned one, and its own words are left out of the counts.
        """
        words = Counter(split_words(self.characters.restore(text or "")))
        if len(self.known) > 400_000:
            self.known.clear()
        known, total, telling = self.known, 0.0, 0
        for w in words:
            if w not in known:
                known[w] = self.word_evidence(w)
        n = sum(words.values())
        strong = {w: c for w, c in words.items() if known[w]}
        own = Counter()
        if label is not None:
            for w, c in strong.items():
                own.update({x: c for x in clues(w)})
        for w, c in strong.items():
            value = known[w]
            if label is not None:
                left = [(t - own[x] * label, o - own[x] * (1 - label)) for x in clues(w) for t, o in [self.counts.get(x, (0, 0))] if t]
                value = max([0.0, *(self.log_odds(max(t, 0), max(o, 0)) for t, o in left)])
            if value >= EVIDENCE:
                total += value * c
                telling += c
        return [1.0, np.log1p(total), np.log1p(100 * total / (n + 20)), np.log1p(telling), np.log1p(n) / 5]

    def score(self, texts: pd.Series) -> np.ndarray:
        x = np.array([self.evidence(t) for t in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -50, 50)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learn the character model from all texts and the rest from a bounded labelled sample.

    See training_texts for the sample, which also bounds the clues: all that tell are held. Without labelled texts every score is one half, and with
    one class only, near that class.
    """
    context = docs.sparkSession.sparkContext
    characters = fit_characters(docs)
    shared = context.broadcast(characters)
    sample = training_texts(docs, labels, label).select("text", "label")

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: tuple[Counter, Counter] = (Counter(), Counter())
        for frame in frames:
            for text, toxic in zip(frame.text, frame.label, strict=True):
                words[toxic].update(split_words(shared.value.restore(text or "")))
        for toxic in (0, 1):
            found = Counter({"": sum(words[toxic].values())})
            for w, n in words[toxic].items():
                for c in clues(w):
                    found[c] += n
            yield pd.DataFrame({"clue": list(found), "toxic": toxic, "n": list(found.values())})

    sums = sample.mapInPandas(counted, "clue string, toxic int, n long").groupBy("clue").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("other"))
    ensure_checkpoint_dir(docs.sparkSession)
    sums = sums.where("toxic > 1 or clue = ''").checkpoint()
    total = sums.where("clue = ''").first()
    share = total.toxic / max(total.toxic + total.other, 1) if total else 0.5
    model = ToxicityModel(characters, share, {})
    odds = F.log((F.col("toxic") / model.share + CAUTION) / (F.col("other") / (1 - model.share) + CAUTION))
    model.counts = {r.clue: (r.toxic, r.other) for r in sums.where((F.col("clue") != "") & (odds >= EVIDENCE)).collect()}
    shared_model = context.broadcast(model)

    def evidence(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = [shared_model.value.evidence(t, y) for t, y in zip(frame.text, frame.label, strict=True)]
            yield pd.DataFrame({"x": x, "y": frame.label})

    learned = sample.mapInPandas(evidence, "x array<double>, y int").toPandas()
    if len(learned):
        model.weights = logistic(np.array(learned.x.tolist()), learned.y.to_numpy())
    return model


def score(docs: DataFrame, model: ToxicityModel, to: str = "toxicity", text_col: str = "text") -> DataFrame:
    """Add the probability that a text is toxic; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series(shared.value.score(texts))

    return docs.withColumn(to, scored.asNondeterministic()(F.col(text_col)))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below THRESHOLD, unchanged."""
    col = free_name(docs, "toxicity")
    return score(docs, fit(docs, labels), col).where(F.col(col) < THRESHOLD).select(docs.columns)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its fold, score and whether it counts as toxic."""
    out = score(docs.select("doc_id", "text"), fit(docs, labels), "score")
    return out.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

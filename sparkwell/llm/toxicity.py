"""Toxicity of texts whose offensive words may be disguised.

Writers hide words from filters with look-alike characters (``1d10t``), spacing (``i d i o t``)
and repetition (``idiooot``). Each disguised stretch of a text becomes a lattice of what its
characters can stand for, and the Viterbi algorithm takes the path that is likeliest by the
letter sequences of the whole corpus. A logistic regression then judges the restored words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.session import scratch_dir

#: Letters that a character can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
#: Log-probability that a writer disguises a letter so, or that a character means itself.
LOOK_ALIKE, REPEATED, LITERAL = -1.0, -0.5, -7.0
#: Longer stretches are restored in parts of this many characters.
PART = 60
#: Labelled documents to learn from, about.
TRAINING_DOCS = 20_000
#: A word's beginnings of these lengths are features besides the word itself.
STEMS = range(4, 8)
#: Features of the regression: those that differ most between toxic and other documents.
MAX_TERMS = 2_000
PENALTY = 0.0001

_RUN = re.compile(r"(.)\1*", re.DOTALL)

# What each character is, up to U+FFFF: a letter, white space, a look-alike, or a digit or
# sign that also stands for a letter at the end of a word.
LETTER, SPACE, ALIKE, FINAL = 1, 2, 4, 8
_KIND = np.zeros(0x10000, np.uint8)
_KIND[[i for i in range(0x10000) if chr(i).isalpha()]] = LETTER
_KIND[[i for i in range(0x10000) if chr(i).isspace()]] = SPACE
_KIND[[ord(c) for c in LOOK_ALIKES]] = ALIKE
_KIND[[ord(c) for c in "0123456789@$€£"]] |= FINAL

#: Letter classes: what is not a letter, a to z, other letters.
CLASSES = 28
_CLASS = np.where(_KIND == LETTER, 27, 0)
_CLASS[ord("a"):ord("z") + 1] = range(1, 27)


def letter_class(char: str) -> int:
    return int(_CLASS[min(ord(char), 0xFFFF)])


def _codes(text: str) -> np.ndarray:
    """Code points of the text, those above U+FFFF as U+FFFF."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 0xFFFF)


def _count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(CLASSES ** 3, np.int64)
    for batch in batches:
        for text in batch["text"].dropna():
            classes = np.concatenate([[0, 0], _CLASS[_codes(text.lower())], [0]])
            counts += np.bincount(classes[:-2] * CLASSES ** 2 + classes[1:-1] * CLASSES + classes[2:],
                                  minlength=len(counts))
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"place": found, "n": counts[found]})


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each letter class after any two others, from all of ``docs``."""
    rows = (docs.select(F.col(text).alias("text")).mapInPandas(_count_sequences, "place int, n bigint")
            .groupBy("place").agg(F.sum("n").alias("n")).collect())
    counts = np.full(CLASSES ** 3, 0.1)
    for row in rows:
        counts[row.place] += row.n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _readings(char: str, count: int, spaced: bool) -> list[tuple[str, float]]:
    """What a run of one character can stand for, with the log-probability of each reading."""
    if char in LOOK_ALIKES:
        return [(letter * n, LOOK_ALIKE) for letter in LOOK_ALIKES[char] for n in range(1, min(count, 2) + 1)
                ] + [(" ", LITERAL)]
    if char.isalpha():
        return [(char * count, 0.0)] if count < 3 else [(char, REPEATED), (char * 2, REPEATED)]
    return [("", 0.0), (" ", LITERAL)] if spaced else [(" ", 0.0)]


class Restorer:
    """Restores the words of texts; each distinct disguise is decoded once per task."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.cached = lru_cache(maxsize=50_000)(self.decode)

    def decode(self, stretch: str, spaced: bool) -> str:
        """The likeliest reading of ``stretch``; ``spaced`` tells that marks only separate its letters."""
        # The best reading so far for each pair of last letter classes.
        best = {(0, 0): (0.0, "")}
        steps = [_readings(m[1], len(m[0]), spaced) for m in _RUN.finditer(stretch)]
        for step in [*steps, [(" ", 0.0)]]:
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for reading, cost in step:
                for (one, two), (score, text) in best.items():
                    score += cost
                    for letter in reading:
                        three = letter_class(letter)
                        score += self.model[one][two][three]
                        one, two = two, three
                    if (one, two) not in after or score > after[one, two][0]:
                        after[one, two] = score, text + reading
            best = after
        return max(best.values())[1].strip()

    def __call__(self, text: str | None) -> str:
        """The words of ``text`` in lower case between spaces, disguised ones restored."""
        padded = f"  {(text or '').lower()}     "
        codes = _codes(padded)
        kind = _KIND[codes]
        letter, space, alike = kind == LETTER, kind == SPACE, (kind & ALIKE) > 0
        # Signs that mostly end sentences stand for a letter only before one.
        alike[:-1] &= ((kind[:-1] & FINAL) > 0) | letter[1:]
        plain = np.where(letter, codes, ord(" ")).astype("<u4").tobytes().decode("utf-32-le")
        same = (codes[1:] == codes[:-1]) & letter[1:]
        disguised = np.zeros(len(codes), bool)
        disguised[:-1] |= alike[:-1] & letter[1:]
        # At the end of a word, one or two: three or more are decoration.
        disguised[1:-2] |= letter[:-3] & ((kind[1:-2] & FINAL) > 0) & ~(alike[2:-1] & alike[3:])
        disguised[2:] |= same[1:] & same[:-1]
        # Letters (or look-alikes) with a single mark or space on each side, three or more in a row.
        sign = letter | alike
        alone = np.zeros(len(codes), bool)
        alone[1:-1] = sign[1:-1] & ~sign[:-2] & ~sign[2:]
        row = alone[:-4] & alone[2:-2] & alone[4:]
        spaced = np.zeros(len(codes), bool)
        for shift in range(5):
            spaced[shift:len(row) + shift] |= row
        # Disguised stretches run from space to space; spaces within spaced words do not count.
        gaps = np.flatnonzero(space & ~spaced)
        hits = np.flatnonzero(disguised | spaced)
        if not len(hits):
            return plain
        parts, done = [], 0
        for gap in np.unique(np.searchsorted(gaps, hits)):
            start, end = int(gaps[gap - 1]) + 1, int(gaps[gap])
            word = padded[start:end].rstrip("!|+")
            parts += [plain[done:start], *(self.cached(word[i:i + PART], bool(spaced[start:end].any()))
                                           for i in range(0, len(word), PART))]
            done = end
        return "".join([*parts, plain[done:]])


def terms(restored: str) -> set[str]:
    """The words of a restored text and their beginnings, after a space; whole words end with one."""
    words = set(restored.split())
    return {f" {word[:n]}" for word in words for n in STEMS if n <= len(word)} | {f" {word} " for word in words}


@dataclass
class ToxicityModel:
    """Letter sequences of the corpus and the weights of the regression."""

    letters: np.ndarray
    weights: dict[str, float]
    intercept: float

    def scorer(self) -> Callable[[str], float]:
        """A function from restored texts to scores; all terms are searched in one pass."""
        search = ahocorasick.Automaton()
        for term in self.weights:
            search.add_word(term, term)
        if self.weights:
            search.make_automaton()

        def score(restored: str) -> float:
            found = {term for _, term in search.iter(restored)} if self.weights else set()
            total = self.intercept + math.fsum(self.weights[term] for term in found)
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))
        return score


def learn(docs: DataFrame, labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn letter sequences from all of ``docs`` and toxicity from the ``labelled`` ones.

    Rows without a label of 0 or 1 are left out. If there are more than ``TRAINING_DOCS``,
    about as many are chosen by a hash of their text. If all labels are equal, every text
    scores that label.
    """
    spark = docs.sparkSession
    letters = letter_model(docs, text)
    known = (labelled.where(F.col(toxic).isin(0, 1))
             .select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")))
    total, bad = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if bad in (0, total):
        return ToxicityModel(letters, {}, 500.0 if bad else -500.0)
    share = int(min(1.0, TRAINING_DOCS / total) * 1_000_000)
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = Restorer(letters)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": [sorted(terms(restore(t))) for t in batch["text"]]})

    place = scratch_dir(spark, "toxicity")
    chosen.mapInPandas(split, "toxic int, terms array<string>").write.parquet(place)
    examples = spark.read.parquet(place)
    usual = bad / total
    # How far a term's toxic documents exceed the usual number, in standard deviations.
    excess = (F.sum("toxic") - F.count(F.lit(1)) * usual) / F.sqrt(F.count(F.lit(1)) * (usual * (1 - usual)))
    telling = (examples.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(excess.alias("excess"))
               .orderBy(F.desc("excess"), "term").limit(MAX_TERMS))
    vocabulary = [row.term for row in telling.collect()]
    if not vocabulary:
        return ToxicityModel(letters, {}, math.log(usual / (1 - usual)))
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    # Without standardising, rare terms need more weight for the same effect and are penalised more.
    regression = LogisticRegression(labelCol="toxic", regParam=PENALTY, elasticNetParam=1.0, maxIter=50,
                                    standardization=False)
    fitted = regression.fit(vectors.transform(examples))
    weights = {term: float(w) for term, w in zip(vocabulary, fitted.coefficients.toArray()) if w}
    return ToxicityModel(letters, weights, float(fitted.intercept))


def judge(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with the ``restored`` text and its toxicity ``score``, 0 to 1.

    All of ``text`` is read and nothing else. Null and empty texts score like a text without
    any telling word. Existing columns of these names are replaced.
    """
    @F.pandas_udf("restored string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        restore, score = Restorer(model.letters), model.scorer()
        for texts in batches:
            restored = [restore(t) for t in texts]
            yield pd.DataFrame({"restored": restored, "score": [score(t) for t in restored]})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("restored", "score")]
    name = "_judged"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, judged(F.col(text))).select(*kept, f"{name}.*")

"""Two-class Bernoulli naive Bayes over a fixed term vocabulary.

Training is two aggregations: term frequencies choose the vocabulary, then one
pass counts documents per label (n_c) and per label and present term (n_cf).
Only those counts (at most labels x (vocabulary + 1) rows) reach the driver.
The model is

    prior(c)        = (n_c  + 0.5) / (N + 0.5 K)
    p_present(c, f) = (n_cf + 0.5) / (n_c + 1)

and a document scores log prior(c) + sum over every vocabulary term f of
log p_present(c, f) if f is present, else log(1 - p_present(c, f)). Scoring is
a column expression over the token array (no UDF, no shuffle), so it runs
inside whatever task reads the documents, batch or stream.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, StringType, StructField,
                               StructType)

from sparkwell.functions.text import NEG_SUFFIX

POSITIVE, NEGATIVE = "1", "0"
MAX_VOCABULARY = 100_000

MODEL_SCHEMA = StructType([
    StructField("label", StringType(), False), StructField("term", StringType(), False),
    StructField("prior", DoubleType(), False), StructField("p_present", DoubleType(), False),
    StructField("marks_negation", BooleanType(), False)])


def term_frequencies(kept: DataFrame, col: str = "kept") -> DataFrame:
    """Occurrences of every term over all documents (repeats count)."""
    return (kept.select(F.explode(col).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("frequency")))


def top_vocabulary(frequencies: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` most frequent terms, ties by term in code-point order, ranked."""
    from sparkwell.operators.summaries import top_k
    ranked = top_k(frequencies, n, [F.col("frequency").desc(), F.col("term").asc()])
    return ranked.select("rank", "term", "frequency")


def collect_vocabulary(vocabulary: DataFrame) -> list[str]:
    """Vocabulary terms in rank order; bounded by the vocabulary size."""
    rows = vocabulary.orderBy("rank").limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"vocabulary larger than {MAX_VOCABULARY} terms")
    return [r.term for r in rows]


def _array_literal(values: list) -> Column:
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def present_terms(tokens: Column, terms: list[str]) -> Column:
    """Distinct vocabulary terms that occur in ``tokens``, in the order of their first places.

    The terms are a literal list, which Spark turns into one hash set for all rows;
    ``array_intersect`` would build a set of the whole vocabulary for each.
    """
    return F.array_distinct(F.filter(tokens, lambda t: t.isin(*terms)))


def presence_ranks(tokens: Column, terms: list[str]) -> Column:
    """Ascending 1-based ranks of the vocabulary terms present in ``tokens``."""
    vocab = _array_literal(terms).cast("array<string>")
    return F.array_sort(F.transform(present_terms(tokens, terms),
                                    lambda t: F.array_position(vocab, t).cast("int")))


@dataclass
class SentimentModel:
    """Fitted naive Bayes parameters: per-label prior and per-term p_present."""

    terms: list[str]
    priors: dict[str, float]
    p_present: dict[str, list[float]] = field(default_factory=dict)
    marks_negation: bool = False

    @property
    def labels(self) -> list[str]:
        return sorted(self.priors)

    def rows(self) -> list[tuple]:
        return [(c, t, self.priors[c], self.p_present[c][i], self.marks_negation)
                for c in self.labels for i, t in enumerate(self.terms)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), MODEL_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "SentimentModel":
        rows = df.collect()
        terms = sorted({r.term for r in rows})
        index = {t: i for i, t in enumerate(terms)}
        priors, p_present, marks = {}, {}, False
        for r in rows:
            priors[r.label] = r.prior
            p_present.setdefault(r.label, [0.0] * len(terms))[index[r.term]] = r.p_present
            marks = r.marks_negation
        return cls(terms, priors, p_present, marks)

    def _literals(self) -> tuple[Column, Column, float]:
        """Vocabulary array, per-term weight array and base score difference,
        built once per model and reused by every plan that scores with it."""
        cached = getattr(self, "_cached_literals", None)
        if cached is None:
            log = math.log
            base = {c: log(self.priors[c]) + sum(log(1 - p) for p in self.p_present[c])
                    for c in self.labels}
            delta = [(log(p1) - log(1 - p1)) - (log(p0) - log(1 - p0))
                     for p1, p0 in zip(self.p_present[POSITIVE], self.p_present[NEGATIVE])]
            vocab = _array_literal(self.terms).cast("array<string>")
            weights = F.array(*[F.lit(w) for w in delta]) if delta else F.array().cast("array<double>")
            cached = (vocab, weights, base[POSITIVE] - base[NEGATIVE])
            self._cached_literals = cached
        return cached

    def score_diff(self, tokens: Column) -> Column:
        """score(1) - score(0) for a token array."""
        vocab, weights, base = self._literals()
        present = present_terms(tokens, self.terms)
        gain = F.aggregate(
            present, F.lit(0.0),
            lambda acc, t: acc + F.element_at(weights, F.array_position(vocab, t).cast("int")))
        return F.lit(base) + gain

    def p_positive(self, tokens: Column) -> Column:
        """exp(score(1)) / sum over labels of exp(score(c))."""
        if POSITIVE not in self.priors or NEGATIVE not in self.priors:
            return F.lit(1.0 if POSITIVE in self.priors else 0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.score_diff(tokens)))

    def predicted(self, tokens: Column) -> Column:
        """The highest-scoring label; an exact tie goes to ``1``."""
        if POSITIVE not in self.priors or NEGATIVE not in self.priors:
            return F.lit(self.labels[0] if self.labels else None).cast("string")
        return F.when(self.score_diff(tokens) >= 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))


def fit_naive_bayes(docs: DataFrame, terms: list[str], tokens: str = "tokens",
                    label: str = "label", marks_negation: bool = False) -> SentimentModel:
    """Count documents per label and per (label, present term) in one
    aggregation and turn the counts into model parameters.

    Each document contributes one row per distinct present term plus one
    null-term row that counts the document itself.
    """
    present = present_terms(F.col(tokens), terms)
    rows = docs.select(F.col(label).alias("label"),
                       F.explode(F.concat(F.array(F.lit(None).cast("string")), present)).alias("term"))
    counts = rows.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))
    collected = counts.collect()
    n_c = {r.label: r.n for r in collected if r.term is None}
    n_cf = {(r.label, r.term): r.n for r in collected if r.term is not None}
    total, k = sum(n_c.values()), len(n_c)
    priors = {c: (n + 0.5) / (total + 0.5 * k) for c, n in n_c.items()}
    p_present = {c: [(n_cf.get((c, t), 0) + 0.5) / (n_c[c] + 1) for t in terms] for c in n_c}
    return SentimentModel(list(terms), priors, p_present, marks_negation)


def model_features(vocabulary_terms: list[str], marks_negation: bool) -> list[str]:
    """Terms the model uses: without negation marking, ``_NEG`` terms can never
    be present in a document and are left out."""
    if marks_negation:
        return list(vocabulary_terms)
    return [t for t in vocabulary_terms if not t.endswith(NEG_SUFFIX)]

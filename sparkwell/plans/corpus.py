"""Labelled-post corpus: validation, tokenising, vocabulary, and training and
evaluating the naive Bayes sentiment model.

Training documents are one row per (post_id, label) with a valid label and a
non-null text. Every text stage (strip, punctuation, tokens, negation marking,
stop words) is a column expression, so the stages add no shuffle; the
vocabulary and the model each cost one aggregation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.functions.text import (mark_negation_text, normalise_text, remove_punctuation,
                                      stop_list_with_negation, strip_text, tokenize)
from sparkwell.models import sentiment
from sparkwell.models.sentiment import SentimentModel
from sparkwell.operators.sketches import heavy_hitters
from sparkwell.session import job_dir
from sparkwell.sources.sinks import read_latest, write_table
from sparkwell.sources.tables import read_table, spread_rows

# Reasons a labelled post is rejected, in the order they are checked.
CORPUS_REASONS = ("bad_label", "null_text")
MAX_STOP_TERMS = 100_000
PROBES = ("this program is bad", "tough day at work today", "good wonderful amazing awesome")


def validate_posts(posts: DataFrame) -> DataFrame:
    """Tag each labelled post with its trimmed label and a rejection reason
    (null when usable)."""
    label = strip_text(F.col("label"))
    reason = (F.when(F.col("label").isNull() | ~label.isin("0", "1"), F.lit("bad_label"))
              .when(F.col("text").isNull(), F.lit("null_text")))
    return posts.select("post_id", label.alias("label"), "source", "text", reason.alias("reason"))


def training_documents(posts: DataFrame) -> DataFrame:
    """One document per (post_id, label); several texts keep the smallest."""
    valid = validate_posts(posts).where(F.col("reason").isNull())
    return valid.groupBy("post_id", "label").agg(F.min("text").alias("text"))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_posts")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_documents(_posts(spark, data_dir))


def stop_terms(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop list (a fixed word list, checked to stay small)."""
    rows = read_table(spark, data_dir, "stop_terms").limit(MAX_STOP_TERMS + 1).collect()
    if len(rows) > MAX_STOP_TERMS:
        raise ValueError("stop list unexpectedly large")
    return [r.term for r in rows if r.term is not None]


def with_text_stages(docs: DataFrame, stops: list[str]) -> DataFrame:
    """Add ``tokens`` (tokenised text), ``marked`` (negation-marked) and
    ``kept`` (marked minus stop words and their ``_NEG`` forms)."""
    norm = docs.withColumn("_norm", normalise_text("text"))
    staged = norm.select(*docs.columns, F.split("_norm", " ", -1).alias("tokens"),
                         mark_negation_text("_norm").alias("marked"))
    remover = StopWordsRemover(inputCol="marked", outputCol="kept", caseSensitive=True,
                               stopWords=stop_list_with_negation(stops))
    return remover.transform(staged)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_text_stages(_docs(spark, data_dir), stop_terms(spark, data_dir))


# ------------------------------------------------------------------ corpus

def corpus_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate labelled posts, write the quarantine and the training
    documents, and return the stored documents."""
    tagged = validate_posts(_posts(spark, data_dir))
    out = job_dir(spark, "corpus", data_dir)
    write_table(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    docs = (tagged.where(F.col("reason").isNull())
            .groupBy("post_id", "label").agg(F.min("text").alias("text")))
    write_table(docs, f"{out}/documents")
    return read_latest(spark, f"{out}/documents")


def corpus_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = validate_posts(_posts(spark, data_dir)).where(F.col("reason").isNotNull())
    return tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def corpus_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def corpus_training_prefix(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The first ``n`` documents by (post_id, label): a prefix, not a sample."""
    return _docs(spark, data_dir).orderBy("post_id", "label").limit(n)


# -------------------------------------------------------------- text stages

def text_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir).select("post_id", "label", strip_text("text").alias("stripped"))


def text_remove_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = remove_punctuation(strip_text("text"))
    return _docs(spark, data_dir).select("post_id", "label", cleaned.alias("cleaned"))


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir).select("post_id", "label", tokenize("text").alias("tokens"))


def text_mark_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir).select(
        "post_id", "label", mark_negation_text(normalise_text("text")).alias("marked"))


def text_remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir).select("post_id", "label", "kept")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.term_frequencies(_staged(spark, data_dir))


def top_vocabulary(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return sentiment.top_vocabulary(sentiment.term_frequencies(_staged(spark, data_dir)), n)


def approx_top_terms(spark: SparkSession, data_dir: str, support: float = 0.005,
                     error: float = 0.0005) -> DataFrame:
    """Heavy-hitter terms in one bounded-memory pass (mergeable sketches): every
    term at or above ``support`` of all tokens, and none below
    ``support - error``, each within ``error`` of its count."""
    return heavy_hitters(_staged(spark, data_dir), "kept", support, error)


def presence_features(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    staged = _staged(spark, data_dir)
    terms = sentiment.collect_vocabulary(sentiment.top_vocabulary(sentiment.term_frequencies(staged), n))
    return staged.select("post_id", "label",
                         sentiment.presence_ranks(F.col("tokens"), terms).alias("present"))


# ------------------------------------------------------------------- model

def fit_sentiment(staged: DataFrame, n: int = 200, marks_negation: bool = False) -> SentimentModel:
    """Vocabulary from ``kept`` tokens, then naive Bayes on presence in
    ``tokens`` (or in ``marked`` tokens when negation marking is on).

    Both passes read the same tokenised documents, so they are persisted
    (memory, spilling to disk) for the length of the fit; a lost block is
    recomputed from its lineage.
    """
    column = "marked" if marks_negation else "tokens"
    docs = staged.select("label", "kept", column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        terms = sentiment.collect_vocabulary(
            sentiment.top_vocabulary(sentiment.term_frequencies(docs), n))
        features = sentiment.model_features(terms, marks_negation)
        return sentiment.fit_naive_bayes(docs, features, column, marks_negation=marks_negation)
    finally:
        docs.unpersist()


def scoring_tokens(model: SentimentModel, text_col: str = "text"):
    if model.marks_negation:
        return mark_negation_text(normalise_text(text_col))
    return tokenize(text_col)


def classify(model: SentimentModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``p_positive`` and ``predicted`` for the texts in ``text_col``."""
    with_tokens = df.withColumn("_tokens", scoring_tokens(model, text_col))
    t = F.col("_tokens")
    return (with_tokens.withColumn("p_positive", model.p_positive(t))
            .withColumn("predicted", model.predicted(t)).drop("_tokens"))


def sentiment_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all training documents and save it for the stream job.

    Writes the quarantine, the training documents and the model table under
    the shared folder, then returns the model table.
    """
    model = fitted_model(spark, data_dir)
    return model.to_frame(spark).drop("marks_negation")


def fitted_model(spark: SparkSession, data_dir: str, marks_negation: bool = False) -> SentimentModel:
    """Validate, store the documents, fit, and store the model."""
    out = job_dir(spark, "sentiment", data_dir)
    tagged = validate_posts(_posts(spark, data_dir))
    write_table(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    docs = (tagged.where(F.col("reason").isNull())
            .groupBy("post_id", "label").agg(F.min("text").alias("text")))
    write_table(docs, f"{out}/documents")
    staged = with_text_stages(spread_rows(read_latest(spark, f"{out}/documents")), stop_terms(spark, data_dir))
    model = fit_sentiment(staged, marks_negation=marks_negation)
    name = "model_negation" if marks_negation else "model"
    write_table(model.to_frame(spark), f"{out}/{name}")
    return model


def load_model(spark: SparkSession, path: str) -> SentimentModel:
    return SentimentModel.from_frame(read_latest(spark, path))


def model_path(spark: SparkSession, data_dir: str, marks_negation: bool = False) -> str:
    return f"{job_dir(spark, 'sentiment', data_dir)}/{'model_negation' if marks_negation else 'model'}"


def sentiment_model_fit_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fitted_model(spark, data_dir, marks_negation=True)
    return model.to_frame(spark).drop("marks_negation")


def sentiment_train_prefix(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The model trained only on the first ``n`` documents by (post_id, label)."""
    prefix = corpus_training_prefix(spark, data_dir, n)
    model = fit_sentiment(with_text_stages(prefix, stop_terms(spark, data_dir)))
    return model.to_frame(spark).drop("marks_negation")


def sentiment_classify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _docs(spark, data_dir)
    model = fit_sentiment(with_text_stages(docs, stop_terms(spark, data_dir)))
    return classify(model, docs).select("post_id", "label", "p_positive", "predicted")


def sentiment_probe_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify three fixed, already tokenised probe sentences."""
    model = fit_sentiment(_staged(spark, data_dir))
    probes = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PROBES)], "probe int, text string")
    tokens = F.split("text", " ", -1)
    return probes.select("probe", "text", model.p_positive(tokens).alias("p_positive"),
                         model.predicted(tokens).alias("predicted"))


def sentiment_holdout_confusion(spark: SparkSession, data_dir: str, modulus: int = 10) -> DataFrame:
    """Train on documents whose post_id is not divisible by ``modulus``,
    classify the rest, and count (actual, predicted) pairs."""
    staged = _staged(spark, data_dir)
    held = (F.col("post_id") % modulus) == 0
    model = fit_sentiment(staged.where(~held))
    scored = staged.where(held).select("label", model.predicted(F.col("tokens")).alias("predicted"))
    return (scored.groupBy(F.col("label").alias("actual"), "predicted")
            .agg(F.count(F.lit(1)).alias("n")))


# ----------------------------------------------------------- check SQL (DuckDB)

CORPUS_TAGGED_SQL = r"""
WITH tagged AS (
  SELECT post_id,
         regexp_replace(label, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tlabel,
         label, text
  FROM labelled_posts),
reasoned AS (
  SELECT *, CASE WHEN label IS NULL OR tlabel NOT IN ('0', '1') THEN 'bad_label'
                 WHEN text IS NULL THEN 'null_text' END AS reason
  FROM tagged),
documents AS (
  SELECT post_id, tlabel AS label, min(text) AS text FROM reasoned
  WHERE reason IS NULL GROUP BY post_id, tlabel)
"""
CORPUS_CLEAN_SQL = CORPUS_TAGGED_SQL + "SELECT * FROM documents"
CORPUS_QUARANTINE_SUMMARY_SQL = CORPUS_TAGGED_SQL + (
    "SELECT reason, count(*) AS n FROM reasoned WHERE reason IS NOT NULL GROUP BY reason")
CORPUS_LABEL_COUNTS_SQL = CORPUS_TAGGED_SQL + (
    "SELECT label, count(*) AS n FROM documents GROUP BY label")
CORPUS_TRAINING_PREFIX_SQL = CORPUS_TAGGED_SQL + (
    "SELECT * FROM documents ORDER BY post_id, label LIMIT 10000")
_WS_CLASS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
             r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
TEXT_STRIP_SQL = CORPUS_TAGGED_SQL + (
    f"SELECT post_id, label, regexp_replace(text, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS stripped "
    "FROM documents")
TEXT_REMOVE_PUNCTUATION_SQL = CORPUS_TAGGED_SQL + (
    "SELECT post_id, label, regexp_replace(regexp_replace(text, "
    f"'^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g'), '[!-/:-@\\[-`{{-~]', '', 'g') AS cleaned "
    "FROM documents")

"""The operators applied to the whole tables of a data folder, with their usual settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm import (centroids, conversations, decontaminate, language, licenses, main_text, mixing, near_duplicates,
                           quality, sharding, toxicity, url_rules)
from sparkwell.sources.tables import table_path

#: Share of the training tokens per domain.
TARGETS = {"good": 0.98, "poor": 0.01, "toxic": 0.01}
#: Host, path and verdict of the rules for web addresses.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
OLD_SHARDS = 6
SHARDS = 8
#: Documents with at least this score count as toxic.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents by domain: toxic ones, then poor and good ones by quality."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
              .when(F.col("quality") == 1, "good"))
    return _table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def held_out(key: str) -> Column:
    """Whether a row is kept from training, by a hash of its id: a quarter of the rows."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of six hashed shards spread over eight of equal bytes."""
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", sharding.text_bytes("text").alias("size"),
        F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    placed = sharding.reshard(rows, F.pmod("text_hash", F.lit(OLD_SHARDS)), OLD_SHARDS, [1.0] * SHARDS,
                              text="text_hash", size=F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to see each document so that quality domains reach their shares."""
    return mixing.document_rates(_table(spark, data_dir, "documents"), labelled_domains(spark, data_dir), TARGETS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the place of each item."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, _table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("leaked_item", "item_id").drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.duplicate_classes(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge(_table(spark, data_dir, "documents"), output=["doc_id", "lang", "source"])
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "rejected_by", "lang", "source")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    A hash of the id holds the other quarter out, to measure accuracy on unseen texts.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out("doc_id").alias("held_out"))
    dictionaries = language.learn(docs.where("not held_out"))
    return (language.identify(docs.drop("lang"), dictionaries)
            .select("doc_id", "held_out", "lang_pred", "score", "confident"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used by the rules for their address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return (url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that is not the beginning of a longer one, as training text."""
    return conversations.render(_table(spark, data_dir, "conversations"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with the spread of each."""
    return centroids.cluster(_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs, docs.where("not held_out").join(labels, "doc_id"))
    return toxicity.judge(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))

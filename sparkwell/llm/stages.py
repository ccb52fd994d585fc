"""Operators as stages of a corpus build: documents in, the documents to go on with out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm import decontaminate, mixing, near_duplicates, quality, sharding
from sparkwell.llm.queries import OLD_SHARDS, SHARDS, TARGETS, labelled_domains
from sparkwell.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.keep_one(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the domains reach their shares."""
    return mixing.mix(docs, labelled_domains(spark, data_dir), TARGETS)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    old = F.pmod(F.xxhash64("text"), F.lit(OLD_SHARDS))
    return sharding.reshard(docs, old, OLD_SHARDS, [1.0] * SHARDS).drop("old_shard")

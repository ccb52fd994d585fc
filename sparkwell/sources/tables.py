"""Declared schemas of the input tables, read without inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # Raw lines of daily dispatch report files.
    "trip_report_lines": _schema(
        ("line_id", LongType()), ("file_name", StringType()),
        ("line_no", IntegerType()), ("landed_at", TimestampType()),
        ("line", StringType())),
    # Explicit rating events, in arrival order.
    "user_item_ratings": _schema(
        ("user_id", LongType()), ("item_id", LongType()),
        ("rating", DoubleType()), ("rated_at", TimestampType()),
        ("channel", StringType())),
    # User-item pairs whose affinity is asked for.
    "score_requests": _schema(
        ("request_id", LongType()), ("user_id", LongType()),
        ("item_id", LongType()), ("requested_at", TimestampType())),
    # Hand-labelled posts for training the sentiment classifier.
    "labelled_posts": _schema(
        ("post_id", LongType()), ("label", StringType()),
        ("source", StringType()), ("text", StringType())),
    # Raw lines of landed post-feed files (JSON lines).
    "feed_lines": _schema(
        ("line_id", LongType()), ("file_name", StringType()),
        ("line_no", IntegerType()), ("landed_at", TimestampType()),
        ("value", StringType())),
    # English stop words.
    "stop_terms": _schema(("term", StringType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    Parquet splits by row group, so a table stored as one or a few row groups
    is read by as many tasks. With ``spread``, an input with fewer splits than
    the session has cores is redistributed round-robin, so the per-row work that
    follows uses all of them.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return spread_rows(df) if spread else df


def spread_rows(stored: DataFrame) -> DataFrame:
    """Rows just read from files, over as many tasks as the session has cores at least."""
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored.repartition(cores) if stored.rdd.getNumPartitions() < cores else stored

"""Counts, totals and rankings over tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, out: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(out))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct()


def count_distinct_keys(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Exact distinct count, computed as a distinct then a count so the
    distinct runs as a partial aggregate per key before the shuffle."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().agg(F.count(F.lit(1)).alias(out))


def key_activity(df: DataFrame, key: str, value, measures: dict[str, str]) -> DataFrame:
    """One key's record count and the sum of each measure (nulls ignored)."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(out) for out, c in measures.items()]
    return df.where(F.col(key) == F.lit(value)).agg(*aggs)


def count_above(df: DataFrame, measure: str, threshold, out: str = "n") -> DataFrame:
    """Rows with ``measure`` strictly above ``threshold``."""
    return df.agg(F.count_if(F.col(measure) > F.lit(threshold)).alias(out))


def sum_by_key(df: DataFrame, key: str, measure: str, out: str = "total") -> DataFrame:
    """Total of ``measure`` per key: partial sums per task, merged after the
    shuffle, so a hot key costs one row per task."""
    return df.groupBy(key).agg(F.sum(measure).alias(out))


def count_by(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Rows per key; a key without rows has no row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def top_k(df: DataFrame, k: int, order_by: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order_by`` with a 1-based rank.

    The ordered limit runs as a per-task top-k merged on one task (at most
    ``k`` rows per task travel), and only those ``k`` rows are ranked.
    """
    limited = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))

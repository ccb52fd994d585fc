"""Frequent terms from Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Terms of the array column ``col`` with frequency at least ``support``
    of all tokens, with estimates within ``error`` of all tokens.

    Terms below ``support - error`` are never returned. One aggregation, partial
    per task, whose sketches have a fixed size. An empty table gives no rows.
    """
    # A sketch with room for m items is off by at most 3.5 / m of all tokens.
    tracked = math.ceil(3.5 / error)
    # No more terms than this can reach the support, estimates included.
    most = math.ceil(1 / (support - error))
    summary = df.select(F.explode(col).alias("term")).where("term is not null").agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(term, {most}, {tracked})").alias("top"))
    return summary.select("total", F.inline("top")).where(F.col("count") >= support * F.col("total")).select(
        F.col("item").alias("term"), F.col("count").alias("frequency_estimate"))

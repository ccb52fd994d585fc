"""Chat logs without repeated snapshots, rendered as training text.

A chat that is logged after every answer appears many times, each time a few turns longer.
Every turn gets a rolling hash of the conversation up to it. A conversation whose last hash
occurs inside a longer one is a snapshot of it and goes; an anti-join on the hashes finds
these. Of equal conversations, the one with the least id stays, one without id last. Only hashes are compared;
the texts of what stays are gathered once, for rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _turns(turns: DataFrame) -> DataFrame:
    """Distinct turns, numbered within their conversation, which is known by ``_conv``."""
    # A turn without a conversation stands alone.
    conv = F.when(F.col("conv_id").isNotNull(), F.xxhash64("conv_id")).otherwise(
        F.xxhash64("turn", "role", "text", F.lit("alone")))
    return (turns.select("conv_id", "turn", "role", "text").withColumn("_conv", conv)
            .withColumn("_said", F.xxhash64("role", "text")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Rows (``_conv``, ``conv_id``, ``n_turns``, ``n_snapshots``) of the conversations that stay."""
    said = _turns(turns).select("_conv", "conv_id", "turn", "_said").distinct()
    in_order = Window.partitionBy("_conv").orderBy("turn", "_said")
    # Exclusive or over hashes that include the position: equal for equal beginnings only.
    rolled = (said.withColumn("_n", F.row_number().over(in_order))
              .withColumn("_a", F.expr("bit_xor(xxhash64(_n, _said)) OVER (PARTITION BY _conv ORDER BY turn, _said ROWS UNBOUNDED PRECEDING)"))
              .withColumn("_b", F.expr("bit_xor(xxhash64(_said, _n, 'second')) OVER (PARTITION BY _conv ORDER BY turn, _said ROWS UNBOUNDED PRECEDING)"))
              .withColumn("_last", F.lead("_n").over(in_order).isNull()))
    whole = (rolled.where("_last").groupBy("_a", "_b", "_n")
             .agg(F.min(F.struct(F.col("conv_id").isNull().alias("_unnamed"), "conv_id", "_conv")).alias("_kept"), F.count(F.lit(1)).alias("n_copies")))
    begun = rolled.where("not _last").select("_a", "_b", "_n").distinct()
    return (whole.join(begun, ["_a", "_b", "_n"], "left_anti")
            .select("_kept._conv", "_kept.conv_id", F.col("_n").alias("n_turns"), "n_copies"))


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation that stays: ``conv_id``, ``n_turns``, ``n_copies`` and ``text``.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. A turn is written as
    ``<|role|>``, a line break and its text; turns are joined by line breaks. ``n_copies``
    counts the equal conversations that it stands for. Repeated rows count once; different
    rows of one turn follow each other. A null role is written ``unknown``, a null text is
    empty. Turns without ``conv_id`` are conversations of one turn. Other columns are ignored.
    """
    kept = maximal_conversations(turns)
    line = F.struct("turn", "_said", F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit(""))).alias("_line"))
    lines = (_turns(turns).join(kept.select("_conv"), "_conv", "left_semi")
             .groupBy("_conv").agg(F.sort_array(F.collect_set(line)).alias("_lines")))
    return (kept.join(lines, "_conv")
            .select("conv_id", "n_turns", "n_copies", F.array_join("_lines._line", "\n").alias("text")))

"""Latest-row-per-key reduction: the merge step of every upsert.

Picking a winner with a max-of-struct aggregate is order-independent,
idempotent and partially aggregated before the shuffle, so merging files in
any order, in any number of runs, or twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    ``order`` lists the tie-breaking columns from most to least significant;
    ``values`` are carried from the winning row.
    """
    carried = [c for c in values if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order + carried])).alias("_w")
    return (df.groupBy(*keys).agg(winner)
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + carried]))


def upsert(current: DataFrame | None, incoming: DataFrame, keys: list[str],
           order: list[str], values: list[str]) -> DataFrame:
    """Merge ``incoming`` rows into the ``current`` table by ``keys``."""
    cols = keys + [c for c in order + values if c not in keys]
    merged = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_key(merged, keys, order, [c for c in cols if c not in keys])

"""Move documents between shards so that new capacities are met with the fewest moved bytes.

Documents lie in blocks, and a block moves as a whole. The sizes of the old shards and
the capacities of the new ones form a transport problem; its minimum-cost flow says how
many bytes go from each old shard to each new one. The blocks of an old shard are then
dealt to these flows, largest first to the bytes that stay. Equal texts share a block, so
copies stay together, unless they outgrow a block and are divided.

Only the sizes of blocks reach the driver, and their number is bounded by ``BLOCKS`` and by
the size of a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that the texts are hashed to.
BLOCKS = 4096
#: A block over this share of the mean shard is divided.
LARGEST = 1 / 10


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of the text (none for null) plus one for its row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def transfers(sizes: list[int], capacities: list[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes to send from each old shard (row) to each new one (column), at the least cost.

    ``capacities`` add up to at least ``sizes``. ``cost`` is the price of a byte for each
    pair; by default a byte is free where it stays and costs one where it moves. Bytes are
    sent along the cheapest path that is left, which may take back earlier transfers, until
    all have a place.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards are too small for the documents")
    left, free = np.array(sizes, dtype=np.int64), np.array(capacities, dtype=np.int64)
    if cost is None:
        cost = (np.arange(len(left))[:, None] != np.arange(len(free))).astype(float)
    flow = np.zeros(cost.shape, dtype=np.int64)
    while left.any():
        from_old, from_new = np.where(left > 0, 0.0, np.inf), np.full(len(free), np.inf)
        via_old, via_new = np.full(len(left), -1), np.full(len(free), -1)
        while True:
            reach = from_old[:, None] + cost
            nearer = reach.min(axis=0) < from_new - 1e-9
            if not nearer.any():
                break
            from_new[nearer], via_new[nearer] = reach.min(axis=0)[nearer], reach.argmin(axis=0)[nearer]
            back = np.where(flow > 0, from_new - cost, np.inf)
            nearer = back.min(axis=1) < from_old - 1e-9
            from_old[nearer], via_old[nearer] = back.min(axis=1)[nearer], back.argmin(axis=1)[nearer]
        new = end = int(np.where(free > 0, from_new, np.inf).argmin())
        steps = []
        while True:
            old = int(via_new[new])
            steps.append((old, new, 1))
            if via_old[old] < 0:
                break
            new = int(via_old[old])
            steps.append((old, new, -1))
        amount = min(left[old], free[end], *[flow[i, j] for i, j, sign in steps if sign < 0])
        for i, j, sign in steps:
            flow[i, j] += sign * amount
        left[old] -= amount
        free[end] -= amount
    return flow


def _deal(blocks: pd.DataFrame, flow: np.ndarray) -> pd.DataFrame:
    """The new ``shard`` of every block: largest blocks stay, small ones fill the flows out."""
    dealt = []
    for old, own in blocks.groupby("_old", sort=True):
        own = own.sort_values(["_bytes", "_bucket", "_piece"], ascending=[False, True, True])
        targets = [j for j in range(flow.shape[1]) if j != old]
        if old < flow.shape[1]:
            targets.insert(0, old)
        ends = np.cumsum(flow[old, targets])
        middle = own["_bytes"].cumsum() - own["_bytes"] / 2
        at = np.searchsorted(ends, middle, side="left").clip(max=len(targets) - 1)
        dealt.append(own.assign(shard=np.array(targets)[at]))
    return pd.concat(dealt)


def reshard(docs: DataFrame, old_shard: Column, n_old: int, capacities: list[float],
            key: str = "doc_id", text: str = "text", size: Column | None = None) -> DataFrame:
    """``docs`` with ``old_shard``, ``shard`` and ``slot``, moving the fewest bytes.

    ``old_shard`` (0 to ``n_old`` - 1) is where a document lies now; the new shard ``i``
    gets a share of all bytes in proportion to ``capacities[i]``. A block's place is fixed
    by the text's hash, so the plan does not depend on the order of rows. Slots number
    the documents of a shard without gaps from 0. Null texts take one byte each. Repeated
    rows keep a slot each. An empty table gives no rows; columns called ``old_shard``,
    ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("old_shard", "shard", "slot")]
    # The input row travels in one column, so that its names cannot meet those made here.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_input"), F.col(key).alias("_key"),
        old_shard.cast("int").alias("_old"), (text_bytes(text) if size is None else size).alias("_size"),
        F.pmod(F.xxhash64(text), F.lit(max(1, BLOCKS // n_old))).cast("int").alias("_bucket"))

    def measured(df: DataFrame, *by: str) -> pd.DataFrame:
        return df.groupBy(*by).agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows")).toPandas()

    blocks = measured(rows, "_old", "_bucket").assign(_piece=0)
    if blocks.empty:
        return docs.select(*kept, *[F.lit(0).alias(c) for c in ("old_shard", "shard")], F.lit(0).cast("long").alias("slot"))
    total = int(blocks["_bytes"].sum())
    limit = total / len(capacities) * LARGEST
    # Many short texts can fill a block as well: one task numbers all rows of a block.
    most_rows = max(1.0, blocks["_rows"].sum() / len(capacities) * LARGEST)
    blocks["_parts"] = np.ceil(np.maximum(blocks["_bytes"] / limit, blocks["_rows"] / most_rows) * 16)
    large = blocks[blocks["_parts"] > 16]
    rows = rows.withColumn("_piece", F.lit(0))
    if len(large):
        # Fewer blocks than twice shards / LARGEST can be this large.
        pieces = spark.createDataFrame(
            [(int(b["_old"]), int(b["_bucket"]), int(b["_parts"])) for _, b in large.iterrows()],
            "_old int, _bucket int, _pieces int")
        rows = (rows.join(F.broadcast(pieces), ["_old", "_bucket"], "left")
                .withColumn("_piece", F.when(F.col("_pieces").isNull(), 0).otherwise(
                    F.pmod(F.xxhash64("_key"), F.col("_pieces"))).cast("int")).drop("_pieces"))
        blocks = measured(rows, "_old", "_bucket", "_piece")

    sizes = [int(blocks.loc[blocks["_old"] == i, "_bytes"].sum()) for i in range(n_old)]
    bounds = np.ceil(np.cumsum([0.0, *capacities]) / sum(capacities) * total).astype(np.int64)
    plan = _deal(blocks, transfers(sizes, np.diff(bounds).tolist()))
    plan = plan.sort_values(["shard", "_old", "_bucket", "_piece"])
    plan["_first"] = plan.groupby("shard")["_rows"].cumsum() - plan["_rows"]
    # One row per block, and the number of blocks is bounded.
    places = F.broadcast(spark.createDataFrame(
        plan[["_old", "_bucket", "_piece", "shard", "_first"]].astype(int).values.tolist(),
        "_old int, _bucket int, _piece int, shard int, _first long"))
    block = ["_old", "_bucket", "_piece"]
    number = F.row_number().over(Window.partitionBy(*block).orderBy("_key", "_size"))
    return (rows.withColumn("_number", number).join(places, block)
            .select("_input.*", F.col("_old").alias("old_shard"), "shard",
                    (F.col("_first") + F.col("_number") - 1).alias("slot")))


def write_changed(resharded: DataFrame, folder: str) -> list[int]:
    """Write the shards that gain or lose documents below ``folder``, one folder each.

    Returns their numbers; the files of all other shards stay valid as they are.
    """
    moves = (resharded.where("old_shard <> shard").select("old_shard", "shard").distinct().collect())
    changed = sorted({s for row in moves for s in row})
    resharded.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(folder)
    return changed

"""The tree of conversation beginnings: which conversations start alike, and for how long.

Conversations become lists of turn keys and are sorted by them over the cluster, so that all
conversations below a node stand side by side. Each shard of neighbours packs its own
double-array trie: two flat arrays, ``base`` and ``check``, over turn numbers that are dense
in the shard. The child of slot ``s`` by turn ``t`` is slot ``base[s] + t``, and ``check`` of
that slot is ``s``. All conversations of a shard walk down together, one turn a step.

A node can reach beyond its shard only if the conversation before or after the shard passes
through it too. Such upper nodes, a handful per shard, are emitted as parts that add up:
each child and each text is counted by the first shard that has it and each end by the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwell.session import scratch_dir

FREE = -1

PARTS = """key string, parent_key string, first_id bigint, conv_id bigint, depth bigint, parent_conv_id bigint,
    n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"""
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                "ends_sha256"]


def _step(slots: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of slot and next turn; equal pairs stand side by side."""
    new = np.ones(len(slots), bool)
    new[1:] = (slots[1:] != slots[:-1]) | (turns[1:] != turns[:-1])
    return slots[new], turns[new]


def _dense(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number turns by depth and then by conversation, so that siblings have close numbers and pack tightly."""
    depth = np.arange(len(turns)) - np.repeat(starts, lengths)
    order = np.argsort(depth, kind="stable")
    _, first, number = np.unique(turns[order], return_index=True, return_inverse=True)
    dense = np.empty(len(turns), np.int64)
    dense[order] = np.argsort(np.argsort(first))[number]
    return dense


def pack(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``base`` and ``check`` of the trie over sorted conversations.

    ``turns`` holds the turn numbers of all conversations in a row; each begins at its entry
    of ``starts``. Slot 0 is the root.
    """
    base, check = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def grow(size: int) -> None:
        nonlocal base, check
        if size > len(check):
            more = max(size, 2 * len(check)) - len(check)
            base = np.concatenate([base, np.zeros(more, np.int64)])
            check = np.concatenate([check, np.full(more, FREE, np.int64)])

    rows = np.flatnonzero(lengths > 0)
    slots = np.zeros(len(rows), np.int64)
    depth = 0
    while len(rows):
        parents, labels = _step(slots, turns[starts[rows] + depth])
        begin = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(begin, append=len(parents))
        for at, count in zip(begin[counts > 1], counts[counts > 1]):
            children = labels[at:at + count]
            offsets = children - children.min()
            # Behind the last slot in use all children fit, so the search always ends.
            grow(int(np.flatnonzero(check != FREE)[-1]) + int(offsets.max()) + 2)
            places = np.flatnonzero(check[:len(check) - offsets.max()] == FREE)
            for offset in offsets:
                places = places[check[places + offset] == FREE]
            base[parents[at]] = places[0] - children.min()
            check[places[0] + offsets] = parents[at]
        # Only children fit anywhere: they take the first free slots.
        single = begin[counts == 1]
        missing = len(single) - np.count_nonzero(check == FREE)
        grow(len(check) + missing)
        places = np.flatnonzero(check == FREE)[:len(single)]
        base[parents[single]] = places - labels[single]
        check[places] = parents[single]
        slots = base[slots] + turns[starts[rows] + depth]
        depth += 1
        deeper = lengths[rows] > depth
        rows, slots = rows[deeper], slots[deeper]
    return base, check


def _shared(keys: list[bytes], depth: int) -> list[str]:
    """Keys of the nodes from the root down to ``depth`` along a conversation (none if below 0)."""
    digest = hashlib.md5()
    found = [digest.hexdigest()]
    for key in keys[:max(depth, 0)]:
        digest.update(key)
        found.append(digest.hexdigest())
    return found if depth >= 0 else []


def shard_nodes(shard: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """The nodes of sorted conversations.

    ``before`` and ``after`` say how many turns the first and the last conversation share with
    their neighbour outside of the shard, -1 if there is none.
    """
    ids = shard.column("conv_id").to_numpy()
    lists = shard.column("keys")
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    turns = _dense(lists.flatten().dictionary_encode().indices.to_numpy(), starts, lengths)
    sizes = shard.column("chars").flatten().to_numpy()
    base, check = pack(turns, starts, lengths)

    # Walk down the arrays: every conversation counts in each node that it passes.
    depth, chars, members = (np.zeros(len(check), np.int64) for _ in range(3))
    least = np.full(len(check), np.iinfo(np.int64).max)
    slots, ends = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    rows, level = np.arange(len(ids)), 0
    first_path, last_path, levels = [], [], []
    while len(rows):
        np.add.at(members, slots, 1)
        np.minimum.at(least, slots, ids[rows])
        levels.append(np.unique(slots))
        depth[levels[-1]] = level
        if rows[0] == 0 and level <= before:
            first_path.append(slots[0])
        if rows[-1] == len(ids) - 1 and level <= after:
            last_path.append(slots[-1])
        ends[rows] = slots
        deeper = lengths[rows] > level
        rows, slots = rows[deeper], slots[deeper]
        place = starts[rows] + level
        slots = base[slots] + turns[place]
        chars[slots] = sizes[place]
        level += 1

    # An upper node's text and its place among its siblings count in the first shard only.
    own = np.ones(len(check), np.int64)
    own[first_path] = 0
    children = np.zeros(len(check), np.int64)
    inner = np.zeros(len(check), bool)
    for nodes in levels[1:]:
        np.add.at(children, check[nodes], own[nodes])
        inner[check[nodes]] = True
    leaves = (~inner).astype(np.int64)
    leaves[last_path] = 0
    saved = (members - own) * chars
    for nodes in reversed(levels[1:]):
        np.add.at(leaves, check[nodes], leaves[nodes])
        np.add.at(saved, check[nodes], saved[nodes])

    keys = dict(zip(first_path, _shared(lists[0].as_py(), before)))
    keys |= dict(zip(last_path, _shared(lists[len(ids) - 1].as_py(), after)))
    nodes = np.concatenate(levels)
    parents = check[nodes]
    ended: dict[int, tuple[int, str]] = {}
    cuts = np.flatnonzero(np.diff(ends, prepend=-1))
    for begin, end in zip(cuts, np.append(cuts[1:], len(ids))):
        ended[ends[begin]] = int(ids[begin]), ",".join(map(str, ids[begin:end].tolist()))
    none = (None, "")
    node_keys = [keys.get(node) for node in nodes]
    parent_keys = [keys.get(parent) if level else None for parent, level in zip(parents, depth[nodes])]
    texts = [ended.get(node, none)[1] for node in nodes]
    columns = [
        pa.array(node_keys, pa.string()), pa.array(parent_keys, pa.string()),
        pa.array([ended.get(node, none)[0] for node in nodes], pa.int64()), pa.array(least[nodes]),
        pa.array(depth[nodes]), pa.array(least[parents], mask=depth[nodes] == 0), pa.array(members[nodes]),
        pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(saved[nodes]),
        # Inner nodes are done here; the ids that end in an upper node go on as text.
        pa.array([text if key else hashlib.sha256(text.encode()).hexdigest() for key, text in zip(node_keys, texts)])]
    return pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in PARTS.split(",")])


def _common_keys(left: list, right: list) -> int:
    return next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))


def _shards(edges: dict[int, tuple[int, int]]):
    """Make every Arrow batch of a sorted partition a shard; ``edges`` tells what partitions share."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = edges.get(TaskContext.get().partitionId(), (-1, -1))
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if waiting is not None:
                shared = _common_keys(waiting.column("keys")[waiting.num_rows - 1].as_py(),
                                      batch.column("keys")[0].as_py())
                yield shard_nodes(waiting, before, shared)
                before = shared
            waiting = batch
        if waiting is not None:
            yield shard_nodes(waiting, before, after)
    return build


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of upper nodes, which arrive sorted by key and first ended id."""
    names = [column.split()[0] for column in PARTS.split(",")]
    node, digest, some = None, None, False

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], schema=schema)

    schema = None
    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                if node is not None:
                    yield done()
                node, digest, some = {name: part[name] for name in names}, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            if part["ends"]:
                digest.update((("," if some else "") + part["ends"]).encode())
                some = True
    if node is not None:
        yield done()


def common_start(left: Column, right: Column) -> Column:
    """How many first elements two arrays share; null if either is null."""
    differs = F.array_position(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs > 0, differs - 1).when(differs == 0, F.size(left)).cast("int")


def _partition_edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition, the turns shared with the last conversation before it and the first after it."""
    ranges = (ordered.groupBy(F.spark_partition_id().alias("part"))
              .agg(F.min("keys").alias("low"), F.max("keys").alias("high")))
    # One row per partition.
    by_part = Window.orderBy("part")
    rows = ranges.select(
        "part", common_start(F.lag("high").over(by_part), F.col("low")).alias("before"),
        common_start(F.col("high"), F.lead("low").over(by_part)).alias("after")).collect()
    return {row.part: (-1 if row.before is None else row.before, -1 if row.after is None else row.after)
            for row in rows}


def turn_key(role: Column, text: Column) -> Column:
    """16 bytes that stand for a turn; null role and text count as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has whole-number columns ``conv_id`` and ``turn``, and ``role`` and ``text``.
    Turns are taken in the order of ``turn``, null first, equal ones in a fixed order of
    their content; each repeated row is a turn of its own. ``conversations`` may name further
    ``conv_id``s, which have no turns. Rows without ``conv_id`` are left out, other columns
    are not looked at, and without conversations there are no nodes.

    A node is a sequence of turns that at least one conversation starts with, from the
    empty one at ``depth`` 0. ``conv_id`` is its smallest conversation, ``parent_conv_id``
    that of the node one turn shorter, ``n_convs`` the number of conversations, ``n_children``
    the number of nodes one turn longer, ``n_leaves`` the number of nodes without children
    among it and those below. ``saved_tokens`` adds up, over the same nodes, the characters
    of the last turn that need not be read again for any conversation but the first.
    ``ends_sha256`` is a digest of the conversations that end here, ascending, joined by
    commas. A conversation's turn keys, not its texts, must fit in a task's memory.
    """
    spark = turns.sparkSession
    keyed = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct(F.col("turn").cast("bigint").alias("turn"), turn_key(F.col("role"), F.col("text")).alias("key"),
                 F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("chars")).alias("turn"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        keyed = keyed.unionByName(named, allowMissingColumns=True)
    # collect_list leaves out nulls, so a conversation that is only named gets an empty list.
    listed = (keyed.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
              .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
              .select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.chars").alias("chars")))
    # The ranges depend on a sample, so they are stored before anything is told about them.
    ordered = (listed.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
               .checkpoint())
    place = scratch_dir(spark, "prefix-tree")
    ordered.mapInArrow(_shards(_partition_edges(ordered)), PARTS).write.parquet(place)
    parts = spark.read.parquet(place)

    upper = (parts.where(F.col("key").isNotNull()).repartition("key").sortWithinPartitions("key", "first_id")
             .mapInArrow(_merge, PARTS))
    upper.write.parquet(f"{place}-upper")
    upper = spark.read.parquet(f"{place}-upper")
    names = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below = parts.where(F.col("key").isNull())
    hanging = below.where(F.col("parent_key").isNotNull()).unionByName(upper)
    hung = hanging.join(names, "parent_key", "left").withColumn("parent_conv_id", F.col("parent")).drop("parent")
    nodes = below.where(F.col("parent_key").isNull()).unionByName(hung)
    return nodes.withColumnRenamed("ends", "ends_sha256").select(*NODE_COLUMNS)

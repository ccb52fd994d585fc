"""Near-duplicate documents by order MinHash.

A text is cut into overlapping runs of five words; a run that occurs again gets an
occurrence number, so that repetition counts. For each of several random orders the
least runs are taken and kept in the order in which they stand in the text. Texts
that share such a tuple agree in content and in order, hence are likely to be a few
edits apart. Candidates are confirmed by aligning their words in a band around the
diagonal, and confirmed links are followed to classes.

The members of a bucket never meet as pairs, however many share a passage. Equal word
sequences are one node, and every node is only aligned with the head of each of its
buckets. Two members that are alike without being like the head agree in places where the
head differs. So the runs that a member shares with its heads are taken out, and the
members meet again in buckets of what is left, until no bucket has a second member.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from sparkwell.llm.components import connected_components
from sparkwell.llm.words import mix, shingles, word_hashes
from sparkwell.session import scratch_dir

RUN = 5          # words in a run
SKETCHES = 16    # random orders, each giving one bucket
PICKED = 2       # least runs in a bucket's key
SIMILARITY = 0.8

_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def numbered_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of (run, how often it stood before in the text), in the order of the text."""
    runs = shingles(words, RUN)
    if not len(runs):
        return runs
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    at = np.arange(len(runs))
    number = np.empty(len(runs), dtype=np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(runs + number)


def sketch(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Bucket keys of a text of ``n_words`` words from its numbered ``runs``: two for each random order.

    Texts whose lengths differ too much to be alike share no key: lengths are cut into
    classes, and a text is in its own class and the next.
    """
    if not len(runs):
        return np.zeros(0, dtype=np.int64)
    picked = min(PICKED, len(runs))
    keys = []
    step = max(1, (1 << 20) // len(runs))
    for i in range(0, SKETCHES, step):
        seeds = _SEEDS[i:i + step, None]
        ranks = (runs ^ seeds) * (seeds | np.uint64(1))
        ranks ^= ranks >> np.uint64(32)
        chosen = np.sort(np.argpartition(ranks, picked - 1, axis=1)[:, :picked], axis=1)
        key = seeds[:, 0].copy()
        for j in range(picked):
            key = mix(key + runs[chosen[:, j]])
        keys.append(key)
    length = floor(log(n_words) / -log(SIMILARITY - 1e-9))
    found = np.concatenate(keys)
    return np.concatenate([mix(found + np.uint64(length)), mix(found + np.uint64(length + 1))]).astype(np.int64)


@F.pandas_udf(StructType().add("_digest", LongType()).add("_words", LongType()).add("_keys", ArrayType(LongType())))
def _sketched(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for value in batch:
            words = word_hashes(value)
            if not len(words):
                rows.append((None, 0, None))
                continue
            position = np.arange(len(words), dtype=np.uint64)
            digest = np.bitwise_xor.reduce(mix(words + mix(position))).astype(np.int64)
            rows.append((int(digest), len(words), sketch(numbered_runs(words), len(words))))
        yield pd.DataFrame(rows, columns=["_digest", "_words", "_keys"]).astype({"_digest": "Int64"})


def edit_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY, exact: bool = True) -> float:
    """One minus the word edit distance over the longer length; 0 if that is below ``least``.

    A quick alignment gives an upper bound for the edits, and the exact one only fills the
    band around the diagonal that this bound or the allowed edits leave. With ``exact``
    off, the bound itself is used where it shows that the texts are similar enough.
    """
    longest = max(len(a), len(b))
    if not longest:
        return 1.0
    allowed = int((1 - least) * longest + 1e-9)
    shortest = min(len(a), len(b))
    if longest - shortest > allowed:
        return 0.0
    same = a[:shortest] != b[:shortest]
    start = int(same.argmax()) if same.any() else shortest
    a, b = a[start:], b[start:]
    shortest = min(len(a), len(b))
    same = a[len(a) - shortest:][::-1] != b[len(b) - shortest:][::-1]
    end = int(same.argmax()) if same.any() else shortest
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not len(a) or not len(b):
        edits = max(len(a), len(b))
        return 1 - edits / longest if edits <= allowed else 0.0
    values, counts = np.unique(np.concatenate([a, b]), return_inverse=True)
    extra = np.bincount(counts[:len(a)], minlength=len(values)) - np.bincount(counts[len(a):], minlength=len(values))
    if max(extra.clip(0).sum(), (-extra).clip(0).sum()) > allowed:
        return 0.0
    bound = _quick_edits(a.tolist(), b.tolist(), allowed)
    if exact or bound > allowed:
        bound = _banded_distance(a, b, min(allowed, max(bound, abs(len(a) - len(b)))))
    return 1 - bound / longest if bound <= allowed else 0.0


def _quick_edits(a: list[int], b: list[int], allowed: int, reach: int = 12, run: int = 3) -> int:
    """Edits of an alignment that goes on where the next ``run`` words agree; above ``allowed`` it may stop."""
    i = j = edits = 0
    steps = [(x, y) for far in range(1, reach + 1) for x, y in
             [(far, far), *[(far, k) for k in range(far)], *[(k, far) for k in range(far)]]]
    while i < len(a) and j < len(b) and edits <= allowed:
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            continue
        for x, y in steps:
            ahead = a[i + x:i + x + run]
            if ahead and ahead == b[j + y:j + y + run]:
                break
        else:
            return allowed + 1
        i, j, edits = i + x, j + y, edits + max(x, y)
    return edits + max(len(a) - i, len(b) - j)


def _banded_distance(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Edit distance of ``a`` and ``b`` over alignments at most ``band`` off the diagonal.

    Exact if the result is at most ``band``.
    """
    far = len(a) + len(b)
    width = 2 * band + 1
    offsets = np.arange(width)
    padded = np.concatenate([np.zeros(band, b.dtype), b, np.zeros(band + 1, b.dtype)])
    row = np.where(offsets >= band, offsets - band, far)
    row[offsets - band > len(b)] = far
    for i in range(1, len(a) + 1):
        # Cell k of the row stands for column i + k - band.
        window = padded[i - 1:i - 1 + width]
        if len(window) < width:
            window = np.concatenate([window, np.zeros(width - len(window), b.dtype)])
        cost = row + (window != a[i - 1])
        cost[:-1] = np.minimum(cost[:-1], row[1:] + 1)
        if i <= band:
            cost[:band - i] = far
            cost[band - i] = i
        beyond = len(b) - i + band + 1
        if beyond < width:
            cost[max(beyond, 0):] = far
        row = np.minimum.accumulate(cost - offsets) + offsets
    return int(row[len(b) - len(a) + band])


@F.pandas_udf(StructType().add("_alike", ArrayType(LongType())).add("_left", BinaryType())
              .add("_keys", ArrayType(LongType())))
def _compared(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """For texts, marks of the runs left to them, and the ids and texts of their heads:
    the heads that are alike, the runs now left, and the bucket keys of these."""
    for batch in batches:
        rows = []
        for text, left, heads, others in zip(*batch):
            words = word_hashes(text)
            runs = numbered_runs(words)
            keep = np.ones(len(runs), dtype=bool)
            if left is not None:
                keep = np.unpackbits(np.frombuffer(left, dtype=np.uint8), count=len(runs)).astype(bool)
            alike = []
            for head, other in zip(heads, others):
                theirs = word_hashes(other)
                if edit_similarity(words, theirs, exact=False):
                    alike.append(head)
                keep &= ~np.isin(runs, numbered_runs(theirs))
            rows.append((alike, np.packbits(keep).tobytes(), sketch(runs[keep], len(words))))
        yield pd.DataFrame(rows, columns=["_alike", "_left", "_keys"])


def _with_rows(table: DataFrame, rows: DataFrame, among: bool = True) -> DataFrame:
    """The rows of ``table`` whose ``_row`` is, or with ``among`` off is not, in ``rows``.

    No row of ``table`` is moved for it: ``rows`` is sent to every task as one bit for each
    row of ``table``.
    """
    marks = rows.groupBy(F.bitmap_bucket_number("_row").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_row")).alias("_bits"))
    place = F.bitmap_bit_position("_row")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0)) == 1
    return (table.join(F.broadcast(marks), F.bitmap_bucket_number("_row") == F.col("_bucket"), "left")
            .where(marked if among else ~marked).drop("_bucket", "_bits"))


def _meetings(members: DataFrame) -> DataFrame:
    """Rows (_node, _head): the members of each bucket with the one of least digest."""
    # Dealt out by bucket once, both to find the heads and to meet them. The join needs rows without
    # nulls; without this condition the two uses would differ, and be dealt out each by itself.
    entries = (members.select("_node", F.explode("_keys").alias("_key")).where("_node is not null and _key is not null")
               .repartition("_key"))
    heads = (entries.groupBy("_key").agg(F.min("_node").alias("_head"), F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").drop("_n"))
    return entries.join(heads, "_key").where("_node <> _head").select("_node", "_head").distinct()


def _texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows (_node, _text) of ``texts`` for ``nodes``, so that a join moves no others."""
    return _with_rows(texts, texts.join(nodes.distinct(), "_node").select("_row")).drop("_row")


def _links(table: DataFrame, text: str, place: str) -> DataFrame:
    """Links (a, b) between the digests of different texts that are alike.

    A round compares every member of a bucket with the member of least digest. A text has
    a fixed number of buckets, so it meets a fixed number of heads, and every round takes
    shared runs away, so the rounds end.
    """
    spark = table.sparkSession
    distinct = table.where("_digest is not null").groupBy(F.col("_digest").alias("_node"))
    members = distinct.agg(F.any_value("_keys").alias("_keys"))
    texts = left = None
    number = 0
    while True:
        _meetings(members).write.parquet(f"{place}/pairs-{number}")
        pairs = spark.read.parquet(f"{place}/pairs-{number}")
        if pairs.isEmpty():
            break
        if texts is None:
            ends = pairs.select(F.explode(F.array("_node", "_head")).alias("_node")).distinct()
            wanted = distinct.agg(F.min("_row").alias("_row")).join(ends, "_node").select("_row")
            (_with_rows(table.select("_row", F.col("_digest").alias("_node"), F.col("_input").getField(text).alias("_text")),
                        wanted).write.parquet(f"{place}/texts"))
            texts = spark.read.parquet(f"{place}/texts")
            left = texts.select("_node", F.lit(None).cast("binary").alias("_left")).limit(0)
        met = (pairs.join(_texts_of(texts, pairs.select(F.col("_head").alias("_node"))).withColumnRenamed("_node", "_head"),
                          "_head")
               .groupBy("_node").agg(F.collect_list(F.struct("_head", "_text")).alias("_heads")))
        (met.join(_texts_of(texts, pairs.select("_node")), "_node").join(left, "_node", "left")
         .select("_node", _compared("_text", "_left", "_heads._head", "_heads._text").alias("_c"))
         .select("_node", "_c.*").write.parquet(f"{place}/compared/round={number}"))
        members = spark.read.parquet(f"{place}/compared/round={number}")
        left = members.select("_node", "_left")
        number += 1
    if not number:
        return spark.createDataFrame([], "a long, b long")
    return (spark.read.parquet(f"{place}/compared")
            .select(F.col("_node").alias("a"), F.explode("_alike").alias("b")))


def _classified(docs: DataFrame, key: str, text: str, place: str) -> tuple[DataFrame, DataFrame]:
    """The stored rows of ``docs`` (_input, _digest, _words, _row), and the class of each digest with a partner.

    ``_input`` holds the row of ``docs`` and ``_row`` a number of its own.
    """
    (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_input"), _sketched(F.col(text)).alias("_s"))
     .select("_input", "_s.*", F.monotonically_increasing_id().alias("_row")).write.parquet(f"{place}/sketches"))
    table = docs.sparkSession.read.parquet(f"{place}/sketches")
    return table, connected_components(_links(table, text, place)).withColumnRenamed("node", "_digest")


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words``, ``class_id`` and ``class_size``.

    ``class_id`` is the least ``key`` of the near-duplicate class, ``class_size`` its
    number of rows; a document without a partner is its own class. Texts are linked if
    their words are at least 80 % alike by edit distance and they share a bucket, and
    belong together if linked directly or through others. Texts that have 80 % of their
    runs of five words in common practically always share a bucket; the more single words
    are changed all over a text, the likelier a pair is missed. Null texts and texts
    without words have no partner. Rows with a null ``key`` take part; a class of nothing
    else has a null ``class_id``. Repeated rows come back as often as they occur. Other
    columns are ignored. An empty table gives no rows.
    """
    table, classes = _classified(docs.select(key, text), key, text, scratch_dir(docs.sparkSession, "near-duplicates"))
    rows = table.select(F.col("_input").getField(key).alias("_id"), "_words", "_digest").join(
        classes, "_digest", "left").withColumn("_class", F.coalesce("component", "_digest"))
    heads = (rows.where("_class is not null").groupBy("_class")
             .agg(F.min("_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")))
    return (rows.join(heads, "_class", "left")
            .select(F.col("_id").alias(key), F.col("_words").alias("n_words"),
                    F.when(F.col("_class").isNull(), F.col("_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size")))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the least ``key``.

    Rows of equal ``key`` and text are copies too, also where the text has no words.
    Columns stay as they are, whatever their names.
    """
    place = scratch_dir(docs.sparkSession, "near-duplicates")
    table, classes = _classified(docs, key, text, place)
    row_id, row_text = (F.col("_input").getField(c) for c in (key, text))
    rows = (table.select(row_id.alias("_id"), "_row", "_digest",
                         F.when(F.col("_digest").isNull(), F.xxhash64(row_id, row_text)).alias("_wordless"))
            .join(classes, "_digest", "left")
            .select("_id", "_row", F.coalesce("component", "_digest", "_wordless").alias("_class")))
    rank = F.struct(F.col("_id").isNull().alias("_none"), "_id", "_row")
    best = rows.groupBy("_class").agg(F.min(rank)["_row"].alias("_best"))
    # Stored, so that the classes are not looked up again for every use of the documents.
    rows.join(best, "_class").where("_row <> _best").select("_row").write.parquet(f"{place}/others")
    others = docs.sparkSession.read.parquet(f"{place}/others")
    return _with_rows(table, others, among=False).select("_input.*")

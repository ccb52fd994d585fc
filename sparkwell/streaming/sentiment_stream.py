"""Live sentiment over landed feed deliveries.

A delivery lands as one Parquet file holding its lines (the ``feed_lines``
columns). The file source reads the landing folder in modification-time order,
one file per micro-batch, so a micro-batch id is the delivery's position in
arrival order. Classification is a stateless column expression, so it runs
inside the read tasks; the counting and recording happen per micro-batch.
A long feed of small deliveries is read many files at a time, with the same
entry for each delivery (:func:`run_sentiment_backlog`).

Every per-batch write overwrites a folder named by the batch id, and the query
keeps its progress in a checkpoint under the shared folder: a stopped or
failed run resumes where it left off, and a replayed batch rewrites the same
folders instead of adding copies.
"""

from __future__ import annotations

import json
import threading
import time
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sparkwell.functions.clock import format_clock
from sparkwell.functions.posts import FEED_DROP_REASONS
from sparkwell.functions.text import contains_word
from sparkwell.models.sentiment import SentimentModel
from sparkwell.plans.corpus import classify, scoring_tokens
from sparkwell.plans.feed import DEFAULT_TERM, number_batches, number_files, parse_feed, tag_feed_lines, track_keyword
from sparkwell.sources.sinks import path_exists, read_json_entry, write_json_entry, write_json_snapshot
from sparkwell.sources.tables import SCHEMAS

COUNTS_TYPE = ArrayType(StructType([StructField("label", StringType()),
                                    StructField("n", LongType())]))

LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A recorded micro-batch; times are microseconds since 1970.
ENTRY_SCHEMA = """started_at bigint, recorded_at bigint, files array<struct<landed_at: bigint, file_name: string>>,
    counts array<struct<label: string, n: bigint>>, dropped array<struct<reason: string, n: bigint>>"""


def read_post_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming DataFrame of feed lines from the Parquet deliveries landing
    in ``landing_dir``; ``files_per_batch`` caps files per micro-batch
    without losing any (None takes everything available)."""
    reader = spark.readStream.schema(SCHEMAS["feed_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def tracked_posts(lines: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Posts mentioning ``term`` (batch or streaming input)."""
    posts, _ = parse_feed(lines)
    return track_keyword(posts, term)


def classify_posts(model: SentimentModel, posts: DataFrame) -> DataFrame:
    """Add the model's ``predicted`` label to tracked posts."""
    return classify(model, posts).drop("p_positive")


def cap_batch(posts: DataFrame, n: int = 500) -> DataFrame:
    """Keep the ``n`` earliest lines of a micro-batch (applied per batch, so
    the cap resets every batch); the rest are dropped."""
    return posts.orderBy("line_no", "line_id").limit(n)


def _write_batch(df: DataFrame, folder: str) -> None:
    df.write.mode("overwrite").parquet(folder)


def _await(query: StreamingQuery, timeout_s: float | None) -> None:
    """Wait until the query has drained its input.

    Raises ``TimeoutError`` when a given limit passes first, so that a partial
    result never looks complete; the next run resumes from the checkpoint.
    """
    try:
        ended = True if timeout_s is None else query.awaitTermination(timeout_s)
        if timeout_s is None:
            query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    if not ended:
        raise TimeoutError(f"the stream still had input after {timeout_s} s")


def score_lines(model: SentimentModel, lines: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Every feed line with its drop ``reason``, post fields, a ``tracked``
    flag and, for tracked posts, the model's ``predicted`` label.

    Built once per query; on a stream it runs inside the read tasks.
    """
    tagged = tag_feed_lines(lines)
    tracked = F.col("reason").isNull() & contains_word(F.col("text"), term)
    scored = tagged.withColumn("tracked", F.coalesce(tracked, F.lit(False)))
    tokens = scoring_tokens(model, "text")
    return scored.withColumn("predicted", F.when(F.col("tracked"), model.predicted(tokens)))


def _first_tracked(scored: DataFrame, cap: int) -> DataFrame:
    """Un-track all but the ``cap`` earliest tracked posts of a micro-batch."""
    place = F.struct("line_no", "line_id")
    last = cap_batch(scored.where("tracked"), cap).agg(F.max(place).alias("last")).first().last
    end = last and F.struct(F.lit(last.line_no).cast("int").alias("line_no"), F.lit(last.line_id).cast("bigint").alias("line_id"))
    within = place <= end if last else F.lit(False)
    return scored.withColumn("tracked", F.col("tracked") & within)


def sentiment_batch_handler(model: SentimentModel, out_dir: str, cap: int | None = None, stream: int | None = None):
    """The per-micro-batch work of the sentiment job, over scored lines.

    Writes ``classified/batch_id=N`` (line_id, post_id, created_at, predicted) and one entry
    ``history/batch_id=N``, also when nothing was tracked: the files read, the label counts
    and the dropped lines per reason. The lines are read once: everything in the entry is
    observed while the classified posts are written. A ``cap`` needs a pass before that.
    Of several streams with one ``out_dir``, each has its number in ``stream``.
    """
    batch = "batch_id=" if stream is None else f"stream={stream}/batch_id="
    labels = model.labels
    files = F.collect_set(F.struct(F.unix_micros("landed_at").alias("landed_at"), "file_name"))
    measures = [F.to_json(files).alias("files"),
                *[F.count_if(F.col("tracked") & (F.col("predicted") == c)).alias(f"label:{c}") for c in labels],
                *[F.count_if(F.col("reason") == r).alias(f"drop:{r}") for r in FEED_DROP_REASONS]]

    def handle(scored: DataFrame, batch_id: int) -> None:
        started = time.time_ns() // 1000
        if cap is not None:
            scored = _first_tracked(scored, cap)
        seen = Observation()
        tracked = scored.observe(seen, *measures).where("tracked")
        _write_batch(tracked.select("line_id", "post_id", "created_at", "predicted"),
                     f"{out_dir}/classified/{batch}{batch_id}")
        found = seen.get
        write_json_entry(scored.sparkSession, f"{out_dir}/history/{batch}{batch_id}/entry.json", {
            "started_at": started, "recorded_at": time.time_ns() // 1000, "files": json.loads(found["files"]),
            "counts": [{"label": c, "n": found[f"label:{c}"]} for c in labels if found[f"label:{c}"]],
            "dropped": [{"reason": r, "n": found[f"drop:{r}"]} for r in FEED_DROP_REASONS if found[f"drop:{r}"]]})
    return handle


def start_sentiment_stream(spark: SparkSession, model: SentimentModel, landing_dir: str,
                           out_dir: str, checkpoint: str, term: str = DEFAULT_TERM,
                           cap: int | None = None, processing_time: str | None = None,
                           files_per_batch: int | None = 1, stream: int | None = None) -> StreamingQuery:
    """Start the sentiment job; with no ``processing_time`` it drains what has
    landed (one file per batch) and stops by itself."""
    scored = score_lines(model, read_post_stream(spark, landing_dir, files_per_batch), term)
    writer = (scored.writeStream.foreachBatch(sentiment_batch_handler(model, out_dir, cap, stream))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_sentiment_stream(spark: SparkSession, model: SentimentModel, landing_dir: str,
                         out_dir: str, checkpoint: str, term: str = DEFAULT_TERM,
                         cap: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Run the sentiment job until the landed input is exhausted, then return
    the recorded history. Raises if ``timeout_s`` is given and passes first."""
    query = start_sentiment_stream(spark, model, landing_dir, out_dir, checkpoint, term, cap)
    _await(query, timeout_s)
    return read_history(spark, out_dir)


def run_sentiment_streams(spark: SparkSession, model: SentimentModel, landing_dirs: list[str],
                          out_dir: str, checkpoint: str, term: str = DEFAULT_TERM,
                          timeout_s: float | None = None) -> DataFrame:
    """The sentiment job over a feed that lands in several folders, with one common history.

    Each folder has a stream of its own, one file per micro-batch, and the streams run side by
    side: a small file costs mostly waiting for logs and jobs. Batches are numbered in arrival
    order over all folders when they are read. Keep the order of the folders between runs.
    """
    end = None if timeout_s is None else time.monotonic() + timeout_s
    queries: list[StreamingQuery] = []
    try:
        for number, landing in enumerate(landing_dirs):
            queries.append(start_sentiment_stream(spark, model, landing, out_dir, f"{checkpoint}/{number}", term,
                                                  stream=number))
        for query in queries:
            _await(query, None if end is None else max(end - time.monotonic(), 0.001))
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    return read_history(spark, out_dir)


def backlog_batch_handler(model: SentimentModel, out_dir: str):
    """The work of the sentiment job for micro-batches of many deliveries.

    Writes ``classified/group=N``, as for single deliveries but with each post's ``file_name``,
    and ``history/group=N`` with one entry for every delivery, also if nothing in it was tracked.
    """
    def kept(column: str, values: dict[str, Column]) -> Column:
        pairs = F.array(*[F.struct(F.lit(value).alias(column), F.count_if(found).alias("n"))
                          for value, found in values.items()])
        return F.filter(pairs.cast(f"array<struct<{column}: string, n: bigint>>"), lambda pair: pair["n"] > 0)

    labels = {c: F.col("tracked") & (F.col("predicted") == c) for c in model.labels}
    reasons = {r: F.col("reason") == r for r in FEED_DROP_REASONS}

    def handle(scored: DataFrame, batch_id: int) -> None:
        started = time.time_ns() // 1000
        # Kept for the two writes, without the texts.
        rows = scored.select("line_id", "post_id", "created_at", "file_name", "landed_at", "reason", "tracked",
                             "predicted").persist()
        try:
            # Small deliveries make many read tasks; a file from each would take longer than its posts.
            tracked = rows.where("tracked").coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)
            _write_batch(tracked.select("line_id", "post_id", "created_at", "file_name", "predicted"),
                         f"{out_dir}/classified/group={batch_id}")
            file = F.struct(F.unix_micros(F.min("landed_at")).alias("landed_at"), "file_name")
            entries = rows.groupBy("file_name").agg(
                F.lit(started).alias("started_at"), F.unix_micros(F.current_timestamp()).alias("recorded_at"),
                F.array(file).alias("files"), kept("label", labels).alias("counts"), kept("reason", reasons).alias("dropped"))
            (entries.drop("file_name").coalesce(rows.sparkSession.sparkContext.defaultParallelism)
             .write.mode("overwrite").json(f"{out_dir}/history/group={batch_id}"))
        finally:
            rows.unpersist()
    return handle


def run_sentiment_backlog(spark: SparkSession, model: SentimentModel, landing_dir: str,
                          out_dir: str, checkpoint: str, term: str = DEFAULT_TERM,
                          files_per_batch: int = 1000, timeout_s: float | None = None) -> DataFrame:
    """The sentiment job over a long feed of small deliveries, ``files_per_batch`` in each micro-batch.

    A micro-batch costs about the same for one small file as for many. Every delivery still has
    an entry of its own in the history, which is returned, and its number in arrival order.
    """
    scored = score_lines(model, read_post_stream(spark, landing_dir, files_per_batch), term)
    # The files of a micro-batch are looked up by as many tasks as run at once, not by one for each
    # file. The file source takes this from the session whenever it reads, so it holds until the end.
    with _settings(spark, {LOOKUP_TASKS: str(spark.sparkContext.defaultParallelism)}):
        query = (scored.writeStream.foreachBatch(backlog_batch_handler(model, out_dir))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        _await(query, timeout_s)
    return read_history(spark, out_dir)


def start_timed_sentiment_stream(spark: SparkSession, model: SentimentModel, landing_dir: str,
                                 out_dir: str, checkpoint: str, seconds: int = 5,
                                 term: str = DEFAULT_TERM) -> StreamingQuery:
    """The sentiment job on fixed intervals of running time, for deliveries that keep landing.

    Intervals begin at full multiples of ``seconds``, and each takes every delivery that
    landed since the last one. The query runs until it is stopped, see
    :func:`finish_landed`, and a new one with the same checkpoint goes on where it ended.
    """
    return start_sentiment_stream(spark, model, landing_dir, out_dir, checkpoint, term,
                                  processing_time=f"{seconds} seconds", files_per_batch=None)


def process_landed(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until a running query has processed everything that has landed.

    On fixed intervals this takes until an interval finds nothing new.
    If ``timeout_s`` passes first, the query is stopped and ``TimeoutError`` is raised; its
    checkpoint keeps the progress made.
    """
    expired = threading.Event()

    def stop() -> None:
        expired.set()
        query.stop()

    limit = threading.Timer(timeout_s, stop) if timeout_s is not None else None
    if limit is not None:
        limit.start()
    try:
        query.processAllAvailable()
    except Exception:
        if not expired.is_set():
            raise
    finally:
        if limit is not None:
            limit.cancel()
    if expired.is_set():
        raise TimeoutError(f"the stream still had input after {timeout_s} s")


def finish_landed(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Process everything that has landed, then stop the query."""
    try:
        process_landed(query, timeout_s)
    finally:
        if query.isActive:
            query.stop()


def _history_entries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The recorded micro-batches; none before the first one has ended."""
    if not path_exists(spark, f"{out_dir}/history"):
        return spark.createDataFrame([], f"batch_id bigint, {ENTRY_SCHEMA}")
    entries = spark.read.schema(ENTRY_SCHEMA).json(f"{out_dir}/history")
    if "stream" in entries.columns or "group" in entries.columns:
        first = F.array_min("files")
        return number_files(entries.withColumnRenamed("batch_id", "stream_batch").withColumns({
            "file_name": first["file_name"], "landed_at": F.timestamp_micros(first["landed_at"])}))
    return entries.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per micro-batch: its (first) file, when it was recorded, and its label counts."""
    first = F.array_min("files")
    return _history_entries(spark, out_dir).select(
        "batch_id", first["file_name"].alias("file_name"), F.timestamp_micros(first["landed_at"]).alias("landed_at"),
        F.timestamp_micros("recorded_at").alias("processed_at"), "counts")


def read_interval_history(spark: SparkSession, out_dir: str, seconds: int = 5) -> DataFrame:
    """One row per interval of ``seconds`` in which deliveries were processed.

    Returns ``interval_start``, the processed deliveries' numbers in arrival order
    (``batch_ids``) and the label ``counts``. A job that was stopped and started again within
    an interval has one row for it.
    """
    start = F.timestamp_seconds(F.floor(F.col("started_at") / (seconds * 1_000_000)) * seconds)
    entries = _history_entries(spark, out_dir).withColumn("interval_start", start)
    files = entries.select("interval_start", F.inline("files")).select(
        "interval_start", "file_name", F.timestamp_micros("landed_at").alias("landed_at"))
    deliveries = number_files(files).groupBy("interval_start").agg(
        F.sort_array(F.collect_list("batch_id")).alias("batch_ids"))
    counts = (entries.select("interval_start", F.inline("counts")).groupBy("interval_start", "label")
              .agg(F.sum("n").alias("n")).groupBy("interval_start")
              .agg(F.sort_array(F.collect_list(F.struct("label", "n"))).alias("counts")))
    return deliveries.join(counts, "interval_start", "left").select(
        "interval_start", "batch_ids", F.coalesce("counts", F.array().cast(COUNTS_TYPE)).alias("counts"))


def label_drift(history: DataFrame, corpus_counts: DataFrame) -> DataFrame:
    """How far the label shares of every micro-batch are from those of the training corpus.

    ``corpus_counts`` has one row per label (label, n). Returns a row for each label and each
    batch with tracked posts; a label that a batch lacks has ``n`` 0.
    """
    # The model's labels, two at most, reach the driver.
    corpus = {row.label: row.n for row in corpus_counts.collect()}
    total = sum(corpus.values())
    labels = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(n / total).alias("corpus_share"))
                       for label, n in sorted(corpus.items())]) if corpus else F.lit(None).cast(
                           "array<struct<label: string, corpus_share: double>>")
    tracked = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, c: total + c["n"])
    rows = (history.withColumn("tracked", tracked).where("tracked > 0")
            .select("batch_id", "landed_at", "tracked", F.map_from_entries("counts").alias("counts"), F.inline(labels)))
    n = F.coalesce(F.try_element_at("counts", F.col("label")), F.lit(0).cast("bigint"))
    share = n / F.col("tracked")
    return rows.select("batch_id", "landed_at", "label", n.alias("n"), share.alias("batch_share"), "corpus_share",
                       (share - F.col("corpus_share")).alias("drift"))


def read_classified(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.parquet(f"{out_dir}/classified")
    if "stream" in df.columns:
        numbers = _history_entries(spark, out_dir).select("stream", "stream_batch", "batch_id")
        return (df.withColumnRenamed("batch_id", "stream_batch").join(numbers, ["stream", "stream_batch"])
                .drop("stream", "stream_batch"))
    if "group" in df.columns:
        numbers = _history_entries(spark, out_dir).select("file_name", "batch_id")
        return df.join(numbers, "file_name").drop("file_name", "group")
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def batch_label_counts(classified: DataFrame) -> DataFrame:
    """Predicted labels per micro-batch (a label absent from a batch has no row)."""
    return classified.groupBy("batch_id", F.col("predicted").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))


def snapshot_history(history: DataFrame, prefix: str, at: float | None = None) -> str:
    """Write the history as JSON lines (batch_id, 12-hour landing clock,
    counts) into a new folder named by the save time; never overwrites."""
    rows = history.select("batch_id", format_clock("landed_at").alias("clock"), "counts")
    return write_json_snapshot(rows, prefix, at)


# ----------------------------------------------------------- stateful streams

# State kept on local disk instead of in memory; a commit uploads only what changed.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _partitions(n: int | None) -> dict[str, str]:
    """The setting for ``n`` state partitions.

    A streaming query fixes its state partition count when it first starts (the checkpoint
    keeps it afterwards). Aggregations whose key count is bounded by the labels or the hours
    covered, not by post volume, pass a small ``n``: each state partition commits a store
    version every micro-batch.
    """
    return {} if n is None else {"spark.sql.shuffle.partitions": str(n)}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]):
    """Session settings for what runs inside; a stateful query copies them when it starts."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_running_totals(spark: SparkSession, model: SentimentModel, landing_dir: str,
                         out_dir: str, checkpoint: str, term: str = DEFAULT_TERM,
                         state_partitions: int | None = 1) -> StreamingQuery:
    """Running predicted-label totals over the whole stream.

    A streaming aggregation keeps the totals in the state store, which the
    checkpoint restores after a restart, so nothing is counted twice. Each
    batch takes all that has landed and rewrites the small totals table.
    """
    classified = classify_posts(model, tracked_posts(read_post_stream(spark, landing_dir, None), term))
    totals = classified.groupBy(F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("n"))

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/totals")

    with _settings(spark, _partitions(state_partitions)):
        return (totals.writeStream.outputMode("complete").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_hourly_counts(spark: SparkSession, model: SentimentModel, landing_dir: str,
                        out_dir: str, checkpoint: str, term: str = DEFAULT_TERM,
                        state_partitions: int | None = 4) -> StreamingQuery:
    """Predicted labels per hour of posting time.

    No watermark: every post counts in its hour however late it lands. The
    state holds one row per (hour, label), which grows with time covered, not
    with post volume.
    """
    classified = classify_posts(model, tracked_posts(read_post_stream(spark, landing_dir, None), term))
    hourly = (classified.where(F.col("created_at").isNotNull())
              .groupBy(F.window("created_at", "1 hour").alias("w"), F.col("predicted").alias("label"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "label", "n"))

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/hourly")

    with _settings(spark, _partitions(state_partitions)):
        return (hourly.writeStream.outputMode("complete").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_dedupe(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = 1, state_partitions: int | None = None) -> StreamingQuery:
    """First delivery of every post id, remembered across batches and restarts.

    A streaming aggregation keyed by post id keeps, in the state store, the earliest and the
    latest delivery seen. Deliveries arrive in order, so a post is new in a micro-batch when
    its earliest delivery is later than all of the batches before; only new posts are
    written, under the batch id. Each batch also records its latest delivery for the next.
    Post ids are never forgotten, so the state lies on disk and may outgrow memory.
    Every micro-batch opens and stores each of the ``state_partitions``, two for each core
    unless given.
    """
    posts, _ = parse_feed(read_post_stream(spark, landing_dir, files_per_batch))
    keyed = posts.where(F.col("post_id").isNotNull())
    state = keyed.groupBy("post_id").agg(
        F.min(F.struct("landed_at", "file_name", "line_no", "line_id")).alias("first"),
        F.max(F.struct(F.unix_micros("landed_at").alias("landed_at"), "file_name")).alias("last"))
    ends = f"{out_dir}/delivered/batch_id="

    def write(df: DataFrame, batch_id: int) -> None:
        before = read_json_entry(df.sparkSession, f"{ends}{batch_id - 1}/entry.json") or {}
        place = F.struct(F.unix_micros("first.landed_at").alias("landed_at"), F.col("first.file_name").alias("file_name"))
        seen = Observation()
        new = df.observe(seen, F.to_json(F.max("last")).alias("last"))
        if before:
            new = new.where(place > F.struct(F.lit(before.get("landed_at")).cast("bigint").alias("landed_at"),
                                             F.lit(before.get("file_name")).cast("string").alias("file_name")))
        new.select("post_id", F.col("first.line_id").alias("line_id"), F.col("first.file_name").alias("file_name")
                   ).write.mode("overwrite").parquet(f"{out_dir}/first_deliveries/batch_id={batch_id}")
        last = seen.get["last"]
        write_json_entry(df.sparkSession, f"{ends}{batch_id}/entry.json", json.loads(last) if last else before)

    partitions = _partitions(state_partitions or 2 * spark.sparkContext.defaultParallelism)
    with _settings(spark, DISK_STATE | partitions):
        return (state.writeStream.outputMode("update").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_first_deliveries(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """The first delivery of every post: post_id, line_id and the delivery's number in arrival order."""
    landed = number_batches(spark.read.schema(SCHEMAS["feed_lines"]).parquet(landing_dir))
    return (spark.read.parquet(f"{out_dir}/first_deliveries").select("post_id", "line_id", "file_name")
            .join(landed.select("file_name", "batch_id"), "file_name").drop("file_name"))


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an availableNow query to drain its input; raises if a given limit passes first."""
    _await(query, timeout_s)

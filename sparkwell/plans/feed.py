"""Post feed: extracting posts from raw JSON lines, tracking a keyword,
numbering landed files as micro-batches, and feed summaries.

Landed files are micro-batches in arrival order: by ``landed_at``, ties by
file name. The streaming jobs in :mod:`sparkwell.streaming` use the same
extraction and tracking expressions as the batch queries here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.functions.clock import format_clock
from sparkwell.functions.posts import FEED_DROP_REASONS, parse_variant, post_stages, strip_cr
from sparkwell.functions.text import contains_word
from sparkwell.operators.records import top_n_per_group
from sparkwell.operators.summaries import top_k
from sparkwell.session import job_dir
from sparkwell.sources.sinks import read_latest, write_json_entry, write_table
from sparkwell.sources.tables import read_table

DEFAULT_TERM = "lumora"
POST_COLUMNS = ["line_id", "file_name", "line_no", "landed_at", "post_id", "created_at",
                "user_id", "handle", "text"]


def tag_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with its drop ``reason`` (null for a post) and the post
    fields (null for a dropped line).

    The JSON parse happens once per line in its own projection and every
    member is read from the parsed value once.
    """
    staged = lines.withColumn("_body", strip_cr("value"))
    staged = staged.withColumn("_v", parse_variant("_body"))
    tagged = post_stages(staged, "_body", "_v")
    return tagged.select(*[c for c in POST_COLUMNS if c != "text"], "reason", "text")


def parse_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into (posts, dropped lines with ``reason``).

    Posts and drops come out of a generator rather than a filter, so the
    optimizer cannot copy the parse into a pushed-down filter condition.
    """
    tagged = tag_feed_lines(lines)
    keys = ["line_id", "file_name", "line_no", "landed_at"]
    fields = ["post_id", "created_at", "user_id", "handle", "text"]
    post = F.when(F.col("reason").isNull(), F.array(F.struct(*fields)))
    posts = tagged.select(*keys, F.inline(post))
    drop = F.when(F.col("reason").isNotNull(), F.array(F.struct("reason")))
    dropped = tagged.select("line_id", "file_name", F.inline(drop))
    return posts.select(*POST_COLUMNS), dropped


def track_keyword(posts: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Posts whose lower-cased text holds ``term`` as a whole word."""
    return posts.where(contains_word(F.col("text"), term))


def number_files(files: DataFrame) -> DataFrame:
    """``files`` (file_name, landed_at, ...) with a 0-based ``batch_id`` in arrival order.

    Files are ranked within their landing day, and the number of files of all
    earlier days is added, so only one row per day reaches a single task.
    """
    # Files without a landing time come first, as they do when sorted by it.
    dated = files.withColumn("day", F.coalesce(F.to_date("landed_at"), F.lit("0001-01-01").cast("date")))
    earlier = F.sum("n_files").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = (dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_files"))
            .select("day", F.coalesce(earlier, F.lit(0)).alias("n_earlier")))
    rank = F.row_number().over(Window.partitionBy("day").orderBy("landed_at", "file_name"))
    return (dated.withColumn("rank", rank).join(days, "day")
            .select((F.col("n_earlier") + F.col("rank") - 1).cast("bigint").alias("batch_id"), *files.columns))


def number_batches(lines: DataFrame) -> DataFrame:
    """One row per landed file with its 0-based batch id in arrival order."""
    return number_files(lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_lines")))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed(_lines(spark, data_dir))[0]


def store_posts(lines: DataFrame, path: str) -> DataFrame:
    """Store the posts of feed lines, and how many lines were dropped for each reason.

    The lines are read once: the drops are counted while the posts are written, then stored
    as one JSON record in ``<path>/drops.json``. Returns the stored posts.
    """
    drops = Observation()
    tagged = tag_feed_lines(lines).observe(
        drops, *[F.count_if(F.col("reason") == reason).alias(reason) for reason in FEED_DROP_REASONS])
    write_table(tagged.where(F.col("reason").isNull()).select(*POST_COLUMNS), f"{path}/posts")
    write_json_entry(lines.sparkSession, f"{path}/drops.json", {reason: n for reason, n in drops.get.items() if n})
    return read_latest(lines.sparkSession, f"{path}/posts")


def feed_parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the posts of the feed and the drop counts of the same pass; return the posts."""
    return store_posts(_lines(spark, data_dir), job_dir(spark, "feed", data_dir))


def feed_line_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dropped = parse_feed(_lines(spark, data_dir))
    return dropped.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def feed_track_keyword(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return track_keyword(_posts(spark, data_dir), term).select("line_id", "post_id", "text")


def feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_batches(_lines(spark, data_dir))


def feed_batch_cap(spark: SparkSession, data_dir: str, n: int = 500,
                   term: str = DEFAULT_TERM) -> DataFrame:
    """At most ``n`` tracked posts per batch, the earliest lines of the file.

    The cap is a per-batch row_number filter; Spark applies it per task before
    the shuffle, so a very large file ships at most ``n`` rows per task.
    """
    lines = _lines(spark, data_dir)
    batches = number_batches(lines).select("file_name", "batch_id")
    tracked = track_keyword(parse_feed(lines)[0], term).select("line_id", "file_name", "line_no")
    capped = top_n_per_group(tracked, "file_name", [F.col("line_no"), F.col("line_id")], n)
    return capped.join(batches, "file_name").select("batch_id", "line_id")


def batch_clock_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_batches(spark, data_dir).select(
        "batch_id", "landed_at", format_clock("landed_at").alias("clock"))


def approx_distinct_authors_per_day(spark: SparkSession, data_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    posts = _posts(spark, data_dir).where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    return posts.groupBy(F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_estimate"))


def feed_top_authors(spark: SparkSession, data_dir: str, k: int = 10,
                     term: str = DEFAULT_TERM) -> DataFrame:
    tracked = track_keyword(_posts(spark, data_dir), term).where(F.col("handle").isNotNull())
    counts = tracked.groupBy("handle").agg(F.count(F.lit(1)).alias("n_posts"))
    return top_k(counts, k, [F.col("n_posts").desc(), F.col("handle").asc()]).select(
        "rank", "handle", "n_posts")


def approx_feed_lateness_quantiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Exact count and maximum, and p50/p99 from a mergeable quantile summary
    with rank error at most n / ``accuracy``."""
    posts = _posts(spark, data_dir).where(F.col("created_at").isNotNull())
    late = ((F.unix_micros("landed_at") - F.unix_micros("created_at")) / F.lit(1e6)).alias("late")
    q = F.percentile_approx("late", [0.5, 0.99], accuracy)
    return posts.select(late).agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"),
                                  F.max("late").alias("max_lateness")).select(
        "n_posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), "max_lateness")


# ----------------------------------------------------------- check SQL (DuckDB)

FEED_PARSED_SQL = r"""
WITH body AS (
  SELECT *, regexp_replace(value, '\r$', '') AS b FROM feed_lines),
typed AS (
  SELECT *, CASE WHEN json_valid(b) THEN json_type(b) END AS kind,
         CASE WHEN json_valid(b) THEN json_type(b, '$.text') END AS text_kind FROM body),
tagged AS (
  SELECT *, CASE
    WHEN regexp_matches(b, '^\s*$') THEN 'empty'
    WHEN kind IS NULL THEN 'not_json'
    WHEN kind <> 'OBJECT' THEN 'not_object'
    WHEN text_kind IS NULL OR text_kind = 'NULL' THEN 'no_text'
    WHEN text_kind <> 'VARCHAR' THEN 'text_not_string' END AS reason
  FROM typed),
posts AS (
  SELECT line_id, file_name, line_no, landed_at,
    CASE WHEN json_type(b, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(b, '$.id') AS BIGINT) END AS post_id,
    CASE WHEN json_type(b, '$.created_at') = 'VARCHAR'
          AND regexp_matches(json_extract_string(b, '$.created_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$')
         THEN TRY_CAST(json_extract_string(b, '$.created_at') AS TIMESTAMPTZ) END AS created_at,
    CASE WHEN json_type(b, '$.user') = 'OBJECT' AND json_type(b, '$.user.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(b, '$.user.id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(b, '$.user') = 'OBJECT' AND json_type(b, '$.user.handle') = 'VARCHAR'
         THEN json_extract_string(b, '$.user.handle') END AS handle,
    json_extract_string(b, '$.text') AS text
  FROM tagged WHERE reason IS NULL),
tracked AS (
  SELECT * FROM posts
  WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])lumora($|[^\p{L}\p{Nd}_])')),
batches AS (
  SELECT CAST(row_number() OVER (ORDER BY landed_at, file_name) - 1 AS BIGINT) AS batch_id,
         file_name, landed_at, n_lines
  FROM (SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines
        FROM feed_lines GROUP BY file_name))
"""
FEED_PARSE_POSTS_SQL = FEED_PARSED_SQL + "SELECT * FROM posts"
FEED_LINE_QUARANTINE_SUMMARY_SQL = FEED_PARSED_SQL + (
    "SELECT reason, count(*) AS n FROM tagged WHERE reason IS NOT NULL GROUP BY reason")
FEED_TRACK_KEYWORD_SQL = FEED_PARSED_SQL + "SELECT line_id, post_id, text FROM tracked"
FEED_BATCHES_SQL = FEED_PARSED_SQL + "SELECT * FROM batches"
FEED_BATCH_CAP_SQL = FEED_PARSED_SQL + """
SELECT b.batch_id, t.line_id FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS rn FROM tracked) t
JOIN batches b USING (file_name) WHERE t.rn <= 500"""
BATCH_CLOCK_LABELS_SQL = FEED_PARSED_SQL + (
    "SELECT batch_id, landed_at, strftime(landed_at, '%I:%M:%S') AS clock FROM batches")
FEED_TOP_AUTHORS_SQL = FEED_PARSED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, handle) AS INTEGER) AS rank, handle, n_posts
FROM (SELECT handle, count(*) AS n_posts FROM tracked WHERE handle IS NOT NULL GROUP BY handle)
ORDER BY n_posts DESC, handle LIMIT 10"""

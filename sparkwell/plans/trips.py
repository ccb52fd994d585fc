"""Dispatch-report analytics.

Raw report lines are validated into typed daily base records (bad lines go to
a quarantine with a reason), merged into one current record per base and day
(later restatements win), and summarised: which bases exist, one base's
activity and busy days, totals per base, day and month, and rankings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.functions.text import strip_text
from sparkwell.operators.latest import latest_per_key, upsert
from sparkwell.operators.records import first_line_per_group, split_fields
from sparkwell.operators.summaries import top_k
from sparkwell.session import job_dir
from sparkwell.sources.sinks import (published_versions, read_latest, read_partitions, replace_partitions,
                                     stored_partitions, write_table)
from sparkwell.sources.tables import read_table

HEADER = "base,day,vehicles,trips"
DEFAULT_BASE = "B000417"
DEFAULT_THRESHOLD = 16000
# Validation reasons of a data line, in the order they are checked.
TRIP_REASONS = ("field_count", "bad_base", "bad_day", "bad_vehicles", "bad_trips")

_DIGITS = r"^[0-9]+\z"


def _clean_field(f: Column) -> Column:
    """Trim white space, then one pair of enclosing double quotes."""
    return F.regexp_replace(strip_text(f), r'(?s)^"(.*)"\z', "$1")


def normalise_base(value: str) -> str:
    """Base codes compare upper-cased and without surrounding white space."""
    return value.strip().upper()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Label every raw line: ``kind`` is ``skip`` (header or empty), ``valid``
    or ``invalid``; valid lines carry typed fields, invalid ones a ``reason``."""
    body = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\x{FEFF}", ""), r"\r\z", "")
    staged = lines.select("line_id", "landed_at", body.alias("_body"))
    staged = staged.withColumn("_f", F.split(F.col("_body"), ",", -1))
    f = [_clean_field(F.get(F.col("_f"), i)) for i in range(4)]
    staged = staged.select("line_id", "landed_at", "_body", F.size("_f").alias("_n"),
                           F.upper(f[0]).alias("_base"), f[1].alias("_day"),
                           f[2].alias("_veh"), f[3].alias("_trips"))
    day = F.try_to_date(F.col("_day"), "yyyy-MM-dd")
    veh = F.col("_veh").try_cast("bigint")
    trips = F.col("_trips").try_cast("bigint")
    reason = (F.when(F.col("_n") != 4, F.lit("field_count"))
              .when(~F.col("_base").rlike(r"^B[0-9]{6}\z"), F.lit("bad_base"))
              .when(~F.col("_day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") | day.isNull(), F.lit("bad_day"))
              .when((F.col("_veh") != "") & (~F.col("_veh").rlike(_DIGITS) | veh.isNull()), F.lit("bad_vehicles"))
              .when(~F.col("_trips").rlike(_DIGITS) | trips.isNull(), F.lit("bad_trips")))
    kind = (F.when((F.col("_body") == "") | (F.col("_body") == HEADER), F.lit("skip"))
            .when(reason.isNull(), F.lit("valid")).otherwise(F.lit("invalid")))
    return staged.select(
        "line_id", "landed_at", kind.alias("kind"),
        F.when(kind == "invalid", reason).alias("reason"),
        F.col("_base").alias("base"), day.alias("day"),
        F.when(F.col("_veh") != "", veh).alias("vehicles"), trips.alias("trips"))


def parse_reports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (valid typed records, quarantined lines with reason).

    Header and empty lines are neither. Every data line lands in exactly one
    of the two outputs. Both come out of a generator rather than a filter, so
    the optimizer cannot copy the validation expressions into a pushed-down
    filter condition.
    """
    classified = classify_lines(lines)
    record = F.struct("base", "day", "vehicles", "trips")
    valid = classified.select(
        "line_id", "landed_at",
        F.inline(F.when(F.col("kind") == "valid", F.array(record))))
    valid = valid.select("line_id", "base", "day", "vehicles", "trips", "landed_at")
    quarantine = classified.select(
        "line_id", F.inline(F.when(F.col("kind") == "invalid", F.array(F.struct("reason")))))
    return valid, quarantine


RECORD_KEYS = ["base", "day"]
RECORD_ORDER = ["landed_at", "line_id"]
RECORD_VALUES = ["vehicles", "trips"]
RECORD_COLUMNS = ["base", "day", "vehicles", "trips", "landed_at", "line_id"]


def current_records(valid: DataFrame) -> DataFrame:
    """One current record per (base, day): latest ``landed_at`` wins, then the
    largest ``line_id``."""
    out = latest_per_key(valid, RECORD_KEYS, RECORD_ORDER, RECORD_VALUES)
    return out.select(*RECORD_COLUMNS)


def merge_into_base_days(valid: DataFrame, table: str) -> DataFrame:
    """Upsert parsed records into the base-day table stored at ``table``.

    The table is stored by month. A merge reads and replaces only the months that the new
    records fall into; files of other months stay as they are. Merging the same lines again,
    in another order or after a stopped run changes nothing.
    """
    spark = valid.sparkSession
    month = F.date_format("day", "yyyy-MM")
    incoming = valid.select(*RECORD_COLUMNS)
    if not stored_partitions(spark, table):
        # The first merge; a table from before storage by month moves into it.
        current = read_latest(spark, table) if published_versions(spark, table) else None
        merged = upsert(current, incoming, RECORD_KEYS, RECORD_ORDER, RECORD_VALUES).select(*RECORD_COLUMNS)
        replace_partitions(merged.withColumn("month", month), table, "month")
        if not stored_partitions(spark, table):
            write_table(merged, table)  # no records yet
        return read_latest(spark, table)
    incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = sorted(f"month={row[0]}" for row in incoming.select(month).distinct().collect())
        if months:
            merged = upsert(read_partitions(spark, table, months), incoming, RECORD_KEYS, RECORD_ORDER, RECORD_VALUES)
            replace_partitions(merged.select(*RECORD_COLUMNS, month.alias("month")), table, "month")
    finally:
        incoming.unpersist()
    return read_latest(spark, table)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_report_lines")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = parse_reports(_lines(spark, data_dir))
    return current_records(valid)


# ---------------------------------------------------------------- raw lines

def trip_lines_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw lines, headers and bad lines included."""
    return _lines(spark, data_dir).agg(F.count(F.lit(1)).alias("n_lines"))


def trip_lines_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A few raw lines for a quick look."""
    return _lines(spark, data_dir).select("line_id", "line").limit(n)


def trip_first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line (normally the header) of every report file, as stored."""
    return first_line_per_group(_lines(spark, data_dir), "file_name", "line_no", "line")


def trip_lines_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line cut at every comma; quotes not special, empties kept."""
    return split_fields(_lines(spark, data_dir), "line").select("line_id", "fields")


def trip_header_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that differ from their file's first line (exact comparison)."""
    lines = _lines(spark, data_dir)
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header"))
    kept = lines.join(headers, "file_name", "left")
    return (kept.where(F.col("_header").isNull() | (F.col("line") != F.col("_header")))
            .select("line_id", "line"))


def trip_lines_without_base_text(spark: SparkSession, data_dir: str,
                                 needle: str = "base") -> DataFrame:
    """Lines that do not contain ``needle`` (case-sensitive substring)."""
    lines = _lines(spark, data_dir)
    return lines.where(~F.col("line").contains(needle)).select("line_id", "line")


def trip_lines_matching_field(spark: SparkSession, data_dir: str,
                              value: str = DEFAULT_BASE) -> DataFrame:
    """Lines with some comma-separated field exactly equal to ``value``."""
    lines = split_fields(_lines(spark, data_dir), "line")
    return lines.where(F.array_contains("fields", value)).select("line_id", "line")


# ------------------------------------------------------------ parse and merge

def trip_reports_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily base records from valid data lines.

    Writes the valid records and the quarantine (line_id, reason) to the
    shared folder and returns the published valid records.
    """
    valid, quarantine = parse_reports(_lines(spark, data_dir))
    out = job_dir(spark, "trip_reports", data_dir)
    write_table(quarantine, f"{out}/quarantine")
    write_table(valid, f"{out}/records")
    return read_latest(spark, f"{out}/records")


def trip_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected data lines per first failing rule."""
    _, quarantine = parse_reports(_lines(spark, data_dir))
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def trip_reports_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid records into the stored base-day table and return it."""
    valid, _ = parse_reports(_lines(spark, data_dir))
    return merge_into_base_days(valid, f"{job_dir(spark, 'trip_reports', data_dir)}/base_days")


# ---------------------------------------------------------------- summaries

def base_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).select("base").distinct()


def base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_records(spark, data_dir).select("base").distinct()
            .agg(F.count(F.lit(1)).alias("n_bases")))


def base_activity(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Reporting days, vehicles and trips of one base (one row even if none)."""
    b = normalise_base(base)
    rec = _records(spark, data_dir).where(F.col("base") == b)
    return rec.agg(F.lit(b).alias("base"),
                   F.count(F.lit(1)).alias("n_days"),
                   F.sum("vehicles").alias("total_vehicles"),
                   F.coalesce(F.sum("trips"), F.lit(0).cast("bigint")).alias("total_trips"))


def base_busy_days(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE,
                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    rec = _records(spark, data_dir)
    return (rec.where((F.col("base") == normalise_base(base)) & (F.col("trips") > threshold))
            .select("day", "trips"))


def base_busy_day_count(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE,
                        threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return (base_busy_days(spark, data_dir, base, threshold)
            .agg(F.count(F.lit(1)).alias("n_days")))


def _totals(records: DataFrame) -> DataFrame:
    return records.groupBy("base").agg(F.sum("trips").alias("total_trips"))


def trips_per_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals(_records(spark, data_dir))


def top_bases_by_trips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    ranked = top_k(_totals(_records(spark, data_dir)), k,
                   [F.col("total_trips").desc(), F.col("base").asc()])
    return ranked.select("rank", "base", "total_trips")


def daily_trips_all_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_records(spark, data_dir).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_bases"), F.sum("vehicles").alias("total_vehicles"),
                 F.sum("trips").alias("total_trips")))


def base_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = _records(spark, data_dir).withColumn("month", F.date_format("day", "yyyy-MM"))
    return rec.groupBy("base", "month").agg(F.count(F.lit(1)).alias("n_days"),
                                            F.sum("trips").alias("total_trips"))


def base_trips_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per active vehicle; records without a vehicle count are left out."""
    rec = _records(spark, data_dir)
    with_veh = F.col("vehicles").isNotNull()
    agg = rec.groupBy("base").agg(
        F.sum(F.when(with_veh, F.col("trips"))).alias("_t"),
        F.sum(F.when(with_veh, F.col("vehicles"))).alias("_v"))
    ratio = F.when(F.col("_v") > 0, F.col("_t").cast("double") / F.col("_v").cast("double"))
    return agg.select("base", ratio.alias("trips_per_vehicle"))


def approx_distinct_bases(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct normalised bases of valid lines by HyperLogLog++ in one pass
    (relative standard deviation ``rsd``)."""
    valid, _ = parse_reports(_lines(spark, data_dir))
    return valid.agg(F.approx_count_distinct("base", rsd).cast("double").alias("n_bases_estimate"))


def answer_trip_questions(records: DataFrame, base: str = DEFAULT_BASE,
                          threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The analysis questions over current records in one two-stage plan:
    per-base totals, then a single global row."""
    b = normalise_base(base)
    per_base = records.groupBy("base").agg(
        F.sum("trips").alias("total_trips"), F.count(F.lit(1)).alias("n_days"),
        F.sum("vehicles").alias("total_vehicles"),
        F.count_if(F.col("trips") > threshold).alias("busy_days"))
    is_base = F.col("base") == b
    best = F.min(F.struct((-F.col("total_trips")).alias("k"), F.col("base"),
                          F.col("total_trips")))
    return per_base.agg(
        F.count(F.lit(1)).alias("n_bases"),
        F.coalesce(F.sum(F.when(is_base, F.col("n_days"))), F.lit(0).cast("bigint")).alias("base_days"),
        F.sum(F.when(is_base, F.col("total_vehicles"))).alias("base_vehicles"),
        F.coalesce(F.sum(F.when(is_base, F.col("busy_days"))), F.lit(0).cast("bigint")).alias("busy_days"),
        best.alias("_best")).select(
        "n_bases", "base_days", "base_vehicles", "busy_days",
        F.col("_best.base").alias("top_base"), F.col("_best.total_trips").alias("top_base_trips"))


def trip_questions(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE,
                   threshold: int = DEFAULT_THRESHOLD, k: int = 10) -> DataFrame:
    """The whole trip analysis job.

    Reads the report lines, quarantines bad lines, upserts the rest into the
    base-day table, then writes the answers and the ranked base totals next to
    it and returns the answers.
    """
    out = job_dir(spark, "trip_reports", data_dir)
    valid, quarantine = parse_reports(_lines(spark, data_dir))
    write_table(quarantine, f"{out}/quarantine")
    records = merge_into_base_days(valid, f"{out}/base_days")
    ranked = top_k(_totals(records), k, [F.col("total_trips").desc(), F.col("base").asc()])
    write_table(ranked.select("rank", "base", "total_trips"), f"{out}/top_bases")
    write_table(answer_trip_questions(records, base, threshold), f"{out}/answers")
    return read_latest(spark, f"{out}/answers")


# ----------------------------------------------------------- check SQL (DuckDB)
# Independent statements of what the trip queries return, over views named
# after the input tables. Tests run them in DuckDB and compare.

TRIP_LINES_CLASSIFIED_SQL = r"""
WITH body AS (
  SELECT line_id, landed_at,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS b
  FROM trip_report_lines),
fields AS (
  SELECT line_id, landed_at, string_split(b, ',') AS f FROM body
  WHERE b <> '' AND b <> 'base,day,vehicles,trips'),
cleaned AS (
  SELECT line_id, landed_at, len(f) AS n,
         upper(regexp_replace(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1')) AS base_s,
         regexp_replace(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1') AS day_s,
         regexp_replace(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1') AS veh_s,
         regexp_replace(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1') AS trips_s
  FROM fields),
classified AS (
  SELECT *, CASE
    WHEN n <> 4 THEN 'field_count'
    WHEN NOT regexp_matches(base_s, '^B[0-9]{6}$') THEN 'bad_base'
    WHEN NOT regexp_matches(day_s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         OR try_strptime(day_s, '%Y-%m-%d') IS NULL THEN 'bad_day'
    WHEN veh_s <> '' AND (NOT regexp_matches(veh_s, '^[0-9]+$')
         OR TRY_CAST(veh_s AS BIGINT) IS NULL) THEN 'bad_vehicles'
    WHEN NOT regexp_matches(trips_s, '^[0-9]+$') OR TRY_CAST(trips_s AS BIGINT) IS NULL THEN 'bad_trips'
    END AS reason
  FROM cleaned),
valid AS (
  SELECT line_id, base_s AS base, CAST(try_strptime(day_s, '%Y-%m-%d') AS DATE) AS day,
         CASE WHEN veh_s = '' THEN NULL ELSE CAST(veh_s AS BIGINT) END AS vehicles,
         CAST(trips_s AS BIGINT) AS trips, landed_at
  FROM classified WHERE reason IS NULL),
current_records AS (
  SELECT base, day, vehicles, trips, landed_at, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY base, day
                                 ORDER BY landed_at DESC, line_id DESC) AS rn
    FROM valid) WHERE rn = 1)
"""

TRIP_LINES_COUNT_SQL = "SELECT count(*) AS n_lines FROM trip_report_lines"
TRIP_FIRST_LINE_SQL = "SELECT file_name, line FROM trip_report_lines WHERE line_no = 1"
TRIP_LINES_SPLIT_SQL = "SELECT line_id, string_split(line, ',') AS fields FROM trip_report_lines"
TRIP_HEADER_DROP_SQL = """
SELECT l.line_id, l.line FROM trip_report_lines l
LEFT JOIN (SELECT file_name, line AS header FROM trip_report_lines WHERE line_no = 1) h
  USING (file_name)
WHERE h.header IS NULL OR l.line <> h.header"""
TRIP_LINES_WITHOUT_BASE_TEXT_SQL = (
    "SELECT line_id, line FROM trip_report_lines WHERE NOT contains(line, 'base')")
TRIP_LINES_MATCHING_FIELD_SQL = (
    "SELECT line_id, line FROM trip_report_lines "
    "WHERE list_contains(string_split(line, ','), 'B000417')")
TRIP_REPORTS_PARSE_SQL = TRIP_LINES_CLASSIFIED_SQL + "SELECT * FROM valid"
TRIP_QUARANTINE_SUMMARY_SQL = TRIP_LINES_CLASSIFIED_SQL + (
    "SELECT reason, count(*) AS n FROM classified WHERE reason IS NOT NULL GROUP BY reason")
TRIP_REPORTS_UPSERT_SQL = TRIP_LINES_CLASSIFIED_SQL + "SELECT * FROM current_records"
BASE_LIST_SQL = TRIP_LINES_CLASSIFIED_SQL + "SELECT DISTINCT base FROM current_records"
BASE_COUNT_SQL = TRIP_LINES_CLASSIFIED_SQL + (
    "SELECT count(DISTINCT base) AS n_bases FROM current_records")
BASE_ACTIVITY_SQL = TRIP_LINES_CLASSIFIED_SQL + """
SELECT 'B000417' AS base, count(*) AS n_days, CAST(sum(vehicles) AS BIGINT) AS total_vehicles,
       CAST(coalesce(sum(trips), 0) AS BIGINT) AS total_trips
FROM current_records WHERE base = 'B000417'"""
BASE_BUSY_DAYS_SQL = TRIP_LINES_CLASSIFIED_SQL + (
    "SELECT day, trips FROM current_records WHERE base = 'B000417' AND trips > 16000")
BASE_BUSY_DAY_COUNT_SQL = TRIP_LINES_CLASSIFIED_SQL + (
    "SELECT count(*) AS n_days FROM current_records WHERE base = 'B000417' AND trips > 16000")
TRIPS_PER_BASE_SQL = TRIP_LINES_CLASSIFIED_SQL + (
    "SELECT base, CAST(sum(trips) AS BIGINT) AS total_trips FROM current_records GROUP BY base")
TOP_BASES_BY_TRIPS_SQL = TRIP_LINES_CLASSIFIED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, base) AS INTEGER) AS rank, base, total_trips
FROM (SELECT base, CAST(sum(trips) AS BIGINT) AS total_trips FROM current_records GROUP BY base)
ORDER BY total_trips DESC, base LIMIT 10"""
TRIP_QUESTIONS_SQL = TRIP_LINES_CLASSIFIED_SQL + """,
totals AS (SELECT base, CAST(sum(trips) AS BIGINT) AS total_trips FROM current_records GROUP BY base),
top1 AS (SELECT base, total_trips FROM totals ORDER BY total_trips DESC, base LIMIT 1)
SELECT (SELECT count(*) FROM totals) AS n_bases,
       (SELECT count(*) FROM current_records WHERE base = 'B000417') AS base_days,
       (SELECT CAST(sum(vehicles) AS BIGINT) FROM current_records WHERE base = 'B000417') AS base_vehicles,
       (SELECT count(*) FROM current_records WHERE base = 'B000417' AND trips > 16000) AS busy_days,
       (SELECT base FROM top1) AS top_base,
       (SELECT total_trips FROM top1) AS top_base_trips"""
DAILY_TRIPS_ALL_BASES_SQL = TRIP_LINES_CLASSIFIED_SQL + """
SELECT day, count(*) AS n_bases, CAST(sum(vehicles) AS BIGINT) AS total_vehicles,
       CAST(sum(trips) AS BIGINT) AS total_trips
FROM current_records GROUP BY day"""
BASE_MONTHLY_TRIPS_SQL = TRIP_LINES_CLASSIFIED_SQL + """
SELECT base, strftime(day, '%Y-%m') AS month, count(*) AS n_days,
       CAST(sum(trips) AS BIGINT) AS total_trips
FROM current_records GROUP BY base, strftime(day, '%Y-%m')"""
BASE_TRIPS_PER_VEHICLE_SQL = TRIP_LINES_CLASSIFIED_SQL + """
SELECT base, CASE WHEN sum(vehicles) > 0
  THEN CAST(sum(CASE WHEN vehicles IS NOT NULL THEN trips END) AS DOUBLE) / CAST(sum(vehicles) AS DOUBLE)
  END AS trips_per_vehicle
FROM current_records GROUP BY base"""

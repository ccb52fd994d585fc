import datetime as dt
import os

import pytest

from sparkwell.plans import trips
from sparkwell.sources.sinks import write_table
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    (trips.trip_lines_count, trips.TRIP_LINES_COUNT_SQL),
    (trips.trip_first_line, trips.TRIP_FIRST_LINE_SQL),
    (trips.trip_lines_split, trips.TRIP_LINES_SPLIT_SQL),
    (trips.trip_header_drop, trips.TRIP_HEADER_DROP_SQL),
    (trips.trip_lines_without_base_text, trips.TRIP_LINES_WITHOUT_BASE_TEXT_SQL),
    (trips.trip_lines_matching_field, trips.TRIP_LINES_MATCHING_FIELD_SQL),
    (trips.trip_reports_parse, trips.TRIP_REPORTS_PARSE_SQL),
    (trips.trip_quarantine_summary, trips.TRIP_QUARANTINE_SUMMARY_SQL),
    (trips.trip_reports_upsert, trips.TRIP_REPORTS_UPSERT_SQL),
    (trips.base_list, trips.BASE_LIST_SQL),
    (trips.base_count, trips.BASE_COUNT_SQL),
    (trips.base_activity, trips.BASE_ACTIVITY_SQL),
    (trips.base_busy_days, trips.BASE_BUSY_DAYS_SQL),
    (trips.base_busy_day_count, trips.BASE_BUSY_DAY_COUNT_SQL),
    (trips.trips_per_base, trips.TRIPS_PER_BASE_SQL),
    (trips.top_bases_by_trips, trips.TOP_BASES_BY_TRIPS_SQL),
    (trips.trip_questions, trips.TRIP_QUESTIONS_SQL),
    (trips.daily_trips_all_bases, trips.DAILY_TRIPS_ALL_BASES_SQL),
    (trips.base_monthly_trips, trips.BASE_MONTHLY_TRIPS_SQL),
    (trips.base_trips_per_vehicle, trips.BASE_TRIPS_PER_VEHICLE_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_trip_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_distinct_bases_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    estimate = trips.approx_distinct_bases(spark, data_dir).first().n_bases_estimate
    exact = trips.base_count(spark, data_dir).first().n_bases
    assert abs(estimate - exact) <= 0.05 * exact


def test_merge_order_and_repeats_do_not_matter(spark, sf_mid, scratch_dir):
    valid, _ = trips.parse_reports(trips.read_table(spark, sf_mid, "trip_report_lines"))
    late = valid.where("landed_at >= timestamp'2031-04-01 00:00:00'")
    early = valid.where("landed_at < timestamp'2031-04-01 00:00:00'")
    table = f"{scratch_dir}/base_days"
    trips.merge_into_base_days(late, table)
    trips.merge_into_base_days(early, table)
    merged = trips.merge_into_base_days(late, table)
    assert sorted(merged.collect()) == sorted(trips.current_records(valid).collect())


def stored_files(folder):
    return {os.path.join(root, name): os.stat(os.path.join(root, name)).st_mtime_ns
            for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_merge_replaces_only_the_months_it_touches(spark, scratch_dir):
    def records(*rows):
        lines = [(i, dt.datetime(2031, 5, landed), f"{base},{day},1,{trips}") for i, landed, base, day, trips in rows]
        return trips.parse_reports(spark.createDataFrame(lines, "line_id long, landed_at timestamp, line string"))[0]

    def stored(df):
        return sorted((r.base, str(r.day), r.trips) for r in df.collect())

    table = f"{scratch_dir}/base_days"
    trips.merge_into_base_days(
        records((1, 1, "B000001", "2031-01-01", 5), (2, 1, "B000001", "2031-02-01", 6), (3, 1, "B000002", "2031-02-28", 7)), table)
    before = stored_files(table)
    january = {path for path in before if "month=2031-01" in path}
    for day in range(2, 6):
        merged = trips.merge_into_base_days(records((10 + day, day, "B000001", "2031-02-01", 60 + day)), table)
    assert stored(merged) == [("B000001", "2031-01-01", 5), ("B000001", "2031-02-01", 65), ("B000002", "2031-02-28", 7)]
    after = stored_files(table)
    assert {path: after[path] for path in january} == {path: before[path] for path in january}
    assert {path for path in after if "month=2031-01" in path} == january
    assert len({os.path.dirname(path) for path in after if "month=2031-02" in path}) == 2
    # A late line that lost, and no line at all, leave the table as it is.
    assert stored(trips.merge_into_base_days(records((1, 1, "B000001", "2031-02-01", 1)), table)) == stored(merged)
    assert stored(trips.merge_into_base_days(records((1, 1, "B1", "2031-02-01", 1)), table)) == stored(merged)


def test_merge_keeps_a_table_stored_as_one_version(spark, scratch_dir):
    lines = [(1, dt.datetime(2031, 5, 1), "B000001,2031-01-01,1,5"), (2, dt.datetime(2031, 5, 1), " B000001 ,2031-02-01,1,6")]
    valid, _ = trips.parse_reports(spark.createDataFrame(lines, "line_id long, landed_at timestamp, line string"))
    write_table(valid.where("line_id = 1").select(*trips.RECORD_COLUMNS), scratch_dir)
    merged = trips.merge_into_base_days(valid.where("line_id = 2"), scratch_dir)
    assert sorted(r.trips for r in merged.collect()) == [5, 6]

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from sparkwell.plans import feed
from sparkwell.sources.sinks import read_json_entry
from sparkwell.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    (feed.feed_parse_posts, feed.FEED_PARSE_POSTS_SQL),
    (feed.feed_line_quarantine_summary, feed.FEED_LINE_QUARANTINE_SUMMARY_SQL),
    (feed.feed_track_keyword, feed.FEED_TRACK_KEYWORD_SQL),
    (feed.feed_batches, feed.FEED_BATCHES_SQL),
    (feed.feed_batch_cap, feed.FEED_BATCH_CAP_SQL),
    (feed.batch_clock_labels, feed.BATCH_CLOCK_LABELS_SQL),
    (feed.feed_top_authors, feed.FEED_TOP_AUTHORS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_feed_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def _reject_constant(name):
    raise ValueError(name)


def python_reason(value):
    body = value[:-1] if value.endswith("\r") else value
    if body.strip() == "":
        return "empty"
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    if obj.get("text") is None:
        return "no_text"
    if not isinstance(obj["text"], str):
        return "text_not_string"
    return None


def test_parse_matches_python_json(spark, odd_dir):
    lines = feed._lines(spark, odd_dir).collect()
    posts, dropped = feed.parse_feed(feed._lines(spark, odd_dir))
    reasons = {r.line_id: r.reason for r in dropped.collect()}
    texts = {r.line_id: r.text for r in posts.collect()}
    for r in lines:
        want = python_reason(r.value)
        assert reasons.get(r.line_id) == want, (r.value, reasons.get(r.line_id), want)
        if want is None:
            body = r.value[:-1] if r.value.endswith("\r") else r.value
            assert texts[r.line_id] == json.loads(body)["text"]


def test_parse_edge_lines(spark):
    # Made-up feed lines covering each drop reason.
    rows = ['{"text":"ok"}', "{'text':'single'}", '{"text":1}', '{"text":null}', '[1,2]',
            '"s"', '{"text":"a"} junk', '', ' \r', '{broken', '{"limit":{"track":3}}',
            '{"text":"caf\\u00e9","id":7,"user":{"id":9,"handle":"h"},'
            '"created_at":"2031-01-05T08:34:54.129Z"}\r', '{"a":NaN}']
    df = spark.createDataFrame([(i, "f", i + 1, None, v) for i, v in enumerate(rows)],
                               "line_id long, file_name string, line_no int, landed_at timestamp, value string")
    posts, dropped = feed.parse_feed(df)
    got = {r.line_id: r.reason for r in dropped.collect()}
    assert got == {1: "not_json", 2: "text_not_string", 3: "no_text", 4: "not_object",
                   5: "not_object", 6: "not_json", 7: "empty", 8: "empty", 9: "not_json",
                   10: "no_text", 12: "not_json"}
    full = {r.line_id: r for r in posts.collect()}[11]
    assert (full.text, full.post_id, full.user_id, full.handle) == ("café", 7, 9, "h")
    assert full.created_at.isoformat() == "2031-01-05T08:34:54.129000"


def test_keyword_boundaries(spark):
    texts = ["#lumora", "@Lumora", "lumora's", "(lumora)", "lumora.app", "LUMORA",
             "lumoras", "xlumora", "lumora_fan", "lumora1", "élumora", "a lumora b"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.text for r in feed.track_keyword(df).collect()]
    assert got == ["#lumora", "@Lumora", "lumora's", "(lumora)", "lumora.app", "LUMORA", "a lumora b"]


def test_sketches_within_bounds(spark, sf_mid):
    posts = feed._posts(spark, sf_mid).where("created_at IS NOT NULL").collect()
    late = sorted((r.landed_at - r.created_at).total_seconds() for r in posts)
    row = feed.approx_feed_lateness_quantiles(spark, sf_mid).collect()[0]
    n = len(late)
    assert row.n_posts == n and math.isclose(row.max_lateness, late[-1], abs_tol=1e-6)
    for q, est in [(0.5, row.p50), (0.99, row.p99)]:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(late) if abs(v - est) < 1e-6]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.001 * n)
    exact = {}
    for r in posts:
        if r.user_id is not None:
            exact.setdefault(r.created_at.date(), set()).add(r.user_id)
    got = {r.day: r.authors_estimate for r in feed.approx_distinct_authors_per_day(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert abs(got[day] - len(users)) <= 0.05 * len(users)


def test_files_are_numbered_across_days(spark):
    rows = [("c", "2031-01-02 00:00:00"), ("b", "2031-01-01 23:59:59"), ("a", "2031-01-02 00:00:00"),
            ("d", None), ("e", "2031-01-01 00:00:01"), ("a", "2031-01-02 00:00:00"), ("f", "2031-03-01 12:00:00")]
    lines = spark.createDataFrame(rows, "file_name string, landed_at string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp"))
    got = feed.number_batches(lines).orderBy("batch_id").collect()
    assert [(r.batch_id, r.file_name, r.n_lines) for r in got] == [
        (0, "d", 1), (1, "e", 1), (2, "b", 1), (3, "a", 2), (4, "c", 1), (5, "f", 1)]
    assert feed.number_batches(lines.limit(0)).count() == 0


def test_second_value_on_a_line_is_not_json(spark):
    # Made-up lines; the second and third end like the parser's own closing mark.
    values = ['{"text":"a"} ', '{"text":"a"},"end of line"', '{"text":"a"},"end of line","x"', '{"text":"a"},null', "  "]
    lines = spark.createDataFrame([(i, "f", i, None, v) for i, v in enumerate(values)], SCHEMAS["feed_lines"])
    posts, dropped = feed.parse_feed(lines)
    assert [r.line_id for r in posts.collect()] == [0]
    assert {r.line_id: r.reason for r in dropped.collect()} == {1: "not_json", 2: "not_json", 3: "not_json", 4: "empty"}


def test_drop_counts_are_stored_with_the_posts(spark, sf_small, scratch_dir):
    lines = feed._lines(spark, sf_small)
    posts = feed.store_posts(lines, scratch_dir)
    stored = read_json_entry(spark, f"{scratch_dir}/drops.json")
    assert stored == {r.reason: r.n for r in feed.feed_line_quarantine_summary(spark, sf_small).collect()}
    assert posts.count() + sum(stored.values()) == lines.count()
    assert feed.store_posts(lines.limit(0), f"{scratch_dir}/none").count() == 0


def test_only_single_members_are_typed(spark):
    plan = feed.tag_feed_lines(spark.createDataFrame([], SCHEMAS["feed_lines"]))._jdf.queryExecution().analyzed()
    typed = set(re.findall(r"schema_of_variant\((?:try_variant_get\()?(\w+)#\d+(?:, (\$[^,]*))?", plan.toString()))
    assert typed == {("_text_v", ""), ("_id_v", ""), ("_created_v", ""), ("_user_v", "$.id"), ("_user_v", "$.handle")}


def test_members_of_a_user_that_is_no_object(spark):
    # Made-up posts.
    users = ['{"id":7,"handle":"h"}', '{"id":"7","handle":1}', '[{"id":7}]', '"id"', "null", "{}"]
    rows = [(i, "f", i, None, ' {"text":"a","user":%s}' % user) for i, user in enumerate(users)]
    tagged = feed.tag_feed_lines(spark.createDataFrame(rows, SCHEMAS["feed_lines"])).orderBy("line_id").collect()
    assert [r.reason for r in tagged] == [None] * 6
    assert [(r.user_id, r.handle) for r in tagged] == [(7, "h")] + [(None, None)] * 5

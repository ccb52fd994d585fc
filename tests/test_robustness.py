"""Long posts, malformed lines, stopped streams and restarts. All posts and lines are made up."""

import pytest
from pyspark.sql import functions as F

from sparkwell.functions.posts import parse_variant, post_stages
from sparkwell.functions.text import mark_negation_text
from sparkwell.plans.trips import parse_reports
from sparkwell.session import job_dir, shared_dir
from sparkwell.sources.sinks import read_latest, write_table
from sparkwell.streaming.sentiment_stream import run_to_end


def test_negation_in_posts_of_any_length(spark):
    words = ["word"] * 200_000
    rows = [(1, " ".join(words)), (2, " ".join(["a", "isn't", *words])), (3, "not"), (4, "x not"), (5, "")]
    marked = dict(spark.createDataFrame(rows, "i int, s string").select("i", mark_negation_text("s")).collect())
    assert marked[1] == words
    assert marked[2][:3] == ["a", "isn't", "word_NEG"] and len(marked[2]) == 200_002
    assert (marked[3], marked[4], marked[5]) == (["not"], ["x", "not"], [""])


@pytest.mark.parametrize("line, reason", [
    ('{"text":"a"}', None), ('{"text":"a"}\t', None), ('{"text":"a"}\r', None), ('{"text":"b","text":"a"}', None),
    ('{"text":"a"}{"x":1}', "not_json"), ('{"text":"a"} junk}', "not_json"), ('{"text":"a"},1', "not_json"),
    ("1 junk", "not_json"), ("1", "not_object"), ('["text"]', "not_object"), ("{}", "no_text"), (" \t", "empty"),
    ('{"text":1}', "text_not_string"), ("{'text':'a'}", "not_json"), ('{"text":"a"', "not_json")])
def test_feed_lines_are_strict_json(spark, line, reason):
    lines = spark.createDataFrame([(line,)], "_body string").withColumn("_v", parse_variant("_body"))
    row = post_stages(lines).first()
    assert row.reason == reason and (reason or row.text == "a")


def test_fields_with_a_line_end_are_not_valid(spark):
    lines = spark.createDataFrame([(1, 'x"B000417\r"x,2031-01-01,3,4'), (2, '"B000417\r",2031-01-01,3,4'),
                                   (3, 'B000417,2031-01-01,3,4')], "line_id long, line string").select(
        "line_id", F.lit("f").alias("file_name"), F.lit(1).alias("line_no"),
        F.timestamp_seconds(F.lit(0)).alias("landed_at"), "line")
    assert [r.line_id for r in parse_reports(lines)[0].collect()] == [3]


def test_a_stream_over_its_limit_raises_and_resumes(spark, scratch_dir):
    for i in range(12):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")

    def start():
        return (spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
                .writeStream.option("checkpointLocation", f"{scratch_dir}/log").trigger(availableNow=True)
                .format("parquet").start(f"{scratch_dir}/out"))

    with pytest.raises(TimeoutError):
        run_to_end(start(), timeout_s=0.5)
    run_to_end(start())
    assert sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == list(range(12))


def test_the_newest_complete_version_counts(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_latest(spark, f"{scratch_dir}/table")
    for n in (1, 2):
        write_table(spark.range(n), f"{scratch_dir}/table")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch_dir}/table/v-9-unfinished")
    assert read_latest(spark, f"{scratch_dir}/table").count() == 2


def test_job_folders_stay_the_same(spark):
    assert job_dir(spark, "job", "s3://bucket/data/") == job_dir(spark, "job", "s3://bucket/data")
    assert job_dir(spark, "job", "/data").startswith(shared_dir(spark))

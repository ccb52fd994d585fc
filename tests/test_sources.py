import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkwell.functions.clock import format_clock
from sparkwell.functions.text import remove_stop_words
from sparkwell.operators.records import drop_header_lines
from sparkwell.sources import (load_ratings, read_latest, scan_csv, scan_text_lines,
                               table_from_local, write_json_snapshot, write_table)


def write_file(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_and_text_lines(spark, scratch_dir):
    # Made-up daily trip report.
    path = write_file(scratch_dir, "trips.csv",
                      "base,day,vehicles,trips\nB02512,2015-01-01,190,1100\nB02617,2015-01-01,1200,16000\n")
    inferred = scan_csv(spark, path)
    assert inferred.columns == ["base", "day", "vehicles", "trips"]
    assert dict(inferred.dtypes)["trips"] == "int"
    declared = scan_csv(spark, path, "base string, day date, vehicles long, trips long")
    assert [tuple(r) for r in declared.select("base", "trips").collect()] == [("B02512", 1100), ("B02617", 16000)]
    lines = scan_text_lines(spark, path)
    assert lines.count() == 3
    ordered = [r.value for r in lines.orderBy("file_path", "block_start", "position").collect()]
    assert ordered[0] == "base,day,vehicles,trips"


def test_repeated_header_dropped_per_file(spark):
    rows = [("a", 1, "h"), ("a", 2, "x"), ("a", 3, "h"), ("a", 4, "﻿h"), ("b", 1, "k"), ("b", 2, "h")]
    df = table_from_local(spark, rows, "file_name string, line_no int, line string")
    kept = sorted((r.file_name, r.line_no) for r in drop_header_lines(df).collect())
    assert kept == [("a", 2), ("a", 4), ("b", 2)]


def test_ratings_triples(spark, scratch_dir):
    # Made-up ratings; the extra fourth field is ignored.
    good = write_file(scratch_dir, "ratings.txt", "1001,9001,10\n1001,9002,1.5,extra\n1002,9001,3\n")
    rows = sorted(tuple(r) for r in load_ratings(spark, good).collect())
    assert rows == [(1001, 9001, 10.0), (1001, 9002, 1.5), (1002, 9001, 3.0)]
    bad = write_file(scratch_dir, "bad.txt", "1001,9001,ten\n")
    with pytest.raises(PySparkException):
        load_ratings(spark, bad).collect()


def test_versioned_table_and_snapshot(spark, scratch_dir):
    df = table_from_local(spark, [(1, "a")], "id long, v string")
    write_table(df, f"{scratch_dir}/t")
    write_table(table_from_local(spark, [(2, "b")], "id long, v string"), f"{scratch_dir}/t")
    assert [tuple(r) for r in read_latest(spark, f"{scratch_dir}/t").collect()] == [(2, "b")]
    path = write_json_snapshot(df, f"{scratch_dir}/snap-", at=86400 * 365)
    assert path.endswith("19710101000000")
    with pytest.raises(Exception):
        write_json_snapshot(df, f"{scratch_dir}/snap-", at=86400 * 365)


def test_clock_noon_and_midnight(spark):
    df = spark.createDataFrame([("2031-01-01 00:30:05.9",), ("2031-01-01 12:00:00",), ("2031-01-01 13:05:09",)],
                               "s string").select(F.to_timestamp("s").alias("t"))
    assert [r.c for r in df.select(format_clock("t").alias("c")).collect()] == ["12:30:05", "12:00:00", "01:05:09"]


def test_stop_words_keep_order_repeats_and_empties(spark):
    df = spark.createDataFrame([(["the", "good", "", "the_NEG", "good", "The"],)], "t array<string>")
    got = df.select(remove_stop_words("t", ["the", "a"]).alias("k")).first().k
    assert got == ["good", "", "good", "The"]

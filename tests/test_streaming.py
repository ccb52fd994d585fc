"""Streaming jobs over small made-up deliveries written by the test."""

import datetime as dt
import os
import time

import pytest
from pyspark.ml.feature import StopWordsRemover

from sparkwell.plans import corpus
from sparkwell.streaming import sentiment_stream as ss

SCHEMA = "line_id long, file_name string, line_no int, landed_at timestamp, value string"


def land(spark, folder, index, name, values, landed):
    rows = [(index * 1000 + i, name, i + 1, landed, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    staging = f"{folder}/staging-{index}"
    df.write.parquet(staging)
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(staging).getFileSystem(spark._jsc.hadoopConfiguration())
    part = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
            if s.getPath().getName().endswith(".parquet")][0]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/landing/{index:04d}.parquet")
    fs.mkdirs(target.getParent())
    fs.rename(part, target)
    fs.setTimes(target, 1_700_000_000_000 + index * 10_000, -1)


@pytest.fixture(scope="module")
def model(spark):
    # Made-up labelled posts.
    rows = [(1, "1", "Good day!"), (2, "1", '"good'), (3, "0", "This is not good"),
            (4, "0", "bad  day"), (5, "0", "I don't like it. Never again")]
    docs = spark.createDataFrame(rows, "post_id long, label string, text string")
    staged = corpus.with_text_stages(docs, StopWordsRemover.loadDefaultStopWords("english"))
    return corpus.fit_sentiment(staged)


# Made-up feed deliveries tracking "acme": the first holds three tracked posts
# among keep-alive, notice, malformed and non-matching lines.
FILE0 = ['{"text":"acme good"}', '{"text":"ACME bad!"}', '', '{"limit":{"track":3}}',
         '{broken', '{"text":"#acme good day"}', '{"text":"acmeish good"}']
FILE1 = ['{"text":null}']
FILE2 = ['{"text":"acme bad day"}']
T0 = dt.datetime(2031, 1, 5, 0, 30, 5)


def test_history_per_batch_and_restart(spark, model, scratch_dir):
    land(spark, scratch_dir, 0, "f0", FILE0, T0)
    land(spark, scratch_dir, 1, "f1", FILE1, T0 + dt.timedelta(hours=13))
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    ss.run_sentiment_stream(spark, model, f"{scratch_dir}/landing", out, ck, term="acme")
    land(spark, scratch_dir, 2, "f2", FILE2, T0 + dt.timedelta(hours=14))
    hist = ss.run_sentiment_stream(spark, model, f"{scratch_dir}/landing", out, ck, term="acme")
    got = {r.batch_id: [tuple(c) for c in r.counts] for r in hist.collect()}
    assert got == {0: [("0", 1), ("1", 2)], 1: [], 2: [("0", 1)]}
    again = ss.run_sentiment_stream(spark, model, f"{scratch_dir}/landing", out, ck, term="acme")
    assert again.count() == 3
    assert ss.batch_label_counts(ss.read_classified(spark, out)).count() == 3
    clocks = sorted(r.clock for r in hist.select(ss.format_clock("landed_at").alias("clock")).collect())
    assert clocks == ["01:30:05", "02:30:05", "12:30:05"]
    path = ss.snapshot_history(hist, f"{scratch_dir}/snap-", at=0)
    assert path.endswith("19700101000000")
    with pytest.raises(Exception):
        ss.snapshot_history(hist, f"{scratch_dir}/snap-", at=0)


def test_several_folders_have_one_history(spark, model, scratch_dir):
    folders = [f"{scratch_dir}/{name}" for name in "abc"]
    for i, (folder, lines) in enumerate(zip(folders + folders[:1], [FILE0, FILE1, FILE2, FILE2])):
        land(spark, folder, i, f"f{i}", lines, T0 + dt.timedelta(hours=i))
    landing = [f"{folder}/landing" for folder in folders]
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    ss.run_sentiment_streams(spark, model, landing, out, ck, term="acme")
    land(spark, folders[1], 4, "f4", FILE2, T0 + dt.timedelta(hours=4))
    history = ss.run_sentiment_streams(spark, model, landing, out, ck, term="acme", timeout_s=300)
    got = [(r.batch_id, r.file_name, [tuple(c) for c in r.counts]) for r in history.orderBy("batch_id").collect()]
    assert got == [(0, "f0", [("0", 1), ("1", 2)]), (1, "f1", []), (2, "f2", [("0", 1)]), (3, "f3", [("0", 1)]),
                   (4, "f4", [("0", 1)])]
    assert all(len(entry.files) == 1 for entry in ss._history_entries(spark, out).collect())
    classified = sorted((r.batch_id, r.line_id) for r in ss.read_classified(spark, out).collect())
    assert classified == [(0, 0), (0, 1), (0, 5), (2, 2000), (3, 3000), (4, 4000)]


def test_backlog_has_an_entry_for_each_delivery(spark, model, scratch_dir):
    files = [FILE0, FILE1, FILE2, FILE2]
    for i, lines in enumerate(files):
        land(spark, scratch_dir, i, f"f{i}", lines, T0 + dt.timedelta(hours=i))
    out, args = f"{scratch_dir}/out", (f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck", "acme")
    ss.run_sentiment_backlog(spark, model, *args, files_per_batch=3)
    land(spark, scratch_dir, 4, "f4", FILE0, T0 + dt.timedelta(hours=4))
    history = ss.run_sentiment_backlog(spark, model, *args, files_per_batch=3, timeout_s=300)
    got = [(r.batch_id, r.file_name, r.landed_at, [tuple(c) for c in r.counts])
           for r in history.orderBy("batch_id").collect()]
    counts = [[("0", 1), ("1", 2)], [], [("0", 1)], [("0", 1)], [("0", 1), ("1", 2)]]
    assert got == [(i, f"f{i}", T0 + dt.timedelta(hours=i), n) for i, n in enumerate(counts)]
    entries = {r.file_name: r for r in ss._history_entries(spark, out).collect()}
    assert len({r.group for r in entries.values()}) == 3
    assert {d.reason: d.n for d in entries["f0"].dropped} == {"empty": 1, "no_text": 1, "not_json": 1}
    classified = sorted((r.batch_id, r.line_id) for r in ss.read_classified(spark, out).collect())
    assert classified == [(0, 0), (0, 1), (0, 5), (2, 2000), (3, 3000), (4, 4000), (4, 4001), (4, 4005)]


def test_backlog_looks_files_up_with_one_task_for_each_core(spark, model, scratch_dir, monkeypatch):
    land(spark, scratch_dir, 0, "f0", FILE0, T0)
    before, wait, held = spark.conf.get(ss.LOOKUP_TASKS), ss._await, []

    def waited(query, timeout_s):
        wait(query, timeout_s)
        held.append(spark.conf.get(ss.LOOKUP_TASKS))
    monkeypatch.setattr(ss, "_await", waited)
    history = ss.run_sentiment_backlog(spark, model, *(f"{scratch_dir}/{name}" for name in ("landing", "out", "ck")))
    assert history.count() == 1
    assert held == [str(spark.sparkContext.defaultParallelism)]
    assert spark.conf.get(ss.LOOKUP_TASKS) == before


def test_dedupe_state_has_two_partitions_for_each_core(spark, scratch_dir):
    land(spark, scratch_dir, 0, "f0", ['{"id":1,"text":"acme good"}'], T0)
    with ss._settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        ss.run_to_end(ss.start_dedupe(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    stored = [name for name in os.listdir(f"{scratch_dir}/ck/state/0") if name.isdigit()]
    assert len(stored) == 2 * spark.sparkContext.defaultParallelism


def test_cap_resets_per_batch(spark, model, scratch_dir):
    many = ['{"text":"acme good %d"}' % i for i in range(7)]
    land(spark, scratch_dir, 0, "f0", many, T0)
    land(spark, scratch_dir, 1, "f1", many, T0 + dt.timedelta(minutes=1))
    out = f"{scratch_dir}/out"
    ss.run_sentiment_stream(spark, model, f"{scratch_dir}/landing", out, f"{scratch_dir}/ck",
                            term="acme", cap=5)
    rows = ss.read_classified(spark, out).collect()
    per_batch = {}
    for r in rows:
        per_batch.setdefault(r.batch_id, []).append(r.line_id % 1000)
    assert {b: sorted(v) for b, v in per_batch.items()} == {0: [0, 1, 2, 3, 4], 1: [0, 1, 2, 3, 4]}


def test_stateful_streams_survive_restart(spark, model, scratch_dir):
    land(spark, scratch_dir, 0, "f0", ['{"id":1,"text":"acme good","created_at":"2031-01-05T08:00:01Z"}',
                                       '{"id":1,"text":"acme good","created_at":"2031-01-05T08:00:01Z"}',
                                       '{"id":2,"text":"acme bad","created_at":"2031-01-05T09:10:00Z"}'], T0)
    out, landing = f"{scratch_dir}/out", f"{scratch_dir}/landing"
    ss.run_to_end(ss.start_running_totals(spark, model, landing, out, f"{scratch_dir}/ck1", "acme"))
    ss.run_to_end(ss.start_dedupe(spark, landing, out, f"{scratch_dir}/ck2"))
    land(spark, scratch_dir, 1, "f1", ['{"id":1,"text":"acme good","created_at":"2031-01-05T08:00:01Z"}',
                                       '{"id":3,"text":"acme bad","created_at":"2031-01-04T23:59:59Z"}'],
         T0 + dt.timedelta(hours=1))
    ss.run_to_end(ss.start_running_totals(spark, model, landing, out, f"{scratch_dir}/ck1", "acme"))
    ss.run_to_end(ss.start_dedupe(spark, landing, out, f"{scratch_dir}/ck2"))
    ss.run_to_end(ss.start_hourly_counts(spark, model, landing, out, f"{scratch_dir}/ck3", "acme"))
    totals = {r.label: r.n for r in spark.read.parquet(f"{out}/totals").collect()}
    assert totals == {"1": 3, "0": 2}
    firsts = sorted((r.post_id, r.line_id, int(r.batch_id))
                    for r in spark.read.parquet(f"{out}/first_deliveries").collect())
    assert firsts == [(1, 0, 0), (2, 2, 0), (3, 1001, 1)]
    hourly = sorted((r.window_start.hour, r.label, r.n) for r in spark.read.parquet(f"{out}/hourly").collect())
    assert hourly == [(8, "1", 3), (9, "0", 1), (23, "0", 1)]


def test_intervals_take_what_landed_meanwhile(spark, model, scratch_dir):
    out, checkpoint, landing = f"{scratch_dir}/out", f"{scratch_dir}/ck", f"{scratch_dir}/landing"
    deliveries = [FILE0, FILE1, FILE2, FILE0, FILE1]
    land(spark, scratch_dir, 0, "f0", deliveries[0], T0)
    for numbers in [(1, 2), (3,)], [(4,)]:
        query = ss.start_timed_sentiment_stream(spark, model, landing, out, checkpoint, seconds=1, term="acme")
        ss.process_landed(query, timeout_s=120)
        for group in numbers:
            for i in group:
                land(spark, scratch_dir, i, f"f{i}", deliveries[i], T0 + dt.timedelta(minutes=i))
            ss.process_landed(query, timeout_s=120)
        # The second run goes on where the first one was stopped.
        ss.finish_landed(query, timeout_s=120)
    rows = ss.read_interval_history(spark, out, seconds=1).orderBy("interval_start").collect()
    assert len(rows) >= 4
    assert sum((r.batch_ids for r in rows), []) == [0, 1, 2, 3, 4]
    per_delivery = [{"0": 1, "1": 2}, {}, {"0": 1}, {"0": 1, "1": 2}, {}]
    for row in rows:
        want = {}
        for i in row.batch_ids:
            for label, n in per_delivery[i].items():
                want[label] = want.get(label, 0) + n
        assert [tuple(c) for c in row.counts] == sorted(want.items())
        assert row.interval_start.microsecond == 0
    entries = ss._history_entries(spark, out).collect()
    assert sum(d.n for e in entries for d in e.dropped if d.reason == "empty") == 2


def test_time_limit_stops_the_stream(spark, model, scratch_dir):
    land(spark, scratch_dir, 0, "f0", FILE0, T0)
    query = ss.start_timed_sentiment_stream(spark, model, f"{scratch_dir}/landing", f"{scratch_dir}/out",
                                            f"{scratch_dir}/ck", seconds=3600, term="acme")
    deadline = time.monotonic() + 60
    while query.lastProgress is None and time.monotonic() < deadline:
        time.sleep(0.2)
    land(spark, scratch_dir, 1, "f1", FILE0, T0)
    with pytest.raises(TimeoutError):
        ss.finish_landed(query, timeout_s=2)
    assert not query.isActive
    assert ss.read_history(spark, f"{scratch_dir}/out").count() == 1


def test_drift_of_a_shifted_feed(spark):
    history = spark.createDataFrame(
        [(0, T0, [("0", 1), ("1", 3)]), (1, T0, [("0", 5)]), (2, T0, [])],
        "batch_id long, landed_at timestamp, counts array<struct<label: string, n: bigint>>")
    corpus_counts = spark.createDataFrame([("1", 75), ("0", 25)], "label string, n long")
    drift = {(r.batch_id, r.label): (r.n, r.batch_share, r.corpus_share, r.drift)
             for r in ss.label_drift(history, corpus_counts).collect()}
    assert drift == {(0, "0"): (1, 0.25, 0.25, 0.0), (0, "1"): (3, 0.75, 0.75, 0.0),
                     (1, "0"): (5, 1.0, 0.25, 0.75), (1, "1"): (0, 0.0, 0.75, -0.75)}
    assert ss.label_drift(history, corpus_counts.limit(0)).count() == 0

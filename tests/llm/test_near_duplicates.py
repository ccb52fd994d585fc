"""Near-duplicate classes against all pairs, on texts made up for each case."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from sparkwell.llm import near_duplicates
from sparkwell.llm.words import word_hashes

SCHEMA = "doc_id long, text string, _input string, _row long, _words long, _class long"


def changed(words, share, rng):
    words = list(words)
    for at in rng.sample(range(len(words)), round(share * len(words))):
        words[at] = f"x{rng.randrange(10**6)}"
    return words


def made_up(n, rng):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def classes(spark, texts):
    rows = [(i, " ".join(words), "kept", 7, 8, 9) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs, {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}


def test_most_pairs_that_are_nine_tenths_alike_are_found(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(200):
        words = made_up(200, rng)
        texts += [words, changed(words, 0.1, rng)]
    _, found = classes(spark, texts)
    assert sum(found[i] == found[i + 1] for i in range(0, 400, 2)) >= 0.9 * 200


def test_copies_among_texts_with_a_common_passage_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    passage = made_up(100, rng)
    texts = []
    for _ in range(60):
        words = passage + made_up(100, rng)
        texts += [words, changed(words, 0.03, rng), changed(words, 0.03, rng)]
    docs, found = classes(spark, texts)
    hashes = [word_hashes(" ".join(words)) for words in texts]
    wanted = np.arange(len(texts))
    for i, a in enumerate(hashes):
        for j, b in enumerate(hashes[:i]):
            if near_duplicates.edit_similarity(a, b):
                wanted[wanted == wanted[i]] = wanted[j]
    assert len(set(wanted)) == 60
    assert [found[i] for i in range(len(texts))] == wanted.tolist()
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(
        (i, " ".join(texts[i]), "kept", 7, 8, 9) for i in range(0, len(texts), 3))


def test_rows_are_picked_without_moving_the_table(spark):
    table = spark.range(100_000, numPartitions=3).select(F.monotonically_increasing_id().alias("_row"), "id")
    chosen = table.where("id % 7 = 0 or id between 40000 and 50000")
    rows = chosen.select("_row")
    picked = near_duplicates._with_rows(table, rows)
    assert sorted(picked.collect()) == sorted(chosen.collect())
    others = near_duplicates._with_rows(table, rows, among=False)
    assert sorted(others.collect()) == sorted(table.exceptAll(chosen).collect())
    assert near_duplicates._with_rows(table, rows.limit(0), among=False).count() == 100_000
    # A shuffle of the table would have its other column in it.
    shuffled = spark.range(10).select(F.col("id").alias("_row"), F.lit("text").alias("text"))
    plan = near_duplicates._with_rows(shuffled, rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_members_are_dealt_out_once_to_meet_the_head_of_their_bucket(spark, scratch_dir):
    rows = [(3, [1, 2]), (5, [2, 4]), (4, [1, 2]), (9, [7]), (8, None)]
    spark.createDataFrame(rows, "_node long, _keys array<long>").write.parquet(f"{scratch_dir}/members")
    members = spark.read.parquet(f"{scratch_dir}/members")
    met = near_duplicates._meetings(members)
    assert sorted(map(tuple, met.collect())) == [(4, 3), (5, 3)]
    assert "ReusedExchange" in met._jdf.queryExecution().executedPlan().toString()


def test_only_the_texts_of_a_comparison_are_moved(spark, capsys):
    texts = spark.range(1000, numPartitions=3).select(
        F.monotonically_increasing_id().alias("_row"), F.col("id").alias("_node"), F.concat(F.lit("text "), "id").alias("_text"))
    chosen = texts.where("_node % 9 = 0").drop("_row")
    picked = near_duplicates._texts_of(texts, chosen.select("_node").union(chosen.select("_node")))
    assert sorted(picked.collect()) == sorted(chosen.collect())
    capsys.readouterr()
    picked.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any("_text" in columns for columns in moved)

"""Columns of the input that are called like columns the operators work with."""

from pyspark.sql import functions as F

from sparkwell.llm import mixing, quality, sharding

NAMES = ["n_words", "kept", "n_capitals", "symbols_per_word", "_lang", "_words", "_row", "_tokens", "_features", "_found",
         "_number", "_posterior", "_old", "_size", "_input2", "_copy"]
TEXT = " ".join(f"word{i}" for i in range(80))


def named(spark, count=30):
    rows = [(i, f"{TEXT} {i % 7}", "en", "web") for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in NAMES])


def unchanged(found, docs):
    rows = found.select(*docs.columns).collect()
    return bool(rows) and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in NAMES)


def test_columns_come_back_unchanged(spark):
    docs = named(spark)
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and unchanged(good, docs)
    labelled = docs.select("doc_id", F.lit("good").alias("domain"))
    mixed = mixing.mix(docs, labelled, {"good": 1.0})
    assert mixed.columns == docs.columns and unchanged(mixed, docs)
    dealt = sharding.reshard(docs, F.lit(0), 1, [1.0, 1.0])
    assert dealt.columns == [*docs.columns, "old_shard", "shard", "slot"] and unchanged(dealt, docs)
    judged = quality.judge(docs)
    assert {r.n_words for r in judged.collect()} == {81}
    assert judged.columns == [c for c in docs.columns if c not in ("n_words", "kept")] + quality.VERDICT


def test_many_null_texts_are_dealt_to_all_shards(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    dealt = sharding.reshard(docs, F.lit(0), 1, [1.0] * 4)
    counts = {r.shard: (r["n"], r.last) for r in dealt.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()}
    assert len(counts) == 4 and all(last == n - 1 for n, last in counts.values())
    assert max(n for n, _ in counts.values()) < 1.2 * min(n for n, _ in counts.values())

"""Operators over documents, on small rows made up for each case."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sparkwell.llm import decontaminate, language, licenses, mixing, near_duplicates, quality, sharding
from sparkwell.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, _key string, shard string"


def made_up(n, seed=1, vocabulary=2000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, rows):
    """Rows (doc_id, text) with clashing extra columns, null languages and null sources."""
    return spark.createDataFrame([(i, t, None if (i or 0) % 3 else "en", None, "k", "s") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, "  \n \t"), (None, "one word"), (4, "word"), (4, "word"), (5, "é ß 漢字 🙂"),
       (6, made_up(60_000)), (7, "### $$$ |||")]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", " ", "\n", "#", "é "]) for _ in range(rng.randrange(80))) for _ in range(80)]
    rows = quality.judge(documents(spark, [*enumerate(texts), *ODD])).collect()
    assert len(rows) == len(texts) + len(ODD)
    for row in rows:
        assert tuple(row[c] for c in quality.COUNTS) == counted(row.text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept) and row._key == "k"


def test_quality_limits_follow_the_group(spark):
    plain = [(i, made_up(80, i)) for i in range(60)]
    signs = [(100, " ".join(f"{w}###" for w in made_up(80, 100).split()))]
    kept = {r.doc_id for r in quality.keep_good(documents(spark, plain + signs)).collect()}
    assert kept == {i for i, _ in plain}
    assert quality.keep_good(documents(spark, [])).count() == 0


def test_a_source_full_of_junk_does_not_set_its_own_limit(spark):
    # Made-up counts: a third of the large source's documents have 0.3 to 3 symbols a word.
    rows = [("en", f"s{k}", 0.01 * (i % 5)) for k in range(3) for i in range(250)]
    rows += [("en", "hot", 0.3 + 2.7 * (i % 100) / 100 if i % 3 == 0 else 0.01) for i in range(3000)]
    counted = spark.createDataFrame(rows, "lang string, source string, symbols_per_word double")
    counted = counted.withColumns({m: F.lit(0.1) for m in quality.MEASURES if m != "symbols_per_word"})
    limits = {r._source: r._max_symbols_per_word for r in quality.upper_limits(counted).collect()}
    assert len(limits) == 4 and all(0.25 <= limit < 0.35 for limit in limits.values())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_alignment_is_exact():
    rng = random.Random(5)
    for _ in range(200):
        a = [rng.randrange(30) for _ in range(rng.randrange(1, 50))]
        b = list(a)
        for _ in range(rng.randrange(8)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randrange(2)] = [rng.randrange(30)] * rng.randrange(2)
        similarity = 1 - distance(a, b) / max(len(a), len(b))
        wanted = similarity if similarity >= 0.8 - 1e-9 else 0
        found = near_duplicates.edit_similarity(np.array(a, np.uint64), np.array(b, np.uint64))
        assert found == pytest.approx(wanted)


def test_near_duplicates_form_classes(spark):
    base = made_up(200, 9).split()
    near = list(base)
    near[50] = "changed"
    longer = [*near, "more", "words"]
    rows = [(20, " ".join(base)), (11, " ".join(near)), (12, " ".join(longer)), (13, " ".join(base).upper()),
            (14, made_up(200, 10)), *ODD]
    found = near_duplicates.duplicate_classes(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    classes = {r.doc_id: r.class_id for r in found}
    assert {classes[i] for i in (20, 11, 12, 13)} == {11}
    assert classes[14] == 14 and classes[1] == 1 and classes[4] == 4
    kept = [r.doc_id for r in near_duplicates.keep_one(documents(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([1, 2, 3, None, 4, 5, 6, 7, 11, 14], key=str)
    assert near_duplicates.duplicate_classes(documents(spark, [])).count() == 0


def test_benchmark_items_are_found_and_clean_documents_kept(spark):
    items = [(i, made_up(n, 30 + i)) for i, n in enumerate((12, 30, 57))]
    edited = items[2][1].split()
    edited[0] = "changed"
    rows = [(20, f"{made_up(90, 40)} {items[0][1].upper()}, {made_up(9, 41)}"), (21, items[1][1]),
            (22, f"{made_up(50, 42)}\n{' '.join(edited)} end"), (23, made_up(100, 43)),
            (24, " ".join(items[1][1].split()[:12])), *ODD]
    benchmark = spark.createDataFrame([*items, (8, None), (9, ""), (10, "word")], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.leaked_item) for r in found} == {(20, 0), (21, 1), (22, 2)}
    assert {r.doc_id: r.first_word for r in found}[20] == 90
    kept = decontaminate.drop_leaking(documents(spark, rows), benchmark)
    assert kept.count() == len(rows) - 3
    assert decontaminate.drop_leaking(documents(spark, rows), benchmark.limit(0)).count() == len(rows)


def test_edited_copies_of_repeated_items_are_found():
    item = made_up(55, 60)
    edited = item.split()
    edited[27] = "changed"
    text = f"{made_up(80, 61)} {' '.join(edited)} {made_up(80, 62)}"
    found = decontaminate.ItemIndex.build([item, made_up(40, 63), item]).search(text)
    assert [i for i, *_ in found] == [0, 2]
    assert all(similarity == pytest.approx(46 / 56) and first == 80 for _, similarity, first, _ in found)


def test_leaks_do_not_depend_on_the_size_of_blocks(monkeypatch):
    shared = made_up(40, 64)
    items = [f"{shared} {made_up(15, 70 + i)}" for i in range(6)]
    edited = items[4].split()
    edited[50] = "changed"
    text = f"{made_up(50, 65)} {' '.join(edited)} {made_up(50, 66)}"
    whole = decontaminate.ItemIndex.build(items).search(text)
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 2)
    assert whole and decontaminate.ItemIndex.build(items).search(text) == whole


def test_mixture_meets_its_targets(spark):
    rows = [(i, made_up(60, i, 300) + (" bad awful" if i % 4 == 0 else "")) for i in range(10, 210)]
    docs = documents(spark, rows + ODD)
    labelled = spark.createDataFrame([(i, "poor" if i % 4 == 0 else "good") for i, _ in rows[:120]],
                                     "doc_id long, domain string")
    rated = mixing.document_rates(docs, labelled, {"good": 0.9, "poor": 0.1}).toPandas()
    assert len(rated) == len(rows) + len(ODD) and (rated["rate"] >= 0).all()
    totals = [(rated.n_tokens * rated.rate * rated[f"p_{d}"]).sum() for d in ("good", "poor")]
    assert totals[0] / sum(totals) == pytest.approx(0.9, abs=0.01)
    assert mixing.mix(docs.limit(0), labelled, {"good": 0.9, "poor": 0.1}).columns == docs.columns
    unlabelled = mixing.mix(docs, labelled.limit(0), {"good": 0.5, "poor": 0.5})
    assert unlabelled.count() == docs.count()


def test_small_shares_are_met_though_many_rates_stop_at_zero(spark):
    rng = np.random.default_rng(3)
    posterior = np.concatenate([rng.dirichlet([8, 1, 0.5], 300), rng.dirichlet([0.3, 4, 0.3], 100),
                                rng.dirichlet([1, 2, 8], 60)])
    posterior[::9] = [1, 0, 0]
    tokens = rng.integers(20, 400, len(posterior))
    table = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(tokens, posterior)],
                                  "_tokens long, _posterior array<double>")
    targets = {"good": 0.98, "poor": 0.01, "toxic": 0.01}
    rated = table.withColumn("rate", mixing.fitted_rate(table, targets)).toPandas()
    assert (rated["rate"] >= 0).all() and (rated["rate"] == 0).any()
    totals = np.stack(rated["_posterior"]).T @ (rated["_tokens"] * rated["rate"])
    assert totals / totals.sum() == pytest.approx(np.array(list(targets.values())), abs=0.004)


def test_mixture_leaves_out_domains_without_labelled_documents(spark):
    rows = [(i, made_up(60, i, 300) + (" bad awful" if i % 4 == 0 else "")) for i in range(10, 210)]
    labelled = spark.createDataFrame([(i, "toxic" if i % 4 == 0 else "good") for i, _ in rows],
                                     "doc_id long, domain string")
    targets = {"good": 0.9, "poor": 0.05, "toxic": 0.05}
    rated = mixing.document_rates(documents(spark, rows), labelled, targets).toPandas()
    assert (rated.p_poor == 0).all()
    totals = [(rated.n_tokens * rated.rate * rated[f"p_{d}"]).sum() for d in ("good", "toxic")]
    assert totals[0] / sum(totals) == pytest.approx(0.9 / 0.95, abs=0.005)
    assert rated.rate[rated.doc_id % 4 != 0].between(0.9, 1.2).all()


def test_two_domains_are_mixed_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    rows = [(i, made_up(20, i, 300) + (" bad awful" if i % 4 == 0 else "")) for i in range(100)]
    labelled = spark.createDataFrame([(i, "toxic" if i % 4 == 0 else "good") for i, _ in rows],
                                     "doc_id long, domain string")
    rated = mixing.document_rates(documents(spark, rows), labelled, {"good": 0.9, "toxic": 0.1})
    assert seen.get == {"n": 3} and rated.count() == 100


def test_rates_equal_a_plain_projected_gradient(spark):
    rng = np.random.default_rng(4)
    posterior = rng.dirichlet([1, 1], 40)
    tokens = rng.integers(1, 50, 40).astype(float)
    table = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(tokens, posterior)],
                                  "_tokens long, _posterior array<double>")
    found = table.select(mixing.fitted_rate(table, {"a": 0.7, "b": 0.3}, 1e-6)).toPandas().iloc[:, 0]
    weighted = posterior * tokens[:, None]
    scale = np.linalg.inv(posterior.T @ weighted)
    wanted = weighted.sum(axis=0)[0] / 0.7 * np.array([0.7, 0.3])
    rate = np.ones(40)
    for _ in range(5000):
        rate = np.maximum(0, rate - posterior @ scale @ (rate @ weighted - wanted))
    assert found.to_numpy() == pytest.approx(rate, abs=1e-3)
    assert found @ weighted == pytest.approx(wanted, rel=1e-4)


def test_mixture_that_cannot_be_met_raises(spark):
    table = spark.createDataFrame([(100, [0.8, 0.2]), (50, [0.6, 0.4])], "_tokens long, _posterior array<double>")
    with pytest.raises(ValueError, match="No rates reach"):
        mixing.fitted_rate(table, {"good": 0.99, "poor": 0.01})


def test_transfers_move_the_fewest_bytes():
    flow = sharding.transfers([60, 30, 10], [25, 25, 25, 25])
    assert flow.sum(axis=1).tolist() == [60, 30, 10] and flow.sum(axis=0).tolist() == [25] * 4
    assert np.trace(flow) == 25 + 25 + 10
    # The cheap place of the second shard has to be left to the first.
    cost = np.array([[1.0, 9.0], [1.0, 2.0]])
    assert sharding.transfers([5, 5], [5, 5], cost).tolist() == [[5, 0], [0, 5]]


def test_shards_are_even_and_slots_have_no_gaps(spark, scratch_dir):
    rows = [(i, made_up(20 + i % 30, i)) for i in range(10, 600)] + [(i, "same text") for i in range(600, 640)]
    docs = documents(spark, rows + [r for r in ODD if r[0] != 6])
    placed = sharding.reshard(docs, F.pmod(F.xxhash64("text"), F.lit(3)), 3, [1, 1, 1, 1])
    table = placed.withColumn("size", sharding.text_bytes("text")).toPandas()
    assert len(table) == docs.count()
    sizes = table.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.02 * sizes.min()
    for _, slots in table.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert table[table.text == "same text"].shard.nunique() == 1
    changed = sharding.write_changed(placed, f"{scratch_dir}/changed")
    assert changed == [0, 1, 2, 3]
    assert spark.read.parquet(f"{scratch_dir}/changed").count() == len(table)
    assert sharding.reshard(docs.limit(0), F.lit(0), 1, [1, 1]).count() == 0


def test_licenses_with_and_without_errors(spark):
    rows = [(20, "Text. Released under the\nMIT License. MIT  license"), (21, "éé Relesed under the MIT Licence!"),
            (22, "permit license plates"), (23, "The Apache-License, GNU General Public License"), *ODD]
    found = {r.doc_id: r for r in licenses.scan(documents(spark, rows)).collect()}
    first = found[20]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (8, 2, 4, 6)
    assert first.base_labels == first.labels == "mit"
    typed = found[21]
    assert (typed.base_labels, typed.labels) == ("", "mit") and 0.9 < typed.score < 1
    assert typed.text[typed.spans[0].start:typed.spans[0].end] == "Relesed under the MIT Licence"
    assert found[22].labels == "" and found[22].first_word is None and found[23].base_labels == "apache,gpl"
    assert (found[1].n_words, found[1].labels, found[1].score) == (0, "", 0)


def test_errors_do_not_turn_one_license_into_another():
    scanner = licenses.Scanner()
    labels = {
        "released under the MPL license": "", "Licensed under CC BY-ND 4.0": "cc-by-nd",
        "Licenced under CC BY-NC 4.0": "cc-by-nc", "all rights deserved": "", "All right reserved.": "all-rights-reserved",
        "Permision is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "under the Eclipse Public Licence": "epl"}
    assert {text: scanner(text)[5] for text in labels} == labels


def test_language_of_unseen_texts(spark):
    # Two made-up languages with syllables of their own.
    def speak(syllables, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(40))
    kinds = {"aa": ["tha", "ing", "wor", "eth"], "bb": ["ção", "mente", "lho", "ado"]}
    rows = [(i, speak(kinds[name], i), name) for i in range(60) for name in kinds]  # ids repeat
    learned = language.learn(spark.createDataFrame(
        [*rows, (1, None, "aa"), (None, "x", "aa"), (3, "text", None)], "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([(speak(kinds[name], i), name, "clash") for i in range(100, 150) for name in kinds],
                                   "text string, real string, score string")
    assert all(r.lang_pred == r.real for r in language.identify(unseen, learned).collect())
    odd = {r.doc_id: r for r in language.identify(documents(spark, ODD), learned).collect()}
    assert odd[1].lang_pred == odd[2].lang_pred == odd[7].lang_pred == "und" and odd[4].lang_pred in kinds


def test_word_hashes_follow_the_words():
    a, b = word_hashes("Ab-cd, ÉF ab"), word_hashes("ab cd éf")
    assert len(a) == 4 and a[0] == a[3] and (a[:3] == b).all() and len(word_hashes(None)) == 0

import math

import pytest
from pyspark.sql import functions as F
from pyspark.ml.feature import StopWordsRemover

from sparkwell.functions.text import mark_negation, tokenize
from sparkwell.models import sentiment
from sparkwell.plans import corpus
from tests import textref
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    docs = sorted(tuple(r) for r in corpus._docs(spark, data_dir).collect())
    stops = corpus.stop_terms(spark, data_dir)
    return data_dir, docs, stops


def test_documents_match_sql(spark, case):
    data_dir, _, _ = case
    assert_same(corpus._docs(spark, data_dir), duck(data_dir), corpus.CORPUS_CLEAN_SQL)
    assert_same(corpus.corpus_quarantine_summary(spark, data_dir), duck(data_dir),
                corpus.CORPUS_QUARANTINE_SUMMARY_SQL)
    assert_same(corpus.corpus_label_counts(spark, data_dir), duck(data_dir),
                corpus.CORPUS_LABEL_COUNTS_SQL)
    assert_same(corpus.corpus_training_prefix(spark, data_dir), duck(data_dir),
                corpus.CORPUS_TRAINING_PREFIX_SQL)


def test_text_stages_match_python(spark, case):
    data_dir, docs, stops = case
    by_key = {(p, l): t for p, l, t in docs}
    for name, fn, ref in [
        ("stripped", corpus.text_strip, textref.strip),
        ("cleaned", corpus.text_remove_punctuation, textref.cleaned),
        ("tokens", corpus.text_tokenize, textref.tokens),
        ("marked", corpus.text_mark_negation, lambda s: textref.mark(textref.tokens(s))),
        ("kept", corpus.text_remove_stop_words, lambda s: textref.kept(textref.tokens(s), stops)),
    ]:
        rows = fn(spark, data_dir).collect()
        assert len(rows) == len(docs)
        for r in rows:
            assert r[name] == ref(by_key[(r.post_id, r.label)]), (name, r.post_id)


def test_vocabulary_and_frequencies(spark, case):
    data_dir, docs, stops = case
    want = textref.vocabulary(docs, stops, 200)
    got = corpus.top_vocabulary(spark, data_dir).orderBy("rank").collect()
    assert [(r.term, r.frequency) for r in got] == want
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    freq = {r.term: r.frequency for r in corpus.term_frequencies(spark, data_dir).collect()}
    assert sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:200] == want


def test_presence_features(spark, case):
    data_dir, docs, stops = case
    vocab = [t for t, _ in textref.vocabulary(docs, stops, 200)]
    rank = {t: i + 1 for i, t in enumerate(vocab)}
    by_key = {(p, l): t for p, l, t in docs}
    for r in corpus.presence_features(spark, data_dir).collect():
        toks = set(textref.tokens(by_key[(r.post_id, r.label)]))
        assert r.present == sorted(rank[t] for t in toks if t in rank)


@pytest.mark.parametrize("negation", [False, True])
def test_model_fit_matches_python(spark, case, negation):
    data_dir, docs, stops = case
    feats, prior, p = textref.fit(docs, stops, 200, negation)
    fn = corpus.sentiment_model_fit_negation if negation else corpus.sentiment_model_fit
    rows = fn(spark, data_dir).collect()
    assert len(rows) == len(prior) * len(feats)
    for r in rows:
        assert r.prior == prior[r.label]
        assert r.p_present == p[(r.label, r.term)]


def test_classify_corpus_matches_python(spark, case):
    data_dir, docs, stops = case
    model = textref.fit(docs, stops)
    rows = corpus.sentiment_classify_corpus(spark, data_dir).collect()
    assert len(rows) == len(docs)
    by_key = {(p, l): t for p, l, t in docs}
    for r in rows:
        p_pos, label = textref.classify(model, textref.tokens(by_key[(r.post_id, r.label)]))
        assert math.isclose(r.p_positive, p_pos, rel_tol=1e-9, abs_tol=1e-12)
        assert r.predicted == label


def test_holdout_confusion(spark, case):
    data_dir, docs, stops = case
    train = [d for d in docs if d[0] % 10 != 0]
    held = [d for d in docs if d[0] % 10 == 0]
    model = textref.fit(train, stops)
    want = {}
    for _, label, text in held:
        key = (label, textref.classify(model, textref.tokens(text))[1])
        want[key] = want.get(key, 0) + 1
    got = {(r.actual, r.predicted): r.n for r in corpus.sentiment_holdout_confusion(spark, data_dir).collect()}
    assert got == want


def test_train_prefix(spark, case):
    data_dir, docs, stops = case
    feats, prior, p = textref.fit(sorted(docs)[:10000], stops)
    rows = corpus.sentiment_train_prefix(spark, data_dir).collect()
    assert len(rows) == len(prior) * len(feats)
    for r in rows:
        assert r.prior == prior[r.label] and r.p_present == p[(r.label, r.term)]


def test_probe_sentences(spark, case):
    data_dir, docs, stops = case
    model = textref.fit(docs, stops)
    rows = sorted(corpus.sentiment_probe_sentences(spark, data_dir).collect())
    assert [r.probe for r in rows] == [1, 2, 3]
    for r in rows:
        p_pos, label = textref.classify(model, r.text.split(" "))
        assert math.isclose(r.p_positive, p_pos, rel_tol=1e-9) and r.predicted == label


def test_approx_top_terms_guarantees(spark, case):
    data_dir, docs, stops = case
    from collections import Counter
    freq = Counter()
    for _, _, text in docs:
        freq.update(textref.kept(textref.tokens(text), stops))
    total = sum(freq.values())
    got = {r.term: r.frequency_estimate for r in corpus.approx_top_terms(spark, data_dir).collect()}
    for term, f in freq.items():
        if f >= 0.005 * total:
            assert term in got
    for term, est in got.items():
        assert freq[term] >= 0.004 * total
        assert abs(est - freq[term]) <= 0.001 * total


def test_small_corpus_posteriors(spark):
    # Made-up labelled posts; the second text is cut at its first comma.
    rows = [(1, "1", "Good day!"), (2, "1", '"good'), (3, "0", "This is not good"),
            (4, "0", "bad  day"), (5, "0", "I don't like it. Never again")]
    docs = spark.createDataFrame(rows, "post_id long, label string, text string")
    stops = StopWordsRemover.loadDefaultStopWords("english")
    staged = corpus.with_text_stages(docs, stops)
    vocab = sentiment.top_vocabulary(sentiment.term_frequencies(staged)).orderBy("rank").collect()
    assert [(r.term, r.frequency) for r in vocab] == [
        ("day", 2), ("good", 2), ("", 1), ("bad", 1), ("dont", 1),
        ("good_NEG", 1), ("like_NEG", 1), ("never_NEG", 1)]
    model = corpus.fit_sentiment(staged)
    probes = spark.createDataFrame([(p,) for p in corpus.PROBES], "text string")
    t = tokenize("text")
    got = probes.select(model.p_positive(t).alias("p"), model.predicted(t).alias("y")).collect()
    want = [(1024 / 9529, "0"), (1024 / 2725, "0"), (5120 / 6821, "1")]
    for g, (p, y) in zip(got, want):
        assert math.isclose(g.p, p, rel_tol=1e-12) and g.y == y


def test_negation_marking_edges(spark):
    rows = [(["a", "not", "b", "no", ""],), (["x", "y"],), ([],), (["never"],), (["ain't", "z"],)]
    df = spark.createDataFrame(rows, "t array<string>")
    got = [r[0] for r in df.select(mark_negation("t")).collect()]
    assert got == [["a", "not", "b_NEG", "no_NEG", "_NEG"], ["x", "y"], [], ["never"], ["ain't", "z_NEG"]]


def test_strip_and_punctuation_match_sql(spark, case):
    data_dir, _, _ = case
    assert_same(corpus.text_strip(spark, data_dir), duck(data_dir), corpus.TEXT_STRIP_SQL)
    assert_same(corpus.text_remove_punctuation(spark, data_dir), duck(data_dir),
                corpus.TEXT_REMOVE_PUNCTUATION_SQL)


def test_string_negation_marking_equals_array_form(spark):
    from sparkwell.functions.text import mark_negation, mark_negation_text
    # Made-up normalised texts covering negators at the start, middle and end,
    # empty tokens, n't inside a token, prefixes of negators and inner tabs.
    texts = ["not a  b", "a b", "", " ", "never", "x neverland no", "i didn't go", "a\\tnot b",
             "nothing  ", "none of it nowhere", "noone", "a aint", "cant\\nstop here", "no"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(mark_negation_text("s").alias("m"),
                     mark_negation(F.split("s", " ", -1)).alias("a")).collect()
    for t, r in zip(texts, rows):
        assert r.m == r.a == textref.mark(t.split(" ")), t


def test_stored_documents_are_tokenised_on_all_cores(spark, sf_small, monkeypatch):
    fit, tasks = corpus.fit_sentiment, []

    def counted(staged, **options):
        tasks.append(staged.rdd.getNumPartitions())
        return fit(staged, **options)
    monkeypatch.setattr(corpus, "fit_sentiment", counted)
    corpus.fitted_model(spark, sf_small)
    assert tasks[0] >= spark.sparkContext.defaultParallelism


def test_present_terms_keep_the_order_of_the_text(spark):
    from sparkwell.models.sentiment import present_terms
    # Made-up tokens.
    tokens = spark.createDataFrame([(["b", "x", "a", "", "b"],), ([],), (None,)], "t array<string>")
    many = [f"term{i}" for i in range(20)] + ["a", "", "b"]
    for terms, want in (many, [["b", "a", ""], [], None]), (["a"], [["a"], [], None]), ([], [[], [], None]):
        present = tokens.select(present_terms(F.col("t"), terms).alias("p"))
        assert [r.p for r in present.collect()] == want
        assert "array_intersect" not in present._jdf.queryExecution().toString()

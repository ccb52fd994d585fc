"""Restored words and toxicity scores. All texts, also the rude and disguised ones, are made up for the test."""

import itertools
import random

import pytest

from sparkwell.llm import toxicity

CLEAN = "the river runs past green hills and people walk along its quiet banks in spring while birds sing above".split()
RUDE = ["idiot", "moron", "worthless", "scum"]
DISGUISES = {"idiot": ["1d10t", "i d i o t", "idiooooot", "i.d.i.o.t", "id!ot"], "moron": ["m0r0n", "M O R O N", "moroooon"],
             "worthless": ["w0rthl3ss", "worthle$$"], "scum": ["$cum", "scuuum", "s c u m"]}


def made_up_texts(count, seed):
    draw = random.Random(seed)
    for number in range(count):
        words = draw.choices(CLEAN, k=30)
        toxic = int(number % 4 == 0)
        if toxic:
            words[draw.randrange(30)] = draw.choice(RUDE)
        yield number, " ".join(words), toxic


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(list(made_up_texts(600, 1)), "doc_id long, text string, toxic int")
    return toxicity.learn(docs, docs)


def test_disguised_words_are_restored_and_score_alike(model):
    restore, score = toxicity.Restorer(model.letters), model.scorer()
    for word, disguises in DISGUISES.items():
        for disguise in disguises:
            restored = restore(f"people walk, {disguise}! past hills")
            assert restored.split()[2].startswith(word), disguise
            assert score(restored) > 0.5
    for text in ("People walk past 12 green hills.", "a b", "", None, "$$$ ### 100% !!", "\ud800 x"):
        assert score(restore(text)) < 0.3
    assert restore("The river, runs").split() == ["the", "river", "runs"]
    assert len(restore("a " * 50_000 + "x1y" * 50_000)) > 0


def test_decoding_equals_trying_every_reading(model):
    restore = toxicity.Restorer(model.letters)

    def chance(letters, cost):
        classes = [0, 0, *map(toxicity.letter_class, letters), 0]
        return cost + sum(model.letters[a][b][c] for a, b, c in zip(classes, classes[1:], classes[2:]))

    for stretch, spaced in [("1d10t", False), ("s.c.u.m", True), ("m00rrron", False), ("$1llly", False)]:
        steps = [toxicity._readings(run[0], len(run), spaced)
                 for run in ("".join(g) for _, g in itertools.groupby(stretch))]
        best = max((chance("".join(r for r, _ in path), sum(c for _, c in path)), "".join(r for r, _ in path))
                   for path in itertools.product(*steps))
        assert restore.decode(stretch, spaced) == best[1].strip()


def test_unseen_documents(spark, model):
    rows = [(i, text, toxic, "clash", 1) for i, text, toxic in made_up_texts(200, 2)]
    rows += [(900, None, 0, "", 1), (901, "", 0, "", 1), (901, "", 0, "", 1), (None, "an 1d10t", 1, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, restored string, _judged int")
    judged = toxicity.judge(docs, model)
    assert judged.columns == ["doc_id", "text", "toxic", "_judged", "restored", "score"]
    found = judged.collect()
    assert len(found) == len(rows)
    assert sum((r.score >= 0.3) == r.toxic for r in found) / len(found) > 0.98
    assert toxicity.judge(docs.limit(0), model).count() == 0


def test_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "some text", 1), (2, "other text", None)], "doc_id long, text string, toxic int")
    for labelled, score in [(docs, 1.0), (docs.where("doc_id = 2"), 0.0), (docs.limit(0), 0.0)]:
        model = toxicity.learn(docs, labelled)
        assert {round(r.score, 6) for r in toxicity.judge(docs, model).collect()} == {score}

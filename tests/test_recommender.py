import datetime as dt
import math
import random

import pytest

from sparkwell.models import recommend


def test_top_items_break_ties_by_item(spark):
    # Made-up ratings in which two items are indistinguishable to the model.
    rows = [(u, i, 5.0) for u in range(1, 6) for i in (10, 20)] + [(u, 30, 1.0) for u in range(1, 6)]
    ratings_df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    model = recommend.fit_recommender(ratings_df, num_blocks=1)
    top = recommend.recommend_top_items(model, 1).collect()
    scores = {(r.user_id, r.item_id): r.score for r in recommend.recommend_top_items(model, 3).collect()}
    for r in top:
        if abs(scores[(r.user_id, 10)] - scores[(r.user_id, 20)]) == 0:
            assert r.item_id == 10
        else:
            assert r.score == max(scores[(r.user_id, 10)], scores[(r.user_id, 20)])


def test_top_items_equal_full_search_with_ties(spark):
    # Made-up factors of small whole numbers, so that scores are exact and many are equal.
    draw = random.Random(5)
    users = {u: [float(draw.randrange(-2, 3)) for _ in range(3)] for u in range(40)}
    items = {i: [float(draw.randrange(-3, 4)) for _ in range(3)] for i in range(100, 160)}
    items |= {i: [3.0, 3.0, 3.0] for i in range(200, 215)}
    user_table = spark.createDataFrame(list(users.items()), "user_id long, features array<float>")
    item_table = spark.createDataFrame(list(items.items()), "item_id long, features array<float>")
    want = []
    for user, vector in users.items():
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), item) for item, other in items.items())
        want += [(user, rank + 1, item, -score) for rank, (score, item) in enumerate(scores[:5])]
    for block in (4, 30, 4096):
        found = recommend.top_items(user_table, item_table, 5, block=block).collect()
        assert sorted(map(tuple, found)) == sorted(want)
    few = recommend.top_items(user_table.limit(1), item_table.where("item_id < 103"), 5).collect()
    assert sorted(r.rank for r in few) == [1, 2, 3]
    assert recommend.top_items(user_table, item_table.limit(0), 5).collect() == []


def test_item_blocks_reach_the_driver_once(spark, monkeypatch):
    # Made-up factors of equal length, so that no item can be left out.
    items = spark.range(100).selectExpr("id item_id", "array(float(1), float(if(id % 2 = 0, 1, -1))) features")
    users = spark.createDataFrame([(1, [1.0, 1.0])], "user_id long, features array<float>")
    rows, collect = [], type(items).collect
    monkeypatch.setattr(type(items), "collect", lambda self: rows.append(collect(self)) or rows[-1])
    top = recommend.top_items(users, items, 3, block=10)
    assert sum(len(r) for r in rows if r and "features" in r[0]) == 100
    assert [r.item_id for r in collect(top.orderBy("rank"))] == [0, 2, 4]

"""Collaborative filtering with alternating least squares (Spark ML ALS).

Fitting, factor export, pair scoring and top-k recommendation. Pair scores are
computed as a dot product over two equi-joins with the factor tables, so
anonymous or unknown users and items simply find no factor and score NaN.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwell.session import scratch_dir

#: Session setting for the number of factor blocks, and its default.
BLOCKS_SETTING, DEFAULT_BLOCKS = "spark.sparkwell.factorBlocks", 16


def fit_recommender(ratings: DataFrame, rank: int = 10, max_iter: int = 5,
                    reg_param: float = 0.1, seed: int = 42, user: str = "user_id",
                    item: str = "item_id", rating: str = "rating",
                    num_blocks: int | None = None) -> ALSModel:
    """Explicit-feedback ALS with signed factors and a fixed seed.

    Each user's and item's penalty is scaled by its number of ratings
    (Spark's weighted-lambda regularisation). Ids must fit in 32 bits.
    User and item factors are split into ``num_blocks`` blocks each, by default the
    deployment's setting ``spark.sparkwell.factorBlocks`` or 16. The split decides where the
    random start values fall, so it does not follow the session's core count: with one
    setting, the same ratings give the same factors. Set it to at least the number of cores.
    """
    if num_blocks is None:
        num_blocks = int(ratings.sparkSession.conf.get(BLOCKS_SETTING, str(DEFAULT_BLOCKS)))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
              userCol=user, itemCol=item, ratingCol=rating, implicitPrefs=False,
              nonnegative=False, coldStartStrategy="nan",
              numUserBlocks=num_blocks, numItemBlocks=num_blocks)
    return als.fit(ratings.select(user, item, rating))


def user_factors(model: ALSModel, user: str = "user_id") -> DataFrame:
    return model.userFactors.select(F.col("id").cast("bigint").alias(user), "features")


def item_factors(model: ALSModel, item: str = "item_id") -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias(item), "features")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, in float."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("float"),
                       lambda acc, x: acc + x)


def score_pairs(users: DataFrame, items: DataFrame, pairs: DataFrame,
                user: str = "user_id", item: str = "item_id",
                out: str = "prediction") -> DataFrame:
    """Score every row of ``pairs`` with the factor dot product.

    ``users`` and ``items`` are factor tables (id, features). A pair whose
    user is null or has no factors, or whose item has none, scores NaN.
    """
    uf = users.select(F.col(user).alias("_u"), F.col("features").alias("_uf"))
    itf = items.select(F.col(item).alias("_i"), F.col("features").alias("_if"))
    joined = (pairs.join(uf, pairs[user] == uf["_u"], "left")
              .join(itf, pairs[item] == itf["_i"], "left"))
    score = F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(),
                   dot(F.col("_uf"), F.col("_if"))).otherwise(F.lit(float("nan")).cast("float"))
    return joined.select(*[pairs[c] for c in pairs.columns], score.alias(out))


def _best_of_block(users: np.ndarray, best: list, items: np.ndarray, ids: np.ndarray, k: int) -> list[list[dict]]:
    """Merge each user's best list with a block of items; order by score, then by item id."""
    scores = np.zeros((len(users), len(items)), np.float32)
    for one in range(items.shape[1]):
        # In the order and precision of ``dot``, so that scores are equal to the last bit.
        scores += users[:, one, None] * items[None, :, one]
    at = max(len(ids) - k, 0)
    # All items that tie with the block's k-th score stay in.
    rows, columns = np.nonzero(scores >= np.partition(scores, at, axis=1)[:, at, None])
    kept = [(row, pick["score"], pick["item"]) for row, picks in enumerate(best) for pick in picks]
    old_rows, old_scores, old_items = (np.array(values) for values in zip(*kept)) if kept else ([], [], [])
    values = np.concatenate([scores[rows, columns], old_scores])
    rows = np.concatenate([rows, old_rows]).astype(np.int64)
    names = np.concatenate([ids[columns], old_items]).astype(np.int64)
    order = np.lexsort((names, -values, rows))
    place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    picks: list[list[dict]] = [[] for _ in users]
    for i in order[place < k]:
        picks[rows[i]].append({"item": int(names[i]), "score": float(values[i])})
    return picks


def _joined_blocks(items: DataFrame, size: int) -> list[tuple[int, int, float]]:
    """First block, last block and longest vector of runs of blocks that hold at most ``size`` items together."""
    groups: list[tuple[int, int, float]] = []
    total = 0
    for row in items.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).orderBy("block").collect():
        if groups and total + row.n <= size:
            groups[-1] = (groups[-1][0], row.block, groups[-1][2])
            total += row.n
        else:
            groups.append((row.block, row.block, row.longest))
            total = row.n
    return groups


def top_items(users: DataFrame, items: DataFrame, k: int = 10, user: str = "user_id", item: str = "item_id",
              block: int = 4096) -> DataFrame:
    """The ``k`` items with the highest factor dot product for every user, ties by item id.

    ``users`` and ``items`` are factor tables (id, features). Items are tried in blocks by
    falling length of their vector. No product exceeds the product of the two lengths, so a
    user is done when the longest remaining item cannot reach the user's k-th score. The
    result is exact for any number of equal scores, and most items are never scored.
    """
    spark = users.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    place = scratch_dir(spark, "top-items")
    # The ids rise in the order of the rows, so that their quotients name blocks of at most ``block`` items.
    (items.select(item, "features", length.alias("length")).orderBy(F.desc("length"), item)
     .withColumn("block", F.floor(F.monotonically_increasing_id() / block)).write.parquet(f"{place}/items"))
    ordered = spark.read.schema(f"`{item}` bigint, features array<float>, length double, block bigint").parquet(f"{place}/items")
    groups = _joined_blocks(ordered, block)
    picks = "array<struct<item: bigint, score: float>>"
    waiting = users.select(F.col(user).alias("user"), "features", length.alias("length"), F.array().cast(picks).alias("best"))
    done = []
    for number, (first, last, _) in enumerate(groups):
        # One block of items at a time reaches the driver, each item once.
        rows = ordered.where(F.col("block").between(first, last)).select(item, "features").collect()
        vectors = np.array([row.features for row in rows], np.float32)
        ids = np.array([row[item] for row in rows], np.int64)
        # Room for the rounding of single-precision products.
        longest = groups[number + 1][2] * (1 + 1e-5) if number + 1 < len(groups) else -1.0

        def score(batches: Iterator[pd.DataFrame], vectors=vectors, ids=ids) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), 500):
                    part = batch.iloc[start:start + 500].copy()
                    part["best"] = _best_of_block(np.stack(part["features"]), list(part["best"]), vectors, ids, k)
                    yield part

        scored = waiting.mapInPandas(score, f"user bigint, features array<float>, length double, best {picks}")
        if longest < 0:
            done.append(scored.select("user", "best"))
            break
        least = F.element_at("best", -1)["score"]
        is_open = (F.size("best") < k) | (F.col("length") * longest >= least)
        scored.withColumn("open", is_open).write.parquet(f"{place}/{number}")
        stored = spark.read.parquet(f"{place}/{number}")
        done.append(stored.where(~F.col("open")).select("user", "best"))
        waiting = stored.where("open").drop("open")
        if waiting.isEmpty():
            break
    best = reduce(DataFrame.union, done) if done else waiting.select("user", "best")
    return best.select(F.col("user").alias(user), F.posexplode("best").alias("place", "pick")).select(
        user, (F.col("place") + 1).cast("int").alias("rank"), F.col("pick.item").alias(item), F.col("pick.score").alias("score"))


def recommend_top_items(model: ALSModel, k: int = 10, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Top ``k`` items for every user of the fit, ranked by predicted score, ties by item id."""
    return top_items(user_factors(model, user), item_factors(model, item), k, user, item)


def holdout_error(train: DataFrame, heldout: DataFrame) -> DataFrame:
    """Error of a factorisation of ``train`` on the ratings in ``heldout``, in one row.

    A held-out rating is scored if its user and its item both have training ratings.
    ``baseline_rmse`` is the error of predicting the mean training rating every time.
    Both errors are null if nothing is scored.
    """
    n_train, mean = train.agg(F.count(F.lit(1)), F.avg("rating")).first()
    if n_train:
        model = fit_recommender(train)
        scored = score_pairs(user_factors(model), item_factors(model), heldout)
    else:
        scored = heldout.withColumn("prediction", F.lit(float("nan")))
    known = ~F.isnan("prediction")
    error, plain = F.col("rating") - F.col("prediction").cast("double"), F.col("rating") - F.lit(mean).cast("double")
    return scored.agg(
        F.lit(n_train).cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_heldout"),
        F.count_if(known).alias("n_scored"), F.sqrt(F.avg(F.when(known, error * error))).alias("rmse"),
        F.sqrt(F.avg(F.when(known, plain * plain))).alias("baseline_rmse"))

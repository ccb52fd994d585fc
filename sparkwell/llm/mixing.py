"""Mix documents so that the tokens of each domain reach a target share.

A classifier trained on labelled documents gives every document a probability for each
domain, so that a document counts towards several domains at once. Document rates, never
negative, are then fitted by least squares so that the expected tokens of each domain match
the targets. A rate is how often the document should be seen in training.

The fit is a projected gradient descent that starts with all rates at one. A document's
gradient follows from its probabilities and one number per domain, and so does its rate
from the numbers of all steps. Each step is one aggregation that returns the totals of the
domains; no rate is ever stored or sent.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwell.session import scratch_dir

#: Words, and runs of other characters between them.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
FEATURES = 1 << 15
MAX_LABELLED = 20_000


def with_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], key: str = "doc_id",
                    text: str = "text", max_labelled: int = MAX_LABELLED) -> tuple[DataFrame, list[str]]:
    """``docs`` with ``_tokens`` and ``_posterior``, one probability per domain; the domains learned.

    ``labelled`` has the columns ``key`` and ``domain``. The classifier is a logistic
    regression over the tokens that a text holds, fitted on at most ``max_labelled``
    labelled documents, chosen by the hash of their key. A domain without any of them in
    ``docs`` is not learned and has probability zero. If only one domain is learned, every
    document belongs to it; if none is, to all in equal parts.
    """
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_found", outputCol="_features")

    def featured(df: DataFrame) -> DataFrame:
        return hashing.transform(df.withColumn(
            "_found", F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TOKEN), F.lit(0))))

    index = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")) - 1
    chosen = (labelled.where(F.col("domain").isin(domains)).select(F.col(key), index.cast("double").alias("_label"))
              .dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(max_labelled))
    # At most max_labelled pairs of numbers, hence small enough to send to every task.
    training = featured(docs.select(key, text).join(F.broadcast(chosen), key)).select("_features", "_label")
    training = training.persist()
    try:
        seen = sorted(int(r[0]) for r in training.select("_label").distinct().collect())
        counted = featured(docs).withColumn("_tokens", F.size("_found").cast("long"))
        if len(seen) < 2:
            certain = [1.0 if i in seen else 0.0 if seen else 1.0 / len(domains) for i in range(len(domains))]
            posterior = F.array(*[F.lit(p) for p in certain])
        else:
            known = F.array_position(F.array(*[F.lit(float(i)) for i in seen]), F.col("_label")) - 1
            fitted = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                                        regParam=0.003, maxIter=40, probabilityCol="_p", rawPredictionCol="_raw",
                                        predictionCol="_guess").fit(training.withColumn("_label", known.cast("double")))
            # A fitted model holds its training summary and with it the session, which cannot be
            # sent to tasks once a query was observed; a stored model has no summary.
            stored = scratch_dir(docs.sparkSession, "domain-model")
            fitted.save(stored)
            model = LogisticRegressionModel.load(stored)
            counted = model.transform(counted).withColumn("_p", vector_to_array("_p"))
            posterior = F.array(*[F.col("_p")[seen.index(i)] if i in seen else F.lit(0.0)
                                  for i in range(len(domains))])
    finally:
        training.unpersist()
    scored = counted.withColumn("_posterior", posterior).drop("_found", "_features", "_p", "_raw", "_guess")
    return scored, [domains[i] for i in seen]


def reachable_targets(targets: dict[str, float], learned: list[str]) -> dict[str, float]:
    """``targets`` with a share of zero for domains that were not learned, the others adding up to one."""
    total = sum(targets[d] for d in learned)
    if not total:
        raise ValueError(f"No labelled document belongs to a domain with a target share: {targets}")
    return {d: share / total if d in learned else 0.0 for d, share in targets.items()}


def fitted_steps(measured: Callable[[list[np.ndarray]], np.ndarray], shares: np.ndarray,
                 tolerance: float = 0.002, max_passes: int = 100) -> list[np.ndarray]:
    """The gradient steps, one number per domain each, after which the totals reach ``shares``.

    ``measured`` returns the tokens per domain after given steps, and then how they answer
    to a step while no further rate reaches zero. A step is scaled by that answer, so that
    rare domains and overlapping ones need no more steps than others, and is shortened
    until the squared error shrinks. If only tiny steps shrink it, no rates reach the
    targets, and a ValueError is raised.
    """
    n = len(shares)

    def look(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values = measured(steps)
        return values[:n], values[n:].reshape(n, n)

    steps: list[np.ndarray] = []
    present, response = look(steps)
    # The domain with the largest share keeps its present tokens.
    anchor = int(np.argmax(shares))
    size = present[anchor] / shares[anchor]
    if not size:
        return steps
    everything, length = response, 1.0
    weights = np.linalg.pinv(everything, rcond=1e-12, hermitian=True)
    for _ in range(max_passes):
        error = present - shares * size
        if np.abs(error).max() <= tolerance * size:
            return steps
        if length < 1e-4:
            break
        scale = np.linalg.pinv(response + 1e-8 * everything, rcond=1e-12, hermitian=True)
        tried = [*steps, length * (scale @ error)]
        found = look(tried)
        left = found[0] - shares * size
        if left @ weights @ left < (1 - 0.1 * length) * (error @ weights @ error):
            steps, (present, response), length = tried, found, min(1.0, 2 * length)
        else:
            length /= 4
    raise ValueError(f"No rates reach the shares {shares.tolist()}; the nearest found give "
                     f"{(present / max(present.sum(), 1e-300)).tolist()}")


def fitted_rate(posteriors: DataFrame, targets: dict[str, float], tolerance: float = 0.002) -> Column:
    """The rate of a document as a function of its ``_posterior``.

    ``posteriors`` has the columns ``_tokens`` and ``_posterior``. The domain with the
    largest target share keeps its present tokens, and the other totals follow from it.
    All totals end within ``tolerance`` of the mixture's size; if no rates reach them, a
    ValueError is raised.
    """
    p = [F.col("_posterior")[i] for i in range(len(targets))]
    tokens = F.col("_tokens").cast("double")

    def rate_after(steps: list[np.ndarray]) -> Column:
        if not steps:
            return F.lit(1.0)
        return F.reduce(F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps]), F.lit(1.0),
                        lambda rate, step: F.greatest(F.lit(0.0), rate - sum(
                            (step[i] * x for i, x in enumerate(p)), F.lit(0.0))))

    def measured(steps: list[np.ndarray]) -> np.ndarray:
        rate = F.col("_rate")
        used = F.when(rate > 0, tokens).otherwise(0.0)
        row = posteriors.withColumn("_rate", rate_after(steps)).agg(
            *[F.sum(tokens * rate * x) for x in p], *[F.sum(used * x * y) for x in p for y in p]).first()
        return np.array([v or 0.0 for v in row])

    return rate_after(fitted_steps(measured, np.array(list(targets.values())), tolerance))


def _rate(scored: DataFrame, targets: dict[str, float], learned: list[str]) -> Column:
    """The fitted rate; one for every document if there are no labels to tell domains apart."""
    return fitted_rate(scored, reachable_targets(targets, learned)) if learned else F.lit(1.0)


def _copies(rate: Column, *identity: str) -> Column:
    """Whole copies whose expectation is ``rate``; the same row always gets the same number."""
    chance = F.shiftrightunsigned(F.xxhash64(*identity, F.lit("copies")), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_tokens``, a probability per domain, ``rate``, ``copies``.

    ``targets`` maps domains to shares that add up to one. Domains without labelled
    documents in ``docs`` are left out and the other shares grow in proportion; without
    any labels all rates are one. Targets that no rates reach raise a ValueError. Null and empty texts have no
    tokens and are rated by the classifier like any text. Rows with equal key and text
    get equal numbers. An empty table gives no rows; other columns are ignored.
    """
    place = scratch_dir(docs.sparkSession, "mixing")
    rows = docs.select(key, text).withColumn("_row", F.xxhash64(key, text))
    scored, learned = with_posteriors(rows, labelled, list(targets), key, text)
    scored.drop(text).write.parquet(place)
    table = docs.sparkSession.read.parquet(place)
    rated = table.withColumn("rate", _rate(table, targets, learned))
    return rated.select(key, F.col("_tokens").alias("n_tokens"),
                        *[F.col("_posterior")[i].alias(f"p_{d}") for i, d in enumerate(targets)],
                        "rate", _copies(F.col("rate"), "_row").alias("copies"))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
        key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every row repeated or left out by its rate, columns unchanged.

    Rates and targets are those of ``document_rates``.

    The classified documents are written to the shared folder once, so that the texts are
    not classified again for every use of a rate.
    """
    place = scratch_dir(docs.sparkSession, "mixing")
    # The input row travels in one column, so that its names cannot meet those made here.
    rows = docs.select(key, text, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_input"),
                       F.xxhash64(key, text).alias("_row"))
    classified, learned = with_posteriors(rows, labelled, list(targets), key, text)
    classified.drop(text).write.parquet(place)
    scored = docs.sparkSession.read.parquet(place)
    rate = _rate(scored.select("_tokens", "_posterior"), targets, learned)
    return (scored.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), _copies(rate, "_row"))))
            .select("_input.*"))

"""Quality rules whose thresholds follow each language and source.

Every text gets a few counts. For each measure, mergeable quantile sketches per
language and source give the spread of ordinary documents, and a document that
lies far outside its own group's spread is rejected. Sketches of small groups are
merged into their language's sketch, and those of small languages into the
corpus's, so that few documents never set a threshold alone. Nor does a source full of
junk: its limits end where those of its language do, in which all sources weigh the same. Two fixed rules stay:
fewer than 50 words, or more than half of the words inside repeated three-word runs.

Everything is built from DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwell.session import scratch_dir

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Measure: the least distance from the upper quartile that counts as far outside.
MEASURES = {
    "symbols_per_word": 0.25,
    "capitals_per_letter": 0.3,
    "repeated_word_share": 0.4,
    "repeated_line_share": 0.5,
    "letters_per_word": 3.0,
}
#: Ordinary values of these differ so much between languages that one says nothing about another.
OF_LANGUAGE = {"letters_per_word"}
#: Ranks at which a source's sketch is read to weigh it like the others.
RANKS = [(i + 0.5) / 50 for i in range(50)]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _neighbours(values: Column, pick) -> Column:
    """``pick(a, b)`` for every element and its successor in an array."""
    return F.zip_with(values, F.slice(values, 2, F.greatest(F.size(values), F.lit(1))), pick)


def _repeated_runs(words: Column) -> Column:
    """Candidate starts of three-word runs that occur again in the same text.

    Each start is packed below 33 bits of its run's hash into one long, so that a
    plain sort of longs brings equal runs together. The few runs that only share
    these bits are sorted out by ``_covered_words``, which compares the words.
    """
    packed = F.sort_array(F.when(
        F.size(words) >= 3,
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
                    lambda i: F.shiftleft(F.xxhash64(F.get(words, i), F.get(words, i + 1),
                                                     F.get(words, i + 2)), 31)
                    .bitwiseOR(i.cast("long")))).otherwise(F.array().cast("array<long>")))
    return packed


def _starts_of_equal(packed: Column) -> Column:
    low = F.lit((1 << 31) - 1).cast("long")
    pairs = F.filter(
        _neighbours(packed, lambda a, b: F.when(
            F.shiftright(a, 31) == F.shiftright(b, 31),
            F.array(a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")))),
        lambda p: p.isNotNull())
    return F.array_distinct(F.flatten(pairs))


def _exact_starts(words: Column, starts: Column) -> Column:
    """Sorted (word, word, word, start) of the candidate starts."""
    return F.sort_array(F.transform(starts, lambda i: F.struct(
        F.get(words, i).alias("a"), F.get(words, i + 1).alias("b"),
        F.get(words, i + 2).alias("c"), i.alias("i"))))


def _equal_starts(runs: Column) -> Column:
    pairs = F.filter(
        _neighbours(runs, lambda x, y: F.when(
            (x.a == y.a) & (x.b == y.b) & (x.c == y.c), F.array(x.i, y.i))),
        lambda p: p.isNotNull())
    return F.sort_array(F.array_distinct(F.flatten(pairs)))


#: Columns that ``judge`` adds.
VERDICT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rejected_by", "kept"]


def _covered_words(starts: Column) -> Column:
    """Words inside the three-word runs at the sorted ``starts``, each counted once."""
    overlaps = _neighbours(starts, lambda a, b: F.when(b - a < 3, F.lit(3) - b + a).otherwise(0))
    return (F.size(starts) * 3 - F.aggregate(overlaps, F.lit(0), lambda s, x: s + x)).cast("long")


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the word, symbol and repetition counts of ``text``.

    Adds ``n_words``, ``word_chars`` (code points inside words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside three-word runs that occur twice or more) and
    ``n_capitals``; columns of these names are replaced. A null text counts as empty.
    Intermediate arrays are columns of their own, so each is computed once a row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (docs
            .withColumn("_words", F.array_remove(F.split(body, SPACE + "+"), ""))
            .withColumn("_lines", lines)
            .withColumn("_runs", _repeated_runs(F.col("_words")))
            .withColumn("_runs", _starts_of_equal(F.col("_runs")))
            .withColumn("_runs", _exact_starts(F.col("_words"), F.col("_runs")))
            .withColumn("_runs", _equal_starts(F.col("_runs")))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _covered_words(F.col("_runs")),
                "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long"),
                "_n_lines": F.size("_lines")})
            .drop("_words", "_runs", "_lines"))


def _measures() -> dict[str, Column]:
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "capitals_per_letter": F.col("n_capitals") / F.when(F.col("word_chars") > 0, F.col("word_chars")),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.when(F.col("_n_lines") > 0, F.col("_n_lines")),
        "letters_per_word": F.col("word_chars") / words,
    }


def upper_limits(counted: DataFrame, min_docs: int = 200, spread: float = 6.0) -> DataFrame:
    """One row per language and source with the highest accepted value of each measure.

    The limit is the upper quartile plus ``spread`` times the distance between the
    quartiles, and at least the measure's own least distance. Quartiles come from the
    sketch of the group, of its language where the group has fewer than ``min_docs``
    documents, or of the corpus where the language has fewer. No limit exceeds the one that
    follows in the same way from all sources of the language at equal weight, or, where the
    language has a single source, from all groups of the corpus at equal weight. Columns ``_lang`` and
    ``_source`` hold the keys, null for documents without one.
    """
    sketches = counted.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        F.count(F.lit(1)).alias("_docs"),
        *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    by_lang = sketches.groupBy(F.col("_lang").alias("_of")).agg(
        F.sum("_docs").alias("_lang_docs"),
        *[F.kll_merge_agg_double(m).alias(f"_lang_{m}") for m in MEASURES])
    overall = sketches.agg(*[F.kll_merge_agg_double(m).alias(f"_all_{m}") for m in MEASURES])
    points = sketches.select("_lang", F.inline(F.arrays_zip(*[
        F.when(F.kll_sketch_get_n_double(m) > 0, F.kll_sketch_get_quantile_double(
            m, F.array(*[F.lit(r) for r in RANKS]))).alias(m) for m in MEASURES])))

    def bounds(name: str) -> list[Column]:
        """The limit of each measure over the points; null if they come from a single group."""
        found = []
        for m, least in MEASURES.items():
            q1, q3 = (F.percentile_approx(m, q, 10_000) for q in (0.25, 0.75))
            found.append(F.when(F.count(m) > len(RANKS), q3 + F.greatest(F.lit(least), (q3 - q1) * spread))
                         .alias(f"_{name}_{m}"))
        return found

    by_lang = by_lang.join(points.groupBy(F.col("_lang").alias("_in")).agg(*bounds("bound")),
                           F.col("_of").eqNullSafe(F.col("_in")), "left")
    overall = overall.join(F.broadcast(points.agg(*bounds("outer"))))  # one row each
    rows = (sketches.join(by_lang, F.col("_lang").eqNullSafe(F.col("_of")))
            .join(F.broadcast(overall)))  # one row
    limits = []
    for m, least in MEASURES.items():
        chosen = (F.when(F.col("_docs") >= min_docs, F.col(m))
                  .when(F.col("_lang_docs") >= min_docs, F.col(f"_lang_{m}"))
                  .otherwise(F.col(f"_all_{m}")))
        q1, q3 = (F.when(F.kll_sketch_get_n_double(chosen) > 0,
                         F.kll_sketch_get_quantile_double(chosen, F.lit(q))) for q in (0.25, 0.75))
        own = q3 + F.greatest(F.lit(least), (q3 - q1) * spread)
        bound = F.col(f"_bound_{m}")
        if m not in OF_LANGUAGE:
            bound = F.coalesce(bound, F.col(f"_outer_{m}"))
        limits.append(F.when(own.isNotNull(), F.least(own, bound)).alias(f"_max_{m}"))
    return rows.select("_lang", "_source", *limits)


def _judged(docs: DataFrame, text: str, min_docs: int, spread: float, output: list[str] | None) -> DataFrame:
    """The rows of ``docs`` as a struct ``_input``, with their counts and verdict."""
    spark = docs.sparkSession
    place = scratch_dir(spark, "quality")
    # The input row travels in one column, so that its names cannot meet those made here.
    row = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if output is None else output)]).alias("_input")
    counted = with_counts(docs.select(row, F.col(text).alias("_text"), "lang", "source"), "_text")
    counted.withColumns(_measures()).drop("_text").write.parquet(place)
    counted = spark.read.parquet(place)
    limits = upper_limits(counted, min_docs, spread)
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    over = F.array_compact(F.array(*[
        F.when(F.col(m) > F.col(f"_max_{m}"), F.lit(m)) for m in MEASURES]))
    return (counted
            .join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                  & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("base_failed", failed)
            .withColumn("rejected_by", over)
            .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
            .select("_input", *VERDICT))


def judge(docs: DataFrame, text: str = "text", min_docs: int = 200, spread: float = 6.0,
          output: list[str] | None = None) -> DataFrame:
    """``docs`` with the counts of ``with_counts``, ``base_failed`` and ``kept``.

    ``output`` names the columns of ``docs`` to return, by default all.

    ``docs`` needs the columns ``lang`` and ``source``; nulls form groups of their own.
    Every input row comes back once, repeated rows included. Columns called like an added
    one are replaced, all others are unchanged. ``rejected_by`` names the measures over their
    limit. An empty table gives an empty result. The counted rows are written to the shared
    folder once, so the texts are parsed once for both the thresholds and the verdicts.
    """
    kept = [c for c in (docs.columns if output is None else output) if c.lower() not in VERDICT]
    return _judged(docs, text, min_docs, spread, output).select(*[f"_input.`{c}`" for c in kept], *VERDICT)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their own columns only."""
    return _judged(docs, text, 200, 6.0, None).where("kept").select("_input.*")

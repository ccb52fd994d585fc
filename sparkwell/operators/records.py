"""Positional records: splitting raw lines into fields, picking and typing
fields, and line-level filters."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_fields(df: DataFrame, col: str = "value", sep: str = ",",
                 out: str = "fields") -> DataFrame:
    """Cut ``col`` at every ``sep``: quotes are not special, empty fields are
    kept and nothing is trimmed."""
    return df.withColumn(out, F.split(F.col(col), re.escape(sep), -1))


def project_fields(df: DataFrame, spec: dict[str, tuple[int, str]],
                   fields: str = "fields") -> DataFrame:
    """Pick fields by zero-based position and cast them: ``{name: (index, type)}``.

    Casts follow ANSI rules, so a bad number or a missing field raises rather
    than turning into null.
    """
    return df.select(*[F.col(fields).getItem(i).cast(t).alias(name)
                       for name, (i, t) in spec.items()])


def filter_any_field(df: DataFrame, value: str, fields: str = "fields") -> DataFrame:
    """Rows where some whole field equals ``value`` exactly (no substring test,
    no trimming, case-sensitive)."""
    return df.where(F.array_contains(F.col(fields), value))


def drop_lines_containing(df: DataFrame, needle: str = "base",
                          col: str = "line") -> DataFrame:
    """Rows whose ``col`` does not contain ``needle`` (case-sensitive)."""
    return df.where(~F.col(col).contains(needle))


def first_line_per_group(df: DataFrame, group: str = "file_name",
                         position: str = "line_no", col: str = "line") -> DataFrame:
    """The line at the smallest position of each group (a file's header).

    A min-of-struct aggregate: partial per map task, so a huge file costs one
    row per task in the shuffle.
    """
    first = F.min(F.struct(F.col(position), F.col(col))).alias("_first")
    return df.groupBy(group).agg(first).select(group, F.col(f"_first.{col}").alias(col))


def drop_header_lines(df: DataFrame, group: str = "file_name",
                      position: str = "line_no", col: str = "line") -> DataFrame:
    """Drop from each group every line equal to its first line, compared
    exactly. The headers (one row per file) are joined back on the file key."""
    headers = first_line_per_group(df, group, position, col).withColumnRenamed(col, "_header")
    joined = df.join(headers, on=group, how="left")
    return joined.where(F.col("_header").isNull() | (F.col(col) != F.col("_header"))).drop("_header")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A bounded look at a few rows, whichever come first."""
    return df.limit(n)


def take_first(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in the given order: a prefix, not a sample."""
    return df.orderBy(*order_by).limit(n)


def top_n_per_group(df: DataFrame, group: str, order_by: list, n: int,
                    rank_col: str = "_rn") -> DataFrame:
    """Keep the first ``n`` rows of every group by ``order_by``.

    Written as a row_number filter so the optimizer inserts a per-task group
    limit before the shuffle: a hot group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).drop(rank_col)


def parse_labeled_lines(lines: DataFrame, label_index: int = 1, text_index: int = 3,
                        quoted: bool = True, col: str = "value") -> DataFrame:
    """Turn CSV corpus lines into (``label``, ``text``) rows.

    With ``quoted`` the line is read as CSV (a quoted field may hold commas,
    doubled quotes escape a quote); without it every comma splits, which cuts
    a text at its first comma. Tokenise ``text`` with
    :func:`sparkwell.functions.text.tokenize`.
    """
    width = max(label_index, text_index) + 1
    if quoted:
        schema = ", ".join(f"c{i} STRING" for i in range(width))
        parsed = F.from_csv(F.col(col), schema, {"escape": '"', "mode": "PERMISSIVE"})
        fields = [parsed[f"c{i}"] for i in range(width)]
    else:
        parts = F.split(F.col(col), ",", -1)
        fields = [F.get(parts, i) for i in range(width)]
    return lines.select(fields[label_index].alias("label"), fields[text_index].alias("text"))

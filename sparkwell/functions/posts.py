"""Extraction of posts from raw JSON feed lines.

Lines are parsed once into Spark's VARIANT type by the strict JSON parser
(double-quoted strings only, no NaN; of repeated keys the last counts); member types are then
read from the variant, so a numeric ``text`` is told apart from a string one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwell.functions.text import is_blank

# Reasons a feed line is not a usable post, in the order they are checked.
FEED_DROP_REASONS = ("empty", "not_json", "not_object", "no_text", "text_not_string")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"


_END_MARK = "end of line"


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _member(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def strip_cr(value: Column | str) -> Column:
    """The raw line without one trailing CR."""
    raw = F.col(value) if isinstance(value, str) else value
    return F.when(raw.endswith("\r"), F.regexp_replace(raw, r"\r\z", "")).otherwise(raw)


def parse_variant(body: Column | str) -> Column:
    """Strict JSON parse of a line into a VARIANT, null when malformed.

    The parser stops after the first complete value, so the line is parsed as the
    first element of an array that ends with a mark: whatever else stands on the line
    makes the array malformed or moves the mark.
    """
    line = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_END_MARK}"]')))


def post_stages(df: DataFrame, body: str = "_body", v: str = "_v") -> DataFrame:
    """Add the post's members and their types as columns, each looked up once.

    ``body`` is the line without its trailing CR and ``v`` its parsed variant
    (see :func:`parse_variant`). Adds ``reason`` (null for a post) and the
    post fields ``post_id``, ``created_at``, ``user_id``, ``handle``, ``text``.
    Members are extracted in one projection and typed in the next, so every
    variant lookup runs once per line. Only single members are typed: the type of
    an object spells out everything in it, which costs more than the parse.
    """
    members = df.select(
        "*",
        F.try_variant_get(F.col(v), "$[1]", "string").alias("_mark"),
        _member(F.col(v), "$[2]").isNotNull().alias("_more"),
        _member(F.col(v), "$[0].text").alias("_text_v"),
        _member(F.col(v), "$[0].id").alias("_id_v"),
        _member(F.col(v), "$[0].created_at").alias("_created_v"),
        _member(F.col(v), "$[0].user").alias("_user_v"))
    typed = members.select(
        "*",
        _vtype(F.col("_text_v")).alias("_text_k"),
        _vtype(F.col("_id_v")).alias("_id_k"),
        _vtype(F.col("_created_v")).alias("_created_k"),
        _vtype(_member(F.col("_user_v"), "$.id")).alias("_uid_k"),
        _vtype(_member(F.col("_user_v"), "$.handle")).alias("_handle_k"))
    # Of a line that holds one JSON value, the first character tells an object.
    is_object = F.col(body).rlike(r"^[ \t\n\r]*\{")
    parsed = F.coalesce((F.col("_mark") == _END_MARK) & ~F.col("_more"), F.lit(False))
    reason = (F.when(is_blank(body), F.lit("empty"))
              .when(~parsed, F.lit("not_json"))
              .when(~is_object, F.lit("not_object"))
              .when(F.col("_text_v").isNull() | (F.col("_text_k") == "VOID"), F.lit("no_text"))
              .when(F.col("_text_k") != "STRING", F.lit("text_not_string")))
    created_s = F.when(F.col("_created_k") == "STRING",
                       F.try_variant_get(F.col("_created_v"), "$", "string"))
    # Only an object has members, so these are null for any other user.
    out = typed.select(
        *df.columns,
        reason.alias("reason"),
        F.when(F.col("_id_k").isin(*_INTEGER_TYPES),
               F.try_variant_get(F.col("_id_v"), "$", "bigint")).alias("post_id"),
        F.when(created_s.rlike(_ISO_INSTANT), F.try_to_timestamp(created_s)).alias("created_at"),
        F.when(F.col("_uid_k").isin(*_INTEGER_TYPES),
               F.try_variant_get(F.col("_user_v"), "$.id", "bigint")).alias("user_id"),
        F.when(F.col("_handle_k") == "STRING",
               F.try_variant_get(F.col("_user_v"), "$.handle", "string")).alias("handle"),
        F.when(F.col("_text_k") == "STRING",
               F.try_variant_get(F.col("_text_v"), "$", "string")).alias("text"))
    return out

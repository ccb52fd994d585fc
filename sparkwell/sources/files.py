"""Raw-file readers: CSV with a header, plain text lines, local rows, and
headerless rating triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_csv(spark: SparkSession, path: str,
             schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV file or folder with a header line.

    With a schema the reader does no inference pass; without one it infers
    types, which costs an extra scan and should stay off large inputs.
    """
    reader = spark.read.option("header", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), header lines included.

    Also records where each line came from, so file order can be restored
    later: ``file_path``, the split start and a position inside the split.
    """
    return (spark.read.text(path)
            .select("value",
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("position")))


def table_from_local(spark: SparkSession, data, schema=None) -> DataFrame:
    """Lift a small local collection (pandas frame or list of tuples), such as
    a handful of candidate pairs, into a DataFrame."""
    return spark.createDataFrame(data, schema)


def load_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``user,item,rating`` lines typed as bigint, bigint, double.

    Fields past the third are ignored. A short line or a bad number raises
    (ANSI casts), as silently dropping ratings would bias the model.
    """
    fields = F.split(F.col("value"), ",", -1)
    return (spark.read.text(path)
            .where(F.length("value") > 0)
            .select(fields.getItem(0).cast("bigint").alias("user"),
                    fields.getItem(1).cast("bigint").alias("item"),
                    fields.getItem(2).cast("double").alias("rating")))

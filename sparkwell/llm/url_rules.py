"""Allow and block rules for hosts and paths, matched by a range join.

A host is turned round (``a.example.org`` becomes ``org.example.a.``), so a rule's host and
all its subdomains form one interval of keys. Addresses and interval starts are sorted
together, and a sweep over them keeps a stack of the rules whose interval is open; intervals
are nested or apart, so the stack is never deeper than a host has labels. Among the open
rules, the longest one whose path begins the address's path decides.

The keys are cut into ranges of about equal size, with ties divided by a hash, and a rule
goes to every range that its interval touches. A frequent host is thus shared by many tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Addresses whose keys are looked at to cut the ranges; results do not depend on them.
SAMPLE_PER_RANGE = 50
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels of the host in reverse order, each followed by a dot."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _best(open_hosts: list[tuple[str, dict]], path: str) -> tuple[str | None, str | None]:
    """Rule and verdict of the longest open rule whose path begins ``path``."""
    best, longest = (None, None), -1
    for host, rules in open_hosts:
        for length in {len(start) for start in rules}:
            if length + len(host) >= longest and path[:length] in rules:
                best, longest = rules[path[:length]], length + len(host)
    return best


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rules and addresses in order of range and key; the addresses with their rule."""
    current, open_hosts = None, []
    for batch in batches:
        helpers = [batch.column(name).to_pylist() for name in ("_part", "_key", "_is_rule", "path", "rule", "verdict")]
        found = []
        for part, key, is_rule, path, rule, verdict in zip(*helpers):
            if part != current:
                current, open_hosts = part, []
            while open_hosts and not key.startswith(open_hosts[-1][0]):
                open_hosts.pop()
            if not is_rule:
                found.append(_best(open_hosts, path))
                continue
            if not open_hosts or open_hosts[-1][0] != key:
                open_hosts.append((key, {}))
            open_hosts[-1][1].setdefault(path, (rule, verdict))
        addresses = batch.filter(pc.invert(batch.column("_is_rule"))).drop_columns(
            ["_part", "_key", "_is_rule", "rule", "verdict"])
        for i, name in enumerate(("rule", "verdict")):
            addresses = addresses.append_column(name, pa.array([f[i] for f in found], pa.string()))
        yield addresses


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` (starting with ``/``) and ``verdict``. A rule
    fits its host and every subdomain if the path starts with the rule's path. The longest
    rule wins; of equal rules with different verdicts, the first verdict in alphabetical
    order. An address without a rule gets a null ``rule`` and the ``default`` verdict. A null
    address, or one without ``://``, has an empty host and path. Repeated rows each get a
    verdict; columns of the four names are replaced.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    keyed = (pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
             .withColumn("_key", host_key(F.col("host"))))
    # A byte below every character of a host, then a hash, divides rows of one host.
    spread = F.concat("_key", F.lit("\0"), F.hex(F.xxhash64(*kept)))
    sample = (keyed.select(spread.alias("_at")).orderBy(F.xxhash64("_at"))
              .limit(ranges * SAMPLE_PER_RANGE).toPandas()["_at"].sort_values().tolist())
    borders = sample[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE]

    @F.pandas_udf("int")
    def part(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: bisect_right(borders, key)).astype("int32")

    starts = (rules.select(host_key(F.translate("host", CAPITALS, SMALL)).alias("_key"), "path", "verdict",
                           F.concat("host", "path").alias("rule"))
              # "/" follows "." and so ends the interval of keys that begin with the host's.
              .withColumn("_end", F.concat(F.expr("left(_key, length(_key) - 1)"), F.lit("/")))
              .withColumn("_part", F.explode(F.sequence(part("_key"), part("_end")))).drop("_end"))
    events = (keyed.withColumn("_part", part(spread)).withColumn("_is_rule", F.lit(False))
              .unionByName(starts.withColumn("_is_rule", F.lit(True)), allowMissingColumns=True))
    schema = StructType([StructField(f.name, f.dataType) for f in keyed.drop("_key").schema]
                        + [StructField("rule", StringType()), StructField("verdict", StringType())])
    return (events.repartitionById(ranges, F.col("_part"))
            .sortWithinPartitions("_part", "_key", F.desc("_is_rule"), "path", "verdict")
            .mapInArrow(_sweep, schema)
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))

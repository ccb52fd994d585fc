"""Table sinks in the shared folder.

Tables are written whole into a fresh version folder. Spark adds its success
mark last, and readers take the newest version that has one, so nobody sees a
half-written table and a job that dies mid-write leaves the previous version.

A large table that is merged into can be stored by partition instead: a version then
holds only the partitions that a merge touched, and readers take the newest version of
each partition.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


# Partition folders that this process wrote; only these may be removed once replaced twice.
_own_partitions: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def published_versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    fs, hpath = _fs(spark, path)
    marks = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(hpath, "v-*/_SUCCESS"))
    return sorted(mark.getPath().getParent().toString() for mark in marks or [])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path``.

    Returns the version folder. Rewriting the same input gives an equal table,
    so reruns are harmless.
    """
    spark = df.sparkSession
    version = f"{path}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def stored_partitions(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Folders of each partition (``column=value``) written by :func:`replace_partitions`, oldest first."""
    fs, hpath = _fs(spark, path)
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    found: dict[str, list[str]] = {}
    published = sorted(m.getPath().getParent().toString() for m in fs.globStatus(path_of(hpath, "p-*/_SUCCESS")) or [])
    for version in published:
        for status in fs.globStatus(path_of(version, "*=*")) or []:
            found.setdefault(status.getPath().getName(), []).append(status.getPath().toString())
    return found


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions by ``column`` that ``df`` has rows of; the others keep their files.

    All replaced partitions are published at once. Readers that started before may still use
    the previous files, so these stay; what this process wrote before them is removed.
    """
    spark = df.sparkSession
    version = f"{path}/p-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(version)
    fs, _ = _fs(spark, path)
    for folders in stored_partitions(spark, path).values():
        if f"/{version.rsplit('/', 1)[1]}/" in folders[-1]:
            _own_partitions.add(folders[-1])
            for old in _own_partitions.intersection(folders[:-2]):
                fs.delete(spark._jvm.org.apache.hadoop.fs.Path(old), True)
                _own_partitions.discard(old)


def read_partitions(spark: SparkSession, path: str, values: list[str]) -> DataFrame | None:
    """Read the given partitions (``column=value``), without the partition column; None if none is stored."""
    stored = stored_partitions(spark, path)
    folders = [stored[value][-1] for value in values if value in stored]
    return spark.read.parquet(*folders) if folders else None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Read the published state of a table written by :func:`write_table` or :func:`replace_partitions`."""
    partitions = stored_partitions(spark, path)
    if partitions:
        return read_partitions(spark, path, list(partitions))
    versions = published_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no published table at {path}")
    return spark.read.parquet(versions[-1])


def write_json_entry(spark: SparkSession, path: str, entry: dict) -> None:
    """Write one record as a JSON line to the file at ``path``, without a Spark job.

    Writing the same path again replaces the record, so a repeated step leaves one.
    """
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(json.dumps(entry) + "\n", "utf-8"))
    finally:
        out.close()


def read_json_entry(spark: SparkSession, path: str) -> dict | None:
    """The record written by :func:`write_json_entry`, None if there is none."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
    finally:
        stream.close()


def write_json_snapshot(df: DataFrame, prefix: str, at: float | None = None) -> str:
    """Write ``df`` as JSON lines into a new folder ``<prefix><yyyyMMddHHmmss>``.

    ``at`` is the save time in epoch seconds (now by default). An existing
    folder is never overwritten: the write fails instead.
    """
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(time.time() if at is None else at))
    path = f"{prefix}{stamp}"
    df.write.mode("errorifexists").json(path)
    return path

"""Session construction and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all timestamp arithmetic and
# formatting, JSON objects with repeated keys accepted (the last one counts), adaptive execution for runtime re-planning (partition coalescing,
# skew-join splitting, broadcast decisions from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "sparkwell", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster the master and the shared checkpoint folder come from the
    deployment; pass ``master`` only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Set what results depend on in a session that was built elsewhere."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        spark.conf.set(key, DEFAULT_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so a lost
    executor or a restarted application finds them again. The setting itself is
    used, not ``SparkContext.getCheckpointDir()``, which adds a new random folder
    for every application. A deployment sets it. Where it is unset, a folder given
    to ``SparkContext.setCheckpointDir`` serves, and on a local master a temporary
    one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their tables and checkpoints")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkwell-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run's intermediate tables, in the shared folder."""
    return f"{shared_dir(spark)}/scratch/{job}-{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of one job over one input folder.

    The same job over the same input always lands in the same place, so a rerun
    replaces its earlier output instead of adding a copy. Paths with a scheme
    (``s3://...``) are taken as they are; plain paths are made absolute.
    """
    if "://" not in source:
        source = os.path.abspath(source)
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}/{key}"

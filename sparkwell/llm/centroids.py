"""Clustering of embeddings around centroids, exact in whole numbers.

Components are scaled and rounded down to whole numbers, so that distances and means are
exact and do not depend on the order of the rows. Vectors are stored in chunks. In every
chunk each pair of neighbouring dimensions has a dictionary of the distinct pairs that
occur, and a vector is a list of codes into it; nothing is lost. A round computes the
squared distance of each dictionary entry to each centroid once, and a vector's distance
is the sum over its codes. Since a chunk brings its own dictionary, nothing grows with the
number of vectors but the number of chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.session import scratch_dir

#: Neighbouring dimensions that share a dictionary.
BLOCK = 2
#: Largest scaled component; sums of squares over 64 dimensions then fit in 64 bits.
LARGEST = 2 ** 26


def _encode(dims: int):
    """Turn each Arrow batch of whole-number vectors into one chunk with its dictionaries."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            entries, sizes, codes = [], [], []
            for start in range(0, dims, BLOCK):
                distinct, code = np.unique(vectors[:, start:start + BLOCK], axis=0, return_inverse=True)
                codes.append(code.reshape(-1) + sum(sizes))
                entries.append(distinct)
                sizes.append(len(distinct))
            packed = [np.concatenate([e.reshape(-1) for e in entries]), np.array(sizes), np.stack(codes)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, batch.num_rows], batch.column(0)),
                 *(pa.array([values.astype(kind).tobytes()], pa.binary())
                   for values, kind in zip(packed, ("<i8", "<i4", "<u4")))],
                ["keys", "entries", "sizes", "codes"])
    return encode


class _Chunk:
    """One stored chunk and its distances to the centroids."""

    def __init__(self, entries: bytes, sizes: bytes, codes: bytes, centroids: np.ndarray):
        dims = centroids.shape[1]
        self.ends = np.cumsum(np.frombuffer(sizes, "<i4"))
        self.codes = np.frombuffer(codes, "<u4").reshape(len(self.ends), -1)
        values = np.frombuffer(entries, "<i8")
        self.blocks, partial, read = [], [], 0
        for number, size in enumerate(np.diff(self.ends, prepend=0)):
            middle = centroids[:, number * BLOCK:(number + 1) * BLOCK]
            width = min(BLOCK, dims - number * BLOCK)
            block = values[read:read + size * width].reshape(size, width)
            read += size * width
            self.blocks.append(block)
            partial.append(((block[:, None, :] - middle) ** 2).sum(axis=2))
        by_code = np.concatenate(partial)
        distances = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for code in self.codes:
            distances += by_code[code]
        # argmin takes the first of equal distances, hence the smaller number.
        self.cluster = distances.argmin(axis=1)
        self.distance = distances[np.arange(len(distances)), self.cluster]

    def totals(self, clusters: int) -> np.ndarray:
        """Count, summed distance and summed components per cluster."""
        columns = [np.bincount(self.cluster, minlength=clusters), np.zeros(clusters, np.int64)]
        np.add.at(columns[1], self.cluster, self.distance)
        for block, end, code in zip(self.blocks, self.ends, self.codes):
            cell = self.cluster * len(block) + (code - (end - len(block)))
            often = np.bincount(cell, minlength=clusters * len(block)).reshape(clusters, -1)
            columns.extend((often @ block).T)
        return np.stack(columns, axis=1).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, _Chunk]]:
    for batch in batches:
        for row in range(batch.num_rows):
            packed = (batch.column(name)[row].as_py() for name in ("entries", "sizes", "codes"))
            yield batch.column("keys")[row].values, _Chunk(*packed, centroids)


def _totals(chunks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Count, summed distance and summed components of every cluster that has vectors."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for _, chunk in _chunks(batches, centroids):
            totals += chunk.totals(len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(totals.tolist())],
                                         ["cluster", "totals"])

    partial = chunks.mapInArrow(tally, "cluster int, totals array<bigint>")
    sums = [F.sum(F.col("totals")[i]) for i in range(centroids.shape[1] + 2)]
    # One row per cluster reaches the driver.
    rows = partial.groupBy("cluster").agg(F.array(*sums).alias("totals")).collect()
    return {row.cluster: (row.totals[0], row.totals[1], row.totals[2:]) for row in rows if row.totals[0]}


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 16,
            rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of k-means.

    Component x becomes ``floor(scale * x)``. The first centroids are the vectors whose
    ``seed:key`` has the smallest SHA-256; every round assigns all vectors to the nearest
    centroid (ties: the smaller number) and moves each centroid to the mean of its vectors,
    rounded down. A centroid without vectors stays.

    Returns the key, ``cluster``, squared ``distance``, ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256``, a digest of the
    final centroid. Vectors that are null, of another length or with a null, infinite or NaN
    component have no row, nor have those with a scaled component beyond ``LARGEST``. Each of
    several rows with the same key gets its row. Fewer vectors than ``clusters`` make fewer
    clusters; without vectors the result is empty. Other columns are not looked at.
    """
    spark = vectors.sparkSession
    scaled = F.transform(vector, lambda x: x.cast("double") * F.lit(float(scale)))
    usable = F.forall("_v", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)) & ~F.isnan(x))
    whole = (vectors.select(F.col(key).alias("_key"), scaled.alias("_v"))
             .where((F.size("_v") == dims) & usable)
             .select("_key", F.transform("_v", lambda x: F.floor(x).cast("bigint")).alias("_v")))
    key_type = vectors.schema[key].dataType.simpleString()
    place = scratch_dir(spark, "centroids")
    whole.mapInArrow(_encode(dims), f"keys array<{key_type}>, entries binary, sizes binary, codes binary"
                     ).write.parquet(place)
    chunks = spark.read.parquet(place)

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_key").cast("string"), F.lit(""))), 256)
    first = [row._v for row in whole.orderBy(order, "_v").limit(clusters).collect()]
    centroids = np.array(first, np.int64).reshape(len(first), dims)
    for _ in range(rounds if first else 0):
        for number, (count, _, sums) in _totals(chunks, centroids).items():
            centroids[number] = [total // count for total in sums]
    inertia = {number: distance for number, (_, distance, _) in _totals(chunks, centroids).items()} if first else {}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, chunk in _chunks(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(chunk.cluster, pa.int32()), pa.array(chunk.distance)], ["_key", "cluster", "distance"])

    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = F.array(*[F.struct(F.lit(inertia.get(i, 0)).cast("bigint").alias("inertia"), F.lit(digest).alias("digest"))
                      for i, digest in enumerate(digests or [""])])
    fact = F.get(facts, F.col("cluster"))
    return chunks.mapInArrow(assign, f"_key {key_type}, cluster int, distance bigint").select(
        F.col("_key").alias(key), "cluster", "distance", fact["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), fact["digest"].alias("centroid_sha256"))

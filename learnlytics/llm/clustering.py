"""K-means on integer vectors, with distances read from tables of squared differences.

Vectors are kept in blocks.  For each dimension, a block holds the integers that occur
in it and, for each vector, which of them it has.  A round tabulates the squared
difference of every such integer to every centroid; the distances of a block are then
look-ups in these tables, added up over the dimensions.  All arithmetic is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.store import save

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Larger components take no part: their squared distances might not fit 64 bits.
LARGEST = 131_072

BLOCK = "ids binary, sizes binary, values binary, codes binary"
#: What the totals of a cluster hold besides the sums of its dimensions.
MEMBERS, INERTIA = -1, -2


def _integers(vectors: list | pa.Array, dimensions: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else np.array(vectors)
    return np.floor(flat.astype(np.float64) * SCALE).astype(np.int64).reshape(-1, dimensions)


def _encode(dimensions: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Codes have 16 bits.
            for part in (batch.slice(k, 1 << 16) for k in range(0, batch.num_rows, 1 << 16)):
                columns = [np.unique(c, return_inverse=True) for c in _integers(part["embedding"], dimensions).T]
                yield pa.record_batch([[a.tobytes()] for a in (
                    part["vec_id"].to_numpy(), np.array([len(v) for v, _ in columns]),
                    np.concatenate([v for v, _ in columns]), np.array([c for _, c in columns], np.uint16))],
                    names=["ids", "sizes", "values", "codes"])

    return encode


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """Of each block: the vectors' ids, each dimension's occurring integers, and their codes by dimension and vector."""
    for batch in batches:
        for k in range(batch.num_rows):
            ids, sizes, values = (np.frombuffer(batch[c][k].as_buffer(), np.int64) for c in ("ids", "sizes", "values"))
            codes = np.frombuffer(batch["codes"][k].as_buffer(), np.uint16).reshape(len(sizes), -1)
            yield ids, np.split(values, np.cumsum(sizes)[:-1]), codes


def nearest_centroids(values: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a block (of equally near ones, the first) and its squared distance."""
    distances = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for occurring, code, centre in zip(values, codes, centroids.T, strict=True):
        table = (occurring[:, None] - centre) ** 2
        distances += table[code]
    nearest = distances.argmin(1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def _add_up(centroids: np.ndarray):
    """Totals of the vectors nearest to each centroid, once per task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, dimensions = centroids.shape
        totals = {(c, d): 0 for c in range(count) for d in range(INERTIA, dimensions)}
        for _, values, codes in _decode(batches):
            nearest, distances = nearest_centroids(values, codes, centroids)
            vectors = np.array([v[c] for v, c in zip(values, codes, strict=True)])
            for c in range(count):
                own = nearest == c
                totals[c, MEMBERS] += int(own.sum())
                totals[c, INERTIA] += sum(distances[own].tolist())
                for d, total in enumerate(vectors[:, own].sum(1).tolist()):
                    totals[c, d] += total
        yield pa.record_batch([
            pa.array([c for c, _ in totals], pa.int32()), pa.array([d for _, d in totals], pa.int32()),
            pa.array([Decimal(t) for t in totals.values()], pa.decimal128(38, 0))], names=["cluster", "dimension", "total"])

    return add_up


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    partial = blocks.mapInArrow(_add_up(centroids), "cluster int, dimension int, total decimal(38,0)")
    return {(r.cluster, r.dimension): int(r.total) for r in partial.groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect()}


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, codes in _decode(batches):
            nearest, distances = nearest_centroids(values, codes, centroids)
            yield pa.record_batch([ids, nearest.astype(np.int32), distances], names=["vec_id", "cluster", "distance"])

    return assign


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> DataFrame:
    """Assign ``vec_id, embedding`` to centroids: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Each component becomes the integer ``floor(1024 * x)``.  The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; each round replaces
    them by the averages of their vectors, rounded down, and one without vectors stays.
    With fewer vectors than ``clusters``, there are as many centroids.  Repeated rows count
    each.  Rows without an id, and vectors of another length or with a component that
    is null, not finite or over 131,072 in size, take no part.  An inertia too large for
    64 bits is null.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") == dimensions) & F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.abs(x) < LARGEST))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(digest, "embedding").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = _integers([r.embedding for r in first], dimensions)
    blocks = save(usable.mapInArrow(_encode(dimensions), BLOCK), "vector-blocks")
    for _ in range(rounds):
        totals = _totals(blocks, centroids)
        moved = np.array([
            [totals[c, d] // totals[c, MEMBERS] for d in range(dimensions)] if totals[c, MEMBERS] else centre
            for c, centre in enumerate(centroids.tolist())])
        if (moved == centroids).all():
            break
        centroids = moved
    totals = _totals(blocks, centroids)
    every = sum(totals[c, INERTIA] for c in range(len(centroids)))
    found = spark.createDataFrame(
        [(c, str(totals[c, INERTIA]), str(every), hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
         for c, centre in enumerate(centroids.tolist())], "cluster int, cluster_inertia string, inertia string, centroid_sha256 string")
    found = found.select("cluster", *[F.expr(f"try_cast({c} as long)").alias(c) for c in ("cluster_inertia", "inertia")], "centroid_sha256")
    assigned = blocks.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long")
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

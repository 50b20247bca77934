"""Approximate nearest neighbours by cosine, from a robust-pruned directed graph per shard.

Vectors are dealt into shards.  In each, vectors join the graph in growing batches:
a greedy search from a fixed entry proposes neighbours, and pruning drops a
candidate that lies much nearer to a chosen neighbour than to the vector itself
(``SLACK`` relaxes this), which keeps edges in diverse directions.  A query runs a
beam search in every shard, and the best of all shards are its answer.  Scores are
computed from the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.store import save

#: Larger shards mean fewer searches for each query, but a beam of this width then misses more neighbours.
SHARD_VECTORS, QUERY_BLOCK = 5000, 1000
#: Edges of a vector, candidates that a search holds, and those it follows at a time.
DEGREE, BEAM, FRONT = 32, 64, 4
SLACK = 1.2


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The BEAM most similar vectors found for each query (-1: none), and their similarity, best first."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    found = np.full((n, BEAM), -1)
    near = np.full((n, BEAM), -np.inf, np.float32)
    found[:, 0], near[:, 0] = entry, queries @ vectors[entry]
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for "no neighbour"
    seen[:, [entry, -1]] = True
    followed = found < 0
    while not followed.all():
        # The nearest candidates that weren't followed yet; those of finished queries lead nowhere.
        front = np.argsort(np.where(followed, np.inf, -near), axis=1, kind="stable")[:, :FRONT]
        ready = ~followed[rows, front]
        followed[rows, front] = True
        new = np.where(ready[:, :, None], graph[found[rows, front]], -1).reshape(n, -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        near_new = np.einsum("qcd,qd->qc", vectors[new], queries)
        near_new[new < 0] = -np.inf
        found, near = np.concatenate([found, new], 1), np.concatenate([near, near_new], 1)
        followed = np.concatenate([followed, new < 0], 1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :BEAM]
        found, near, followed = found[rows, best], near[rows, best], followed[rows, best]
    return found, near


def prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE of each point's candidates (-1: none): the nearest, without those a chosen one stands for."""
    rows = np.arange(len(points))
    apart = 2 - 2 * np.einsum("pcd,pd->pc", vectors[candidates], vectors[points])
    apart[(candidates < 0) | (candidates == points[:, None])] = np.inf
    chosen = np.full((len(points), DEGREE), -1)
    left = apart.copy()
    for k in range(DEGREE):
        best = left.argmin(1)
        alive = np.isfinite(left[rows, best])
        if not alive.any():
            break
        chosen[alive, k] = candidates[rows, best][alive]
        between = 2 - 2 * np.einsum("pcd,pd->pc", vectors[candidates], vectors[candidates[rows, best]])
        left[SLACK**2 * between <= apart] = np.inf
        left[rows, best] = np.inf
    return chosen


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of each unit vector, and the entry: the vector nearest to the average."""
    n = len(vectors)
    graph = np.full((n, DEGREE), -1)
    entry = int(np.argmax(vectors @ vectors.mean(0)))
    order = np.random.default_rng(0).permutation(n)
    order = np.r_[entry, order[order != entry]]
    done = 1
    while done < n:
        batch = order[done:done + min(max(done, 16), 1000)]
        found, _ = beam_search(vectors, graph, entry, vectors[batch])
        graph[batch] = prune(vectors, batch, np.concatenate([found, np.tile(batch[:BEAM], (len(batch), 1))], 1) if done < BEAM else found)
        # Edges lead back as well; a vector that gets too many keeps a diverse choice of the nearest.
        source, slot = np.nonzero(graph[batch] >= 0)
        target, back = graph[batch][source, slot], batch[source]
        touched = np.unique(target)
        old, column = np.nonzero(graph[touched] >= 0)
        target, back = np.r_[target, touched[old]], np.r_[back, graph[touched][old, column]]
        near = np.einsum("ed,ed->e", vectors[target], vectors[back])
        by = np.lexsort((-near, target))
        target, back = target[by], back[by]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        lists = np.full((len(touched), BEAM), -1)
        fits = place < BEAM
        lists[np.searchsorted(touched, target[fits]), place[fits]] = back[fits]
        graph[touched] = prune(vectors, touched, lists)
        done += len(batch)
    return graph, entry


def _matrix(lists: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _index(group: pa.Table) -> pa.Table:
    size = group["size"][0].as_py()
    graph, entry = build_graph(_unit(_matrix(group["embedding"], size)))
    return pa.table({
        "size": pa.array([size], pa.int32()), "shard": group["shard"][:1], "entry": pa.array([entry]),
        "graph": [graph.astype("<i4").tobytes()], "vectors": [_matrix(group["embedding"], size).astype("<f8").tobytes()],
        "ids": pa.array([group["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))})


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch["size"][row].as_py()
                vectors = np.frombuffer(batch["vectors"][row].as_buffer(), "<f8").reshape(-1, size)
                graph = np.frombuffer(batch["graph"][row].as_buffer(), "<i4").reshape(-1, DEGREE)
                asked = batch["queries"][row].values
                queries = _matrix(asked.field("embedding"), size)
                found, _ = beam_search(_unit(vectors), graph, batch["entry"][row].as_py(), _unit(queries))
                ids, out = batch["ids"][row].as_py(), []
                lengths = np.linalg.norm(vectors, axis=1)
                for query, own, near in zip(asked.field("vec_id").to_pylist(), queries, found, strict=True):
                    near = near[near >= 0][:4 * k + 4]
                    scores = (vectors[near] @ own) / (lengths[near] * np.linalg.norm(own))
                    best = sorted((-s, i) for s, v in zip(scores.tolist(), near.tolist(), strict=True) for i in ids[v] if i != query)
                    out += [(query, i, -s) for s, i in best[:k]]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*out, strict=True) if out else ([], [], []), (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both have ``vec_id, embedding``; a query's own id is no answer.  Ties go to the
    smaller id.  Rows without an id and vectors that are null, zero or not finite throughout take no part, and
    only vectors of equal length are compared.  Repeated rows count once; an id with several vectors answers, and
    asks, with the nearest of them.  Of equal vectors, the graph holds one with its ``k + 1`` smallest ids.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
            "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
        ).distinct().withColumn("size", F.size("embedding"))

    first = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = usable(vectors).withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    distinct = save(distinct.groupBy("size", "embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = distinct.count() // shard_vectors + 1
    index = save(distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).groupBy("size", "shard").applyInArrow(
        _index, "size int, shard long, entry long, graph binary, vectors binary, ids array<array<long>>"), "graphs")
    asked = save(usable(queries), "queries")
    blocks = asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(asked.count() // QUERY_BLOCK + 1)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    everywhere = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    # Both sides are shuffled: one copy of the queries for each shard soon exceeds what a broadcast can hold, though their table looks small.
    found = everywhere.hint("merge").join(index, ["size", "shard"]).mapInArrow(_search(k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Near-duplicate texts by SimHash, linked through vantage-point partitions.

Distances between random 64-bit fingerprints crowd around 32, so a vantage-point
tree over whole fingerprints can't prune at a radius of a few bits: its search
visits nearly every leaf.  The fingerprints are therefore first dealt out by equal
bits.  Of ``max_bits + 2`` segments, a pair that differs in at most ``max_bits`` bits
agrees in two at least, and every two segments make a shard of the fingerprints
equal there.  Within it vantage points do the rest: fingerprints are parted by
their distance from one, and by the triangle inequality a pair within reach lies in
one part or in the overlap of two neighbours.  No pair is missed, and no list of
all pairs is made: a part gives links that join what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.components import connected_components
from learnlytics.llm.store import save

#: Distances from the fixed vantage point that one part of a shard spans.
SHELL = 8
#: Fingerprints that a leaf of a vantage-point tree holds.
LEAF = 256


def _fingerprints(shingle_words: int, seed: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        def of(text: bytes | None) -> int:
            words = (text or b"").lower().split()
            if not words:
                return 0
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            size = min(shingle_words, len(words))
            starts = [0, *ends[:len(words) - size].tolist()]
            hashes = np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, (ends[size - 1:] - 1).tolist(), strict=True)),
                                 np.uint64, len(starts))
            counts = np.zeros(64, np.int64)
            for first in range(0, len(hashes), 1 << 16):
                part = hashes[first:first + (1 << 16)]
                counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
            return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])

        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array([of(t.as_buffer().to_pybytes() if t.is_valid else None) for t in batch["text"]], pa.int64())],
                                  names=["doc_id", "fingerprint"])

    return make


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of ``doc_id, text``.

    Words are lower-cased (A-Z) and parted by ASCII white space.  Each shingle of
    ``shingle_words`` words, repeats included, is hashed with XXH64; a bit is set if
    more than half of the hashes have it.  Shorter texts are one shingle; texts
    without words, null ones too, get 0.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(_fingerprints(shingle_words, seed), "doc_id long, fingerprint long")


def as_hex(fingerprint: str) -> Column:
    """The 16 hex digits of a fingerprint column."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _distance(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point).astype(np.int8)


def _leaf_links(points: np.ndarray, reach: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links that join each cluster: every point is linked once, to the one that first reaches it."""
    alone = points
    while len(alone):
        front, alone = [alone[0]], alone[1:]
        while front and len(alone):
            near = _distance(alone, point := front.pop()) <= reach
            if near.any():
                found = alone[near]
                yield from ((point, other) for other in found)
                front.extend(found)
                alone = alone[~near]


def vantage_links(points: np.ndarray, reach: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links between distinct fingerprints at most ``reach`` bits apart that join all that such pairs join.

    A vantage-point tree: points are parted at the median distance from one of them,
    and the nearer part also gets those up to ``reach`` beyond the median, which
    alone can have partners in it.
    """
    parts = [points]
    while parts:
        part = parts.pop()
        if len(part) > LEAF:
            distance = _distance(part, part[0])
            middle = np.median(distance)
            near, far = part[distance <= middle + reach], part[distance > middle]
            if len(near) < 0.9 * len(part):
                parts += [near, far]
                continue
        yield from _leaf_links(part, reach)


def _shard_links(reach: int):
    """Links within each shard of batches that are sorted by shard; a shard may go on in the next batch."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(shards: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
            # A shard of two needs one comparison; larger ones are searched one by one.
            first = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
            size = np.diff(np.r_[first, len(shards)])
            two = first[size == 2]
            two = two[np.bitwise_count(points[two] ^ points[two + 1]) <= reach]
            found = [np.stack([points[two], points[two + 1]], 1)]
            for start, n in zip(first[size > 2].tolist(), size[size > 2].tolist(), strict=True):
                found.append(np.array(list(vantage_links(points[start:start + n], reach)), np.uint64).reshape(-1, 2))
            pairs = np.concatenate(found).view(np.int64)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            shards = batch["shard"].to_numpy()
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            last = np.searchsorted(shards, shards[-1])
            if held and (last or held[-1][0][-1] != shards[0]):
                held.append((shards[:last], points[:last]))
                yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))
                held = []
            elif last:
                yield links(shards[:last], points[:last])
            held.append((shards[last:], points[last:]))
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return make


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values reachable in steps of at most ``max_bits`` bits."""
    bounds = [round(64 * k / (max_bits + 2)) for k in range(max_bits + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:], strict=False)]
    signed = [((a | b) ^ 1 << 63) - (1 << 63) for a, b in combinations(masks, 2)]
    # The distance from a fixed vantage point parts a shard once more; a fingerprint near the
    # upper end of its part also goes to the next one.
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(0x2545F4914F6CDD1D)))
    shells = F.array_distinct(F.array(F.floor(distance / SHELL), F.floor((distance + max_bits) / SHELL)))
    shards = distinct.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)])).alias("table"),
        shells.alias("shells"))
    shards = shards.select("fingerprint", F.explode("shells").alias("shell"), "table").select(
        "fingerprint", F.xxhash64("table", "shell").alias("shard"))
    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_shard_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of ``doc_id, text``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits; a component
    has the smallest ``doc_id`` reachable over such links.  Texts without words share
    the fingerprint 0 and link like any others.  The fingerprint is given as 16 hex digits.
    """
    prints = save(fingerprints(docs, shingle_words), "fingerprints")
    distinct = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    nodes = connected_components(fingerprint_links(distinct, max_bits))
    named = distinct.join(nodes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id")

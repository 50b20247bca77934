"""Packing documents into training sequences of fixed length from the histogram of lengths.

Documents longer than a sequence are cut into full sequences and a rest.  The
histogram of piece lengths has at most ``max_tokens`` entries whatever the
corpus holds, so the packing patterns are found on the driver, longest lengths
first, each going to the open pattern with the fewest tokens.  Every piece has a
rank among those of its length, and its rank leads to its place.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.store import save
from learnlytics.llm.tokens import CACHED_WORDS, word_encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long, ids binary"


def cut(n_tokens: int, max_tokens: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, then the rest."""
    full, rest = divmod(n_tokens, max_tokens)
    return [max_tokens] * full + [rest] * (rest > 0)


def _pieces(tokenizer_json: str, max_tokens: int, end_id: int, with_ids: bool, cached_words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, cached_words)
        end = struct.pack("<I", end_id)
        task, seen = TaskContext.get().partitionId(), [0] * (max_tokens + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part, rows = batch.slice(first, 500), []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist()), strict=True):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for length in cut(total, max_tokens):
                        piece = ids[4 * start:4 * (start + length)]
                        rows.append((doc_id, start, length, zlib.crc32(piece), total, task, seen[length],
                                     piece if with_ids else None))
                        seen[length] += 1
                        start += length
                yield pa.record_batch([pa.array(c, pa.binary() if k == 7 else pa.int64())
                                       for k, c in enumerate(zip(*rows, strict=True))], names=PIECES.replace(",", "").split()[::2])

    return make


def packing_patterns(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths with the number of sequences that use each.

    Lengths are placed longest first.  A length goes to the patterns with the
    fewest tokens that have room for it; if it doesn't occur often enough to
    fill all sequences of a pattern, the pattern splits.
    """
    open_by_fill: dict[int, list[tuple[int, list[int]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            fill = min((f for f in open_by_fill if f + length <= max_tokens), default=0)
            if fill:
                count, pattern = open_by_fill[fill].pop()
                used, placed = min(count, left), 1
                if used < count:
                    open_by_fill[fill].append((count - used, pattern))
                if not open_by_fill[fill]:
                    del open_by_fill[fill]
            else:
                # No open pattern has room: new ones hold the length as often as it fits.
                placed, pattern = min(left, max_tokens // length), []
                used = left // placed
            pattern = pattern + [length] * placed
            open_by_fill.setdefault(sum(pattern), []).append((used, pattern))
            left -= used * placed
    return [entry for fill in sorted(open_by_fill, reverse=True) for entry in open_by_fill[fill]]


def _places(patterns: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """For each run of equal places: its first rank, sequence and offset, and the pieces that each sequence takes."""
    rows, ranks, sequence = [], {}, 0
    for count, pattern in patterns:
        offset = 0
        for length in dict.fromkeys(pattern):
            each = pattern.count(length)
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset, each))
            ranks[length] = rank + count * each
            offset += length * each
        sequence += count
    rows.sort()
    return dict(zip(("length", "rank", "sequence", "offset", "each"),
                    np.array(rows, np.int64).reshape(-1, 5).T, strict=True))


def _placed(places: dict[str, np.ndarray]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (places["length"] << 44) + places["rank"]
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.searchsorted(key, (length << 44) + rank, side="right") - 1
            nth, each = rank - places["rank"][run], places["each"][run]
            keep = [c for c in batch.schema.names if c != "rank"]
            yield pa.record_batch([*[batch[c] for c in keep], pa.array(places["sequence"][run] + nth // each),
                                   pa.array(places["offset"][run] + nth % each * length)],
                                  names=[*keep, "sequence_id", "offset"])

    return place


def pack(docs: DataFrame, tokenizer_json: str, max_tokens: int = 2048, end_id: int = 1, with_ids: bool = True,
         cached_words: int = CACHED_WORDS) -> DataFrame:
    """Place every token of ``doc_id, text`` in a sequence of at most ``max_tokens``.

    Returns one row per piece: ``doc_id, start`` (its document's tokens before it),
    ``length, ids_crc32, doc_tokens, sequence_id, offset`` and, unless ``with_ids`` is
    false, its ``ids`` as unsigned 32-bit little-endian integers.  Each document ends
    with ``end_id``; a null or empty text is that id alone.  Rows that share a
    ``doc_id`` are packed as documents of their own.  Python workers go on holding up to twice
    ``cached_words`` words in memory after the job.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    pieces = save(source.mapInArrow(_pieces(tokenizer_json, max_tokens, end_id, with_ids, cached_words), PIECES), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    ranked = pieces.join(bases, ["length", "task"]).select(*columns, (F.col("base") + F.col("nth")).alias("rank"))
    kinds = ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in [*columns, "sequence_id", "offset"])
    return ranked.mapInArrow(_placed(_places(packing_patterns(histogram, max_tokens))), kinds)

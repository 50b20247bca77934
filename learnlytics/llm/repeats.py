"""Removing repeated passages by a distributed difference-cover suffix sort.

Two passages of ``min_bytes`` equal bytes are neighbours in the sorted order of all
suffixes.  A full order isn't needed to find them, only the order of prefixes of
that length, so the sort works on names: the name of a position is a 64-bit number
for the bytes that follow it, made of the names of three shorter stretches, and
these of three shorter ones again.  Equal bytes have equal names, so equal prefixes
are adjacent once names are sorted.

The positions of a difference cover (``COVER``) are sampled.  For any two
positions, some shift below ``PERIOD`` takes both to sampled ones.

1. Sampled names of ``min_bytes - PERIOD + 1`` bytes are sorted.  Where none is
   repeated nearby, no passage is, and the text is done with.
2. The sampled positions left are sorted again by longer names.  A repeated one shows
   that all ``PERIOD`` passages that start at it or after it are repeated.
3. The remaining suffixes, near the ends of repeats, are merged in: their names of
   exactly ``min_bytes`` are sorted together with one copy of what step 2 found.

Texts stay in blocks that are written once, bucketed, and joined with each step's
answers without moving again.  Names go to the sort once per block and text, so a
passage in a third of all documents is no larger a group than the number of blocks.
Two different passages share a name with a chance of 2**-64.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from learnlytics.llm.store import save, shuffle_files_removed

#: Any difference of two positions is, modulo PERIOD, one of two members of COVER.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
#: Least text of a block, and names that one task sorts, in bytes; a Python worker needs about 30 times the latter.
BLOCK_BYTES, SORT_BYTES = 1_000_000, 6_000_000
#: Positions named at a time, and the stretch whose names all others are made of.
SLICE, BASE = 1 << 14, 81
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _triple(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    name = a * MIX[0]
    name += b * MIX[1]
    name ^= name >> np.uint64(31)
    name += c * MIX[2]
    name ^= name >> np.uint64(29)
    name *= MIX[1]
    return name


def position_names(body: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Names of the ``length`` bytes from each of the sorted ``positions``; all must lie within ``body``."""
    names = np.empty(len(positions), np.uint64)
    pieces = np.linspace(0, length - BASE, max(2, -(-length // BASE)) | 1).astype(np.int64)
    at = 0
    while at < len(positions):
        start = positions[at]
        to = np.searchsorted(positions, start + SLICE)
        level, width = body[start:positions[to - 1] + length].astype(np.uint64), 1
        while width < BASE:
            n = len(level) - 2 * width
            level, width = _triple(level[:n], level[width:width + n], level[2 * width:]), 3 * width
        here = positions[at:to] - start
        name = level[here]
        for second, third in zip(pieces[1::2], pieces[2::2], strict=True):
            name = _triple(name, level[here + second], level[here + third])
        names[at:to] = name
        at = to
    return names


class Block:
    """Texts laid end to end, with what the steps so far have found in them."""

    def __init__(self, texts: list[bytes], answers: list[bytes | None]) -> None:
        self.body = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.answers = answers

    def within(self, positions: np.ndarray, length: int) -> np.ndarray:
        """The positions from which ``length`` bytes lie in one text."""
        return positions[positions + length <= self.ends[np.searchsorted(self.ends, positions, side="right").clip(max=len(self.ends) - 1)]]

    def sampled(self, min_bytes: int) -> tuple[np.ndarray, int]:
        grid = (np.arange(0, len(self.body), PERIOD)[:, None] + np.array(COVER)).ravel()
        length = min_bytes - PERIOD + 1
        return self.within(grid[grid < len(self.body)], length), length

    def survivors(self, min_bytes: int) -> tuple[np.ndarray, int]:
        """Sampled positions that step 1 found repeated."""
        length = min_bytes + PERIOD - 1
        return self.within(np.frombuffer(self.answers[0] or b"", "<i8"), length), length

    def starts(self, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of passages: those surely repeated, and those whose names step 3 must sort."""
        n = len(self.body) + 1
        short = np.frombuffer(self.answers[0] or b"", "<i8")
        edges = np.zeros(n + PERIOD, np.int32)
        np.add.at(edges, np.maximum(short - PERIOD + 1, 0), 1)
        np.add.at(edges, short + 1, -1)
        possible = self.within(np.flatnonzero(np.cumsum(edges, dtype=np.int32)[:n] > 0), min_bytes)
        found = np.frombuffer(self.answers[1] or b"", "<i8")
        repeated, first = found >> 1, found & 1
        nearest = np.searchsorted(repeated, possible, side="right") - 1
        sure = (nearest >= 0) & (possible - repeated[nearest] < PERIOD) if len(repeated) else np.zeros(len(possible), bool)
        shown = sure & (first[nearest] == 1) if len(repeated) else sure
        return possible[sure], possible[~sure | shown]

    def removed(self, min_bytes: int) -> np.ndarray:
        """For each byte, whether a repeated passage covers it."""
        sure, _ = self.starts(min_bytes)
        edges = np.zeros(len(self.body) + 1, np.int32)
        for starts in (sure, np.frombuffer(self.answers[2] or b"", "<i8") >> 1):
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + min_bytes, -1)
        return np.cumsum(edges[:-1], dtype=np.int32) > 0


def _positions(block: Block, step: int, min_bytes: int) -> tuple[np.ndarray, int]:
    if step == 0:
        return block.sampled(min_bytes)
    return block.survivors(min_bytes) if step == 1 else (block.starts(min_bytes)[1], min_bytes)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Scalar, Block]]:
    """The blocks of joined batches: their number, their documents and what was found in them."""
    for batch in batches:
        answered = [c for c in batch.schema.names if c.startswith("answer")]
        for k in range(batch.num_rows):
            docs = batch["docs"][k].values
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in docs.field("_bytes")]
            yield batch["block"][k].as_py(), docs, Block(texts, [batch[c][k].as_py() for c in answered])


def _ask(step: int, min_bytes: int, tasks: int):
    """The sorted distinct names of each block, dealt out by range."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = "<u4" if step == 0 else "<u8"
        for number, _, block in _read(batches):
            positions, length = _positions(block, step, min_bytes)
            if not len(positions):
                continue
            names = np.sort(position_names(block.body, positions, length))
            new = _changes(names)
            twice = np.diff(np.r_[np.flatnonzero(new), len(names)]) > 1
            names = names[new]
            rows = [(task, number, names[a:b].astype(width).tobytes(), np.packbits(twice[a:b]).tobytes())
                    for task, (a, b) in _ranges(names, tasks).items()]
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["task", "block", "names", "twice"])

    return ask


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Where sorted values differ from the one before; the first does."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return new


def _ranges(names: np.ndarray, tasks: int) -> dict[int, tuple[int, int]]:
    """Which stretch of sorted names each sort task gets, for those that get any; tasks have equal shares of all numbers."""
    task = (names >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)
    starts = np.flatnonzero(_changes(task))
    return dict(zip(task[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(names)], strict=True), strict=True))


def _answer(step: int):
    """Which names of a range are repeated, in one block or over several, and which block has each first."""

    def answer(group: pa.Table) -> pa.Table:
        width = "<u4" if step == 0 else "<u8"
        group = group.sort_by("block")
        parts = [np.frombuffer(x.as_buffer(), width) for x in group["names"]]
        twice = np.concatenate([np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(p)) for x, p in zip(group["twice"], parts, strict=True)])
        names = np.concatenate(parts)
        order = np.argsort(names, kind="stable")
        ordered = names[order]
        new = _changes(ordered)
        run = np.cumsum(new, dtype=np.int32) - 1
        repeated = (np.bincount(run) > 1) | (np.bincount(run, weights=twice[order]) > 0)
        flags = np.zeros(len(names), np.uint8)
        flags[order] = repeated[run] * (1 + new)
        bounds = np.cumsum([0, *map(len, parts)])
        return pa.table({"task": group["task"], "block": group["block"],
                         "flags": [np.packbits(np.stack([flags[a:b] > 0, flags[a:b] > 1])).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]})

    return answer


def _locate(step: int, min_bytes: int, tasks: int):
    """Turns the answers on a block's names back into positions; bit 0 marks the first copy after step 1."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags_of = dict(zip(batch["block"].to_pylist(), batch["flags"].to_pylist(), strict=True))
            for number, _, block in _read([batch]):
                positions, length = _positions(block, step, min_bytes)
                names = position_names(block.body, positions, length)
                distinct = np.sort(names)
                distinct = distinct[_changes(distinct)]
                ranges = _ranges(distinct, tasks)
                flags = np.zeros((2, len(distinct)), bool)
                for answer in flags_of[number]:
                    a, b = ranges[answer["task"]]
                    bits = np.unpackbits(np.frombuffer(answer["flags"], np.uint8), count=2 * (b - a))
                    flags[:, a:b] = bits.reshape(2, b - a)
                repeated, first = distinct[flags[0]], flags[1][flags[0]]
                at = np.searchsorted(repeated, names).clip(max=max(len(repeated) - 1, 0))
                hit = repeated[at] == names if len(repeated) else np.zeros(len(names), bool)
                found = positions[hit]
                if step:
                    _, once = np.unique(names[hit], return_index=True)
                    lead = np.zeros(len(found), np.int64)
                    lead[once] = 1
                    found = found << 1 | lead & first[at[hit]]
                yield pa.record_batch([pa.array([number]), pa.array([found.astype("<i8").tobytes()])], names=["block", f"answer{step}"])

    return locate


def _finish(min_bytes: int, schema: StructType, text: bool):
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, docs, block in _read(batches):
            removed = block.removed(min_bytes)
            kept, spans, start = [], [], 0
            for end in block.ends.tolist():
                gone = removed[start:end]
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8))).reshape(-1, 2)
                spans.append([{"start": a, "length": b - a} for a, b in edges.tolist()])
                data = block.body[start:end][~gone].tobytes()
                kept.append(data.decode("utf-8", "ignore") if text else data)
                start = end
            columns = {name: docs.field(name) for name in docs.type.names} if hasattr(docs.type, "names") else {
                docs.type.field(k).name: docs.field(k) for k in range(docs.type.num_fields)}
            columns |= {"_kept": pa.array(kept, pa.string() if text else pa.binary()),
                        "_spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))}
            yield pa.record_batch([columns[f] for f in schema.fieldNames()], names=schema.fieldNames())

    return finish


def _block_bytes(size: int, sort_bytes: int) -> int:
    """Text of a block: each may send names to every sort task, so blocks grow with the root of the input, up to a task's memory."""
    return min(max(BLOCK_BYTES, 45 * isqrt(size)), max(BLOCK_BYTES, sort_bytes))


def remove_repeats(docs: DataFrame, min_bytes: int = 200, as_text: bool = False, sort_bytes: int = SORT_BYTES) -> DataFrame:
    """Cut from each ``text`` all bytes covered by a ``min_bytes`` string that also starts elsewhere.

    Matches lie within one text; they may overlap and may be in the same text.  All
    copies go, the first one too, judged on the texts as given.  Returns the columns
    of ``docs`` except ``text``, with ``_kept`` (the bytes left, joined; with ``as_text`` a
    string without characters cut in two) and ``_spans`` (``start, length`` of each run
    of removed bytes).  Null texts count as empty; repeated rows stay rows of their own.  The
    blocks are a table of the warehouse that is dropped at the end.

    ``sort_bytes`` bounds the names that a task sorts.  With more memory for each Python worker, a larger
    value saves messages between blocks and sorts, whose number grows faster than the input.
    """
    spark = docs.sparkSession
    carried = [c for c in docs.columns if c.lower() != "text"]
    # Rows are numbered as written, so a task that runs again numbers them alike, and equal rows spread over all blocks.
    rows = save(docs.select(*[f"`{c}`" for c in carried], F.col("text").cast("binary").alias("_bytes")), "texts")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("_bytes")), F.lit(0))).first()[0]
    n_blocks = size // _block_bytes(size, sort_bytes) + 1
    buckets = min(n_blocks, 3 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks))
    name = f"text_blocks_{uuid.uuid4().hex}"
    with shuffle_files_removed(spark):
        (rows.select(number.alias("block"), F.struct(*[f"`{c}`" for c in rows.columns]).alias("doc")).groupBy("block")
         .agg(F.collect_list("doc").alias("docs"))
         .write.bucketBy(buckets, "block").saveAsTable(name))
    blocks = spark.table(name)
    sampled = size * len(COVER) // PERIOD
    for step, names_bytes in enumerate((4 * sampled, 8 * sampled, size)):
        tasks = names_bytes // sort_bytes + 1
        asked = blocks.mapInArrow(_ask(step, min_bytes, tasks), "task long, block long, names binary, twice binary")
        flags = asked.groupBy("task").applyInArrow(_answer(step), "task long, block long, flags binary")
        flags = save(flags.groupBy("block").agg(F.collect_list(F.struct("task", "flags")).alias("flags")), "repeat-flags")
        located = blocks.join(flags.hint("shuffle_hash"), "block").mapInArrow(
            _locate(step, min_bytes, tasks), f"block long, answer{step} binary")
        blocks = blocks.join(save(located, "repeat-positions").hint("shuffle_hash"), "block", "left")
    kept = StructType([*docs.select(*[f"`{c}`" for c in carried]).schema.fields, StructField("_kept", StringType() if as_text else BinaryType())])
    kept = StructType([*kept.fields, *spark.createDataFrame([], "_spans array<struct<start: long, length: long>>").schema.fields])
    result = save(blocks.mapInArrow(_finish(min_bytes, kept, as_text), kept), "without-repeats")
    spark.sql(f"DROP TABLE {name}")
    return result


def repeat_report(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """What :func:`remove_repeats` takes from each document, and the hash of what it leaves."""
    found = remove_repeats(docs.select("doc_id", "text"), min_bytes)
    gone = F.aggregate("_spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    return found.select(
        "doc_id", (F.octet_length("_kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("_spans").cast("long").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))

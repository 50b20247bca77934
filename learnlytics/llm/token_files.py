"""Token files: every document's ids in a zstandard frame of its own, with a seek table at the end.

A file is a valid zstandard stream::

    frame of document 1, frame of document 2, ...   ids as unsigned 16- or 32-bit little-endian integers
    skippable frame: seek table                     one ENTRY per document, then a FOOTER

The seek table gives each document's id, number of tokens, compressed size and
the low 32 bits of the XXH64 of its ids, so a reader decompresses only the
documents it wants and checks each.  Spark's text writer commits the files (a
task that is run again replaces its file as a whole); the line break it adds
after every row is the last byte of a skippable frame.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm.tokens import word_encoder

ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("n_tokens", "<u8"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = "<QB7s"  # number of documents, bytes of an id, mark with the final line break
MARK = b"TOKENS\n"
SKIPPABLE = "<II"  # zstandard: a frame that decoders pass over, and its size
SKIP_MAGIC = 0x184D2A5E
#: Compressed bytes that go into one row of the text writer.
ROW_BYTES = 4_000_000
#: Text in one file; its ids take less.
LEAST_FILE_BYTES, MOST_FILE_BYTES = 1 << 25, 1 << 28


def _frames(tokenizer_json: str, end_id: int, wide: bool, level: int, cached_words: int):
    """Turns sorted documents into the rows of one token file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        import zstandard

        encoder = word_encoder(tokenizer_json, cached_words)
        compress = zstandard.ZstdCompressor(level=level).compress
        end = struct.pack("<I", end_id)
        table, row, held = [], [], 0

        def out(parts: list[bytes]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([b"".join(parts)], pa.binary())], names=["value"])

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist()), strict=True):
                    ids += end
                    data = ids if wide else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
                    frame = compress(data)
                    table.append((doc_id or 0, doc_id is not None, len(ids) // 4, len(frame),
                                  xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
                    row.append(frame)
                    held += len(frame)
                    if held >= ROW_BYTES:
                        yield out([*row, struct.pack(SKIPPABLE, SKIP_MAGIC, 1)])
                        table[-1] = (*table[-1][:3], table[-1][3] + struct.calcsize(SKIPPABLE) + 1, table[-1][4])
                        row, held = [], 0
        if table:
            entries = np.array(table, dtype=ENTRY).tobytes()
            footer = struct.pack(FOOTER, len(table), 4 if wide else 2, MARK)
            yield out([*row, struct.pack(SKIPPABLE, SKIP_MAGIC, len(entries) + len(footer)), entries, footer[:-1]])

    return write


def file_count(text_bytes: int, slots: int) -> int:
    """Files for texts of some size: a few per core, of 32 to 256 MB of text each.

    A file is read back as one row, so it must stay far below 2 GB whatever the size of the corpus.
    """
    each = min(max(text_bytes // (3 * slots), LEAST_FILE_BYTES), MOST_FILE_BYTES)
    return text_bytes // each + 1


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1, level: int = 1,
                      cached_words: int = 150_000) -> None:
    """Encode ``doc_id, text`` and write token files in ascending ``doc_id`` order (null ids first).

    A null or empty text gives the end id alone.  Files follow each other in the
    order of their names.  Texts that share an id follow each other in a fixed order, over several files if need be.
    A task keeps the ids of at least ``cached_words`` words in memory, at about 400 bytes each.
    """
    from tokenizers import Tokenizer

    wide = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) > 1 << 16
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    order = ["doc_id", F.xxhash64("text")]
    (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .repartitionByRange(file_count(size, docs.sparkSession.sparkContext.defaultParallelism), *order)
        .sortWithinPartitions(*order)
        .mapInArrow(_frames(tokenizer_json, end_id, wide, level, cached_words), "value binary")
        .select(F.col("value").cast("string"))
        .write.text(path)
    )


def seek_table(content: bytes | memoryview) -> tuple[np.ndarray, np.ndarray, int]:
    """The entries of a file, where each frame starts, and the bytes of an id."""
    size = struct.calcsize(FOOTER)
    count, width, mark = struct.unpack(FOOTER, content[-size:])
    if mark != MARK:
        raise ValueError("not a token file, or cut off")
    table = np.frombuffer(content[-size - count * ENTRY.itemsize:-size], ENTRY)
    return table, np.cumsum(table["size"], dtype=np.int64) - table["size"], width


def read_documents(content: bytes | memoryview, doc_ids: Sequence[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Position in the seek table and ids of the wanted documents; only their frames are decompressed."""
    import xxhash
    import zstandard

    table, starts, width = seek_table(content)
    decompress = zstandard.ZstdDecompressor().decompress
    wanted = range(len(table)) if doc_ids is None else np.flatnonzero(np.isin(table["doc_id"], doc_ids) & (table["has_id"] == 1))
    for k in wanted:
        data = decompress(content[starts[k]:starts[k] + int(table["size"][k])])
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table["checksum"][k]:
            raise ValueError(f"document {table['doc_id'][k]}: checksum differs")
        yield k, np.frombuffer(data, f"<u{width}").astype("<u4")


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of a folder of token files, read back and checked.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as unsigned 32-bit little-endian integers) and, unless
    ``with_ids`` is false, ``ids`` as such bytes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                content = memoryview(content.as_buffer())
                table = seek_table(content)[0]
                before = np.cumsum(table["n_tokens"], dtype=np.int64) - table["n_tokens"].astype(np.int64)
                rows = []
                for k, ids in read_documents(content, doc_ids):
                    entry, data = table[k], ids.tobytes()
                    rows.append((int(entry["doc_id"]) if entry["has_id"] else None, file, int(before[k]),
                                 len(ids), zlib.crc32(data), data if with_ids else None))
                    if len(rows) == 2000:
                        yield _rows(rows)
                        rows = []
                if rows:
                    yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                               names=["doc_id", "file", "within", "n_tokens", "ids_crc32", "ids"])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                total = int(seek_table(memoryview(content.as_buffer()))[0]["n_tokens"].sum())
                yield pa.record_batch([pa.array([file]), pa.array([total], pa.int64())], names=["file", "total"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 1")
    files = files.select("path", "content")
    docs = files.mapInArrow(read, "doc_id long, file string, within long, n_tokens long, ids_crc32 long, ids binary")
    # One row per file: file names, padded to five digits, sort by length and text.
    order = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.mapInArrow(totals, "file string, total long").select(
        "file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("base"))
    columns = ["doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"]
    return docs.join(bases, "file").select(*columns, *["ids"] * with_ids)

"""Tables that grow by batches: each batch writes only its own rows.

A batch is one folder, ``batches/batch=<id>``, which a repeated batch overwrites, so a replay
after a failure changes nothing.  Many small batches are merged now and then: the merged
rows go to a new folder, and one line in ``merges`` then names it.  Readers take the merged rows of
each partition and the batches after them, so an interrupted merge is never seen.  Nothing is
deleted; storage rules may expire batches and merged folders that a later merge has replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Bytes of rows that a merged file holds at most.
FILE_BYTES = 1 << 27
#: Batches of a keyed table after which it is merged, so that reading it doesn't slow down.
MERGE_EVERY = 100


class BatchTable:
    """Rows in batches below ``path``, partitioned by ``partition_by`` (columns of ``schema``)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = (),
                 file_format: str = "parquet", compression: str = "snappy"):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.file_format, self.compression = file_format, compression

    def _load(self, folder: str, schema: StructType, file_format: str) -> DataFrame:
        """A folder's rows and their ``file``; none before the first write."""
        try:
            return self.spark.read.schema(schema).format(file_format).load(f"{self.path}/{folder}").withColumn("file", F.col("_metadata.file_path"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema).withColumn("file", F.lit(""))

    def _columns(self, **more: str) -> StructType:
        return StructType([*self.schema.fields, *[StructField(name, StringType() if kind == "string" else LongType()) for name, kind in more.items()]])

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write the rows of a batch; repeating it replaces them."""
        (rows.select(*self.schema.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("compression", self.compression).format(self.file_format).partitionBy(*self.partition_by)
         .save(f"{self.path}/batches/batch={batch_id}"))

    def _merges(self) -> tuple[DataFrame, list[str], int]:
        """Per partition, the folder of its last merge; these folders; and the last batch merged, -1 before the first merge.

        A merge covers all partitions with new rows, so only batches after the last merge are left to read.
        """
        parts = [self.schema[c] for c in self.partition_by]
        done = self._load("merges", StructType(parts).add("merge", "string").add("through", "long"), "json")
        last = done.groupBy(*self.partition_by).agg(F.max_by("merge", "through").alias("last_merge"), F.max("through").alias("through"))
        folders = last.select("last_merge", "through").distinct().where("through is not null").collect()
        return last, [f["last_merge"] for f in folders], max([f["through"] for f in folders], default=-1)

    def _same_part(self, a: DataFrame, b: DataFrame) -> Column:
        return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in self.partition_by], F.lit(True))

    def _batches_after(self, batch: int) -> DataFrame:
        # A plain value to compare with: Spark then lists and reads the folders of later batches only.
        return self._load("batches", self._columns(batch="long"), self.file_format).where(F.col("batch") > batch)

    def _all_rows(self) -> DataFrame:
        merges, folders, through = self._merges()
        columns = [*self.schema.fieldNames(), "batch", "file"]
        new = self._batches_after(through).select(*columns)
        if not folders:
            return new
        stored = self._load("merged", self._columns(batch="long", merge="string"), self.file_format).where(F.col("merge").isin(folders))
        merged = stored.join(merges, self._same_part(stored, merges) & (stored["merge"] == merges["last_merge"]), "left_semi")
        return merged.select(*columns).union(new)

    def rows(self) -> DataFrame:
        """All rows, each once, with the ``batch`` that wrote it."""
        return self._all_rows().drop("file")

    def files(self) -> DataFrame:
        """The rows in each partition and each ``file`` that holds them."""
        return self._all_rows().groupBy(*self.partition_by, "file").agg(F.count("*").alias("rows"))

    def last_batch(self) -> int:
        """The latest batch, or -1 before the first one; merged ones count when their folders have expired."""
        last = self._load("batches", StructType().add("batch", "long"), self.file_format).agg(F.max("batch")).first()[0]
        return max(-1 if last is None else last, self._merges()[2])

    def snapshot(self) -> DataFrame:
        """The rows of the latest batch alone: the current state where each batch writes all of it."""
        rows = self._load("batches", self._columns(batch="long"), self.file_format)
        return rows.where(F.col("batch") == self.last_batch()).select(*self.schema.fieldNames())

    def current(self, rows: DataFrame) -> DataFrame:
        """The rows that a merge keeps: here, all."""
        return rows

    def merge(self, through: int | None = None, row_bytes: Column | None = None) -> None:
        """Rewrite each partition with new batches as files of FILE_BYTES; ``row_bytes`` is the size of a row (100 by default).

        ``through`` is the last batch to merge, by default the latest.  It and all before it must be finished:
        what a merged batch writes afterwards is never read.
        """
        last, merge = self.last_batch() if through is None else through, uuid.uuid4().hex
        before = self._merges()[2]
        if last <= before:
            return
        touched = self._batches_after(before).where(F.col("batch") <= last).select(*self.partition_by).distinct()
        rows = self.rows().where(F.col("batch") <= last)
        rows = self.current(rows.join(touched, self._same_part(rows, touched), "left_semi"))
        size = F.sum(F.lit(100) if row_bytes is None else row_bytes)
        sizes = rows.groupBy(*self.partition_by).agg((F.floor(size / FILE_BYTES) + 1).alias("files"))
        # A hash of the row itself: a task that runs again sends each row to the same file.
        rows = rows.withColumn("hash", F.xxhash64(*rows.columns))
        spread = rows.join(sizes, self._same_part(rows, sizes)).select(*[rows[c] for c in rows.columns], F.pmod("hash", "files").alias("file"))
        folder = f"{self.path}/merged/merge={merge}"
        (spread.repartition(*self.partition_by, "file").drop("hash", "file").write.option("compression", self.compression)
         .format(self.file_format).partitionBy(*self.partition_by).save(folder))
        parts = StructType([self.schema[c] for c in self.partition_by])
        # One task writes one file, which appears as a whole or not at all.
        (self.spark.read.schema(parts).format(self.file_format).load(folder).distinct()
         .select("*", F.lit(merge).alias("merge"), F.lit(last).alias("through")).coalesce(1).write.mode("append").json(f"{self.path}/merges"))


class KeyedTable(BatchTable):
    """The latest row of each key: a batch writes the rows of the keys that it changes.

    Rows are partitioned by those key columns named in ``partition_by`` and spread over ``slots``
    partitions each; a merge, once in MERGE_EVERY batches, rewrites those with changes.  Rows also
    hold ``updatetime``, the time of their last change.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], slots: int = 1,
                 partition_by: Sequence[str] = ()):
        super().__init__(spark, path, f"{schema}, updatetime timestamp, slot int", [*partition_by, "slot"])
        self.keys, self.slots = list(keys), slots

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the rows of the keys in ``rows`` (one row each) and add new keys.

        Batches are written one after the other, so all before this one are finished and can be merged.
        """
        if batch_id and batch_id % MERGE_EVERY == 0:
            self.merge(batch_id - 1)
        slot = F.pmod(F.hash(*self.keys), F.lit(self.slots))
        self.write(batch_id, rows.withColumns({"updatetime": F.current_timestamp(), "slot": slot}))

    def current(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "batch").alias("latest"))
        return latest.select(*[F.col(f"latest.{c}").alias(c) if c in others else F.col(c) for c in rows.columns])

    def read(self, with_time: bool = False) -> DataFrame:
        """The current rows; ``with_time`` adds ``updatetime``."""
        return self.current(self.rows()).drop("batch", "slot", *[] if with_time else ["updatetime"])

"""Writing tables: partition replacements, bucketed tables, published lines.

Tables are Parquet folders below a warehouse path.  A fact table is
partitioned by ``dt, dn``; a current-state dimension by ``dn``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMPRESSION = "snappy"

# Folder names can't tell an empty value from NULL, so rows keep the names of their empty partition columns.
EMPTY = "_empty"


def _writer(df: DataFrame, partition_by: Sequence[str]):
    # Rebalancing on the partition columns sends each day and site to few
    # tasks, so a day is written as a few files rather than one per task;
    # adaptive execution still splits a partition that is too large.
    if partition_by:
        empty = F.concat_ws(",", *[F.when(F.col(c).cast("string") == "", c) for c in partition_by])
        df = df.withColumn(EMPTY, F.nullif(empty, F.lit(""))).hint("rebalance", *partition_by)
    w = df.write.option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("dt", "dn")) -> None:
    """Replace only the partitions present in ``df``; every other partition stays.

    Rerunning a day therefore replaces that day instead of adding it again.
    """
    _writer(df, partition_by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("dn",)) -> None:
    """Replace the whole table: the current state of a dimension."""
    _writer(df, partition_by).mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType, where: Column | None = None) -> DataFrame:
    """Read a written table with its declared schema, columns in declared order.

    Passing the schema keeps partition values such as ``dt=20190722`` as text
    instead of letting the reader guess a number.  A condition on partition
    columns given as ``where`` prunes the other folders before any file is opened.
    """
    rows = spark.read.schema(StructType([*schema.fields, StructField(EMPTY, StringType())])).parquet(path)
    if where is not None:
        rows = rows.where(where)
    return rows.select(*[
        F.when(F.contains(F.col(EMPTY), F.lit(c)), "").otherwise(F.col(c)).alias(c) if c in ("dt", "dn") else c for c in schema.fieldNames()])


def read_day(spark: SparkSession, path: str, schema: StructType, day: str, columns: Sequence[str] | None = None,
             ) -> DataFrame:
    """One day of a table partitioned by ``dt``: only that day's folder is listed and read.

    ``columns`` picks (and orders) the columns.
    """
    df = read_table(spark, path, schema, F.col("dt") == day)
    return df.select(*columns) if columns else df


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    bucket_column: str = "orderid",
    buckets: int = 10,
    partition_by: Sequence[str] = ("dt", "dn"),
) -> None:
    """Save a catalog table partitioned by ``partition_by`` with ``buckets`` buckets sorted on ``bucket_column``.

    Joins between tables bucketed the same way on the join key read matching
    buckets together instead of shuffling.  The files live at ``path``; the
    catalog entry only points there.  Rewriting replaces the table.  Rows
    are first shuffled on their folder and bucket number, computed as
    bucketing does, so every folder gets one file per bucket while all the
    cluster's tasks take part in the write.
    """
    (
        df.repartition(*partition_by, F.pmod(F.hash(bucket_column), F.lit(buckets)))
        .write.option("compression", COMPRESSION)
        .option("path", path)
        .partitionBy(*partition_by)
        .bucketBy(buckets, bucket_column)
        .sortBy(bucket_column)
        .mode("overwrite")
        .saveAsTable(table)
    )


def publish_lines(lines: DataFrame, topic_path: str, column: str = "line") -> None:
    """Publish each row's ``column`` as one keyless message.

    Offline the topic is a Parquet folder with one ``value`` per message, so a
    line holding any character, a newline included, arrives unchanged; with a
    message broker use :func:`publish_lines_kafka`.  The write commits once,
    so a retried task never publishes a line twice.
    """
    lines.selectExpr(f"`{column}` as value").write.mode("overwrite").option("compression", COMPRESSION).parquet(
        topic_path
    )


def publish_lines_kafka(lines: DataFrame, servers: str, topic: str, column: str = "line") -> None:
    """Publish each row's ``column`` as one keyless message on a Kafka topic (needs the Kafka connector)."""
    (
        lines.selectExpr(f"`{column}` as value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )

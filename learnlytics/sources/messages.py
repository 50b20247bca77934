"""Message topics: the registration, answer, page-view and playback streams.

A topic delivers ``partition, offset, timestamp, value``, the shape of a
Kafka source with the value as text.  Offline, a topic is a Parquet table
of those columns, read as a batch or as a file stream.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from learnlytics.sources.logs import spread_small_input

MESSAGE_SCHEMA = "partition int, offset bigint, timestamp timestamp, value string"
MESSAGE_COLUMNS = ["partition", "offset", "timestamp", "value"]

# Message tables and the topic each one carries.
TOPICS = {
    "register_msgs": "register_topic",
    "quiz_msgs": "qz_log",
    "page_msgs": "page_topic",
    "learn_msgs": "course_learn",
}


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A message table as a batch frame."""
    return spread_small_input(spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*MESSAGE_COLUMNS))


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A message table as a stream from its first file, at most ``max_files_per_trigger`` files per batch.

    A file stream watches a folder; when ``path`` is a single file the
    stream watches its folder for that file name only.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    path = path.rstrip("/")
    files = spark.read.schema(MESSAGE_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and posixpath.basename(files[0]) == posixpath.basename(path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def kafka_messages(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None,
                   starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of ``partition, offset, timestamp, value`` (needs the Kafka connector).

    Reading starts at the earliest offset and takes at most
    ``max_offsets_per_trigger`` messages per batch; the checkpoint, not a
    side table, records how far the job got.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().selectExpr("partition", "offset", "timestamp", "CAST(value AS STRING) AS value")

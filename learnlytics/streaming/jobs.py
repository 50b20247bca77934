"""The stream jobs: registrations, answers, page views, playback, and the raw archive.

Each job is a set of Structured Streaming queries over one topic.  Running
figures live in Spark's state store: counts, sums and question sets are
streaming aggregations in update mode, and the watched ranges of a video
are rows of such an aggregation, too.  Every micro-batch therefore emits
only the keys it changed, with their absolute values, and ``foreachBatch``
writes just those rows to the serving tables (see
:mod:`learnlytics.streaming.batches`); a replayed batch writes them again in
the same place.  Rejected messages go to a checkpointed file sink.  A job stopped
and started again resumes from its checkpoints after the last finished
batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from learnlytics.functions import utc_day_of
from learnlytics.operators import activity, events, geo
from learnlytics.sinks import COMPRESSION
from learnlytics.streaming import video_state
from learnlytics.streaming.batches import BatchTable, KeyedTable

VIDEO_KEY_DDL = "userid int, cwareid int, videoid int"
POINT_KEY_DDL = "userid int, courseid int, pointid int"


def together(*steps: Callable[[], None]) -> None:
    """Run independent table writes as concurrent Spark jobs and wait for all of them."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


@dataclass
class Output:
    """One streaming query of a job: an aggregated frame and what each batch of it updates.

    ``handle`` receives the batch's changed rows; without it the frame is
    appended to Parquet files at ``path``.
    """

    name: str
    frame: DataFrame
    handle: Callable[[DataFrame, int], None] | None = None
    path: str | None = None


class StreamJob:
    """A stream job writing serving tables below ``root``."""

    name = "stream_job"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, keys)

    def state_table(self, name: str, schema: str) -> BatchTable:
        """A small table that each batch writes whole."""
        return BatchTable(self.spark, f"{self.root}/{name}", schema)

    def quarantine(self, rejected: DataFrame) -> Output:
        return Output("quarantine", rejected, path=f"{self.root}/_quarantine")

    def outputs(self, messages: DataFrame) -> list[Output]:
        raise NotImplementedError

    def start(self, messages: DataFrame, trigger: dict | None = None, only: Sequence[str] | None = None) -> list[StreamingQuery]:
        """Start every query of the job on a stream of messages, or ``only`` some outputs; batches every 3 seconds by default."""
        queries = []
        for out in self.outputs(messages):
            if only is not None and out.name not in only:
                continue
            writer = (
                out.frame.writeStream
                .option("checkpointLocation", f"{self.root}/_checkpoint/{out.name}")
                .trigger(**(trigger or {"processingTime": "3 seconds"}))
            )
            if out.handle is not None:
                writer = writer.outputMode("update").foreachBatch(out.handle)
            else:
                writer = (writer.outputMode("append").format("parquet").option("compression", COMPRESSION)
                          .option("path", out.path))
            queries.append(writer.start())
        return queries

    def run_available(self, messages: DataFrame, only: Sequence[str] | None = None) -> None:
        """Process every message available now, then stop."""
        for query in self.start(messages, {"availableNow": True}, only):
            query.awaitTermination()


class RegisterJob(StreamJob):
    """All-time registrations per platform and sliding 60-second counts every 6 seconds.

    Registrations are counted in panes of 6 seconds, which add up to windows when these are read.
    Panes count every registration however late it arrives; give ``watermark`` (for
    example ``"10 minutes"``) to let panes older than that be finalised and their state
    dropped, at the price of ignoring registrations that arrive later than the watermark.
    """

    name = "register_stream_job"

    def __init__(self, spark: SparkSession, root: str, window: int = 60, slide: int = 6,
                 watermark: str | None = None, print_windows: bool = False):
        super().__init__(spark, root)
        self.window, self.slide, self.watermark, self.print_windows = window, slide, watermark, print_windows
        self.totals = self.table("register_totals", "app_name string, num bigint", ["app_name"])
        self.panes = self.table("register_panes", "pane timestamp, app_name string, num bigint", ["pane", "app_name"])

    def windows(self) -> DataFrame:
        """Registrations per window and platform."""
        return activity.register_window_counts(self.panes.read(), self.window, self.slide)

    def outputs(self, messages: DataFrame) -> list[Output]:
        ev = events.clean_register_events(messages)
        timed = ev.withWatermark("timestamp", self.watermark) if self.watermark else ev

        def panes(batch: DataFrame, batch_id: int) -> None:
            self.panes.upsert(batch_id, batch)
            if self.print_windows:
                self.windows().orderBy(F.col("window_start").desc(), "app_name").show(20, truncate=False)

        return [
            Output("totals", activity.register_counts(ev), lambda batch, batch_id: self.totals.upsert(batch_id, batch)),
            Output("windows", activity.register_pane_counts(timed, self.slide), panes),
        ]


class AnswerJob(StreamJob):
    """Question sets and mastery per user, course and knowledge point."""

    name = "answer_stream_job"

    def __init__(self, spark: SparkSession, root: str, questions_per_point: int = 30):
        super().__init__(spark, root)
        self.questions_per_point = questions_per_point
        self.history = self.table("qz_point_history", f"{POINT_KEY_DDL}, questionids array<string>, createtime string",
                                  activity.POINT_KEY)
        self.detail = self.table("qz_point_detail", f"{POINT_KEY_DDL}, qz_sum bigint, qz_count bigint, "
                                                    "qz_istrue bigint, correct_rate double, mastery_rate double, "
                                                    "createtime string", activity.POINT_KEY)

    def outputs(self, messages: DataFrame) -> list[Output]:
        parsed = events.clean_answer_events(messages)

        def points(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                together(
                    lambda: self.history.upsert(batch_id, activity.history_from_figures(batch)),
                    lambda: self.detail.upsert(batch_id, activity.mastery_from_figures(batch, self.questions_per_point)),
                )
            finally:
                batch.unpersist()

        return [Output("points", activity.point_figures(parsed.rows), points), self.quarantine(parsed.quarantine)]


class PointProgressJob(StreamJob):
    """What each user, course and knowledge point had answered, day by day.

    A batch adds rows to the days of its messages and leaves other days alone.
    """

    name = "point_progress_job"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.days = KeyedTable(
            spark, f"{self.root}/qz_point_days", f"{POINT_KEY_DDL}, dt string, qz_sum bigint, qz_istrue bigint, questions array<string>, latest timestamp",
            [*activity.POINT_KEY, "dt"], partition_by=["dt"])

    def outputs(self, messages: DataFrame) -> list[Output]:
        parsed = events.clean_answer_events(messages, (*events.POSITION, "timestamp"))
        return [Output("days", activity.point_day_figures(parsed.rows), lambda batch, batch_id: self.days.upsert(batch_id, batch)),
                self.quarantine(parsed.quarantine)]


class PageJob(StreamJob):
    """Page path counts, views and funnel rates per page, clicks per province and the top provinces."""

    name = "page_stream_job"

    def __init__(self, spark: SparkSession, root: str, ip_blocks: DataFrame, blocks_bound: int | None = None):
        super().__init__(spark, root)
        self.ip_blocks, self.blocks_bound = ip_blocks, blocks_bound
        self.paths = self.table("page_paths", "last_page_id int, page_id int, next_page_id int, num bigint", activity.PATH_KEY)
        self.pages = self.state_table("page_jump_rate", "page_id int, num bigint, jump_rate string")
        self.provinces = self.table("tmp_city_num_detail", "province string, num bigint", ["province"])
        self.top = self.state_table("top_city_num", "province string, num bigint")

    def outputs(self, messages: DataFrame) -> list[Output]:
        parsed = events.clean_page_events(messages)
        located = geo.with_province(parsed.rows, self.ip_blocks, self.blocks_bound)

        def paths(batch: DataFrame, batch_id: int) -> None:
            # Pages are few, so the per-page rates are recomputed from all paths.
            self.paths.upsert(batch_id, batch)
            self.pages.write(batch_id, activity.page_jump_rates(activity.page_totals(self.paths.read())))

        def provinces(batch: DataFrame, batch_id: int) -> None:
            self.provinces.upsert(batch_id, batch)
            self.top.write(batch_id, activity.top_provinces(self.provinces.read()))

        return [
            Output("paths", activity.page_path_counts(parsed.rows), paths),
            Output("provinces", activity.province_counts(located), provinces),
            self.quarantine(parsed.quarantine),
        ]


class LearnJob(StreamJob):
    """Watched ranges, total and effective time per video, and totals per dimension.

    The state of a watched range is one row, so an event reads and changes that alone; ranges are
    put together when they are read.  Only the effective time, which depends on what was
    seen before, needs a function of its own.
    """

    name = "learn_stream_job"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        key = activity.VIDEO_KEY
        self.ranges = self.table("video_interval", f"{VIDEO_KEY_DDL}, ps int, pe int", [*key, "ps"])
        self.totals = self.table("video_learn_detail", f"{VIDEO_KEY_DDL}, totaltime bigint", key)
        self.effective = self.table("video_effective_time", f"{VIDEO_KEY_DDL}, effecttime bigint", key)
        dims_ddl = {"sourcetype": "string"}
        self.dimensions = {
            name: (dim, self.table(name, f"{dim} {dims_ddl.get(dim, 'int')}, totaltime bigint", [dim]))
            for name, dim in activity.PLAYBACK_DIMENSIONS.items()
        }

    def intervals(self) -> DataFrame:
        """Merged watched ranges per user, courseware and video."""
        return activity.merged_intervals(self.ranges.read())

    def detail(self) -> DataFrame:
        """Total and complete time per user, courseware and video."""
        return self.totals.read().join(activity.complete_time(self.intervals()), activity.VIDEO_KEY)

    def outputs(self, messages: DataFrame) -> list[Output]:
        parsed = events.clean_learn_events(messages)
        key = activity.VIDEO_KEY
        effective = parsed.rows.select(*key, "ps", "pe", "ts", "te").groupBy(*key).applyInPandasWithState(
            video_state.update_video, video_state.OUTPUT_SCHEMA, video_state.STATE_SCHEMA, "update",
            GroupStateTimeout.NoTimeout,
        )

        def dimensions(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()

            def one(table: str, dim: str, serving: KeyedTable) -> Callable[[], None]:
                value = "text_value" if dim == "sourcetype" else "int_value"
                rows = batch.where(F.col("dimension") == table).select(F.col(value).alias(dim), "totaltime")
                return lambda: serving.upsert(batch_id, rows)

            try:
                together(*[one(table, dim, serving) for table, (dim, serving) in self.dimensions.items()])
            finally:
                batch.unpersist()

        return [
            Output("ranges", activity.range_ends(parsed.rows), lambda batch, batch_id: self.ranges.upsert(batch_id, batch)),
            Output("totals", activity.playback_totals(parsed.rows, key), lambda batch, batch_id: self.totals.upsert(batch_id, batch)),
            Output("effective", effective, lambda batch, batch_id: self.effective.upsert(batch_id, batch)),
            Output("dimensions", activity.dimension_seconds(parsed.rows), dimensions),
            self.quarantine(parsed.quarantine),
        ]


def archive_stream(topics: dict[str, DataFrame]) -> DataFrame:
    """Messages of several topics as ``value, topic, dt``; ``dt`` is the UTC day of the message time."""
    frames = [df.select("value", F.lit(topic).alias("topic"), utc_day_of("timestamp").alias("dt"))
              for topic, df in topics.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class RawArchive(BatchTable):
    """Every message value of several topics below ``topic=<topic>/dt=<yyyyMMdd>``, as compressed JSON lines.

    JSON lines keep a NULL value NULL and a value holding line breaks whole.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "value string, topic string, dt string", ["topic", "dt"], "json", "gzip")

    def start(self, topics: dict[str, DataFrame], trigger: dict | None = None) -> StreamingQuery:
        """Archive new messages, from where the last run stopped; batches every 3 seconds by default."""
        return (
            archive_stream(topics).writeStream
            .option("checkpointLocation", f"{self.path}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "3 seconds"}))
            .foreachBatch(lambda batch, batch_id: self.write(batch_id, batch))
            .start()
        )

    def compact(self) -> None:
        """Merge the small files of each topic and day with new messages, also while the stream runs.

        Only batches that the stream's checkpoint lists as committed are merged: another may be half written.
        """
        commits = self._load("_checkpoint/commits", StructType().add("value", "string"), "text")
        done = commits.agg(F.max(F.regexp_extract("file", r"(\d+)$", 1).try_cast("long"))).first()[0]
        if done is not None:
            self.merge(done, F.coalesce(F.octet_length("value"), F.lit(0)))

    def read(self) -> DataFrame:
        """``topic, dt, value`` of every message archived."""
        return self.rows().select("topic", "dt", "value")

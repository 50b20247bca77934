"""Stream jobs and event queries over the message tables.

The ``stream_*`` and ``*_stream_job`` functions read a message table as a
stream, run the job until every available message is processed, and return
the final state of a serving table.  The ``clean_*`` functions and the
lookups read the tables as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import activity, events, geo
from learnlytics.session import new_run_dir
from learnlytics.sinks import publish_lines
from learnlytics.sources.logs import ANSWER_LOGS, RawLogs, table_path
from learnlytics.sources.messages import TOPICS, read_messages, stream_messages
from learnlytics.streaming.jobs import AnswerJob, LearnJob, PageJob, PointProgressJob, RawArchive, RegisterJob

#: Files that a stream takes at once, so that a first start doesn't take the whole backlog in one batch.
FILES_PER_BATCH = 100


def _messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, table))


def _keep_rejected(cleaned: events.Events, spark: SparkSession, job: str) -> DataFrame:
    """Write the rejected messages to the run's quarantine; return the events."""
    cleaned.quarantine.write.parquet(f"{new_run_dir(spark, job)}/_quarantine")
    return cleaned.rows


def clean_register_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration messages parsed into ``partition, offset, timestamp, uid, app_name``."""
    return events.clean_register_events(_messages(spark, data_dir, "register_msgs"))


def clean_answer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer messages parsed into typed events; malformed ids are quarantined."""
    return _keep_rejected(events.clean_answer_events(_messages(spark, data_dir, "quiz_msgs")), spark, "clean_answer_events")


def clean_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view messages parsed into typed events; bad page ids are quarantined."""
    return _keep_rejected(events.clean_page_events(_messages(spark, data_dir, "page_msgs")), spark, "clean_page_events")


def clean_learn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playback messages parsed into typed events; malformed or reversed events are quarantined."""
    return _keep_rejected(events.clean_learn_events(_messages(spark, data_dir, "learn_msgs")), spark, "clean_learn_events")


def _ip_blocks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    blocks = spark.read.parquet(table_path(data_dir, "ip_blocks")).select("ip_start", "ip_end", "region")
    # A row count of a Parquet table comes from file footers.
    return blocks, blocks.count()


def ip_province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page event's province from the IP range table: ``partition, offset, ip, province``."""
    blocks, bound = _ip_blocks(spark, data_dir)
    located = geo.with_province(events.clean_page_events(_messages(spark, data_dir, "page_msgs")).rows,
                                blocks, bound)
    return located.select("partition", "offset", "ip", "province")


def salted_two_phase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per platform, counted in two phases so a hot platform spreads over several tasks."""
    return activity.salted_two_phase_count(events.clean_register_events(_messages(spark, data_dir, "register_msgs")))


def publish_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every answer log line as a keyless message; returns the published values."""
    topic = f"{new_run_dir(spark, 'publish_log_lines')}/qz_log"
    publish_lines(RawLogs(spark, data_dir).table(ANSWER_LOGS), topic)
    return spark.read.parquet(topic).select("value")


# --- registration ------------------------------------------------------------

def _run_register(spark: SparkSession, data_dir: str, *only: str, print_windows: bool = False) -> RegisterJob:
    """Run the job, or ``only`` some of its outputs."""
    job = RegisterJob(spark, new_run_dir(spark, RegisterJob.name), print_windows=print_windows)
    job.run_available(stream_messages(spark, table_path(data_dir, "register_msgs"), FILES_PER_BATCH), only or None)
    return job


def register_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration stream job: prints the sliding-window counts, returns the all-time totals per platform."""
    return _run_register(spark, data_dir, print_windows=True).totals.read()


def stream_register_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time registrations per platform."""
    return _run_register(spark, data_dir, "totals").totals.read()


def stream_register_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per platform in 60-second windows sliding every 6 seconds."""
    return _run_register(spark, data_dir, "windows").windows()


# --- answers -----------------------------------------------------------------

def _run_answers(spark: SparkSession, data_dir: str) -> AnswerJob:
    job = AnswerJob(spark, new_run_dir(spark, AnswerJob.name))
    job.run_available(stream_messages(spark, table_path(data_dir, "quiz_msgs"), FILES_PER_BATCH))
    return job


def answer_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer stream job; returns the mastery table."""
    return _run_answers(spark, data_dir).detail.read()


def stream_point_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, distinct questions, correct answers and mastery per user, course and point."""
    return _run_answers(spark, data_dir).detail.read()


def stream_point_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions tried per user, course and point."""
    return _run_answers(spark, data_dir).history.read()


def point_mastery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mastery figures after each day, for the users, courses and points that changed on it."""
    job = PointProgressJob(spark, new_run_dir(spark, PointProgressJob.name))
    job.run_available(stream_messages(spark, table_path(data_dir, "quiz_msgs"), FILES_PER_BATCH))
    return activity.point_progress(job.days.read())


# --- page views --------------------------------------------------------------

def _run_pages(spark: SparkSession, data_dir: str, *only: str) -> PageJob:
    blocks, bound = _ip_blocks(spark, data_dir)
    job = PageJob(spark, new_run_dir(spark, PageJob.name), blocks, bound)
    job.run_available(stream_messages(spark, table_path(data_dir, "page_msgs"), FILES_PER_BATCH), only or None)
    return job


def page_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page stream job; returns views and funnel rate per page."""
    return _run_pages(spark, data_dir).pages.snapshot()


def stream_page_jump_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time counts of page paths."""
    return _run_pages(spark, data_dir, "paths").paths.read()


def stream_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page 1-2-3 funnel with step conversion."""
    job = _run_pages(spark, data_dir, "paths")
    return activity.page_conversion(activity.page_totals(job.paths.read()))


def stream_province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time page events per province."""
    return _run_pages(spark, data_dir, "provinces").provinces.read()


def top3_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three provinces with the most page events so far."""
    return _run_pages(spark, data_dir, "provinces").top.snapshot()


# --- playback ----------------------------------------------------------------

def _run_learn(spark: SparkSession, data_dir: str, *only: str) -> LearnJob:
    job = LearnJob(spark, new_run_dir(spark, LearnJob.name))
    job.run_available(stream_messages(spark, table_path(data_dir, "learn_msgs"), FILES_PER_BATCH), only or None)
    return job


def learn_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playback stream job; returns total and complete time per user, courseware and video."""
    return _run_learn(spark, data_dir).detail()


def stream_video_total_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total viewing seconds per user, courseware and video, replays included."""
    return _run_learn(spark, data_dir, "totals").totals.read()


def stream_video_complete_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of distinct content watched per user, courseware and video."""
    return activity.complete_time(_run_learn(spark, data_dir, "ranges").intervals())


def stream_video_effective_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time spent on not-yet-seen content per user, courseware and video."""
    return _run_learn(spark, data_dir, "effective").effective.read()


def stream_video_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged watched ranges per user, courseware and video."""
    return _run_learn(spark, data_dir, "ranges").intervals()


def _dimension_total(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return _run_learn(spark, data_dir, "dimensions").dimensions[table][1].read()


def stream_chapter_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time viewing seconds per chapter."""
    return _dimension_total(spark, data_dir, "chapter_learn_detail")


def stream_courseware_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time viewing seconds per courseware."""
    return _dimension_total(spark, data_dir, "cwareid_learn_detail")


def stream_edutype_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time viewing seconds per tutoring type."""
    return _dimension_total(spark, data_dir, "edutype_learn_detail")


def stream_sourcetype_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time viewing seconds per playback platform as sent."""
    return _dimension_total(spark, data_dir, "sourcetype_learn_detail")


def stream_subject_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time viewing seconds per subject."""
    return _dimension_total(spark, data_dir, "subject_learn_detail")


# --- raw archive -------------------------------------------------------------

def _archive(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> RawArchive:
    archive = RawArchive(spark, new_run_dir(spark, "raw_log_archive"))
    topics = {topic: stream_messages(spark, table_path(data_dir, table), files_per_batch) for table, topic in TOPICS.items()}
    archive.start(topics, {"availableNow": True}).awaitTermination()
    return archive


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all four topics by topic and arrival day; returns ``topic, dt, value`` as archived."""
    return _archive(spark, data_dir).read()


def raw_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all four topics in small batches and merge the files of each topic and day.

    Returns, as read back, ``topic, dt, messages, text_bytes, files``.
    """
    archive = _archive(spark, data_dir, files_per_batch=1)
    archive.compact()
    files = archive.files().groupBy("topic", "dt").agg(F.count("*").alias("files"))
    return archive.read().groupBy("topic", "dt").agg(
        F.count("*").alias("messages"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("text_bytes"),
    ).join(files, ["topic", "dt"]).select("topic", "dt", "messages", "text_bytes", "files")

"""Event cleaners, playback intervals and the stream jobs' restarts and replays."""

import glob
import os
import shutil

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from learnlytics.operators import activity, events
from learnlytics.sources.messages import read_messages, stream_messages
from learnlytics.streaming import batches
from learnlytics.streaming.batches import KeyedTable
from learnlytics.streaming.jobs import LearnJob, RawArchive, RegisterJob, archive_stream

MSG = "partition int, offset bigint, timestamp timestamp, value string"


def messages(spark, values):
    import datetime as dt
    start = dt.datetime(2019, 7, 20)
    return spark.createDataFrame(
        [(0, i, start + dt.timedelta(seconds=i), v) for i, v in enumerate(values)], MSG)


def test_register_fields_and_platforms(spark):
    got = events.clean_register_events(messages(spark, [
        "1\t1\t2019", "2\t2\t2019\t\t", "3\t\t2019", "4\t9\t2019\tx", None, "5\t1"])).collect()
    assert [(r.uid, r.app_name) for r in got] == [("1", "PC"), ("2", "APP"), ("3", "Other")]


def test_answer_ids_must_be_integers(spark):
    result = events.clean_answer_events(messages(spark, [
        "7\t1\t2\tq1\t1\tt", "x\t1\t2\tq1\t1\tt", "-3\t+1\t2\tq\t0\tt", "7\t1\t2\tq1\t1"]))
    assert [(r.userid, r.courseid) for r in result.rows.collect()] == [(7, 1), (-3, 1)]
    assert result.quarantine.count() == 1


def test_page_missing_keys_and_nulls(spark):
    result = events.clean_page_events(messages(spark, [
        '{"uid":"1","ip":"10.0.0.1","last_page_id":"1","page_id":"2","next_page_id":"3"}',
        '{"uid":"1","last_page_id":"1","page_id":"","next_page_id":"3"}',
        '{"uid":"1","last_page_id":"1","page_id":null,"next_page_id":"3"}',
        '{"uid":"1","last_page_id":"1","page_id":"x","next_page_id":"3"}',
        '{"last_page_id":"1","next_page_id":"3"}', "[1]"]))
    rows = result.rows.collect()
    assert len(rows) == 1 and rows[0].app_id == "" and rows[0].page_id == 2
    exact = events.clean_page_events(messages(spark, ['{"uid":1.50,"last_page_id":1,"page_id":2,"next_page_id":3}']))
    assert exact.rows.first().uid == "1.50"
    assert result.quarantine.count() == 2


def learn_events(spark, ranges):
    rows = [(0, i, 1, 1, 1, 1, 1, 1, "PC", 1, 1000 * i, 1000 * i + 1000 * secs, ps, pe)
            for i, (ps, pe, secs) in enumerate(ranges)]
    return spark.createDataFrame(rows, "partition int, offset bigint, userid int, cwareid int, videoid int, "
                                       "chapterid int, edutypeid int, subjectid int, sourcetype string, speed int, "
                                       "ts bigint, te bigint, ps int, pe int")


def test_playback_worked_example(spark):
    ev = learn_events(spark, [(0, 100, 100), (10, 20, 10), (50, 150, 50), (200, 260, 60)])
    intervals = activity.merged_intervals(activity.range_ends(ev))
    (row,) = intervals.collect()
    assert [(r.ps, r.pe) for r in row.play_interval] == [(0, 150), (200, 260)]
    assert activity.complete_time(intervals).first().completetime == 210
    assert activity.playback_totals(ev, activity.VIDEO_KEY).first().totaltime == 220
    assert activity.effective_time(ev).first().effecttime == 185


def test_touching_ranges_merge_and_seen_ranges_count_once(spark):
    ev = learn_events(spark, [(0, 10, 5), (10, 20, 5), (30, 30, 4)])
    (row,) = activity.merged_intervals(activity.range_ends(ev)).collect()
    assert [(r.ps, r.pe) for r in row.play_interval] == [(0, 20), (30, 30)]
    seen = activity.merged_intervals(activity.range_ends(learn_events(spark, [(10, 20, 1)])))
    later = learn_events(spark, [(10, 30, 20)])
    assert activity.effective_time(later, seen).first().effecttime == 10


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 15)), min_size=1, max_size=12))
def test_merged_ranges_cover_exactly_the_watched_points(spark, spans):
    ranges = [(ps, ps + length, 1) for ps, length in spans]
    (row,) = activity.merged_intervals(activity.range_ends(learn_events(spark, ranges))).collect()
    merged = [(r.ps, r.pe) for r in row.play_interval]
    # Brute force on half-second points: a closed range covers 2*ps .. 2*pe.
    covered = {x for ps, pe, _ in ranges for x in range(2 * ps, 2 * pe + 1)}
    assert {x for ps, pe in merged for x in range(2 * ps, 2 * pe + 1)} == covered
    assert all(a[1] < b[0] for a, b in zip(merged, merged[1:]))


def split_table(src, folder, parts):
    """Copy a message table as ``parts`` files, in arrival order."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_register_job_survives_restart(spark, small_dir, scratch):
    src = os.path.join(small_dir, "register_msgs.parquet")
    incoming = os.path.join(scratch, "incoming")
    split_table(src, os.path.join(scratch, "all"), 4)
    os.makedirs(incoming)
    names = sorted(os.listdir(os.path.join(scratch, "all")))
    job = RegisterJob(spark, os.path.join(scratch, "job"))
    for chunk in (names[:2], names[2:]):
        for n in chunk:
            shutil.copy(os.path.join(scratch, "all", n), incoming)
        job = RegisterJob(spark, os.path.join(scratch, "job"))
        job.run_available(stream_messages(spark, incoming, max_files_per_trigger=1))
    expected = activity.register_counts(events.clean_register_events(read_messages(spark, src)))
    assert sorted(map(tuple, job.totals.read().collect())) == sorted(map(tuple, expected.collect()))
    assert job.totals.last_batch() == 3


def keyed(rows):
    return sorted(map(tuple, rows.collect()), key=str)


def test_batches_write_only_what_they_change(spark, scratch):
    schema = "k string, num bigint"
    table = KeyedTable(spark, os.path.join(scratch, "t"), schema, ["k"], slots=2)
    assert table.read().count() == 0 and table.last_batch() == -1
    table.merge()  # nothing to merge yet
    table.upsert(0, spark.createDataFrame([("a", 1), (None, 1), ("c", 1)], schema))
    for _ in range(2):  # a replayed batch
        table.upsert(1, spark.createDataFrame([("a", 2)], schema))
    assert table.rows().where("batch = 1").count() == 1
    expected = [("a", 2), ("c", 1), (None, 1)]
    assert keyed(table.read()) == expected
    table.merge()
    table.upsert(1, spark.createDataFrame([("a", 2)], schema))  # replayed after the merge
    again = KeyedTable(spark, os.path.join(scratch, "t"), schema, ["k"], slots=2)
    assert keyed(again.read()) == expected and again.rows().count() == 3
    again.upsert(2, spark.createDataFrame([("c", 5), ("d", 1)], schema))
    assert keyed(again.read()) == [("a", 2), ("c", 5), ("d", 1), (None, 1)]
    again.merge()
    assert keyed(again.read()) == [("a", 2), ("c", 5), ("d", 1), (None, 1)]
    assert again.read(with_time=True).where("updatetime is null").count() == 0


def test_keyed_tables_merge_themselves(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 3)
    path = os.path.join(scratch, "t")
    table = KeyedTable(spark, path, "k string, num bigint", ["k"])
    for batch in range(8):
        table.upsert(batch, spark.createDataFrame([("all", batch), (f"k{batch}", batch)], "k string, num bigint"))
    expected = [("all", 7), *[(f"k{batch}", batch) for batch in range(8)]]
    assert keyed(table.read()) == expected
    # Batches 0 to 5 are merged, so reading skips their files, spoilt here, and those of the first merge.
    first = min(glob.glob(os.path.join(path, "merged", "*")), key=os.path.getmtime)
    for folder in [first, *[os.path.join(path, "batches", f"batch={batch}") for batch in range(6)]]:
        for file in glob.glob(f"{folder}/**/*.parquet", recursive=True):
            with open(file, "wb") as spoilt:
                spoilt.write(b"not a table")
    assert keyed(table.read()) == expected
    for batch in range(8):
        shutil.move(os.path.join(path, "batches", f"batch={batch}"), os.path.join(scratch, f"expired-{batch}"))
    assert table.last_batch() == 5


def test_half_written_batches_are_not_merged(spark, small_dir, scratch):
    split_table(os.path.join(small_dir, "quiz_msgs.parquet"), os.path.join(scratch, "all"), 2)
    archive = RawArchive(spark, os.path.join(scratch, "archive"))
    archive.compact()  # nothing to merge yet
    archive.start({"t": stream_messages(spark, os.path.join(scratch, "all"), 1)}, {"availableNow": True}).awaitTermination()
    before = archive.read().count()
    # Made-up rows: a crash leaves one of two, and the stream writes the batch again when it restarts.
    rows = [("x", "t", "20190720"), ("y", "t", "20190720")]
    schema = "value string, topic string, dt string"
    archive.write(2, spark.createDataFrame(rows[:1], schema))
    archive.compact()
    archive.write(2, spark.createDataFrame(rows, schema))
    assert archive.read().count() == before + 2 and archive.read().where("value in ('x', 'y')").count() == 2


def test_archive_keeps_every_message_once(spark, small_dir, scratch):
    split_table(os.path.join(small_dir, "quiz_msgs.parquet"), os.path.join(scratch, "all"), 4)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    names = sorted(os.listdir(os.path.join(scratch, "all")))
    # Made-up odd values: null, empty, line breaks, outer white space.
    odd = messages(spark, [None, "", " a\n b\t", "a"]).toArrow()
    pq.write_table(odd, os.path.join(scratch, "all", names[0]))

    def archive_more(chunk):
        for n in chunk:
            shutil.copy(os.path.join(scratch, "all", n), incoming)
        archive = RawArchive(spark, os.path.join(scratch, "archive"))
        archive.start({"t": stream_messages(spark, incoming, 1)}, {"availableNow": True}).awaitTermination()
        expected = archive_stream({"t": read_messages(spark, incoming)}).select("topic", "dt", "value")
        assert keyed(archive.read()) == keyed(expected)
        return archive, expected

    archive_more(names[:2])[0].compact()
    archive, expected = archive_more(names[2:])
    days = expected.select("dt").distinct().count()
    assert archive.files().count() > days
    for _ in range(2):
        archive.compact()
        assert keyed(archive.read()) == keyed(expected)
        assert archive.files().count() == days
    # An interrupted compaction leaves files that no line names.
    merged = os.path.join(scratch, "archive", "merged")
    shutil.copytree(os.path.join(merged, sorted(os.listdir(merged))[0]), os.path.join(merged, "merge=interrupted"))
    assert keyed(archive.read()) == keyed(expected)


def test_learn_job_batches_match_one_pass(spark, small_dir, scratch):
    src = os.path.join(small_dir, "learn_msgs.parquet")
    folder = os.path.join(scratch, "learn")
    split_table(src, folder, 3)
    job = LearnJob(spark, os.path.join(scratch, "job"))
    job.run_available(stream_messages(spark, folder, max_files_per_trigger=1))
    ev = events.clean_learn_events(read_messages(spark, src)).rows
    intervals = activity.merged_intervals(activity.range_ends(ev))
    assert sorted(map(str, job.intervals().collect())) == sorted(map(str, intervals.collect()))
    expected = activity.playback_totals(ev, activity.VIDEO_KEY).join(activity.complete_time(intervals),
                                                                    activity.VIDEO_KEY)
    got = job.detail()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))

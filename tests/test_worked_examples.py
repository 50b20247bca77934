"""Small worked examples of the stream and report rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from learnlytics.functions import play_seconds, score_segment
from learnlytics.operators import activity
from test_streams import learn_events


def test_score_bands(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("0", "20", "20.1", "60", "100", "100.1", "-0.1")],
                               "score decimal(4,1)")
    assert [r.b for r in df.select(score_segment("score").alias("b")).collect()] == [
        "0-20", "0-20", "20-40", "40-60", "80-100", None, None]


def test_play_seconds_truncate(spark):
    df = spark.createDataFrame([(0, 1999), (5, 5), (0, 2000)], "ts bigint, te bigint")
    assert [r.s for r in df.select(play_seconds("ts", "te").alias("s")).collect()] == [1, 0, 2]


def test_one_event_falls_in_ten_windows(spark):
    ev = spark.createDataFrame([(dt.datetime(2019, 7, 20, 0, 0, 7), "PC")], "timestamp timestamp, app_name string")
    windows = activity.register_window_counts(activity.register_pane_counts(ev)).collect()
    assert len(windows) == 10
    assert all(w.window_start <= dt.datetime(2019, 7, 20, 0, 0, 7) < w.window_end for w in windows)
    assert all(w.window_start.second % 6 == 0 for w in windows)


def test_mastery_over_two_batches(spark):
    key = "userid int, courseid int, pointid int, questionid string, istrue string, createtime string"
    first = spark.createDataFrame([(1, 1, 1, "q1", "1", "b"), (1, 1, 1, "q2", "0", "a")], key)
    second = spark.createDataFrame([(1, 1, 1, "q2", "1", "c"), (1, 1, 1, "q3", "1", "d")], key)
    sets = activity.merge_point_sets(activity.point_question_sets(first), activity.point_question_sets(second))
    attempts = activity.merge_sums(activity.point_attempts(first), activity.point_attempts(second),
                                   activity.POINT_KEY, sums=["qz_sum", "qz_istrue"], minimums=["createtime"])
    (row,) = activity.point_mastery(sets, attempts).collect()
    assert (row.qz_sum, row.qz_count, row.qz_istrue, row.createtime) == (4, 3, 3, "a")
    assert row.correct_rate == 0.75 and abs(row.mastery_rate - 0.075) < 1e-12


def test_funnel_rates(spark):
    totals = spark.createDataFrame([(1, 8), (2, 1), (7, 5)], "page_id int, num bigint")
    got = [(r.page_id, r.num, r.jump_rate) for r in activity.page_conversion(totals).orderBy("page_id").collect()]
    assert got == [(1, 8, "100%"), (2, 1, "12%"), (3, 0, "0%")]
    half = spark.createDataFrame([(1, 8), (2, 1), (3, 5)], "page_id int, num bigint")
    rates = {r.page_id: r.jump_rate for r in activity.page_jump_rates(half).collect()}
    assert rates == {1: "100%", 2: "12%", 3: "500%"}
    # 1 / 200 is half a percent: rounded half to even, it shows as 0%.
    half_percent = spark.createDataFrame([(1, 200), (2, 1)], "page_id int, num bigint")
    assert activity.page_conversion(half_percent).where("page_id = 2").first().jump_rate == "0%"


def test_effective_time_depends_on_batches(spark):
    one = learn_events(spark, [(50, 150, 50), (0, 100, 100)])
    assert activity.effective_time(one).first().effecttime == 125
    first = learn_events(spark, [(50, 150, 50)])
    seen = activity.merged_intervals(activity.range_ends(first))
    later = learn_events(spark, [(0, 100, 100)])
    total = activity.effective_time(first).first().effecttime + activity.effective_time(later, seen).first().effecttime
    assert total == 100

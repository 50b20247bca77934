"""Stream job results against plain-Python derivations, on deliberately odd data."""

import collections
import os

import duckdb
import pytest

import brute_streams as brute
from learnlytics.plans import streams


def multiset(rows):
    return collections.Counter(map(repr, rows))


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()

    def messages(table):
        return con.execute(f"SELECT partition, \"offset\", timestamp, value FROM '{folder}/{table}.parquet'").fetchall()

    blocks = con.execute(f"SELECT ip_start, ip_end, region FROM '{folder}/ip_blocks.parquet'").fetchall()
    return folder, messages, blocks


def got(spark, folder, job):
    return multiset(tuple(r) for r in getattr(streams, job)(spark, folder).collect())


def test_answer_results(spark, odd):
    folder, messages, _ = odd
    history, mastery = brute.point_history_and_mastery(brute.answers(messages("quiz_msgs")))
    assert got(spark, folder, "stream_point_history") == multiset(history)
    assert got(spark, folder, "answer_stream_job") == multiset(mastery)


def test_page_results(spark, odd):
    folder, messages, blocks = odd
    views = brute.pages(messages("page_msgs"))
    provinces = collections.Counter(brute.province(v[2], blocks) for v in views)
    assert got(spark, folder, "stream_province_clicks") == multiset(provinces.items())
    assert got(spark, folder, "top3_provinces") == multiset(sorted(provinces.items(), key=lambda kv: (-kv[1], kv[0]))[:3])
    paths = collections.Counter(tuple(v[3:]) for v in views)
    assert got(spark, folder, "stream_page_jump_counts") == multiset((*k, n) for k, n in paths.items())


def test_playback_results(spark, odd):
    folder, messages, _ = odd
    events = brute.playback(messages("learn_msgs"))
    key = lambda r: (r["userid"], r["cwareid"], r["videoid"])
    total, ranges = collections.Counter(), collections.defaultdict(set)
    for r in events:
        total[key(r)] += (r["te"] - r["ts"]) // 1000
        ranges[key(r)].add((r["ps"], r["pe"]))
    complete = {k: sum(b - a for a, b in brute.merged(v)) for k, v in ranges.items()}
    assert got(spark, folder, "learn_stream_job") == multiset((*k, total[k], complete[k]) for k in total)
    intervals = [(*k, [(a, b) for a, b in brute.merged(v)]) for k, v in ranges.items()]
    result = [(r.userid, r.cwareid, r.videoid, [(x.ps, x.pe) for x in r.play_interval])
              for r in streams.stream_video_intervals(spark, folder).collect()]
    assert multiset(result) == multiset(intervals)

"""Warehouse loads: reruns replace instead of adding, counts match what was written."""

import collections
import json
import os

import duckdb
from pyspark.sql import functions as F

from learnlytics.plans import warehouse
from learnlytics.sinks import read_table
from learnlytics.sources.logs import BUCKETED_PAY_SPEC, MEMBER_TABLES, SPECS, RawLogs


def test_rerun_leaves_tables_as_after_one_run(spark, small_dir, scratch):
    first = sorted(map(tuple, warehouse.load_tables(spark, small_dir, MEMBER_TABLES, scratch).collect()), key=str)
    second = sorted(map(tuple, warehouse.load_tables(spark, small_dir, MEMBER_TABLES, scratch).collect()), key=str)
    assert first == second
    counted = {(t, dt, dn): n for t, dt, dn, n in second}
    member = warehouse.cleaned(RawLogs(spark, small_dir), "dwd_member").rows
    expected = {("dwd_member", r.dt, r.dn): r["count"] for r in member.groupBy("dt", "dn").count().collect()}
    assert {k: v for k, v in counted.items() if k[0] == "dwd_member"} == expected
    assert all(dt is None for t, dt, dn, n in second if t in ("dwd_base_ad", "dwd_base_website", "dwd_vip_level"))


def test_replacing_one_day_keeps_the_others(spark, scratch):
    from learnlytics.sinks import replace_partitions
    rows = spark.createDataFrame([(1, "20190720", "webA"), (2, "20190721", "webA"), (3, None, "webB")],
                                 "x int, dt string, dn string")
    path = os.path.join(scratch, "t")
    replace_partitions(rows, path)
    replace_partitions(spark.createDataFrame([(9, "20190721", "webA")], "x int, dt string, dn string"), path)
    replace_partitions(spark.createDataFrame([(4, "20190722", ""), (5, "20190722", None)], "x int, dt string, dn string"), path)
    got = sorted(map(tuple, read_table(spark, path, rows.schema).collect()), key=str)
    assert got == sorted([(1, "20190720", "webA"), (9, "20190721", "webA"), (3, None, "webB"), (4, "20190722", ""),
                          (5, "20190722", None)], key=str)


def test_scan_json_lines_matches_plain_parsing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    expected = collections.Counter()
    for table in ("dim_logs", "member_logs", "order_logs", "answer_logs"):
        path = os.path.join(folder, f"{table}.parquet")
        query = f"SELECT log, line FROM '{path}'" if table != "answer_logs" else \
            f"SELECT 'QzMemberPaperQuestion.log', line FROM '{path}'"
        for log, line in con.execute(query).fetchall():
            try:
                ok = isinstance(json.loads(line), dict)
            except (ValueError, TypeError):
                ok = False
            if ok:
                expected[(table, log, line)] += 1
    got = collections.Counter(tuple(r) for r in warehouse.scan_json_lines(spark, folder).collect())
    assert got == expected


def test_quarantine_is_written(spark, small_dir, scratch):
    logs = RawLogs(spark, small_dir)
    warehouse.load_table(logs, SPECS["dwd_qz_member_paper_question"], scratch)
    rejected = spark.read.parquet(os.path.join(scratch, "_quarantine", "dwd_qz_member_paper_question"))
    whole = rejected.where("reason <> 'not a JSON object'")
    assert whole.where(F.col("reason").contains("userid")).count() == whole.count()
    lines = logs.table("answer_logs").count()
    written = spark.read.parquet(os.path.join(scratch, "dwd_qz_member_paper_question")).count()
    assert written + rejected.count() == lines


def test_bucketed_table_has_its_own_name_and_one_file_per_bucket(spark, small_dir, scratch):
    rows = warehouse.load_bucketed(RawLogs(spark, small_dir), BUCKETED_PAY_SPEC, scratch)
    assert spark.table("dwd_course_pay_cluster").count() == rows.count() > 0
    files = [os.path.relpath(f, scratch) for f in {r.f for r in rows.select(F.input_file_name().alias("f")).collect()}]
    buckets = collections.Counter((os.path.dirname(f), f.split("_")[-1].split(".")[0]) for f in files)
    assert len(buckets) > 10 and set(buckets.values()) == {1}


def test_daily_report_runs_replace_only_their_day(spark, small_dir, scratch):
    from learnlytics.plans import members as member_plans
    days = sorted({r.dt for r in member_plans.member_wide_table(spark, small_dir).select("dt").distinct().collect()
                   if r.dt is not None})
    for day in days[:2] + days[:1]:
        member_plans.member_ads_reports(spark, small_dir, day=day, warehouse=scratch)
    wide = spark.read.parquet(os.path.join(scratch, "dws_member"))
    assert sorted(str(r.dt) for r in wide.select("dt").distinct().collect()) == days[:2]
    full = member_plans.member_wide_table(spark, small_dir).where(F.col("dt").isin(days[:2]))
    assert wide.count() == full.count()

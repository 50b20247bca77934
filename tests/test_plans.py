"""Physical plans: pruning, broadcasts and staying inside the JVM."""

import os

from learnlytics.operators import sales
from learnlytics.plans import members as member_plans
from learnlytics.plans import quiz as quiz_plans
from learnlytics.plans.warehouse import cleaned
from learnlytics.sinks import read_day, replace_partitions
from learnlytics.sources.logs import RawLogs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_read_prunes_partitions(spark, scratch):
    rows = spark.createDataFrame([(1, "20190720", "webA"), (2, "20190721", "webA")], "x int, dt string, dn string")
    path = os.path.join(scratch, "t")
    replace_partitions(rows, path)
    day = read_day(spark, path, rows.schema, "20190721")
    assert [r.x for r in day.collect()] == [2]
    assert "PartitionFilters: [isnotnull(dt" in executed(day) and "20190721" in executed(day)


def test_log_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = executed(cleaned(RawLogs(spark, small_dir), "dwd_qz_chapter").rows)
    assert "(log#" in plan.split("FileScan")[1] or "EqualTo(log" in plan
    assert "ReadSchema: struct<log:string,line:string>" in plan


def test_broadcast_join_keeps_course_unshuffled(spark, small_dir):
    logs = RawLogs(spark, small_dir)
    detail = sales.broadcast_detail(cleaned(logs, "dwd_sale_course").rows,
                                    cleaned(logs, "dwd_course_shopping_cart").rows,
                                    cleaned(logs, "dwd_course_pay").rows, logs.bound("dwd_sale_course"))
    plan = executed(detail)
    course_side = plan.split("BroadcastExchange")[1]
    assert "salecourse.log" in course_side.split("Exchange hashpartitioning")[0]


def test_batch_reports_run_without_python(spark, small_dir):
    logs = RawLogs(spark, small_dir)
    frames = [member_plans.member_wide_table(spark, small_dir),
              quiz_plans.weighted_answers(spark, small_dir),
              cleaned(logs, "dwd_member").rows]
    for df in frames:
        plan = executed(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_top_payers_limit_each_group_before_the_shuffle(spark, small_dir):
    from learnlytics.operators import members
    plan = executed(members.top_payers(member_plans.member_wide_table(spark, small_dir)))
    partial = plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning(dt"))
    assert "Partial" in plan[partial:plan.index("\n", partial)]

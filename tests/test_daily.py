"""Daily jobs: running days one by one gives the all-days results, and reruns change nothing."""

import collections

from pyspark.sql import functions as F

from learnlytics.operators import members
from learnlytics.plans import daily, members as member_plans, quiz as quiz_plans, sales as sales_plans
from learnlytics.sinks import read_table
from learnlytics.sources.logs import RawLogs


def multiset(df):
    return collections.Counter(map(repr, (tuple(r) for r in df.collect())))


def days_of(spark, small_dir):
    wide = member_plans.member_wide_table(spark, small_dir)
    return sorted(r.dt for r in wide.select("dt").distinct().collect() if r.dt is not None)


def test_member_days_in_any_order_give_the_same_tables(spark, small_dir, scratch):
    days = days_of(spark, small_dir)
    for day in [*days[::-1], days[1]]:
        out = daily.run_member_day(spark, small_dir, day, scratch)
    expected = member_plans.dws_member_zipper(spark, small_dir).where(F.col("start_time").isNotNull())
    assert multiset(out["dws_member_zipper"]) == multiset(expected)
    full = member_plans.member_wide_table(spark, small_dir).where("dt is not null").persist()
    wide = read_table(spark, f"{scratch}/dws_member", out["dws_member"].schema)
    assert multiset(wide) == multiset(full)
    top = read_table(spark, f"{scratch}/ads_register_top3memberpay", out["ads_register_top3memberpay"].schema)
    assert multiset(top) == multiset(members.top_payers(full))


def test_rerun_of_a_day_keeps_no_rows_of_a_missing_site(spark, small_dir, scratch):
    day, logs = days_of(spark, small_dir)[0], RawLogs(spark, small_dir)
    before = daily.load_day(logs, ("dwd_member",), day, scratch)["dwd_member"]
    assert before.select("dn").distinct().count() > 1
    logs.lines = lambda spec, lines=logs.lines: lines(spec).where("line not like '%webB%'")
    after = daily.load_day(logs, ("dwd_member",), day, scratch)["dwd_member"]
    assert after.where("dn = 'webB'").count() == 0 < after.count()


def test_quiz_day(spark, small_dir, scratch):
    day = days_of(spark, small_dir)[0]
    out = daily.run_quiz_day(spark, small_dir, day, scratch)
    expected = quiz_plans.ads_user_paper_detail(spark, small_dir).where(F.col("dt") == day)
    assert multiset(out["ads_user_paper_detail"]) == multiset(expected)


def test_sales_day_by_every_strategy(spark, small_dir, scratch):
    day = days_of(spark, small_dir)[0]
    expected = multiset(sales_plans.dws_salecourse_detail(spark, small_dir).where(F.col("dt") == day))
    # The last one runs twice: a rerun replaces the day's buckets.
    for strategy in ("auto", "broadcast", "salted", "bucketed", "bucketed"):
        out = daily.run_sales_day(spark, small_dir, day, scratch, strategy)
        assert multiset(out["dws_salecourse_detail"]) == expected, strategy

"""Daily jobs: one day from raw logs to cleaned tables, wide tables, history and reports.

Each job loads the day's rows into the cleaned tables of ``warehouse``
(replacing that day; dimensions without a day are replaced whole), reads the
cleaned tables back for that day only (partition pruning), and writes the
day's wide tables and reports, replacing earlier runs of the same day.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import history, members, quiz, sales
from learnlytics.operators.cleanse import clean_log
from learnlytics.plans.members import fold_member_day, member_history, write_report
from learnlytics.plans.sales import bucket_joins_on_leading_key
from learnlytics.sinks import read_day, read_table, replace_table, write_bucketed
from learnlytics.sources.logs import (
    BUCKETED_CART_SPEC,
    BUCKETED_PAY_SPEC,
    MEMBER_TABLES,
    QUIZ_TABLES,
    SALES_TABLES,
    SPECS,
    RawLogs,
)


def load_day(logs: RawLogs, tables: tuple[str, ...], day: str, warehouse: str) -> dict[str, DataFrame]:
    """Load one day of each cleaned table (whole current state for dimensions); return them as written.

    A rerun replaces the day's folder as a whole, so a site without rows this
    time keeps none of its earlier ones.  Lines that can't be typed go to
    ``_quarantine/<table>``, below the day that was loaded; those that name no
    day are kept with every day.
    """
    out = {}
    for table in tables:
        spec = SPECS[table]
        rows, rejected, _ = clean_log(logs.lines(spec), spec)
        path = f"{warehouse}/{table}"
        if "dt" in spec.partition_by:
            sites = [c for c in spec.partition_by if c != "dt"]
            replace_table(rows.where(F.col("dt") == day).drop("dt"), f"{path}/dt={day}", sites)
            rejected = rejected.where(F.coalesce(F.get_json_object("line", "$.dt"), F.lit(day)) == day)
            out[table] = read_day(logs.spark, path, rows.schema, day)
        else:
            replace_table(rows, path, spec.partition_by)
            out[table] = read_table(logs.spark, path, rows.schema)
        replace_table(rejected, f"{warehouse}/_quarantine/{table}/day={day}", ())
    return out


def days_with_members_of(spark: SparkSession, day: str, warehouse: str) -> set[str]:
    """The days whose members paid or registered on ``day``, as far as loaded."""
    def stored(table: str, where: Column | None = None) -> DataFrame:
        schema = clean_log(spark.createDataFrame([], "line string"), SPECS[table]).rows.schema
        return read_table(spark, f"{warehouse}/{table}", schema, where)

    try:
        changed = [stored(t, F.col("dt") == day).select("uid", "dn") for t in ("dwd_pcentermempaymoney", "dwd_member_regtype")]
        days = stored("dwd_member").join(changed[0].union(changed[1]), ["uid", "dn"], "left_semi").select("dt").distinct()
        return {r.dt for r in days.collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()  # nothing loaded yet


def run_member_day(spark: SparkSession, data_dir: str, day: str, warehouse: str) -> dict[str, DataFrame]:
    """Member day: cleaned tables, the wide table, the payment history fold, the counts and top payers.

    The wide table joins members with registrations and payments of every loaded day.  So
    the day's payments and registrations also change other days on which their members
    have a row: these are computed anew, with their reports.  Days give the same tables in any order.
    """
    logs = RawLogs(spark, data_dir)
    # A rerun may take payments away, so the members that had some count as well.
    days = {day} | days_with_members_of(spark, day, warehouse)
    t = load_day(logs, MEMBER_TABLES, day, warehouse)
    days |= days_with_members_of(spark, day, warehouse)
    these_days = F.col("dt").isin(*days)
    people, registrations, payments = (read_table(spark, f"{warehouse}/{name}", t[name].schema, where) for name, where in (
        ("dwd_member", these_days), ("dwd_member_regtype", None), ("dwd_pcentermempaymoney", None)))
    bounds = {role: logs.bound(name) for role, name in (
        ("ad", "dwd_base_ad"), ("website", "dwd_base_website"), ("vip", "dwd_vip_level"))}
    wide = write_report(members.member_wide(
        people, registrations, t["dwd_base_ad"], t["dwd_base_website"], payments, t["dwd_vip_level"], bounds),
        warehouse, "dws_member").where(these_days)
    daily = members.member_daily_payments(t["dwd_pcentermempaymoney"], t["dwd_vip_level"], bounds["vip"])
    zipper = member_history(spark, warehouse)
    fold_member_day(zipper, daily, datetime.datetime.strptime(day, "%Y%m%d").date())
    out = {"dws_member": wide, "dws_member_zipper": history.history_rows(zipper.read())}
    counts = write_report(members.register_counts(wide), warehouse, "ads_register_counts")
    for name, dim in members.REGISTER_REPORTS.items():
        out[name] = write_report(counts.where(F.col("report") == name).select(
            F.col("value").alias(dim), "num", "dt", "dn"), warehouse, name)
    out["ads_register_top3memberpay"] = write_report(members.top_payers(wide), warehouse,
                                                     "ads_register_top3memberpay")
    return out


def run_quiz_day(spark: SparkSession, data_dir: str, day: str, warehouse: str, detail: bool = True,
                 ) -> dict[str, DataFrame]:
    """Quiz day: the seventeen cleaned tables, five wide tables, the reports and, with ``detail``, the answer details.

    The answers are joined with their matches once, for all reports.
    """
    logs = RawLogs(spark, data_dir)
    t = load_day(logs, QUIZ_TABLES, day, warehouse)
    bounds = {role: logs.bound(name) for role, name in (
        ("course", "dwd_qz_site_course"), ("chapter", "dwd_qz_chapter"), ("major", "dwd_qz_major"),
        ("paper", "dwd_qz_paper_view"), ("question", "dwd_qz_question"))}
    wide = {
        "dws_qz_course": quiz.course_wide(t["dwd_qz_site_course"], t["dwd_qz_course"], t["dwd_qz_course_edusubject"]),
        "dws_qz_chapter": quiz.chapter_wide(t["dwd_qz_chapter"], t["dwd_qz_chapter_list"], t["dwd_qz_point"],
                                            t["dwd_qz_point_question"]),
        "dws_qz_major": quiz.major_wide(t["dwd_qz_major"], t["dwd_qz_website"], t["dwd_qz_business"]),
        "dws_qz_paper": quiz.paper_wide(t["dwd_qz_paper_view"], t["dwd_qz_center_paper"], t["dwd_qz_center"],
                                        t["dwd_qz_paper"]),
        "dws_qz_question": quiz.question_wide(t["dwd_qz_question"], t["dwd_qz_question_type"]),
    }
    out = {name: write_report(df, warehouse, name) for name, df in wide.items()}
    dims = quiz.QuizDims(out["dws_qz_course"], out["dws_qz_chapter"], out["dws_qz_major"], out["dws_qz_paper"],
                         out["dws_qz_question"], bounds)
    answers = t["dwd_qz_member_paper_question"]
    if detail:
        out["dws_user_paper_detail"] = write_report(quiz.answer_detail(answers, dims), warehouse, "dws_user_paper_detail")
    weighted = write_report(quiz.weighted_answers(answers, dims), warehouse, "weighted_answers")
    for name, report in (
        ("ads_paper_avgtimeandscore", quiz.paper_avg_time_and_score(weighted)),
        ("ads_paper_maxdetail", quiz.paper_max_min(weighted)),
        ("ads_paper_scoresegment_user", quiz.paper_score_segment_users(weighted)),
        ("ads_paper_scoresegment_userdetail", quiz.paper_score_segment_userdetail(weighted)),
        ("ads_user_paper_detail", quiz.paper_pass_detail(weighted)),
        ("ads_user_question_detail", quiz.question_error_detail(weighted)),
        ("ads_top3_userdetail", quiz.ranked_scorers(weighted, dims, highest=True)),
        ("ads_low3_userdetail", quiz.ranked_scorers(weighted, dims, highest=False)),
    ):
        out[name] = write_report(report, warehouse, name)
    return out


def run_sales_day(spark: SparkSession, data_dir: str, day: str, warehouse: str, strategy: str = "auto",
                  ) -> dict[str, DataFrame]:
    """Sales day: the three typed sales tables, then the sales wide table.

    ``strategy`` is ``auto``, ``broadcast``, ``salted`` or ``bucketed``; the last writes the
    day's cart lines and payments once more, in buckets that join without a shuffle.
    """
    logs = RawLogs(spark, data_dir)
    t = load_day(logs, SALES_TABLES, day, warehouse)
    course, cart, pay = t["dwd_sale_course"], t["dwd_course_shopping_cart"], t["dwd_course_pay"]
    bound = logs.bound("dwd_sale_course")
    if strategy == "bucketed":
        buckets = []
        for rows, table in ((cart, BUCKETED_CART_SPEC.table), (pay, BUCKETED_PAY_SPEC.table)):
            write_bucketed(rows, table, f"{warehouse}/{table}/day={day}")
            buckets.append(spark.table(table))
        with bucket_joins_on_leading_key(spark):
            detail = sales.bucketed_detail(course, *buckets, course_bound=bound)
            return {**t, "dws_salecourse_detail": write_report(detail, warehouse, "dws_salecourse_detail")}
    detail = {
        "auto": lambda: sales.salecourse_detail(course, cart, pay, bound),
        "broadcast": lambda: sales.broadcast_detail(course, cart, pay, bound),
        "salted": lambda: sales.salted_detail(course, cart, pay),
    }[strategy]()
    return {**t, "dws_salecourse_detail": write_report(detail, warehouse, "dws_salecourse_detail")}

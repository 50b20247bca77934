"""Member jobs: the wide table, payment history and the daily member reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import history, members
from learnlytics.plans.warehouse import cleaned
from learnlytics.session import new_run_dir
from learnlytics.sources.logs import RawLogs
from learnlytics.sinks import read_table, replace_partitions, replace_table
from learnlytics.streaming.batches import KeyedTable


def on_day(df: DataFrame, day: str | None) -> DataFrame:
    """Rows of one ``dt`` when a day is given, else all rows."""
    return df if day is None else df.where(F.col("dt") == day)


def member_wide_table(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The member wide table computed from the raw member and dimension logs.

    With ``day``, only that day's member rows are widened; their payments of
    every day still count.
    """
    logs = RawLogs(spark, data_dir)
    c = {t: cleaned(logs, t).rows for t in (
        "dwd_member", "dwd_member_regtype", "dwd_base_ad", "dwd_base_website", "dwd_pcentermempaymoney",
        "dwd_vip_level")}
    c["dwd_member"] = on_day(c["dwd_member"], day)
    bounds = {role: logs.bound(t) for role, t in (
        ("ad", "dwd_base_ad"), ("website", "dwd_base_website"), ("vip", "dwd_vip_level"))}
    return members.member_wide(
        c["dwd_member"], c["dwd_member_regtype"], c["dwd_base_ad"], c["dwd_base_website"],
        c["dwd_pcentermempaymoney"], c["dwd_vip_level"], bounds,
    )


def write_report(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Write a daily table by ``dt, dn``, replacing the days it holds, and return it as written."""
    path = f"{warehouse}/{name}"
    replace_partitions(df, path, ("dt", "dn"))
    return read_table(df.sparkSession, path, df.schema)


def dws_member(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Member wide table: one row per member, site and day (all days, or ``day`` only)."""
    return write_report(member_wide_table(spark, data_dir, day), new_run_dir(spark, "dws_member"), "dws_member")


def _daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = RawLogs(spark, data_dir)
    return members.member_daily_payments(
        cleaned(logs, "dwd_pcentermempaymoney").rows, cleaned(logs, "dwd_vip_level").rows,
        logs.bound("dwd_vip_level"),
    )


def member_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, site and day: total paid with a known VIP tier, and the highest tier."""
    return _daily_payments(spark, data_dir)


def member_history(spark: SparkSession, warehouse: str) -> KeyedTable:
    """The stored payment history: one row per member and site, written anew when a day changes it."""
    return KeyedTable(spark, f"{warehouse}/dws_member_zipper", history.HISTORY_DDL, ["uid", "dn"])


def fold_member_day(stored: KeyedTable, daily: DataFrame, day: datetime.date | None) -> None:
    """Fold one day's payments into the stored history; only members with payments on that day are written."""
    changed = history.changed_history(history.history_rows(stored.read()), daily, day)
    stored.upsert(stored.last_batch() + 1, changed)


def build_member_history(spark: SparkSession, daily: DataFrame, warehouse: str) -> DataFrame:
    """Fold the daily payment rows into history one day at a time, in day order.

    The days are the distinct ``dt`` values, a short list.  The daily rows are
    written by day first, so each fold reads its day only.
    """
    path = f"{warehouse}/member_daily_payments"
    replace_table(daily, path, ("start_time",))
    daily = read_table(spark, path, daily.schema)
    days = [r["start_time"] for r in daily.select("start_time").distinct().orderBy("start_time").collect()]
    stored = member_history(spark, warehouse)
    for day in days:
        fold_member_day(stored, daily.where(F.col("start_time").eqNullSafe(F.lit(day).cast("date"))), day)
    return history.history_rows(stored.read())


def dws_member_zipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment history per member and site as validity ranges, built day by day."""
    return build_member_history(spark, _daily_payments(spark, data_dir), new_run_dir(spark, "dws_member_zipper"))


def _register_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wide = member_wide_table(spark, data_dir)
    report = members.register_count(wide, members.REGISTER_REPORTS[name])
    return write_report(report, new_run_dir(spark, name), name)


def ads_register_appregurlnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per registration URL, day and site."""
    return _register_report(spark, data_dir, "ads_register_appregurlnum")


def ads_register_sitenamenum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per website, day and site."""
    return _register_report(spark, data_dir, "ads_register_sitenamenum")


def ads_register_regsourcenamenum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per registration channel, day and site."""
    return _register_report(spark, data_dir, "ads_register_regsourcenamenum")


def ads_register_adnamenum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per advert, day and site."""
    return _register_report(spark, data_dir, "ads_register_adnamenum")


def ads_register_memberlevelnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per member level, day and site."""
    return _register_report(spark, data_dir, "ads_register_memberlevelnum")


def ads_register_viplevelnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per VIP level, day and site."""
    return _register_report(spark, data_dir, "ads_register_viplevelnum")


def ads_register_top3memberpay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-paying members per member level, day and site."""
    report = members.top_payers(member_wide_table(spark, data_dir))
    written = write_report(report, new_run_dir(spark, "ads_register_top3memberpay"), "ads_register_top3memberpay")
    return written.orderBy("dt", "dn", "memberlevel", "rownum")


def member_ads_reports(spark: SparkSession, data_dir: str, day: str | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Daily member report job: writes the wide table, the six counts and the top payers.

    With ``day`` only that day is computed and its partitions replaced in
    ``warehouse`` (a fresh folder when not given).  Returns the six counts
    in one frame (``report, value, num, dt, dn``).
    """
    warehouse = warehouse or new_run_dir(spark, "member_ads_reports")
    wide = write_report(member_wide_table(spark, data_dir, day), warehouse, "dws_member")
    counts = write_report(members.register_counts(wide), warehouse, "ads_register_counts")
    for name, dim in members.REGISTER_REPORTS.items():
        one = counts.where(F.col("report") == name).select(
            F.col("value").alias(dim), "num", "dt", "dn"
        )
        write_report(one, warehouse, name)
    write_report(members.top_payers(wide), warehouse, "ads_register_top3memberpay")
    return counts

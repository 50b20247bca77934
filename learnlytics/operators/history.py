"""Payment history as validity ranges (a type-2 history, or "zipper" table).

Each member and site has one row per day with payments: ``paymoney`` is the
running total up to that day, ``vip_level`` that day's tier, and the row is
valid from its day until the next row's day; the last row stays open.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.operators.members import OPEN_END, PAYMENT_DECIMAL

HISTORY_COLUMNS = ["uid", "paymoney", "vip_level", "start_time", "end_time", "dn"]
_KEY = ["uid", "dn"]
# A member's ranges as stored: one array, which has at most one element per day.
RANGE_COLUMNS = ["start_time", "end_time", "paymoney", "vip_level"]
HISTORY_DDL = f"uid int, dn string, ranges array<struct<start_time:date,end_time:date,paymoney:{PAYMENT_DECIMAL},vip_level:string>>"


def rebuild_history(daily: DataFrame) -> DataFrame:
    """History from daily rows (``uid, dn, paymoney, vip_level, start_time``), one row per day.

    A window per member and site, ordered by day, gives the running total
    and the next row's start; a member's history is bounded by the number of
    days, so no window partition grows with traffic.
    """
    w = Window.partitionBy(*_KEY).orderBy("start_time")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "uid",
        F.sum("paymoney").over(running).cast(PAYMENT_DECIMAL).alias("paymoney"),
        "vip_level",
        "start_time",
        F.coalesce(F.lead("start_time").over(w), F.lit(OPEN_END).cast("date")).alias("end_time"),
        "dn",
    )


def union_history_delta(daily: DataFrame, history_daily: DataFrame) -> DataFrame:
    """UNION ALL of a day's rows and the stored history's daily rows."""
    return daily.unionByName(history_daily)


def _daily_from_history(history: DataFrame) -> DataFrame:
    # A running total minus the previous one gives the day's amount back; a
    # NULL total means no parseable amount so far.
    w = Window.partitionBy(*_KEY).orderBy("start_time")
    prev = F.lag("paymoney").over(w)
    amount = (
        F.when(F.col("paymoney").isNull(), F.lit(None))
        .when(prev.isNull(), F.col("paymoney"))
        .otherwise(F.col("paymoney") - prev)
    )
    return history.select("uid", "dn", amount.cast(PAYMENT_DECIMAL).alias("paymoney"), "vip_level", "start_time")


def changed_history(history: DataFrame, daily: DataFrame, day: _dt.date | None) -> DataFrame:
    """The new history of just the members whom one day's rows change: ``uid, dn, ranges``.

    ``daily`` holds that day's rows (``uid, dn, paymoney, vip_level, start_time``).  Members
    with a row on the day now or before are rebuilt.  Their stored rows of that day are
    replaced, so rerunning a day never counts it twice, and a late or repeated day
    recomputes the later running totals.  A member without any payment left has no ranges.
    """
    on_day = F.col("start_time").eqNullSafe(F.lit(day).cast("date"))
    touched = daily.select(*_KEY).unionByName(history.where(on_day).select(*_KEY)).distinct()
    kept = _daily_from_history(history.join(touched, _KEY, "left_semi")).where(~on_day)
    new_daily = daily.select("uid", "dn", "paymoney", "vip_level", "start_time")
    rebuilt = rebuild_history(union_history_delta(new_daily, kept))
    ranges = rebuilt.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct(*RANGE_COLUMNS))).alias("ranges"))
    return touched.join(ranges, _KEY, "left").select(*_KEY, F.coalesce("ranges", F.array().cast(ranges.schema["ranges"].dataType)).alias("ranges"))


def history_rows(members: DataFrame) -> DataFrame:
    """One row per range from one per member (``uid, dn, ranges``)."""
    return members.select("uid", "dn", F.inline("ranges")).select(*HISTORY_COLUMNS)

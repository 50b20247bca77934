"""How members study: sessions from playback events, and retention after joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions import partition_day_to_date

SESSION_GAP_MS = 30 * 60 * 1000


def study_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Study sessions per user: start, end, time spent, and time with several videos at once.

    An event plays its video from ``ts`` up to ``te``.  It starts a session if
    it begins more than ``gap_ms`` after everything the user played before has
    ended.  ``study_ms`` counts time in which something plays, once;
    ``shared_ms`` counts time in which two or more videos play, a sign that an
    account is shared.  Events without a user or a time are left out.  A
    message sent again counts in ``events`` only.

    Repeats are counted before the shuffle on the user; every window below is
    partitioned by the user, so that one shuffle serves them all.
    """
    video = ["cwareid", "videoid"]
    plays = (
        events.where("userid <> 0 AND ts <> 0")
        .groupBy("userid", *video, "ts", "te").agg(F.count(F.lit(1)).alias("events"))
    )
    in_order = Window.partitionBy("userid").orderBy("ts", "te", *video)
    ended = F.max("te").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(ended.isNull() | (F.col("ts") - ended > gap_ms), 1).otherwise(0)
    in_session = plays.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    # The part of each event that no earlier event of the same video covers: these parts never overlap.
    same_video = Window.partitionBy("userid", "_session", *video).orderBy("ts", "te")
    covered = F.max("te").over(same_video.rowsBetween(Window.unboundedPreceding, -1))
    parts = (
        in_session.withColumn("_covered", covered)
        .withColumn("_from", F.greatest("ts", "_covered"))
        .withColumn("_to", F.greatest("te", "_from"))
    )
    # Between two successive points in time, `_playing` videos play.
    points = parts.select("userid", "_session", "ts", "te", "events", F.col("_covered").isNull().alias("_new_video"),
                          F.explode(F.map_from_arrays(F.array(F.lit(1), F.lit(-1)), F.array("_from", "_to")))
                          .alias("_step", "_at"))
    over_time = Window.partitionBy("userid", "_session").orderBy("_at")
    swept = (
        points.withColumn("_playing", F.sum("_step").over(over_time.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_lasts", F.lead("_at").over(over_time) - F.col("_at"))
    )

    def total(value, condition):
        return F.sum(F.when(condition, value).otherwise(F.lit(0))).cast("bigint")

    begins = F.col("_step") == 1
    return swept.groupBy("userid", "_session").agg(
        F.min("ts").alias("session_start"), F.max("te").alias("session_end"),
        total(F.col("events"), begins).alias("events"),
        total(F.lit(1), begins & F.col("_new_video")).alias("videos"),
        total(F.coalesce("_lasts", F.lit(0)), F.col("_playing") >= 1).alias("study_ms"),
        total(F.coalesce("_lasts", F.lit(0)), F.col("_playing") >= 2).alias("shared_ms"),
    ).drop("_session")


def retention_cohorts(members: DataFrame, answers: DataFrame) -> DataFrame:
    """Of the members who joined a site on one day, how many answer questions on each later day.

    A member joins on the earliest day of its profile rows.  There is a row for
    every joining day and every later day (or the same day) on which anyone
    answered on that site, also when none of the cohort did.  Rows without a
    user, a site or a valid day are left out.
    """
    def valid(df: DataFrame, user: str) -> DataFrame:
        rows = df.select(F.col(user).alias("uid"), "dn", "dt").where("uid <> 0 AND dn IS NOT NULL")
        return rows.where(F.col("dt").rlike(r"^[0-9]{8}\z") & partition_day_to_date("dt").isNotNull())

    joined = valid(members, "uid").groupBy("uid", "dn").agg(F.min("dt").alias("cohort_dt"))
    active = valid(answers, "userid").distinct().withColumnRenamed("dt", "active_dt")
    cohorts = joined.groupBy("dn", "cohort_dt").agg(F.count(F.lit(1)).alias("members"))
    returned = (
        active.join(joined, ["uid", "dn"]).groupBy("dn", "cohort_dt", "active_dt")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    days = active.select("dn", "active_dt").distinct()
    return (
        cohorts.join(days, "dn").where("active_dt >= cohort_dt")
        .join(returned, ["dn", "cohort_dt", "active_dt"], "left")
        .select("dn", "cohort_dt", "active_dt",
                F.date_diff(partition_day_to_date("active_dt"), partition_day_to_date("cohort_dt")).alias("day_number"),
                "members", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
    )

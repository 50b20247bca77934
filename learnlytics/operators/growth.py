"""Where members come from: what they pay by acquisition, and how many new users become active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions import is_signed_integer_sql, utc_day_of
from learnlytics.operators.joins import first_by_order
from learnlytics.operators.members import payment_amount

_MEMBER = ["uid", "dn"]


def acquisition_revenue(member: DataFrame, regtype: DataFrame, payments: DataFrame) -> DataFrame:
    """Members, payers and revenue per site, advert and registration channel.

    A member counts for the advert of its earliest profile and the channel of its
    earliest registration.  A payment that was logged twice counts once, and an amount that is no
    number counts as 0.  Payments of users without a profile form a row without advert and channel.
    """
    def known(rows: DataFrame) -> DataFrame:
        return rows.where("uid <> 0 AND dn IS NOT NULL")

    people = known(member).groupBy(*_MEMBER).agg(first_by_order([F.col("dt"), F.col("ad_id")], [F.col("ad_id").alias("ad_id")]).alias("first"))
    channels = known(regtype).groupBy(*_MEMBER).agg(
        first_by_order([F.col("createtime"), F.col("regsourcename")], [F.col("regsourcename").alias("regsourcename")]).alias("registration"))
    paid = known(payments).distinct().groupBy(*_MEMBER).agg(F.sum(F.coalesce(payment_amount("paymoney"), F.lit(0))).alias("paid"))
    people = people.join(channels, _MEMBER, "left").select(*_MEMBER, "first.ad_id", "registration.regsourcename", F.lit(1).alias("member"))
    return people.join(paid, _MEMBER, "full").groupBy("dn", "ad_id", "regsourcename").agg(
        F.count("member").alias("members"), F.count_if(F.col("paid") > 0).alias("payers"),
        F.sum(F.coalesce("paid", F.lit(0))).cast("decimal(28,4)").alias("revenue"))


def activation_funnel(registrations: DataFrame, activities: dict[str, DataFrame], within: str = "24 hours") -> DataFrame:
    """New users per platform and UTC day, and how many do each activity within some time of registering.

    ``registrations`` has ``uid, app_name, timestamp, partition, offset``; ``activities`` names
    frames of ``uid, timestamp``.  Only a user's first registration counts.  Ids are compared as whole
    numbers; others, and 0, are left out.
    """
    def by_user(rows: DataFrame) -> DataFrame:
        uid = F.col("uid").cast("string")
        whole = F.when(F.expr(is_signed_integer_sql("CAST(uid AS STRING)")), uid.try_cast("decimal(38,0)"))
        return rows.withColumn("uid", whole).where("uid <> 0")

    first = by_user(registrations).groupBy("uid").agg(F.min(F.struct("timestamp", "partition", "offset", "app_name")).alias("first")).select(
        "uid", "first.app_name", F.col("first.timestamp").alias("registered_at"))
    done = None
    for name, rows in activities.items():
        one = by_user(rows).select("uid", "timestamp", F.lit(name).alias("activity"))
        done = one if done is None else done.unionAll(one)
    in_time = F.expr(f"timestamp >= registered_at AND timestamp < registered_at + INTERVAL {within}")
    active = first.join(done, "uid").where(in_time).groupBy("uid").agg(
        *[F.max((F.col("activity") == name).cast("int")).alias(name) for name in activities])
    counts = [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in activities]
    return first.join(active.withColumn("active", F.lit(1)), "uid", "left").groupBy("app_name", utc_day_of("registered_at").alias("dt")).agg(
        F.count(F.lit(1)).alias("registered"), *counts, F.count("active").alias("activated"))

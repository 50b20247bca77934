"""Member wide table, daily payments and the member reports.

Ids are scoped to a site, so ``dn`` is part of every join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions import partition_day_to_date
from learnlytics.operators.joins import broadcast_within, first_by_order

# Columns of the member wide table, in order.
MEMBER_WIDE_COLUMNS = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "paymoney",
    "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "appkey", "appregurl",
    "bdp_uuid", "reg_createtime", "domain", "isranreg", "regsource", "regsourcename", "adname", "siteid",
    "sitename", "siteurl", "site_delete", "site_createtime", "site_creator", "vip_id", "vip_level",
    "vip_start_time", "vip_end_time", "vip_last_modify_time", "vip_max_free", "vip_min_free", "vip_next_level",
    "vip_operator", "dt", "dn",
]
_MIN_COLUMNS = ["vip_start_time"]
_MAX_COLUMNS = ["vip_level", "vip_end_time", "vip_last_modify_time", "vip_next_level"]
_GROUP = ["uid", "dn", "dt"]

# Open end of a validity range.
OPEN_END = "9999-12-31"

PAYMENT_DECIMAL = "decimal(20,4)"


def payment_amount(text) -> F.Column:
    """A payment amount held as text, as a decimal; NULL when it is not a number."""
    return (F.col(text) if isinstance(text, str) else text).try_cast(PAYMENT_DECIMAL)


def vip_tiers(vip: DataFrame) -> DataFrame:
    """VIP tier columns under their wide-table names."""
    return vip.select(
        "vip_id", "dn", "vip_level",
        F.col("start_time").alias("vip_start_time"),
        F.col("end_time").alias("vip_end_time"),
        F.col("last_modify_time").alias("vip_last_modify_time"),
        F.col("max_free").alias("vip_max_free"),
        F.col("min_free").alias("vip_min_free"),
        F.col("next_level").alias("vip_next_level"),
        F.col("operator").alias("vip_operator"),
    )


def member_wide(
    member: DataFrame,
    regtype: DataFrame,
    ad: DataFrame,
    website: DataFrame,
    payments: DataFrame,
    vip: DataFrame,
    row_bounds: dict[str, int] | None = None,
    zero_fill: bool = False,
) -> DataFrame:
    """One row per member, site and day with registration, advert, website, payments and VIP tier.

    Each member row is joined LEFT to its registrations, advert, website,
    payments of every day and the payment's VIP tier.  ``paymoney`` sums the
    amounts of all joined rows (repeated rows add again; NULL without any);
    ``vip_start_time`` is the minimum and the other tier times, level and
    next level the maximum, as text; every other column comes from the
    joined row first by ``vip_id``, ``reg_createtime`` and then the remaining
    columns in order, NULLs last.

    Members, registrations and payments are each reduced to one row per key
    before they meet, with their first row and their number of rows: a key
    that very many rows share (a missing id counts as 0) gives one joined
    row, not the product of its rows.  The sum of payments is multiplied by
    the numbers of member and registration rows instead.  The advert, website and tier dimensions are broadcast when
    their size allows: ``row_bounds`` may give upper bounds on their rows
    under the keys ``ad``, ``website`` and ``vip``; a dimension without one
    is counted.  With ``zero_fill`` a member without payments gets 0
    instead of NULL.
    """
    bounds = row_bounds or {}
    reg = regtype.select(
        "uid", "dn", "appkey", "appregurl", "bdp_uuid", F.col("createtime").alias("reg_createtime"), "domain",
        "isranreg", "regsource", "regsourcename", "websiteid",
    )
    ads = broadcast_within(
        ad.select(F.col("adid").alias("_adid"), F.col("dn").alias("_ad_dn"), "adname"), bounds.get("ad"))
    sites = broadcast_within(website.select(
        "siteid", F.col("dn").alias("_site_dn"), "sitename", "siteurl",
        F.col("delete").alias("site_delete"), F.col("createtime").alias("site_createtime"),
        F.col("creator").alias("site_creator"),
    ), bounds.get("website"))
    tiers = broadcast_within(
        vip_tiers(vip).withColumnRenamed("vip_id", "_tier_id").withColumnRenamed("dn", "_tier_dn"),
        bounds.get("vip"),
    )
    pay_groups = payments.groupBy("uid", "dn", F.col("vip_id").alias("_pay_vip")).agg(
        F.sum(payment_amount("paymoney")).alias("_amount")
    )

    picked = ["vip_id", "reg_createtime"] + [
        c for c in MEMBER_WIDE_COLUMNS
        if c not in (*_GROUP, "paymoney", "vip_id", "reg_createtime", *_MIN_COLUMNS, *_MAX_COLUMNS)]

    def first_row(side: DataFrame) -> tuple[list[str], F.Column]:
        columns = [c for c in picked if c in side.columns]
        return columns, first_by_order([F.col(c) for c in columns], [F.col(c).alias(c) for c in columns])

    # The first joined row holds each side's first row: the sides vary independently.
    people = member.drop("paymoney").join(
        ads, (F.col("ad_id") == F.col("_adid")) & (F.col("dn") == F.col("_ad_dn")), "left")
    people_columns, people_first = first_row(people)
    people = people.groupBy(*_GROUP).agg(F.count("*").alias("_members"), people_first.alias("_person"))
    reg = reg.join(sites, (F.col("websiteid") == F.col("siteid")) & (F.col("dn") == F.col("_site_dn")), "left")
    reg_columns, reg_first = first_row(reg)
    reg = reg.groupBy("uid", "dn").agg(F.count("*").alias("_regs"), reg_first.alias("_reg"))
    paid = pay_groups.join(tiers, (F.col("_pay_vip") == F.col("_tier_id")) & (F.col("dn") == F.col("_tier_dn")), "left")
    paid = paid.withColumn("vip_id", F.col("_tier_id"))
    paid_columns, paid_first = first_row(paid)
    paid = paid.groupBy("uid", "dn").agg(
        F.sum("_amount").alias("_amount"), *[F.min(c).alias(c) for c in _MIN_COLUMNS],
        *[F.max(c).alias(c) for c in _MAX_COLUMNS], paid_first.alias("_paid"))

    total = F.col("_amount") * (F.col("_members") * F.coalesce("_regs", F.lit(1)))
    sides = {c: side for side, columns in (("_person", people_columns), ("_reg", reg_columns), ("_paid", paid_columns))
             for c in columns}
    joined = people.join(reg, ["uid", "dn"], "left").join(paid, ["uid", "dn"], "left").withColumn(
        "paymoney", (F.coalesce(total, F.lit(0)) if zero_fill else total).cast(PAYMENT_DECIMAL))
    return joined.select(*[F.col(f"{sides[c]}.{c}").alias(c) if c in sides else F.col(c) for c in MEMBER_WIDE_COLUMNS])


def member_daily_payments(payments: DataFrame, vip: DataFrame, vip_bound: int | None = None) -> DataFrame:
    """Per member, site and day: that day's payments with a known VIP tier.

    Payments INNER tier on ``vip_id, dn`` (unknown tiers drop out);
    ``paymoney`` sums the parseable amounts (NULL if none), ``vip_level`` is
    the highest tier name as text, and the range opens that day and stays
    open.  The tier table is broadcast when ``vip_bound`` (or a count) shows
    it small.
    """
    tiers = broadcast_within(vip.select(F.col("vip_id"), F.col("dn"), "vip_level"), vip_bound)
    joined = payments.select("uid", "dn", "dt", "vip_id", payment_amount("paymoney").alias("amount")).join(
        tiers, ["vip_id", "dn"], "inner"
    )
    return joined.groupBy("uid", "dn", "dt").agg(
        F.sum("amount").cast(PAYMENT_DECIMAL).alias("paymoney"),
        F.max("vip_level").alias("vip_level"),
    ).select(
        "uid", "dn", "dt", "paymoney", "vip_level",
        partition_day_to_date("dt").alias("start_time"),
        F.lit(OPEN_END).cast("date").alias("end_time"),
    )


# The dimension each member count report groups by.
REGISTER_REPORTS = {
    "ads_register_appregurlnum": "appregurl",
    "ads_register_sitenamenum": "sitename",
    "ads_register_regsourcenamenum": "regsourcename",
    "ads_register_adnamenum": "adname",
    "ads_register_memberlevelnum": "memberlevel",
    "ads_register_viplevelnum": "vip_level",
}


def register_count(wide: DataFrame, dimension: str) -> DataFrame:
    """Wide-table rows per ``dimension`` value, day and site; NULL is its own group."""
    return wide.groupBy(dimension, "dt", "dn").agg(F.count(F.lit(1)).alias("num")).select(
        dimension, "num", "dt", "dn"
    )


def register_counts(wide: DataFrame) -> DataFrame:
    """All six member counts in one pass: ``report, value, num, dt, dn``.

    Every wide row emits one ``(report, value)`` pair per report, so the six
    counts share one scan and one shuffle.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("report"), F.col(dim).cast("string").alias("value"))
        for name, dim in REGISTER_REPORTS.items()
    ])
    return (
        wide.select(F.explode(pairs).alias("p"), "dt", "dn")
        .groupBy(F.col("p.report").alias("report"), F.col("p.value").alias("value"), "dt", "dn")
        .agg(F.count(F.lit(1)).alias("num"))
        .select("report", "value", "num", "dt", "dn")
    )


TOP_PAYER_COLUMNS = ["uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename",
                     "vip_level", "paymoney", "rownum", "dt", "dn"]


def top_payers(wide: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-paying members per member level, day and site.

    Rows are numbered by ``paymoney`` descending (NULL last), then ``uid``.
    The literal limit lets Spark keep only the leading rows of each group on
    every task before the shuffle, so a crowded level never moves whole.
    """
    w = Window.partitionBy("dt", "dn", "memberlevel").orderBy(F.col("paymoney").desc_nulls_last(), F.col("uid"))
    return (
        wide.withColumn("rownum", F.row_number().over(w))
        .where(F.col("rownum") <= top)
        .select(*TOP_PAYER_COLUMNS)
    )

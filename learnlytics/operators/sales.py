"""The course-sales wide table and its join strategies.

Every cart line survives, joined to its course (same course, day and site)
and to its payment (same order, day and site); repeated rows multiply and
NULL keys match nothing.  The strategies give the same rows with different
physical plans:

* ``salecourse_detail``: the course table broadcast when its size allows,
  payments joined by shuffling on the order id;
* ``salted_detail``: lines of courses that hold a large share of all lines
  are spread over many join keys and tasks;
* ``bucketed_detail``: cart and payment tables bucketed on ``orderid`` are
  joined bucket by bucket, without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.functions import round_half_up_ratio
from learnlytics.operators.joins import broadcast_within

SALE_DETAIL_COLUMNS = [
    "courseid", "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername", "edusubjectid",
    "edusubjectname", "teacherid", "teachername", "coursemanager", "money", "orderid", "cart_discount",
    "sellmoney", "cart_createtime", "pay_discount", "paymoney", "pay_createtime", "dt", "dn",
]
_COURSE_COLUMNS = ["coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername", "edusubjectid",
                   "edusubjectname", "teacherid", "teachername", "coursemanager", "money"]


def _course(course: DataFrame, *more: str) -> DataFrame:
    return course.select(F.col("courseid").alias("_cid"), *_COURSE_COLUMNS, *more,
                         F.col("dt").alias("_cdt"), F.col("dn").alias("_cdn"))


def _cart(cart: DataFrame) -> DataFrame:
    return cart.select("courseid", "orderid", "sellmoney", F.col("discount").alias("cart_discount"),
                       F.col("createtime").alias("cart_createtime"), "dt", "dn")


def _pay(pay: DataFrame) -> DataFrame:
    return pay.select(F.col("orderid").alias("_oid"), F.col("discount").alias("pay_discount"), "paymoney",
                      F.col("createtime").alias("pay_createtime"), F.col("dt").alias("_pdt"),
                      F.col("dn").alias("_pdn"))


def _on_course(extra: Column | None = None) -> Column:
    cond = (F.col("courseid") == F.col("_cid")) & (F.col("dt") == F.col("_cdt")) & (F.col("dn") == F.col("_cdn"))
    return cond if extra is None else cond & extra


def _on_pay() -> Column:
    return (F.col("orderid") == F.col("_oid")) & (F.col("dt") == F.col("_pdt")) & (F.col("dn") == F.col("_pdn"))


def salecourse_detail(course: DataFrame, cart: DataFrame, pay: DataFrame, course_bound: int | None = None) -> DataFrame:
    """Cart lines LEFT course LEFT payment (the same rows as course RIGHT cart LEFT payment).

    The course table is broadcast when ``course_bound`` (or a count) shows it
    small, so the cart is never shuffled on the course id and a popular
    course cannot pile up in one task; the payment join shuffles on the
    order id.
    """
    courses = broadcast_within(_course(course), course_bound)
    return (
        _cart(cart).join(courses, _on_course(), "left")
        .join(_pay(pay), _on_pay(), "left")
        .select(*SALE_DETAIL_COLUMNS)
    )


def broadcast_detail(course: DataFrame, cart: DataFrame, pay: DataFrame, course_bound: int | None = None) -> DataFrame:
    """The sales wide table with the course table sent whole to every task (never shuffled)."""
    return salecourse_detail(course, cart, pay, course_bound)


def hot_courses(cart: DataFrame, share: float) -> list[int]:
    """Courses that hold more than ``share`` of the cart lines, by a sketch of the most frequent ones.

    There are at most ``1 / share`` of them.  The sketch tracks a bounded number of courses per task.
    """
    most = math.ceil(1 / share)
    found = cart.agg(F.expr(f"approx_top_k(courseid, {most}, {most * 100})").alias("top"), F.count("courseid").alias("lines")).first()
    return [item["item"] for item in found.top or [] if item["item"] is not None and item["count"] > share * found.lines]


def salted_detail(course: DataFrame, cart: DataFrame, pay: DataFrame, salts: int = 100) -> DataFrame:
    """The sales wide table joined on ``(course, day, site, salt)`` to split hot courses.

    Courses with more than one ``salts``-th of the cart lines are hot.  Each of their lines gets a
    salt in ``[0, salts)`` from a hash of its own values, so reruns salt identically, and
    their course rows are repeated once per salt: such a course is spread over ``salts`` join
    keys and tasks.  All other courses keep one row and one key.
    """
    hot = F.coalesce(F.col("courseid").isin(hot_courses(cart, 1 / salts)), F.lit(False))
    salted_cart = _cart(cart).withColumn(
        "_salt", F.when(hot, F.pmod(F.xxhash64("orderid", "courseid", "sellmoney", "cart_discount", "cart_createtime", "dt", "dn"),
                                    F.lit(salts)).cast("int")).otherwise(F.lit(0))
    )
    salted_course = _course(course.withColumn("_copies", F.when(hot, salts).otherwise(1)), "_copies").withColumn(
        "_csalt", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    # An explicit number of partitions keeps adaptive execution from merging the salts again.
    partitions = int(cart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = salted_cart.repartition(partitions, "courseid", "dt", "dn", "_salt").join(
        salted_course.hint("shuffle_hash"), _on_course(F.col("_salt") == F.col("_csalt")), "left"
    )
    return joined.join(_pay(pay), _on_pay(), "left").select(*SALE_DETAIL_COLUMNS)


def bucketed_detail(course: DataFrame, bucketed_cart: DataFrame, bucketed_pay: DataFrame,
                    course_bound: int | None = None) -> DataFrame:
    """The sales wide table from cart and payment tables bucketed alike on ``orderid``.

    Cart LEFT payment first, matching bucket to bucket, then the broadcast
    course table.  No exchange is needed when the session lets a join use
    buckets on ``orderid`` alone for keys ``orderid, dt, dn``
    (``spark.sql.requireAllClusterKeysForCoPartition=false``); see
    :func:`learnlytics.plans.sales.salecourse_bucketed_join`.
    """
    courses = broadcast_within(_course(course), course_bound)
    return (
        _cart(bucketed_cart).join(_pay(bucketed_pay), _on_pay(), "left")
        .join(courses, _on_course(), "left")
        .select(*SALE_DETAIL_COLUMNS)
    )


def course_sales(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Orders, paid orders, pay rate and amounts per course, cart day and site.

    An order is paid if any payment has its order id and site, on whatever day.
    Cart lines equal in every column count once; lines without an order id are
    left out.  Amounts are ``sellmoney`` less the discount.  Lines are summed per
    order before the join, so neither a hot course nor a repeated line reaches it.
    """
    lines = cart.where("orderid IS NOT NULL").distinct()
    orders = lines.groupBy("courseid", "dt", "dn", "orderid").agg(
        F.sum(F.col("sellmoney") - F.coalesce("discount", F.lit(0))).alias("amount"))
    paid = pay.select("orderid", "dn").where("orderid IS NOT NULL").distinct().withColumn("paid", F.lit(True))

    def amount(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")

    counted = orders.join(paid, ["orderid", "dn"], "left").groupBy("courseid", "dt", "dn").agg(
        F.count(F.lit(1)).alias("orders"), F.count("paid").alias("paid_orders"),
        amount(F.col("amount")).alias("cart_amount"), amount(F.when(F.col("paid"), F.col("amount"))).alias("paid_amount"))
    rate = round_half_up_ratio(F.col("paid_orders"), F.col("orders"), 2).cast("decimal(4,2)")
    return counted.select("courseid", "dt", "dn", "orders", "paid_orders", rate.alias("pay_rate"),
                          "cart_amount", "paid_amount")


def days_to_report(cart: DataFrame, pay: DataFrame, day: str) -> DataFrame:
    """The cart days whose sales change with the logs of ``day``: itself and those of orders paid on it."""
    paid = pay.where(F.col("dt") == day).select("orderid", "dn").distinct()
    return cart.join(paid, ["orderid", "dn"], "left_semi").select("dt").union(
        cart.where(F.col("dt") == day).select("dt")).distinct()

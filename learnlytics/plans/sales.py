"""Course-sales jobs: the sales wide table under each join strategy."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from learnlytics.operators import sales
from learnlytics.plans.members import on_day, write_report
from learnlytics.plans.warehouse import cleaned, load_bucketed
from learnlytics.session import new_run_dir
from learnlytics.sources.logs import BUCKETED_CART_SPEC, BUCKETED_PAY_SPEC, RawLogs


def _inputs(logs: RawLogs) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (cleaned(logs, "dwd_sale_course").rows, cleaned(logs, "dwd_course_shopping_cart").rows,
            cleaned(logs, "dwd_course_pay").rows)


def dws_salecourse_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course-sales wide table: every cart line with its course and payment."""
    logs = RawLogs(spark, data_dir)
    detail = sales.salecourse_detail(*_inputs(logs), course_bound=logs.bound("dwd_sale_course"))
    return write_report(detail, new_run_dir(spark, "dws_salecourse_detail"), "dws_salecourse_detail")


def salecourse_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales wide table with the course table broadcast."""
    logs = RawLogs(spark, data_dir)
    detail = sales.broadcast_detail(*_inputs(logs), course_bound=logs.bound("dwd_sale_course"))
    return write_report(detail, new_run_dir(spark, "salecourse_broadcast_join"), "dws_salecourse_detail")


def salecourse_salted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales wide table with every course's cart lines spread over 100 salts."""
    detail = sales.salted_detail(*_inputs(RawLogs(spark, data_dir)))
    return write_report(detail, new_run_dir(spark, "salecourse_salted_join"), "dws_salecourse_detail")


# While a bucketed join is planned: joins may use buckets on a subset of
# their keys, and no side is broadcast unless asked for, so cart and payment
# meet bucket by bucket in a sort-merge join.
_BUCKET_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def bucket_joins_on_leading_key(spark: SparkSession):
    """Apply the bucketed-join settings while the block runs, then restore the session's own."""
    before = {k: spark.conf.get(k, None) for k in _BUCKET_JOIN_SETTINGS}
    for k, v in _BUCKET_JOIN_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def salecourse_bucketed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales wide table from the bucketed cart and payment tables, joined without a shuffle.

    Loads both bucketed tables, then builds and writes the wide table while
    joins may use the ``orderid`` buckets for the keys ``orderid, dt, dn``.
    """
    warehouse = new_run_dir(spark, "salecourse_bucketed_join")
    logs = RawLogs(spark, data_dir)
    cart = load_bucketed(logs, BUCKETED_CART_SPEC, warehouse)
    pay = load_bucketed(logs, BUCKETED_PAY_SPEC, warehouse)
    course = cleaned(logs, "dwd_sale_course").rows
    with bucket_joins_on_leading_key(spark):
        detail = sales.bucketed_detail(course, cart, pay, course_bound=logs.bound("dwd_sale_course"))
        return write_report(detail, warehouse, "dws_salecourse_detail")


def sales_detail_job(spark: SparkSession, data_dir: str, strategy: str = "auto", day: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Build the sales wide table with a named join strategy for all days or one ``day``.

    ``strategy`` is ``auto``, ``broadcast`` or ``salted``; one day's cart,
    course and payment rows are joined and that day's partitions replaced in
    ``warehouse``.  The bucketed strategy rebuilds its bucketed tables and
    is run with :func:`salecourse_bucketed_join`.
    """
    logs = RawLogs(spark, data_dir)
    course, cart, pay = (on_day(df, day) for df in _inputs(logs))
    bound = logs.bound("dwd_sale_course")
    detail = {
        "auto": lambda: sales.salecourse_detail(course, cart, pay, bound),
        "broadcast": lambda: sales.broadcast_detail(course, cart, pay, bound),
        "salted": lambda: sales.salted_detail(course, cart, pay),
    }[strategy]()
    return write_report(detail, warehouse or new_run_dir(spark, "dws_salecourse_detail"), "dws_salecourse_detail")


def sales_ads_reports(spark: SparkSession, data_dir: str, day: str | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """Daily sales report job: orders, paid orders, pay rate and amounts per course, cart day and site.

    With ``day``, only that day and the earlier cart days whose orders were
    paid on it are computed again, and replaced in ``warehouse``.
    """
    _, cart, pay = _inputs(RawLogs(spark, data_dir))
    lines = cart if day is None else cart.join(sales.days_to_report(cart, pay, day), "dt", "left_semi")
    report = sales.course_sales(lines, pay)
    return write_report(report, warehouse or new_run_dir(spark, "sales_ads_reports"), "ads_course_sales").select(
        *report.columns)

"""Loading raw logs into the cleaned (``dwd_*``) tables.

Each ``dwd_*`` job parses one log, writes the table and its quarantine, and
returns the written table.  The three ``*_warehouse_load`` jobs load a whole
subject area and report how many rows each partition received.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators.cleanse import Cleaned, clean_log
from learnlytics.session import new_run_dir
from learnlytics.sinks import read_table, replace_partitions, replace_table, write_bucketed
from learnlytics.sources.logs import (
    BUCKETED_CART_SPEC,
    BUCKETED_PAY_SPEC,
    MEMBER_TABLES,
    QUIZ_TABLES,
    SALES_TABLES,
    SPECS,
    RAW_LOG_TABLES,
    LogSpec,
    RawLogs,
    scan_json_lines as _scan_json_lines,
)


def cleaned(logs: RawLogs, table: str) -> Cleaned:
    """The cleaned rows of ``table`` straight from its raw log, without writing."""
    spec = SPECS[table]
    return clean_log(logs.lines(spec), spec)


def load_table(logs: RawLogs, spec: LogSpec, warehouse: str) -> DataFrame:
    """Parse one log into its table below ``warehouse`` and return the written table.

    Fact tables replace the days and sites being loaded; dimensions without a
    day replace their current state.  Quarantined lines replace those of the
    last load in ``_quarantine/<table>``.
    """
    result = clean_log(logs.lines(spec), spec, keep_parsed=True)
    path = f"{warehouse}/{spec.table}"
    try:
        if "dt" in spec.partition_by:
            replace_partitions(result.rows, path, spec.partition_by)
        else:
            replace_table(result.rows, path, spec.partition_by)
        replace_table(result.quarantine, f"{warehouse}/_quarantine/{spec.table}", ())
    finally:
        result.release()
    return read_table(logs.spark, path, result.rows.schema)


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load_table(RawLogs(spark, data_dir), SPECS[table], new_run_dir(spark, table))


def partition_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per written table and partition: ``table_name, dt, dn, num``; a table without ``dt`` has NULL there."""
    parts = []
    for name, df in tables.items():
        dt = F.col("dt") if "dt" in df.columns else F.lit(None).cast("string")
        parts.append(
            df.select(dt.alias("dt"), "dn").groupBy("dt", "dn").count()
            .select(F.lit(name).alias("table_name"), "dt", "dn", F.col("count").alias("num"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables(spark: SparkSession, data_dir: str, tables: Iterable[str], warehouse: str) -> DataFrame:
    """Load several cleaned tables and report the rows written per partition."""
    logs = RawLogs(spark, data_dir)
    written = {t: load_table(logs, SPECS[t], warehouse) for t in tables}
    return partition_counts(written)


def member_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily member load: the six member tables, with personal data masked."""
    return load_tables(spark, data_dir, MEMBER_TABLES, new_run_dir(spark, "member_warehouse_load"))


def quiz_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quiz load: the seventeen quiz tables, with scores rounded."""
    return load_tables(spark, data_dir, QUIZ_TABLES, new_run_dir(spark, "quiz_warehouse_load"))


def load_bucketed(logs: RawLogs, spec: LogSpec, warehouse: str) -> DataFrame:
    """Load cart or payment lines into a table bucketed on ``orderid`` and return it.

    The catalog entry has the table's own name and points to the last load;
    the files of earlier loads stay in their warehouses.
    """
    rows = clean_log(logs.lines(spec), spec).rows
    write_bucketed(rows, spec.table, f"{warehouse}/{spec.table}")
    return logs.spark.table(spec.table).select(*spec.names)


def sink_bucketed_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order payments in ``dwd_course_pay_cluster``: by day and site, 10 buckets on ``orderid``."""
    return load_bucketed(RawLogs(spark, data_dir), BUCKETED_PAY_SPEC, new_run_dir(spark, "sink_bucketed_pay"))


def sink_bucketed_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart lines in ``dwd_course_shopping_cart_cluster``: by day and site, 10 buckets on ``orderid``."""
    return load_bucketed(RawLogs(spark, data_dir), BUCKETED_CART_SPEC, new_run_dir(spark, "sink_bucketed_cart"))


def sales_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales load: course, cart and payment tables, plain and bucketed."""
    warehouse = new_run_dir(spark, "sales_warehouse_load")
    logs = RawLogs(spark, data_dir)
    written = {t: load_table(logs, SPECS[t], warehouse) for t in SALES_TABLES}
    written["dwd_course_pay_cluster"] = load_bucketed(logs, BUCKETED_PAY_SPEC, warehouse)
    written["dwd_course_shopping_cart_cluster"] = load_bucketed(logs, BUCKETED_CART_SPEC, warehouse)
    return partition_counts(written)


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the four raw log tables that is one JSON object, with its table and log."""
    logs = RawLogs(spark, data_dir)
    return _scan_json_lines({t: logs.table(t) for t in RAW_LOG_TABLES})


def dwd_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member profiles with name, phone and password masked."""
    return _load(spark, data_dir, "dwd_member")


def dwd_member_regtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations with the channel name decoded."""
    return _load(spark, data_dir, "dwd_member_regtype")


def dwd_base_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advert dimension per site."""
    return _load(spark, data_dir, "dwd_base_ad")


def dwd_base_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website dimension per site; deleted websites stay."""
    return _load(spark, data_dir, "dwd_base_website")


def dwd_pcentermempaymoney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member payments per day and site; the amount stays text."""
    return _load(spark, data_dir, "dwd_pcentermempaymoney")


def dwd_vip_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP tier dimension per site."""
    return _load(spark, data_dir, "dwd_vip_level")


def dwd_qz_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapters per day snapshot and site."""
    return _load(spark, data_dir, "dwd_qz_chapter")


def dwd_qz_chapter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter lists per day snapshot and site."""
    return _load(spark, data_dir, "dwd_qz_chapter_list")


def dwd_qz_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knowledge points, score rounded to one decimal."""
    return _load(spark, data_dir, "dwd_qz_point")


def dwd_qz_point_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knowledge point to question bridge."""
    return _load(spark, data_dir, "dwd_qz_point_question")


def dwd_qz_site_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses offered on each quiz site."""
    return _load(spark, data_dir, "dwd_qz_site_course")


def dwd_qz_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses per day snapshot and site."""
    return _load(spark, data_dir, "dwd_qz_course")


def dwd_qz_course_edusubject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course to education subject bridge."""
    return _load(spark, data_dir, "dwd_qz_course_edusubject")


def dwd_qz_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz websites per day snapshot."""
    return _load(spark, data_dir, "dwd_qz_website")


def dwd_qz_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majors per day snapshot and site."""
    return _load(spark, data_dir, "dwd_qz_major")


def dwd_qz_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business lines per day snapshot and site."""
    return _load(spark, data_dir, "dwd_qz_business")


def dwd_qz_paper_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published versions of exam papers."""
    return _load(spark, data_dir, "dwd_qz_paper_view")


def dwd_qz_center_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam centre to paper version bridge."""
    return _load(spark, data_dir, "dwd_qz_center_paper")


def dwd_qz_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam papers, total score rounded to one decimal."""
    return _load(spark, data_dir, "dwd_qz_paper")


def dwd_qz_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam centres per day snapshot and site."""
    return _load(spark, data_dir, "dwd_qz_center")


def dwd_qz_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions, scores rounded to one decimal and missing scores 0.0."""
    return _load(spark, data_dir, "dwd_qz_question")


def dwd_qz_question_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question types per day snapshot and site."""
    return _load(spark, data_dir, "dwd_qz_question_type")


def dwd_qz_member_paper_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer fact: one row per answered question."""
    return _load(spark, data_dir, "dwd_qz_member_paper_question")


def dwd_sale_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses on sale with prices."""
    return _load(spark, data_dir, "dwd_sale_course")


def dwd_course_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order payments with typed amounts and times."""
    return _load(spark, data_dir, "dwd_course_pay")


def dwd_course_shopping_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart lines with typed amounts and times."""
    return _load(spark, data_dir, "dwd_course_shopping_cart")

"""Audit of foreign keys: how many rows of each cleaned table match nothing in the table they refer to."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Reference(NamedTuple):
    """``table.column`` refers to ``target.target_column`` on the same site, and on the same day if ``same_day``."""

    table: str
    column: str
    target: str
    target_column: str
    same_day: bool


def _reference(source: str, target: str) -> Reference:
    table, column = source.split(".")
    target, _, target_column = target.partition(".")
    # Quiz and sales tables are snapshots per day; the others hold for all days.
    return Reference(f"dwd_{table}", column, f"dwd_{target}", target_column or column,
                     target.startswith(("qz_", "sale_", "course_")))


# Referring column -> the table it refers to, with the column there if it is called differently.
REFERENCES = [_reference(source, target) for source, target in {
    "member.ad_id": "base_ad.adid",
    "member_regtype.websiteid": "base_website.siteid",
    "member_regtype.uid": "member",
    "pcentermempaymoney.uid": "member",
    "pcentermempaymoney.vip_id": "vip_level",
    "qz_member_paper_question.sitecourseid": "qz_site_course",
    "qz_member_paper_question.chapterid": "qz_chapter",
    "qz_member_paper_question.majorid": "qz_major",
    "qz_member_paper_question.paperviewid": "qz_paper_view",
    "qz_member_paper_question.questionid": "qz_question",
    "qz_chapter.chapterlistid": "qz_chapter_list",
    "qz_point.chapterid": "qz_chapter",
    "qz_point_question.pointid": "qz_point",
    "qz_site_course.courseid": "qz_course",
    "qz_course_edusubject.courseid": "qz_course",
    "qz_center_paper.paperviewid": "qz_paper_view",
    "qz_major.siteid": "qz_website",
    "qz_major.businessid": "qz_business",
    "qz_center_paper.centerid": "qz_center",
    "qz_paper_view.paperid": "qz_paper",
    "qz_question.questypeid": "qz_question_type",
    "course_shopping_cart.courseid": "sale_course",
    "course_pay.orderid": "course_shopping_cart",
}.items()]


def _uses(table: str, rows: DataFrame) -> DataFrame:
    """Each row once per reference it takes part in, counted per value, day and site."""
    day = F.col("dt") if "dt" in rows.columns else F.lit(None).cast("string")
    uses = []
    for number, ref in enumerate(REFERENCES):
        matching_day = day if ref.same_day else F.lit("")
        for column, refers in ((ref.column, True), (ref.target_column, False)):
            if table == (ref.table if refers else ref.target):
                uses.append(F.struct(F.lit(number).alias("ref"), F.lit(refers).alias("refers"),
                                     F.col(column).cast("string").alias("value"), matching_day.alias("matching_day")))
    return (
        rows.select(day.alias("dt"), "dn", F.explode(F.array(*uses)).alias("use")).select("dt", "dn", "use.*")
        .groupBy("ref", "refers", "value", "matching_day", "dt", "dn").agg(F.count(F.lit(1)).alias("num"))
    )


def audit_references(table_rows: Callable[[str], DataFrame]) -> DataFrame:
    """Rows and unmatched rows per referring column, day and site.

    ``table_rows`` gives the rows of a cleaned table by name.  Every table is
    read once for all the references it takes part in.  Rows are counted per
    value first, so a value that many rows share is one row when both sides
    meet.  A NULL value, site or day matches nothing.
    """
    tables = dict.fromkeys(t for ref in REFERENCES for t in (ref.table, ref.target))
    uses = None
    for table in tables:
        part = _uses(table, table_rows(table))
        uses = part if uses is None else uses.unionByName(part)
    same_key = Window.partitionBy("ref", "value", "matching_day", "dn")
    known = F.col("value").isNotNull() & F.col("matching_day").isNotNull() & F.col("dn").isNotNull()
    matched = known & F.max(~F.col("refers")).over(same_key)
    counts = (
        uses.withColumn("matched", matched).where("refers").groupBy("ref", "dt", "dn")
        .agg(F.sum("num").alias("num"), F.sum(F.when(F.col("matched"), 0).otherwise(F.col("num"))).alias("unmatched"))
    )
    names = F.array(*[F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"))
                      for r in REFERENCES])
    return counts.withColumn("name", names[F.col("ref")]).select("name.*", "dt", "dn", "num", "unmatched")

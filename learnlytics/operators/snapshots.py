"""Delivery check of daily snapshots: what came, went or changed since the snapshot before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tables whose entries aren't identified by their first column alone.
ENTRY_KEYS = {
    "dwd_qz_center_paper": ["paperviewid", "centerid"],
    "dwd_qz_point_question": ["pointid", "questionid"],
    "dwd_qz_question_type": ["questypeid"],
}


def _entries(name: str, rows: DataFrame) -> DataFrame:
    """One row per entry, site and day; ``content`` is equal for equal sets of rows."""
    key = ENTRY_KEYS.get(name, rows.columns[:1])
    content = [c for c in rows.columns if c not in ("dt", "dn", "createtime")]

    def text(columns: list[str]) -> F.Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    return rows.where("dt IS NOT NULL AND dn IS NOT NULL").groupBy("dn", "dt", text(key).alias("entry")).agg(
        F.sort_array(F.collect_set(F.sha2(text(content), 256))).alias("rows")).select(
        F.lit(name).alias("table_name"), "dn", "dt", "entry", F.sha2(F.array_join("rows", ","), 256).alias("content"))


def snapshot_changes(tables: dict[str, DataFrame]) -> DataFrame:
    """Entries per table, site and day, and how many were added, removed or changed since the site's day before.

    ``tables`` have ``dt`` and ``dn``; rows without one of them are left out, and ``createtime`` isn't
    compared.  A site's days are those on which any table has rows for it, so a missing delivery shows
    as a day without entries.
    """
    entries = reduce(DataFrame.unionAll, [_entries(name, rows) for name, rows in tables.items()])
    dates = reduce(DataFrame.unionAll, [rows.select("dn", "dt").distinct() for rows in tables.values()]).where(
        "dt IS NOT NULL AND dn IS NOT NULL").distinct()
    days = dates.withColumn("next", F.lead("dt").over(Window.partitionBy("dn").orderBy("dt")))
    # Each entry counts on its own day, and as what was there before on the next one.
    seen = F.array(F.struct(F.col("dt").alias("day"), F.col("content").alias("now"), F.lit(None).cast("string").alias("before")),
                   F.struct(F.col("next").alias("day"), F.lit(None).cast("string").alias("now"), F.col("content").alias("before")))
    compared = entries.join(days, ["dn", "dt"]).select("table_name", "dn", "entry", F.inline(seen)).where("day IS NOT NULL").groupBy(
        "table_name", "dn", "day", "entry").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    counts = compared.groupBy("table_name", "dn", F.col("day").alias("dt")).agg(
        F.count("now").alias("entries"), F.count_if(F.expr("before IS NULL")).alias("added"),
        F.count_if(F.expr("now IS NULL")).alias("removed"), F.count_if(F.expr("now <> before")).alias("changed"))
    names = F.explode(F.array(*[F.lit(name) for name in tables])).alias("table_name")
    return dates.select(names, "dn", "dt").join(counts, ["table_name", "dn", "dt"], "left").select(
        "table_name", "dn", "dt", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("entries", "added", "removed", "changed")])

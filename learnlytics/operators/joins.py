"""Join helpers: broadcasting only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables of one site are small, but their size is checked rather
# than assumed: above this many rows the join falls back to a shuffle join.
DIMENSION_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count stops after ``max_rows + 1`` rows, so checking a table that is
    too big costs little; a side over the bound is joined by shuffling both
    sides, where adaptive execution still splits skewed partitions.
    """
    within = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if within else df


def broadcast_within(df: DataFrame, row_bound: int | None, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a known upper bound on its rows is at most ``max_rows``.

    A dimension table derived from a log by filtering, typing or grouping on
    its own key never has more rows than the log has lines, so the line
    count (see :func:`learnlytics.sources.logs.log_line_counts`) bounds it
    without running the dimension's plan.  Without a bound the table is
    counted instead.
    """
    if row_bound is None:
        return bounded_broadcast(df, max_rows)
    return F.broadcast(df) if row_bound <= max_rows else df


def first_by_order(order: list, values: list) -> F.Column:
    """The ``values`` of the row that sorts first by ``order``, NULLs last, as a struct.

    Each order column becomes ``(is null, value)`` so that NULL sorts after
    every value; ``min`` over the struct then picks one deterministic row per
    group without collecting the group.
    """
    parts = []
    for i, c in enumerate(order):
        parts += [c.isNull().alias(f"_n{i}"), c.alias(f"_o{i}")]
    parts += [v for v in values]
    return F.min(F.struct(*parts))

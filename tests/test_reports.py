"""Values and order of the reports, and lines that are published unchanged."""

import collections

import pytest

from learnlytics.operators import members, quiz
from learnlytics.plans import members as member_plans
from learnlytics.plans import quiz as quiz_plans
from learnlytics.sinks import publish_lines


@pytest.fixture(scope="module")
def wide(spark, small_dir):
    return member_plans.member_wide_table(spark, small_dir).collect()


@pytest.mark.parametrize("name", sorted(members.REGISTER_REPORTS))
def test_member_counts(spark, small_dir, wide, name):
    dimension = members.REGISTER_REPORTS[name]
    counted = collections.Counter((r[dimension], r.dt, r.dn) for r in wide)
    found = {(r[dimension], r.dt, r.dn): r.num for r in getattr(member_plans, name)(spark, small_dir).collect()}
    assert found == counted


def order_key(row, columns):
    """Descending columns have missing values last, ascending ones first."""
    return [(down,) if row[c] is None else (not down, -row[c] if down else row[c]) for c, down in columns]


@pytest.mark.parametrize("name", sorted(quiz.REPORT_ORDER))
def test_reports_come_in_their_order(spark, small_dir, name):
    keys = [order_key(r, quiz.REPORT_ORDER[name]) for r in getattr(quiz_plans, name)(spark, small_dir).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def test_top_payers_come_by_day_site_level_and_rank(spark, small_dir):
    columns = [(c, False) for c in ("dt", "dn", "memberlevel", "rownum")]
    keys = [order_key(r, columns) for r in member_plans.ads_register_top3memberpay(spark, small_dir).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def test_published_lines_are_unchanged(spark, scratch):
    # Made-up lines: repeated, empty, missing, with breaks and outer white space.
    lines = ["a", "a", "", None, " b\n\tc ", "é\r"]
    publish_lines(spark.createDataFrame([(x,) for x in lines], "line string"), f"{scratch}/topic")
    assert collections.Counter(r.value for r in spark.read.parquet(f"{scratch}/topic").collect()) == collections.Counter(lines)

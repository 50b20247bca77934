"""Loaders and the member wide table against plain-Python derivations, on real and odd data."""

import collections
import os

import duckdb
import pytest

from brute import clean_lines, member_wide
from learnlytics.operators.cleanse import clean_log
from learnlytics.operators.members import MEMBER_WIDE_COLUMNS
from learnlytics.plans import members as member_plans
from learnlytics.plans.warehouse import cleaned
from learnlytics.sources.logs import SPECS, RawLogs


def multiset(rows):
    return collections.Counter(map(repr, rows))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def raw_lines(folder, spec):
    con = duckdb.connect()
    path = os.path.join(folder, f"{spec.source}.parquet")
    if spec.source == "answer_logs":
        return [r[0] for r in con.execute(f"SELECT line FROM '{path}'").fetchall()]
    return [r[0] for r in con.execute(f"SELECT line FROM '{path}' WHERE log = ?", [spec.log]).fetchall()]


def test_every_loader_matches(spark, folder):
    logs = RawLogs(spark, folder)
    for spec in SPECS.values():
        expected, quarantined = clean_lines(spec, raw_lines(folder, spec))
        result = clean_log(logs.lines(spec), spec)
        assert multiset(tuple(r) for r in result.rows.collect()) == multiset(expected), spec.table
        assert result.quarantine.count() == quarantined, spec.table


def test_member_wide_table_matches(spark, folder):
    logs = RawLogs(spark, folder)
    inputs = [[r.asDict() for r in cleaned(logs, t).rows.collect()] for t in (
        "dwd_member", "dwd_member_regtype", "dwd_base_ad", "dwd_base_website", "dwd_pcentermempaymoney",
        "dwd_vip_level")]
    expected = member_wide(MEMBER_WIDE_COLUMNS, *inputs)
    got = [tuple(r) for r in member_plans.member_wide_table(spark, folder).collect()]
    assert multiset(got) == multiset(expected)

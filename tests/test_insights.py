"""Sessions, retention, difficulty, course sales and the reference audit against plain-Python derivations."""

import collections
import math
import os
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from learnlytics.operators import difficulty, events, learning, references
from learnlytics.plans import insights, sales
from learnlytics.plans.warehouse import cleaned
from learnlytics.sources.logs import RawLogs
from learnlytics.sources.messages import read_messages


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(spark, folder, table):
    return cleaned(RawLogs(spark, folder), table).rows.collect()


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def sessions(plays):
    """Sessions of ``(userid, video, ts, te)`` plays, by looking at every stretch between two times."""
    out = []
    by_user = collections.defaultdict(list)
    for user, video, ts, te in plays:
        if user and ts:
            by_user[user].append((ts, te, video))
    for user, all_plays in by_user.items():
        groups, end = [], None
        for play in sorted(all_plays):
            if end is None or play[0] > end + 1_800_000:
                groups.append([])
            groups[-1].append(play)
            end = play[1] if end is None else max(end, play[1])
        for group in groups:
            times = sorted({t for ts, te, _ in group for t in (ts, te)})
            study = shared = 0
            for a, b in zip(times, times[1:]):
                playing = len({v for ts, te, v in group if ts <= a and te >= b})
                study += (b - a) * (playing >= 1)
                shared += (b - a) * (playing >= 2)
            out.append((user, times[0], times[-1], len(group), len({v for _, _, v in group}), study, shared))
    return sorted(out, key=str)


def test_study_sessions(spark, folder):
    clean = events.clean_learn_events(read_messages(spark, os.path.join(folder, "learn_msgs.parquet"))).rows
    plays = [(r.userid, (r.cwareid, r.videoid), r.ts, r.te) for r in clean.collect()]
    expected = sessions(plays)
    assert expected and result(insights.learner_study_sessions(spark, folder)) == expected


def test_study_sessions_with_overlaps_and_repeats(spark):
    minute = 60_000
    plays = [(1, 1, 1, 1, 10), (1, 1, 1, 5, 20), (1, 1, 2, 8, 12), (1, 1, 2, 8, 12), (1, 2, 1, 9, 11), (1, 1, 3, 15, 15),
             (1, 1, 1, 50, 60), (1, 1, 1, 51, 52), (2, 1, 1, 1, 5), (2, 1, 1, 35, 36), (2, 1, 1, 67, 70),
             (0, 1, 1, 1, 5), (3, 1, 1, 0, 5)]
    plays = [(u, c, v, ts * minute, te * minute) for u, c, v, ts, te in plays]
    df = spark.createDataFrame(plays, "userid int, cwareid int, videoid int, ts bigint, te bigint")
    expected = sessions([(u, (c, v), ts, te) for u, c, v, ts, te in plays])
    assert len(expected) == 3
    assert result(learning.study_sessions(df)) == expected
    assert learning.study_sessions(df.limit(0)).collect() == []


def valid_day(dt):
    try:
        return dt is not None and len(dt) == 8 and dt.isascii() and dt.isdigit() and datetime.strptime(dt, "%Y%m%d")
    except ValueError:
        return False


def test_retention_cohorts(spark, folder):
    joined, active, days = {}, collections.defaultdict(set), collections.defaultdict(set)
    for r in rows(spark, folder, "dwd_member"):
        if r.uid and r.dn is not None and valid_day(r.dt):
            joined[r.uid, r.dn] = min(r.dt, joined.get((r.uid, r.dn), r.dt))
    for r in rows(spark, folder, "dwd_qz_member_paper_question"):
        if r.userid and r.dn is not None and valid_day(r.dt):
            active[r.dn, r.dt].add(r.userid)
            days[r.dn].add(r.dt)
    expected = []
    for dn, cohort in {(dn, dt) for (_, dn), dt in joined.items()}:
        users = {u for (u, site), dt in joined.items() if (site, dt) == (dn, cohort)}
        expected += [(dn, cohort, day, (valid_day(day) - valid_day(cohort)).days, len(users), len(users & active[dn, day]))
                     for day in days[dn] if day >= cohort]
    assert expected and result(insights.member_retention_cohorts(spark, folder)) == sorted(expected, key=str)


def fair_rates(answers):
    """Fit abilities and easiness by Newton steps over all of them at once."""
    answers = [(("learner", u, dn), ("question", q, dn), a) for u, q, dn, a in answers if u and a in (0, 1)]
    index = {k: i for i, k in enumerate(dict.fromkeys(k for a in answers for k in a[:2]))}
    left, right = (np.array([index[a[side]] for a in answers]) for side in (0, 1))
    outcome = np.array([a[2] for a in answers], dtype=float)
    x = np.zeros(len(index))

    def value(x):
        z = x[left] + x[right]
        return np.sum(outcome * z - np.logaddexp(0, z)) - x @ x / 2

    for _ in range(100):
        p = 1 / (1 + np.exp(-(x[left] + x[right])))
        slope, curve = -x, np.eye(len(x))
        for side in (left, right):
            np.add.at(slope, side, outcome - p)
            np.add.at(curve, (side, side), p * (1 - p))
        np.add.at(curve, (left, right), p * (1 - p))
        np.add.at(curve, (right, left), p * (1 - p))
        step = np.linalg.solve(curve, slope)
        size = 1.0
        while value(x + size * step) < value(x) - 1e-9:
            size /= 2
        x = x + size * step
        if np.abs(step).max() < 1e-10:
            break
    return {k[1:]: 1 / (1 + math.exp(-x[i])) for k, i in index.items() if k[0] == "question"}


def check_difficulty(got, answers):
    expected = fair_rates(answers)
    counts = collections.Counter((q, dn) for u, q, dn, a in answers if u and a in (0, 1))
    right = collections.Counter((q, dn) for u, q, dn, a in answers if u and a == 1)
    assert {(r.questionid, r.dn): (r.answers, r.right_answers) for r in got} == {k: (n, right[k]) for k, n in counts.items()}
    assert max(abs(r.fair_rate / expected[r.questionid, r.dn] - 1) for r in got) < 1e-3


def test_question_difficulty(spark, folder):
    answers = [(r.userid, r.questionid, r.dn, r.question_answer)
               for r in rows(spark, folder, "dwd_qz_member_paper_question")]
    check_difficulty(insights.question_difficulty_model(spark, folder).collect(), answers)


def test_question_difficulty_of_lopsided_answers(spark, scratch):
    # One learner and one question hold most answers; two groups of learners share a single question.
    answers = [(1, 1, "a", 1)] * 400 + [(1, q, "a", int(q % 7 > 0)) for q in range(2, 60)]
    answers += [(u, 1, "a", int(u % 5 == 0)) for u in range(2, 80)] + [(u, 90, None, 0) for u in range(1, 30)]
    answers += [(u, q, "", int((u * q) % 3 > 0)) for u in range(1, 20) for q in range(1, 9)]
    answers += [(u, q, "", int((u * q) % 5 == 0)) for u in range(20, 40) for q in range(8, 19)]
    df = spark.createDataFrame(answers, "userid int, questionid int, dn string, question_answer int")
    check_difficulty(difficulty.question_difficulty(df, scratch).collect(), answers)


def course_sales(cart, pay):
    paid = {(r.orderid, r.dn) for r in pay if r.dn is not None}
    groups = collections.defaultdict(list)
    for r in set(cart):
        if r.orderid is not None:
            groups[r.courseid, r.dt, r.dn].append(r)
    out = []
    for key, lines in groups.items():
        orders = {r.orderid for r in lines}
        bought = {o for o in orders if (o, key[2]) in paid}
        amount = [(r.orderid, r.sellmoney - (r.discount or 0)) for r in lines if r.sellmoney is not None]
        cents = Decimal("0.01")
        out.append((*key, len(orders), len(bought),
                    (Decimal(len(bought)) / len(orders)).quantize(cents, rounding=ROUND_HALF_UP),
                    sum((a for _, a in amount), Decimal(0)).quantize(cents),
                    sum((a for o, a in amount if o in bought), Decimal(0)).quantize(cents)))
    return sorted(out, key=str)


def test_course_sales(spark, folder):
    cart, pay = rows(spark, folder, "dwd_course_shopping_cart"), rows(spark, folder, "dwd_course_pay")
    assert result(sales.sales_ads_reports(spark, folder)) == course_sales(cart, pay)


def test_daily_course_sales_follow_late_payments(spark, small_dir, scratch):
    pay = rows(spark, small_dir, "dwd_course_pay")
    for day in sorted({r.dt for r in rows(spark, small_dir, "dwd_course_shopping_cart") + pay if r.dt is not None}):
        sales.sales_ads_reports(spark, small_dir, day, scratch)
    whole = [r for r in result(sales.sales_ads_reports(spark, small_dir)) if r[1] is not None]
    last = sales.sales_ads_reports(spark, small_dir, day, scratch)
    assert [r for r in result(last) if r[1] is not None] == whole


def test_reference_audit(spark, folder):
    tables = {t: rows(spark, folder, t) for r in references.REFERENCES for t in (r.table, r.target)}
    expected = []
    for ref in references.REFERENCES:
        known = {(r[ref.target_column], r.dn, r.dt if ref.same_day else "") for r in tables[ref.target]}
        groups = collections.defaultdict(lambda: [0, 0])
        for r in tables[ref.table]:
            key = (r[ref.column], r.dn, r.dt if ref.same_day else "")
            groups[r.dt, r.dn][0] += 1
            groups[r.dt, r.dn][1] += None in key or key not in known
        expected += [(ref.table, ref.column, *k, *v) for k, v in groups.items()]
    assert expected and result(insights.warehouse_reference_audit(spark, folder)) == sorted(expected, key=str)

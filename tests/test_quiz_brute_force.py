"""Quiz wide tables and report jobs against plain-Python derivations from their definitions."""

import collections
import os

import pytest

import brute_quiz as brute
from learnlytics.operators import quiz
from learnlytics.plans import quiz as quiz_plans
from learnlytics.plans.warehouse import cleaned
from learnlytics.sources.logs import RawLogs

REPORTS = ["ads_paper_avgtimeandscore", "ads_paper_maxdetail", "ads_user_paper_detail",
           "ads_paper_scoresegment_user", "ads_user_question_detail", "ads_top3_userdetail",
           "ads_low3_userdetail"]


def multiset(rows):
    return collections.Counter(map(repr, rows))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def derived(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    logs = RawLogs(spark, folder)

    def rows(table):
        return [r.asDict() for r in cleaned(logs, table).rows.collect()]

    wide = {
        "chapter": brute.chapter_wide(rows("dwd_qz_chapter"), rows("dwd_qz_chapter_list"), rows("dwd_qz_point"),
                                      rows("dwd_qz_point_question")),
        "course": brute.course_wide(rows("dwd_qz_site_course"), rows("dwd_qz_course"),
                                    rows("dwd_qz_course_edusubject")),
        "major": brute.major_wide(rows("dwd_qz_major"), rows("dwd_qz_website"), rows("dwd_qz_business")),
        "paper": brute.paper_wide(rows("dwd_qz_paper_view"), rows("dwd_qz_center_paper"), rows("dwd_qz_center"),
                                  rows("dwd_qz_paper")),
        "question": brute.question_wide(rows("dwd_qz_question"), rows("dwd_qz_question_type")),
    }
    answer_rows = brute.answer_rows(rows("dwd_qz_member_paper_question"), wide["course"], wide["chapter"],
                                    wide["major"], wide["paper"], wide["question"])
    return folder, logs, wide, brute.reports(answer_rows)


def test_wide_tables(derived):
    folder, logs, wide, _ = derived
    dims = quiz_plans.quiz_dims(logs)
    for name, columns in (("chapter", quiz.CHAPTER_WIDE_COLUMNS), ("course", quiz.COURSE_WIDE_COLUMNS),
                          ("major", quiz.MAJOR_WIDE_COLUMNS), ("paper", quiz.PAPER_WIDE_COLUMNS),
                          ("question", quiz.QUESTION_WIDE_COLUMNS)):
        expected = [tuple(r[c] for c in columns) for r in wide[name]]
        assert multiset(tuple(r) for r in getattr(dims, name).collect()) == multiset(expected), name


@pytest.mark.parametrize("report", REPORTS)
def test_report_jobs(spark, derived, report):
    folder, _, _, expected = derived
    got = getattr(quiz_plans, report)(spark, folder).collect()
    assert multiset(tuple(r) for r in got) == multiset(expected[report])

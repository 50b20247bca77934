"""Quiz jobs: the five wide tables, the answer detail table and the paper and question reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.operators import quiz
from learnlytics.plans.members import on_day, write_report
from learnlytics.plans.warehouse import cleaned
from learnlytics.session import new_run_dir
from learnlytics.sinks import read_table, replace_table
from learnlytics.sources.logs import RawLogs

# The log whose lines bound each wide table grouped on its answer join key.
_BOUNDING_LOG = {
    "course": "dwd_qz_site_course",
    "chapter": "dwd_qz_chapter",
    "major": "dwd_qz_major",
    "paper": "dwd_qz_paper_view",
    "question": "dwd_qz_question",
}


def quiz_row_bounds(logs: RawLogs) -> dict[str, int]:
    """Upper bounds on the rows of each wide table grouped on its key, from the log line counts."""
    return {role: logs.bound(t) for role, t in _BOUNDING_LOG.items()}


def _rows(logs: RawLogs, table: str) -> DataFrame:
    return cleaned(logs, table).rows


def chapter_wide(logs: RawLogs) -> DataFrame:
    return quiz.chapter_wide(*(_rows(logs, t) for t in (
        "dwd_qz_chapter", "dwd_qz_chapter_list", "dwd_qz_point", "dwd_qz_point_question")))


def course_wide(logs: RawLogs) -> DataFrame:
    return quiz.course_wide(*(_rows(logs, t) for t in (
        "dwd_qz_site_course", "dwd_qz_course", "dwd_qz_course_edusubject")))


def major_wide(logs: RawLogs) -> DataFrame:
    return quiz.major_wide(*(_rows(logs, t) for t in ("dwd_qz_major", "dwd_qz_website", "dwd_qz_business")))


def paper_wide(logs: RawLogs) -> DataFrame:
    return quiz.paper_wide(*(_rows(logs, t) for t in (
        "dwd_qz_paper_view", "dwd_qz_center_paper", "dwd_qz_center", "dwd_qz_paper")))


def question_wide(logs: RawLogs) -> DataFrame:
    return quiz.question_wide(*(_rows(logs, t) for t in ("dwd_qz_question", "dwd_qz_question_type")))


def quiz_dims(logs: RawLogs) -> quiz.QuizDims:
    """The five wide tables computed from the raw dimension logs."""
    return quiz.QuizDims(
        course=course_wide(logs),
        chapter=chapter_wide(logs),
        major=major_wide(logs),
        paper=paper_wide(logs),
        question=question_wide(logs),
        row_bounds=quiz_row_bounds(logs),
    )


def _answers(logs: RawLogs) -> DataFrame:
    return _rows(logs, "dwd_qz_member_paper_question")


def weighted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = RawLogs(spark, data_dir)
    return quiz.weighted_answers(_answers(logs), quiz_dims(logs))


def _write(name: str, df: DataFrame) -> DataFrame:
    return write_report(df, new_run_dir(df.sparkSession, name), name)


def dws_qz_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter wide table: chapters with their list, knowledge points and point questions."""
    return _write("dws_qz_chapter", chapter_wide(RawLogs(spark, data_dir)))


def dws_qz_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course wide table: site courses with course and education-subject details."""
    return _write("dws_qz_course", course_wide(RawLogs(spark, data_dir)))


def dws_qz_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major wide table: majors with their quiz website and business line."""
    return _write("dws_qz_major", major_wide(RawLogs(spark, data_dir)))


def dws_qz_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper wide table: paper versions with optional centres and their paper."""
    return _write("dws_qz_paper", paper_wide(RawLogs(spark, data_dir)))


def dws_qz_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question wide table: questions with their question type."""
    return _write("dws_qz_question", question_wide(RawLogs(spark, data_dir)))


def dws_user_paper_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer detail table: every answer with all its course, chapter, major, paper and question matches."""
    logs = RawLogs(spark, data_dir)
    return _write("dws_user_paper_detail", quiz.answer_detail(_answers(logs), quiz_dims(logs)))


def ads_paper_avgtimeandscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average score and time spent per paper version, day and site."""
    report = _write("ads_paper_avgtimeandscore", quiz.paper_avg_time_and_score(weighted_answers(spark, data_dir)))
    return quiz.ordered_report(report, "ads_paper_avgtimeandscore")


def ads_paper_maxdetail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest score per paper version, day and site."""
    return _write("ads_paper_maxdetail", quiz.paper_max_min(weighted_answers(spark, data_dir)))


def ads_paper_scoresegment_userdetail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per paper version and score band, one row per user."""
    return _write("ads_paper_scoresegment_userdetail", quiz.paper_score_segment_userdetail(weighted_answers(spark, data_dir)))


def ads_paper_scoresegment_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids per paper version and score band."""
    report = _write("ads_paper_scoresegment_user", quiz.paper_score_segment_users(weighted_answers(spark, data_dir)))
    return quiz.ordered_report(report, "ads_paper_scoresegment_user")


def ads_user_paper_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts and pass rate per paper version, day and site."""
    return _write("ads_user_paper_detail", quiz.paper_pass_detail(weighted_answers(spark, data_dir)))


def ads_user_question_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong and right counts and error rate per question, day and site."""
    report = _write("ads_user_question_detail", quiz.question_error_detail(weighted_answers(spark, data_dir)))
    return quiz.ordered_report(report, "ads_user_question_detail")


def _scorers(spark: SparkSession, data_dir: str, name: str, highest: bool) -> DataFrame:
    """Rank scores and look up their answers; both read the weighted answers, so these are written first."""
    logs = RawLogs(spark, data_dir)
    dims = quiz_dims(logs)
    weighted = quiz.weighted_answers(_answers(logs), dims)
    warehouse = new_run_dir(spark, name)
    replace_table(weighted, f"{warehouse}/weighted_answers", ())
    weighted = read_table(spark, f"{warehouse}/weighted_answers", weighted.schema)
    return write_report(quiz.ranked_scorers(weighted, dims, highest), warehouse, name)


def ads_top3_userdetail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer rows with one of the three highest distinct scores of each paper version and day."""
    return _scorers(spark, data_dir, "ads_top3_userdetail", highest=True)


def ads_low3_userdetail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer rows with one of the three lowest distinct scores of each paper version and day."""
    return _scorers(spark, data_dir, "ads_low3_userdetail", highest=False)


def quiz_ads_reports(spark: SparkSession, data_dir: str, day: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Daily quiz report job.

    Writes the five wide tables and the answer detail table, then the paper
    averages, extremes, score bands, pass rates, question error rates and the
    top and bottom scorers, all from one weighted answer table that is
    written once and read by every report.  With ``day`` only that day's
    snapshots and answers are used and its partitions replaced in
    ``warehouse``.  Returns the pass-rate report.
    """
    warehouse = warehouse or new_run_dir(spark, "quiz_ads_reports")
    logs = RawLogs(spark, data_dir)
    written = {
        name: write_report(on_day(df, day), warehouse, name)
        for name, df in (
            ("dws_qz_course", course_wide(logs)),
            ("dws_qz_chapter", chapter_wide(logs)),
            ("dws_qz_major", major_wide(logs)),
            ("dws_qz_paper", paper_wide(logs)),
            ("dws_qz_question", question_wide(logs)),
        )
    }
    dims = quiz.QuizDims(written["dws_qz_course"], written["dws_qz_chapter"], written["dws_qz_major"],
                         written["dws_qz_paper"], written["dws_qz_question"], quiz_row_bounds(logs))
    answers = on_day(_answers(logs), day)
    write_report(quiz.answer_detail(answers, dims), warehouse, "dws_user_paper_detail")
    weighted = write_report(quiz.weighted_answers(answers, dims), warehouse, "_weighted_answers")
    write_report(quiz.paper_avg_time_and_score(weighted), warehouse, "ads_paper_avgtimeandscore")
    write_report(quiz.paper_max_min(weighted), warehouse, "ads_paper_maxdetail")
    write_report(quiz.paper_score_segment_users(weighted), warehouse, "ads_paper_scoresegment_user")
    write_report(quiz.paper_score_segment_userdetail(weighted), warehouse, "ads_paper_scoresegment_userdetail")
    write_report(quiz.question_error_detail(weighted), warehouse, "ads_user_question_detail")
    write_report(quiz.ranked_scorers(weighted, dims, highest=True), warehouse, "ads_top3_userdetail")
    write_report(quiz.ranked_scorers(weighted, dims, highest=False), warehouse, "ads_low3_userdetail")
    return write_report(quiz.paper_pass_detail(weighted), warehouse, "ads_user_paper_detail")

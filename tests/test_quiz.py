"""Quiz reports: worked examples and the weighted reports against the expanded detail table."""

from decimal import Decimal

from pyspark.sql import functions as F

from learnlytics.operators import quiz
from learnlytics.plans import quiz as quiz_plans
from learnlytics.sources.logs import RawLogs


def weighted(spark, rows):
    """Answer rows with weight 1: (paperviewid, score, question_answer, questionid)."""
    return spark.createDataFrame(
        [(pv, f"paper {pv}", Decimal(s) if s is not None else None, qa, q, 7, 100, "20190722", "webA", 1)
         for pv, s, qa, q in rows],
        "paperviewid int, paperviewname string, score decimal(4,1), question_answer int, questionid int, "
        "userid int, spendtime int, dt string, dn string, w bigint")


def test_pass_detail_worked_example(spark):
    df = weighted(spark, [(1, "60", 1, 1), (1, "60.1", 1, 1), (1, "90", 1, 1), (2, "70", 1, 1), (2, "80", 1, 1),
                          (1, None, 1, 1)])
    rows = quiz.paper_pass_detail(df).collect()
    assert [(r.paperviewid, r.unpasscount, r.passcount, r.rate) for r in rows] == [(1, 1, 2, Decimal("0.67"))]


def test_error_rate_rounds_half_up(spark):
    df = weighted(spark, [(1, "1", 0, 5)] * 29 + [(1, "1", 1, 5)] * 171)
    (row,) = quiz.question_error_detail(df).collect()
    assert (row.errcount, row.rightcount, row.rate) == (29, 171, Decimal("0.15"))


def test_average_rounds_half_up_exactly(spark):
    df = weighted(spark, [(1, "0.1", 1, 1), (1, "0.2", 1, 1), (1, None, 1, 1)])
    (row,) = quiz.paper_avg_time_and_score(df).collect()
    assert row.avgscore == Decimal("0.2") and row.avgspendtime == Decimal("100.0")


def test_segments_keep_repeats_and_null_band(spark):
    df = weighted(spark, [(1, "20", 1, 1), (1, "0", 1, 1), (1, "100.1", 1, 1)])
    df = df.withColumn("userid", F.when(F.col("score") == 0, 12).otherwise(3)).withColumn(
        "w", F.when(F.col("score") == 20, 2).otherwise(1))
    got = {r.score_segment: r.userids for r in quiz.paper_score_segment_users(df).collect()}
    assert got == {"0-20": "3,3,12", None: "3"}


def test_detail_reports_match_the_expanded_table(spark, small_dir):
    logs = RawLogs(spark, small_dir)
    dims = quiz_plans.quiz_dims(logs)
    answers = quiz_plans._answers(logs)
    detail = quiz.answer_detail(answers, dims)
    w = quiz.weighted_answers(answers, dims)
    expanded = detail.groupBy("paperviewid", "paperviewname", "dt", "dn").agg(
        F.count(F.lit(1)).alias("n"), F.max("score").alias("mx"), F.min("score").alias("mn"))
    got = w.groupBy("paperviewid", "paperviewname", "dt", "dn").agg(
        F.sum("w").alias("n"), F.max("score").alias("mx"), F.min("score").alias("mn"))
    assert sorted(map(tuple, expanded.collect())) == sorted(map(tuple, got.collect()))
    assert detail.count() == w.agg(F.sum("w")).first()[0]
    assert len(detail.columns) == 119


def test_detail_repeats_answers_for_point_questions_last(spark, small_dir):
    logs = RawLogs(spark, small_dir)
    plan = quiz.answer_detail(quiz_plans._answers(logs), quiz_plans.quiz_dims(logs))._jdf.queryExecution().optimizedPlan().toString()
    outermost = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "chapterid" in outermost


def test_top_scores_rank_without_gaps(spark, small_dir):
    logs = RawLogs(spark, small_dir)
    dims = quiz_plans.quiz_dims(logs)
    w = quiz.weighted_answers(quiz_plans._answers(logs), dims)
    top = quiz.ranked_scorers(w, dims, highest=True)
    low = quiz.ranked_scorers(w, dims, highest=False)
    detail = quiz.answer_detail(quiz_plans._answers(logs), dims)
    for got, order in ((top, "desc"), (low, "asc")):
        ranks = detail.select("dt", "paperviewid", "score").distinct().selectExpr(
            "dt AS rdt", "paperviewid AS rpv", "score AS rscore",
            f"dense_rank() OVER (PARTITION BY dt, paperviewid ORDER BY score {order} "
            f"NULLS {'LAST' if order == 'desc' else 'FIRST'}) AS rk")
        expected = detail.join(ranks.where("rk <= 3"), (F.col("dt") == F.col("rdt"))
                               & (F.col("paperviewid") == F.col("rpv"))
                               & F.col("score").eqNullSafe(F.col("rscore"))).count()
        assert got.count() == expected
        assert got.columns == quiz.SCORER_COLUMNS


def test_one_sided_groups_on_request(spark):
    df = weighted(spark, [(1, "90", 1, 1), (2, "10", 0, 2), (2, "70", 1, 2)])
    assert [r.paperviewid for r in quiz.paper_pass_detail(df).collect()] == [2]
    assert sorted(r.paperviewid for r in quiz.paper_pass_detail(df, keep_one_sided=True).collect()) == [1, 2]
    assert [r.questionid for r in quiz.question_error_detail(df, keep_one_sided=True).where("questionid = 1")
            .collect()] == [1]


def test_matching_questions_in_chapters_removes_repeats(spark, small_dir):
    logs = RawLogs(spark, small_dir)
    dims = quiz_plans.quiz_dims(logs)
    answers = quiz_plans._answers(logs)
    loose = quiz.weighted_answers(answers, dims).agg(F.sum("w")).first()[0]
    strict = quiz.weighted_answers(answers, dims, match_question_in_chapter=True).agg(F.sum("w")).first()[0] or 0
    assert strict <= loose

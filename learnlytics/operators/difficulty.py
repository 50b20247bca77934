"""Question difficulty corrected for who answered.

Each learner has an ability and each question an easiness, and the chance of a
right answer is the logistic function of their sum.  Both are fitted together:
they maximise the log-likelihood of all answers minus half the sum of their
squares, which has exactly one maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.sinks import replace_table

LEARNER = ["userid", "site"]
QUESTION = ["questionid", "site"]


def _chance(x):
    return 1 / (1 + F.exp(-x))


def _improved(pairs: DataFrame, own: DataFrame, others: DataFrame, key: list[str], other_key: list[str]) -> DataFrame:
    """One step for all values of one side while the other side's stay.

    The step is the logarithm of one plus the Newton step, which never passes
    the best value and so needs no line search.
    """
    p = _chance(F.col("own") + F.col("other"))
    sums = (
        pairs.join(own.select(*key, F.col("value").alias("own")), key)
        .join(others.select(*other_key, F.col("value").alias("other")), other_key)
        .groupBy(*key).agg(
            F.first("own").alias("own"),
            F.sum(F.col("right_answers") - F.col("answers") * p).alias("slope"),
            F.sum(F.col("answers") * p * (1 - p)).alias("curve"))
    )
    newton = (F.col("slope") - F.col("own")) / (F.col("curve") + 1)
    step = F.signum(newton) * F.log1p(F.abs(newton))
    return sums.select(*key, (F.col("own") + step).alias("value"), F.abs(step).alias("step"))


def _balanced(learners: DataFrame, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move each site's abilities up and its easiness down alike, to the smallest sum of squares.

    Chances don't change.  Steps on one side at a time would take long to get there.
    """
    both = learners.select("site", "value").unionAll(questions.select("site", (-F.col("value")).alias("value")))
    shift = both.groupBy("site").agg(F.avg("value").alias("shift"))
    return (learners.join(shift, "site").withColumn("value", F.col("value") - F.col("shift")).drop("shift"),
            questions.join(shift, "site").withColumn("value", F.col("value") + F.col("shift")).drop("shift"))


def question_difficulty(answers: DataFrame, work_dir: str, tolerance: float = 1e-4) -> DataFrame:
    """Per question and site: answers, right answers, and the chance ``fair_rate`` of a learner of ability 0.

    ``answers`` has ``userid, questionid, dn, question_answer``; only 1 (right)
    and 0 (wrong) count, and answers without a user don't.  A NULL site is a
    site of its own.  Answers are first summed per learner and question, so a
    round reads one row per such pair.  Every round's values are written below
    ``work_dir``, which keeps plans short and lets a lost executor's work be
    repeated from files.  Rounds end when the largest change still to come,
    judged by how fast changes shrink, is below ``tolerance``.
    """
    spark = answers.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        replace_table(df, f"{work_dir}/{name}", ())
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    # A prefix tells a site named '' from a missing one, and keeps the joins below plain equalities.
    site = F.coalesce(F.concat(F.lit("="), "dn"), F.lit(""))
    pairs = saved(
        answers.where("question_answer IN (0, 1) AND userid <> 0")
        .groupBy("userid", "questionid", site.alias("site"))
        .agg(F.count(F.lit(1)).alias("answers"), F.sum("question_answer").cast("bigint").alias("right_answers")),
        "pairs")
    start = F.lit(0.0).alias("value")
    learners = pairs.select(*LEARNER).distinct().select(*LEARNER, start)
    questions = pairs.select(*QUESTION).distinct().select(*QUESTION, start)

    before, number = None, 0
    while True:
        learners = saved(_improved(pairs, learners, questions, LEARNER, QUESTION), f"learners-{number}")
        questions = saved(_improved(pairs, questions, learners, QUESTION, LEARNER), f"questions-{number}")
        change = max(df.agg(F.max("step")).first()[0] or 0.0 for df in (learners, questions))
        learners, questions = _balanced(learners, questions)
        if change == 0 or (before is not None and change < before
                           and change * change / (before - change) < tolerance and change < tolerance * 10):
            break
        before, number = change, number + 1

    totals = pairs.groupBy(*QUESTION).agg(F.sum("answers").alias("answers"), F.sum("right_answers").alias("right_answers"))
    return totals.join(questions, QUESTION).select(
        "questionid", F.when(F.col("site") != "", F.substring("site", 2, 2**31 - 1)).alias("dn"),
        "answers", "right_answers", _chance(F.col("value")).alias("fair_rate"))

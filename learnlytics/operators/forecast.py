"""Who comes back tomorrow, and what a learner may want to watch next."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEARNER = ["userid", "dn"]
_FEATURES = ["x0", "x1", "x2", "x3"]
#: Scores of coursewares for learners that one task adds up.
TASK_ROWS = 1_000_000


def active_days(answers: DataFrame) -> DataFrame:
    """Per learner, site and day with answers: the features of the day, and whether the next day has some as well.

    ``x0`` is 1; ``x1`` the logarithm of the number of answers, ``x2`` the share of right ones and ``x3`` the logarithm
    of the number of active days so far.
    """
    day = F.expr("CASE WHEN dt RLIKE '^[0-9]{8}\\\\z' THEN try_to_date(dt, 'yyyyMMdd') END")
    daily = answers.where("userid <> 0 AND dn IS NOT NULL").groupBy(*_LEARNER, day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("question_answer") == 1).alias("right_answers")).where("day IS NOT NULL")
    by_day = Window.partitionBy(*_LEARNER).orderBy("day")
    return daily.select(
        *_LEARNER, "day", F.lit(1.0).alias("x0"), F.log("n").alias("x1"), (F.col("right_answers") / F.col("n")).alias("x2"),
        F.log(F.row_number().over(by_day)).alias("x3"),
        F.coalesce(F.lead("day").over(by_day) == F.date_add("day", 1), F.lit(False)).cast("double").alias("returned"))


def _score(weights: np.ndarray) -> F.Column:
    return sum(F.lit(float(w)) * F.col(x) for w, x in zip(weights, _FEATURES, strict=True))


def fit_return_model(days: DataFrame) -> np.ndarray:
    """The weights that maximise the log-likelihood of ``returned`` minus half the sum of their squares.

    Each of Newton's steps is one pass over the days that returns fifteen sums; a step that
    overshoots is halved.
    """
    size = len(_FEATURES)
    weights, step, best = np.zeros(size), np.zeros(size), -np.inf
    while True:
        score = _score(weights + step)
        chance = 1 / (1 + F.exp(-score))
        # log(1 + exp(score)), without overflow
        likelihood = F.col("returned") * score - F.greatest(score, F.lit(0.0)) - F.log1p(F.exp(-F.abs(score)))
        sums = days.agg(
            F.sum(likelihood), *[F.sum((F.col("returned") - chance) * F.col(x)) for x in _FEATURES],
            *[F.sum(chance * (1 - chance) * F.col(a) * F.col(b)) for k, a in enumerate(_FEATURES) for b in _FEATURES[k:]]).first()
        sums = np.array([s or 0.0 for s in sums])
        reached = sums[0] - ((weights + step) ** 2).sum() / 2
        if reached < best and np.abs(step).max() > 1e-9:
            step = step / 2
            continue
        weights, best = weights + step, reached
        curve = np.eye(size)
        curve[np.triu_indices(size)] += sums[1 + size:]
        curve = np.triu(curve) + np.triu(curve, 1).T
        step = np.linalg.solve(curve, sums[1:1 + size] - weights)
        if np.abs(step).max() < 1e-8:
            return weights


def return_chances(days: DataFrame) -> DataFrame:
    """``userid, dn, return_chance`` of each learner active on the last day, from all days before it."""
    last = days.agg(F.max("day")).first()[0]
    weights = fit_return_model(days.where(F.col("day") < F.lit(last)))
    return days.where(F.col("day") == F.lit(last)).select(*_LEARNER, (1 / (1 + F.exp(-_score(weights)))).alias("return_chance"))


def recommend_coursewares(plays: DataFrame, most: int = 5, task_rows: int = TASK_ROWS) -> DataFrame:
    """Up to ``most`` coursewares that each learner hasn't watched, by what learners with similar viewing watched.

    Two coursewares are alike by the number of learners who watched both, over the root of the product of
    the numbers who watched each.  A courseware's score is its summed likeness to those that the learner watched.
    Returns ``userid, rk, cwareid, score``; equal scores go by ``cwareid``.

    A few watched coursewares lead to very many scores.  Their number is estimated first, so that a task
    handles about ``task_rows`` of them however small the tables look that they come from.
    """
    watched = plays.where("userid <> 0").select("userid", "cwareid").distinct()
    # Learners who watched n coursewares link each of them to n, itself included.
    linked = watched.withColumn("links", F.count(F.lit(1)).over(Window.partitionBy("userid")))
    learners = linked.groupBy("cwareid").agg(F.count(F.lit(1)).alias("n"), F.sum("links").alias("links"))
    scored = F.col("n") * F.least("links", F.lit(learners.count()))
    tasks = (learners.agg(F.sum(scored)).first()[0] or 0) // task_rows + 1
    learners = learners.select("cwareid", "n", (F.floor(scored / task_rows) + 1).alias("parts"))

    other = watched.select("userid", F.col("cwareid").alias("other"))
    # A learner gives a row per pair of coursewares: their number is bounded by the catalogue, and counts are partial sums per task.
    both = watched.join(other, "userid").groupBy("cwareid", "other").agg(F.count(F.lit(1)).alias("both"))
    of_other = learners.select(F.col("cwareid").alias("other"), F.col("n").alias("m"), "parts")
    likeness = both.join(learners.select("cwareid", "n"), "cwareid").join(of_other, "other").select(
        "cwareid", "other", (F.col("both") / F.sqrt(F.col("n") * F.col("m"))).alias("likeness"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    # The learners of a popular courseware are dealt into parts, each with a copy of its likenesses.
    dealt = other.join(of_other, "other").select("userid", "other", F.pmod(F.xxhash64("userid"), "parts").alias("part"))
    pairs = dealt.repartition(tasks, "other", "part").join(likeness.repartition(tasks, "other", "part"), ["other", "part"])
    scores = pairs.select("userid", "cwareid", "likeness", (F.col("cwareid") == F.col("other")).alias("seen")).repartition(tasks, "userid").groupBy(
        "userid", "cwareid").agg(F.round(F.sum("likeness"), 6).cast("decimal(18,6)").alias("score"), F.bool_or("seen").alias("seen"))
    ranked = scores.where("not seen and score > 0").withColumn("rk", F.row_number().over(Window.partitionBy("userid").orderBy(F.desc("score"), "cwareid")))
    return ranked.where(F.col("rk") <= most).select("userid", "rk", "cwareid", "score")

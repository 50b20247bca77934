"""Quiz wide tables, the answer detail table and the paper and question reports.

Dimension snapshots are per day and site, so every join is also on
``dt, dn``.  Reports are defined over "answer rows": each answer combined
with every match in the course, chapter, major, paper and question wide
tables, so an answer with several matches counts several times.  The
reports get those multiplicities by joining each answer to per-key match
counts, which never materialises the fan-out and keeps the answer fact
unshuffled until the report's own aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions import score_segment
from learnlytics.functions.values import round_half_up_ratio
from learnlytics.operators.joins import broadcast_within

DAY_SITE = ["dt", "dn"]


def _renamed(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


CHAPTER_WIDE_COLUMNS = [
    "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "status", "chapter_creator",
    "chapter_createtime", "chapter_courseid", "chapternum", "chapterallnum", "outchapterid", "chapterlistname",
    "pointid", "questionid", "questype", "pointname", "pointyear", "chapter", "excisenum", "pointlistid",
    "pointdescribe", "pointlevel", "typelist", "point_score", "thought", "remid", "pointnamelist", "typelistids",
    "pointlist", "dt", "dn",
]


def chapter_wide(chapter: DataFrame, chapter_list: DataFrame, point: DataFrame, point_question: DataFrame) -> DataFrame:
    """Chapters INNER their list, knowledge points and point questions, per day and site.

    The chapter's ``status`` column repeats ``showstatus``.
    """
    ch = chapter.select(
        "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus",
        F.col("showstatus").alias("status"), F.col("creator").alias("chapter_creator"),
        F.col("createtime").alias("chapter_createtime"), F.col("courseid").alias("chapter_courseid"),
        "chapternum", "outchapterid", *DAY_SITE,
    )
    cl = chapter_list.select("chapterlistid", "chapterallnum", "chapterlistname", *DAY_SITE)
    pt = point.select(
        F.col("pointid").alias("_point"), "chapterid", "pointname", "pointyear", "chapter", "excisenum",
        "pointlistid", "pointdescribe", "pointlevel", "typelist", F.col("score").alias("point_score"), "thought",
        "remid", "pointnamelist", "typelistids", "pointlist", *DAY_SITE,
    )
    pq = point_question.select(F.col("pointid").alias("_point"), "questionid", "questype", *DAY_SITE)
    return (
        ch.join(cl, ["chapterlistid", *DAY_SITE])
        .join(pt, ["chapterid", *DAY_SITE])
        .join(pq, ["_point", *DAY_SITE])
        .withColumn("pointid", F.col("_point"))
        .select(*CHAPTER_WIDE_COLUMNS)
    )


COURSE_WIDE_COLUMNS = [
    "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
    "sitecourse_creator", "sitecourse_createtime", "helppaperstatus", "servertype", "boardid", "showstatus",
    "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid", "courseeduid", "edusubjectid", "dt", "dn",
]


def course_wide(site_course: DataFrame, course: DataFrame, course_subject: DataFrame) -> DataFrame:
    """Site courses INNER course INNER course-subject bridge, per day and site."""
    sc = site_course.select(
        "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
        F.col("creator").alias("sitecourse_creator"), F.col("createtime").alias("sitecourse_createtime"),
        "helppaperstatus", "servertype", "boardid", "showstatus", *DAY_SITE,
    )
    co = course.select("courseid", "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid", *DAY_SITE)
    cs = course_subject.select("courseid", "courseeduid", "edusubjectid", *DAY_SITE)
    return sc.join(co, ["courseid", *DAY_SITE]).join(cs, ["courseid", *DAY_SITE]).select(*COURSE_WIDE_COLUMNS)


MAJOR_WIDE_COLUMNS = [
    "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence", "major_creator",
    "major_createtime", "businessname", "sitename", "domain", "multicastserver", "templateserver",
    "multicastgateway", "multicastport", "dt", "dn",
]


def major_wide(major: DataFrame, website: DataFrame, business: DataFrame) -> DataFrame:
    """Majors INNER quiz website INNER business line, per day and site."""
    mj = major.select(
        "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence",
        F.col("creator").alias("major_creator"), F.col("createtime").alias("major_createtime"), *DAY_SITE,
    )
    ws = website.select("siteid", "sitename", "domain", "multicastserver", "templateserver", "multicastgateway",
                        "multicastport", *DAY_SITE)
    bs = business.select("businessid", "businessname", *DAY_SITE)
    return mj.join(ws, ["siteid", *DAY_SITE]).join(bs, ["businessid", *DAY_SITE]).select(*MAJOR_WIDE_COLUMNS)


PAPER_WIDE_COLUMNS = [
    "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
    "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
    "paper_view_creator", "paper_view_createtime", "paperviewcatid", "modifystatus", "description", "paperuse",
    "paperdifficult", "testreport", "paperuseshow", "centerid", "sequence", "centername", "centeryear",
    "centertype", "provideuser", "centerviewtype", "stage", "papercatid", "courseid", "paperyear", "suitnum",
    "papername", "totalscore", "chapterid", "chapterlistid", "dt", "dn",
]


def paper_wide(paper_view: DataFrame, center_paper: DataFrame, center: DataFrame, paper: DataFrame) -> DataFrame:
    """Paper versions LEFT centre bridge LEFT centre INNER paper, per day and site.

    Versions without a paper drop out; versions without a centre keep NULL
    centre columns; a version in two centres gives two rows.
    """
    pv = paper_view.select(
        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
        "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
        F.col("creator").alias("paper_view_creator"), F.col("createtime").alias("paper_view_createtime"),
        "paperviewcatid", "modifystatus", "description", "paperuse", "paperdifficult", "testreport",
        "paperuseshow", *DAY_SITE,
    )
    cp = center_paper.select("paperviewid", "centerid", "sequence", *DAY_SITE)
    ce = center.select("centerid", "centername", "centeryear", "centertype", "provideuser", "centerviewtype",
                       "stage", *DAY_SITE)
    pa = paper.select("paperid", "papercatid", "courseid", "paperyear", "suitnum", "papername", "totalscore",
                      "chapterid", "chapterlistid", *DAY_SITE)
    return (
        pv.join(cp, ["paperviewid", *DAY_SITE], "left")
        .join(ce, ["centerid", *DAY_SITE], "left")
        .join(pa, ["paperid", *DAY_SITE], "inner")
        .select(*PAPER_WIDE_COLUMNS)
    )


QUESTION_WIDE_COLUMNS = [
    "questionid", "parentid", "questypeid", "quesviewtype", "content", "answer", "analysis", "limitminute",
    "score", "splitscore", "status", "optnum", "lecture", "creator", "createtime", "modifystatus", "attanswer",
    "questag", "vanalysisaddr", "difficulty", "quesskill", "vdeoaddr", "viewtypename", "papertypename", "remark",
    "splitscoretype", "description", "dt", "dn",
]


def question_wide(question: DataFrame, question_type: DataFrame) -> DataFrame:
    """Questions INNER their question type, per day and site; questions of unknown types drop out."""
    qt = question_type.select("questypeid", "viewtypename", "papertypename", "remark", "splitscoretype",
                              "description", *DAY_SITE)
    return question.join(qt, ["questypeid", *DAY_SITE]).select(*QUESTION_WIDE_COLUMNS)


class QuizDims:
    """The five quiz wide tables that answers are matched against."""

    def __init__(self, course: DataFrame, chapter: DataFrame, major: DataFrame, paper: DataFrame,
                 question: DataFrame, row_bounds: dict[str, int] | None = None):
        # Upper bounds on the rows of each table grouped on its join key,
        # under the attribute names; used to decide broadcasts.
        self.row_bounds = row_bounds or {}
        self.course = course
        self.chapter = chapter
        self.major = major
        self.paper = paper
        self.question = question


# Columns of the answer detail table, in order.
ANSWER_DETAIL_COLUMNS = [
    "userid", "courseid", "questionid", "useranswer", "istrue", "lasttime", "opertype", "paperid", "spendtime",
    "chapterid", "chaptername", "chapternum", "chapterallnum", "outchapterid", "chapterlistname", "pointid",
    "questype", "pointyear", "chapter", "pointname", "excisenum", "pointdescribe", "pointlevel", "typelist",
    "point_score", "thought", "remid", "pointnamelist", "typelistids", "pointlist", "sitecourseid", "siteid",
    "sitecoursename", "coursechapter", "course_sequence", "course_status", "course_creator", "course_createtime",
    "servertype", "helppaperstatus", "boardid", "showstatus", "majorid", "coursename", "isadvc", "chapterlistid",
    "pointlistid", "courseeduid", "edusubjectid", "businessid", "majorname", "shortname", "major_status",
    "major_sequence", "major_creator", "major_createtime", "businessname", "sitename", "domain",
    "multicastserver", "templateserver", "multicastgateway", "multicastport", "paperviewid", "paperviewname",
    "paperparam", "openstatus", "explainurl", "iscontest", "contesttime", "conteststarttime", "contestendtime",
    "contesttimelimit", "dayiid", "paper_status", "paper_view_creator", "paper_view_createtime",
    "paperviewcatid", "modifystatus", "description", "paperuse", "testreport", "centerid", "paper_sequence",
    "centername", "centeryear", "centertype", "provideuser", "centerviewtype", "paper_stage", "papercatid",
    "paperyear", "suitnum", "papername", "totalscore", "question_parentid", "questypeid", "quesviewtype",
    "question_content", "question_answer", "question_analysis", "question_limitminute", "score", "splitscore",
    "lecture", "question_creator", "question_createtime", "question_modifystatus", "question_attanswer",
    "question_questag", "question_vanalysisaddr", "question_difficulty", "quesskill", "vdeoaddr",
    "question_description", "question_splitscoretype", "user_question_answer", "dt", "dn",
]


def answer_detail(answers: DataFrame, dims: QuizDims) -> DataFrame:
    """Every answer with every matching course, chapter row, major, paper row and question (119 columns).

    This is the denormalised table for ad-hoc queries; it repeats an answer
    once per combination of matches, so the reports below do not read it.
    """
    fact = answers.drop("paperid").withColumnRenamed("question_answer", "user_question_answer")
    course = _renamed(dims.course.drop("majorid", "chapterlistid", "pointlistid"), {
        "sequence": "course_sequence", "status": "course_status", "sitecourse_creator": "course_creator",
        "sitecourse_createtime": "course_createtime"})
    chapter = _renamed(dims.chapter.drop("questionid", "chapter_courseid", "chapter_creator", "chapter_createtime",
                                         "showstatus"),
                       {"sequence": "chapter_sequence", "status": "chapter_status"})
    major = _renamed(dims.major.drop("siteid"), {"status": "major_status", "sequence": "major_sequence"})
    paper = _renamed(dims.paper.drop("courseid", "chapterid", "chapterlistid", "paperdifficult", "paperuseshow"), {
        "status": "paper_status", "sequence": "paper_sequence", "stage": "paper_stage"})
    question = _renamed(dims.question.drop("viewtypename", "papertypename", "remark", "status"), {
        "parentid": "question_parentid", "content": "question_content", "answer": "question_answer",
        "analysis": "question_analysis", "limitminute": "question_limitminute", "score": "question_score",
        "creator": "question_creator", "createtime": "question_createtime",
        "modifystatus": "question_modifystatus", "attanswer": "question_attanswer",
        "questag": "question_questag", "vanalysisaddr": "question_vanalysisaddr",
        "difficulty": "question_difficulty", "description": "question_description",
        "splitscoretype": "question_splitscoretype", "optnum": "question_optnum"})
    # A join that shuffles moves everything joined before it: narrow tables come first, long question
    # texts late, and chapters, which repeat an answer for each of their point questions, last.
    return (
        fact.join(course, ["sitecourseid", *DAY_SITE])
        .join(major, ["majorid", *DAY_SITE])
        .join(paper, ["paperviewid", *DAY_SITE])
        .join(question, ["questionid", *DAY_SITE])
        .join(chapter, ["chapterid", *DAY_SITE])
        .select(*ANSWER_DETAIL_COLUMNS)
    )


def weighted_answers(answers: DataFrame, dims: QuizDims, match_question_in_chapter: bool = False) -> DataFrame:
    """Answers that match every wide table, each with ``w``, its number of answer rows.

    ``w`` is the product of the match counts per wide table; the paper's
    count is per version name, so an answer yields one row per name of its
    paper version.  The count tables are small (one row per key and day)
    and broadcast when their size allows, so the answer fact is not shuffled.

    The chapter table has a row per point question, so by default an answer
    counts once per question of its chapter.  With
    ``match_question_in_chapter`` it matches only the chapter rows of its
    own question instead.
    """
    def counts(df: DataFrame, keys: list[str], alias: str, role: str | None) -> DataFrame:
        grouped = df.groupBy(*keys, *DAY_SITE).agg(F.count(F.lit(1)).alias(alias))
        return broadcast_within(grouped, dims.row_bounds.get(role) if role else None)

    fact = answers.select("userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid",
                          "spendtime", "score", "question_answer", *DAY_SITE)
    chapter_keys = ["chapterid", "questionid"] if match_question_in_chapter else ["chapterid"]
    joined = (
        fact.join(counts(dims.course, ["sitecourseid"], "_n1", "course"), ["sitecourseid", *DAY_SITE])
        # Chapter rows per (chapter, question) are not bounded by the chapter log: counted instead.
        .join(counts(dims.chapter, chapter_keys, "_n2", None if match_question_in_chapter else "chapter"),
              [*chapter_keys, *DAY_SITE])
        .join(counts(dims.major, ["majorid"], "_n3", "major"), ["majorid", *DAY_SITE])
        .join(counts(dims.paper, ["paperviewid", "paperviewname"], "_n4", "paper"), ["paperviewid", *DAY_SITE])
        .join(counts(dims.question, ["questionid"], "_n5", "question"), ["questionid", *DAY_SITE])
    )
    w = F.col("_n1") * F.col("_n2") * F.col("_n3") * F.col("_n4") * F.col("_n5")
    return joined.withColumn("w", w).drop("_n1", "_n2", "_n3", "_n4", "_n5")


PAPER_KEY = ["paperviewid", "paperviewname", "dt", "dn"]


def _wsum(cond: Column | None, value: Column | None = None) -> Column:
    v = F.col("w") if value is None else F.col("w") * value
    return F.sum(v if cond is None else F.when(cond, v).otherwise(F.lit(0)))


def paper_avg_time_and_score(weighted: DataFrame) -> DataFrame:
    """Mean score (non-NULL only) and mean time spent per paper version, day and site, half up to one place."""
    scored = F.col("score").isNotNull()
    agg = weighted.groupBy(*PAPER_KEY).agg(
        _wsum(scored, (F.col("score") * 10).cast("decimal(38,0)")).alias("_s"),
        _wsum(scored).alias("_ns"),
        _wsum(F.col("spendtime").isNotNull(), F.col("spendtime").cast("decimal(38,0)")).alias("_t"),
        _wsum(F.col("spendtime").isNotNull()).alias("_nt"),
    )
    return agg.select(
        "paperviewid", "paperviewname",
        (round_half_up_ratio(F.col("_s"), F.col("_ns") * 10, 1)).cast("decimal(4,1)").alias("avgscore"),
        round_half_up_ratio(F.col("_t"), F.col("_nt"), 1).cast("decimal(10,1)").alias("avgspendtime"),
        "dt", "dn",
    )


def paper_max_min(weighted: DataFrame) -> DataFrame:
    """Highest and lowest score per paper version, day and site."""
    return weighted.groupBy(*PAPER_KEY).agg(
        F.max("score").alias("maxscore"), F.min("score").alias("minscore")
    ).select("paperviewid", "paperviewname", "maxscore", "minscore", "dt", "dn")


def paper_score_segment_userdetail(weighted: DataFrame) -> DataFrame:
    """Users per paper version and score band, one row each, with their number of answer rows in the band."""
    return weighted.withColumn("score_segment", score_segment("score")).groupBy(
        "paperviewid", "paperviewname", "score_segment", "userid", "dt", "dn").agg(F.sum("w").cast("bigint").alias("num")).select(
        "paperviewid", "paperviewname", "score_segment", "userid", "num", "dt", "dn")


def paper_score_segment_users(weighted: DataFrame) -> DataFrame:
    """Comma-joined user ids per paper version and score band, ascending, repeats kept.

    One row holds all users of a band; :func:`paper_score_segment_userdetail` has a row for each.
    """
    per_user = paper_score_segment_userdetail(weighted)
    listed = per_user.groupBy(*PAPER_KEY, "score_segment").agg(
        F.sort_array(F.collect_list(F.struct("userid", "num"))).alias("_users")
    )
    ids = F.flatten(F.transform(
        "_users", lambda u: F.array_repeat(u["userid"].cast("string"), u["num"].cast("int"))
    ))
    return listed.select("paperviewid", "paperviewname", "score_segment", F.array_join(ids, ",").alias("userids"),
                         "dt", "dn")


def paper_pass_detail(weighted: DataFrame, pass_mark: int = 60, keep_one_sided: bool = False) -> DataFrame:
    """Failed (0 to ``pass_mark``) and passed (above it) answer rows per paper version, and the pass rate.

    Only versions with both kinds appear unless ``keep_one_sided``; the rate
    is rounded half up to two places.
    """
    s = F.col("score")
    agg = weighted.groupBy(*PAPER_KEY).agg(
        _wsum((s >= 0) & (s <= pass_mark)).alias("unpasscount"),
        _wsum(s > pass_mark).alias("passcount"),
    )
    kept = agg.where((F.col("unpasscount") > 0) | (F.col("passcount") > 0)) if keep_one_sided else \
        agg.where((F.col("unpasscount") > 0) & (F.col("passcount") > 0))
    return kept.select(
        "paperviewid", "paperviewname", "unpasscount", "passcount",
        round_half_up_ratio(F.col("passcount"), F.col("passcount") + F.col("unpasscount"), 2)
        .cast("decimal(4,2)").alias("rate"),
        "dt", "dn",
    )


def question_error_detail(weighted: DataFrame, keep_one_sided: bool = False) -> DataFrame:
    """Wrong (0) and right (1) answer rows per question, day and site, and the error rate.

    Only questions with both kinds appear unless ``keep_one_sided``; the rate
    is rounded half up to two places.
    """
    a = F.col("question_answer")
    agg = weighted.groupBy("questionid", *DAY_SITE).agg(
        _wsum(a == 0).alias("errcount"), _wsum(a == 1).alias("rightcount")
    )
    kept = agg.where((F.col("errcount") > 0) | (F.col("rightcount") > 0)) if keep_one_sided else \
        agg.where((F.col("errcount") > 0) & (F.col("rightcount") > 0))
    return kept.select(
        "questionid", "errcount", "rightcount",
        round_half_up_ratio(F.col("errcount"), F.col("errcount") + F.col("rightcount"), 2)
        .cast("decimal(4,2)").alias("rate"),
        "dt", "dn",
    )


SCORER_COLUMNS = ["userid", "paperviewid", "paperviewname", "chaptername", "pointname", "sitecoursename",
                  "coursename", "majorname", "shortname", "papername", "score", "rk", "dt", "dn"]


def ranked_scorers(weighted: DataFrame, dims: QuizDims, highest: bool = True, top: int = 3) -> DataFrame:
    """Answer rows holding one of the ``top`` highest (or lowest) distinct scores of each paper version and day.

    Scores are ranked without gaps within ``dt, paperviewid`` across sites;
    NULL ranks last among the highest and first among the lowest.  Ranking
    runs over the distinct scores of each version (a few hundred values at
    most), not over its answers, so a paper version holding a large share
    of all answers is still ranked cheaply; only the answers with a kept
    score are then expanded into their detail rows.
    """
    scores = weighted.select("dt", "paperviewid", "score").distinct()
    order = F.col("score").desc_nulls_last() if highest else F.col("score").asc_nulls_first()
    ranked = scores.withColumn("rk", F.dense_rank().over(Window.partitionBy("dt", "paperviewid").orderBy(order)))
    # At most `top` scores per paper version and day survive.
    paper_bound = dims.row_bounds.get("paper")
    kept = broadcast_within(ranked.where(F.col("rk") <= top).select(
        F.col("dt").alias("_dt"), F.col("paperviewid").alias("_pv"), F.col("score").alias("_score"), "rk"),
        None if paper_bound is None else top * paper_bound)
    top_answers = weighted.join(
        kept,
        (F.col("dt") == F.col("_dt")) & (F.col("paperviewid") == F.col("_pv"))
        & F.col("score").eqNullSafe(F.col("_score")),
    ).drop("_dt", "_pv", "_score")
    return scorer_details(top_answers, dims)


def scorer_details(answers: DataFrame, dims: QuizDims) -> DataFrame:
    """Expand weighted answers into their named detail rows, one per combination of matches."""
    course = dims.course.select("sitecourseid", "sitecoursename", "coursename", *DAY_SITE)
    chapter = dims.chapter.select("chapterid", "chaptername", "pointname", *DAY_SITE)
    major = dims.major.select("majorid", "majorname", "shortname", *DAY_SITE)
    paper = dims.paper.select(
        F.col("paperviewid").alias("_pv"), F.col("paperviewname").alias("_pvname"), "papername",
        F.col("dt").alias("_pdt"), F.col("dn").alias("_pdn"),
    )
    question = dims.question.select("questionid", *DAY_SITE)
    on_paper = (
        (F.col("paperviewid") == F.col("_pv")) & F.col("paperviewname").eqNullSafe(F.col("_pvname"))
        & (F.col("dt") == F.col("_pdt")) & (F.col("dn") == F.col("_pdn"))
    )
    return (
        answers.drop("w")
        .join(course, ["sitecourseid", *DAY_SITE])
        .join(chapter, ["chapterid", *DAY_SITE])
        .join(major, ["majorid", *DAY_SITE])
        .join(paper, on_paper)
        .join(question, ["questionid", *DAY_SITE])
        .select(*SCORER_COLUMNS)
    )


# How each report is presented: its sort order as (column, descending).
REPORT_ORDER = {
    "ads_paper_avgtimeandscore": [("avgscore", True), ("avgspendtime", True)],
    "ads_paper_scoresegment_user": [("paperviewid", False), ("score_segment", False)],
    "ads_user_question_detail": [("errcount", True)],
}


def ordered_report(df: DataFrame, report: str) -> DataFrame:
    """The report in its presentation order (reports are small: one row per paper or question and day)."""
    order = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first()
             for c, desc in REPORT_ORDER.get(report, [])]
    return df.orderBy(*order) if order else df

"""Raw log tables and the layout of every cleaned table loaded from them.

A raw log table holds one row per line of a landed log file: ``log`` names
the file and ``line`` is the text.  Each :class:`LogSpec` says which file a
cleaned table comes from, its columns in order, and the JSON keys that fill
them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions import is_json_object

# The raw tables, by the kind of log they hold.
DIMENSION_LOGS = "dim_logs"
MEMBER_LOGS = "member_logs"
ANSWER_LOGS = "answer_logs"
ORDER_LOGS = "order_logs"
RAW_LOG_TABLES = (DIMENSION_LOGS, MEMBER_LOGS, ORDER_LOGS, ANSWER_LOGS)

# The answer log table has no `log` column: every line is this log.
ANSWER_LOG_NAME = "QzMemberPaperQuestion.log"


@dataclass(frozen=True)
class LogSpec:
    """How one cleaned table is loaded from one log file.

    ``columns`` is the output in order as ``(name, type)``; types are
    ``string``, ``int``, ``decimal(p,s)`` and ``timestamp``.  ``keys`` lists
    the JSON keys tried in order for a column whose key differs from its
    name.  With ``strict_ints`` a missing int is 0 and non-numeric text sends
    the line to quarantine; without it both give NULL.  ``defaults`` fills a
    missing decimal.  ``partition_by`` is the table's partitioning.
    """

    table: str
    source: str
    log: str
    columns: tuple[tuple[str, str], ...]
    keys: dict[str, tuple[str, ...]] = field(default_factory=dict)
    strict_ints: bool = True
    defaults: dict[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ("dt", "dn")
    derived: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def json_keys(self, column: str) -> tuple[str, ...]:
        return self.keys.get(column, (column,))

    @property
    def read_columns(self) -> list[tuple[str, str]]:
        """Columns read from the JSON line (derived ones are computed afterwards)."""
        return [(n, t) for n, t in self.columns if n not in self.derived]


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    """Parse ``"a int, b, c decimal(4,1)"``; a bare name is a string column."""
    out = []
    depth, cur = 0, ""
    for ch in text + ",":
        if ch == "," and depth == 0:
            parts = cur.strip().split(None, 1)
            out.append((parts[0], parts[1] if len(parts) > 1 else "string"))
            cur = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        cur += ch
    return tuple(out)


# Column layouts of the cleaned tables, in table order.
SPECS: dict[str, LogSpec] = {
    s.table: s
    for s in [
        LogSpec(
            "dwd_member", MEMBER_LOGS, "member.log",
            _cols("uid int, ad_id int, birthday, email, fullname, iconurl, lastlogin, mailaddr, memberlevel, "
                  "password, paymoney, phone, qq, register, regupdatetime, unitname, userip, zipcode, dt, dn"),
        ),
        LogSpec(
            "dwd_member_regtype", MEMBER_LOGS, "memberRegtype.log",
            _cols("uid int, appkey, appregurl, bdp_uuid, createtime, domain, isranreg, regsource, regsourcename, "
                  "websiteid int, dt, dn"),
            keys={"domain": ("webA", "domain")},
            derived=("regsourcename",),
        ),
        LogSpec(
            "dwd_base_ad", DIMENSION_LOGS, "baseadlog.log",
            _cols("adid int, adname, dn"), partition_by=("dn",),
        ),
        LogSpec(
            "dwd_base_website", DIMENSION_LOGS, "baswewebsite.log",
            _cols("siteid int, sitename, siteurl, delete int, createtime, creator, dn"), partition_by=("dn",),
        ),
        LogSpec(
            "dwd_pcentermempaymoney", MEMBER_LOGS, "pcentermempaymoney.log",
            _cols("uid int, paymoney, siteid int, vip_id int, dt, dn"),
        ),
        LogSpec(
            "dwd_vip_level", DIMENSION_LOGS, "pcenterMemViplevel.log",
            _cols("vip_id int, vip_level, start_time, end_time, last_modify_time, max_free, min_free, next_level, "
                  "operator, dn"),
            partition_by=("dn",),
        ),
        LogSpec(
            "dwd_qz_chapter", DIMENSION_LOGS, "QzChapter.log",
            _cols("chapterid int, chapterlistid int, chaptername, sequence, showstatus, creator, createtime, "
                  "courseid int, chapternum int, outchapterid int, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_chapter_list", DIMENSION_LOGS, "QzChapterList.log",
            _cols("chapterlistid int, chapterlistname, courseid int, chapterallnum int, sequence, status, creator, "
                  "createtime, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_point", DIMENSION_LOGS, "QzPoint.log",
            _cols("pointid int, courseid int, pointname, pointyear, chapter, creator, createtime, status, "
                  "modifystatus, excisenum int, pointlistid int, chapterid int, sequence, pointdescribe, pointlevel, "
                  "typelist, score decimal(4,1), thought, remid, pointnamelist, typelistids, pointlist, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_point_question", DIMENSION_LOGS, "QzPointQuestion.log",
            _cols("pointid int, questionid int, questype int, creator, createtime, dt, dn"),
            keys={"questype": ("questtype", "questype")},
        ),
        LogSpec(
            "dwd_qz_site_course", DIMENSION_LOGS, "QzSiteCourse.log",
            _cols("sitecourseid int, siteid int, courseid int, sitecoursename, coursechapter, sequence, status, "
                  "creator, createtime, helppaperstatus, servertype, boardid int, showstatus, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_course", DIMENSION_LOGS, "QzCourse.log",
            _cols("courseid int, majorid int, coursename, coursechapter, sequence, isadvc, creator, createtime, "
                  "status, chapterlistid int, pointlistid int, dt, dn"),
            keys={"sequence": ("sequnece", "sequence")},
        ),
        LogSpec(
            "dwd_qz_course_edusubject", DIMENSION_LOGS, "QzCourseEduSubject.log",
            _cols("courseeduid int, edusubjectid int, courseid int, creator, createtime, majorid int, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_website", DIMENSION_LOGS, "QzWebsite.log",
            _cols("siteid int, sitename, domain, sequence, multicastserver, templateserver, status, creator, "
                  "createtime, multicastgateway, multicastport, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_major", DIMENSION_LOGS, "QzMajor.log",
            _cols("majorid int, businessid int, siteid int, majorname, shortname, status, sequence, creator, "
                  "createtime, columm_sitetype, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_business", DIMENSION_LOGS, "QzBusiness.log",
            _cols("businessid int, businessname, sequence, status, creator, createtime, siteid int, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_paper_view", DIMENSION_LOGS, "QzPaperView.log",
            _cols("paperviewid int, paperid int, paperviewname, paperparam, openstatus, explainurl, iscontest, "
                  "contesttime, conteststarttime, contestendtime, contesttimelimit, dayiid int, status, creator, "
                  "createtime, paperviewcatid int, modifystatus, description, papertype, downurl, paperuse, "
                  "paperdifficult, testreport, paperuseshow, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_center_paper", DIMENSION_LOGS, "QzCenterPaper.log",
            _cols("paperviewid int, centerid int, openstatus, sequence, creator, createtime, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_paper", DIMENSION_LOGS, "QzPaper.log",
            _cols("paperid int, papercatid int, courseid int, paperyear, chapter, suitnum, papername, status, "
                  "creator, createtime, totalscore decimal(4,1), chapterid int, chapterlistid int, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_center", DIMENSION_LOGS, "QzCenter.log",
            _cols("centerid int, centername, centeryear, centertype, openstatus, centerparam, description, creator, "
                  "createtime, sequence, provideuser, centerviewtype, stage, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_question", DIMENSION_LOGS, "QzQuestion.log",
            _cols("questionid int, parentid int, questypeid int, quesviewtype int, content, answer, analysis, "
                  "limitminute, score decimal(4,1), splitscore decimal(4,1), status, optnum int, lecture, creator, "
                  "createtime, modifystatus, attanswer, questag, vanalysisaddr, difficulty, quesskill, vdeoaddr, "
                  "dt, dn"),
            defaults={"score": "0.0", "splitscore": "0.0"},
        ),
        LogSpec(
            "dwd_qz_question_type", DIMENSION_LOGS, "QzQuestionType.log",
            _cols("quesviewtype int, viewtypename, questypeid int, description, status, creator, createtime, "
                  "papertypename, sequence, remark, splitscoretype, dt, dn"),
        ),
        LogSpec(
            "dwd_qz_member_paper_question", ANSWER_LOGS, ANSWER_LOG_NAME,
            _cols("userid int, paperviewid int, chapterid int, sitecourseid int, questionid int, majorid int, "
                  "useranswer, istrue, lasttime, opertype, paperid int, spendtime int, score decimal(4,1), "
                  "question_answer int, dt, dn"),
        ),
        LogSpec(
            "dwd_sale_course", DIMENSION_LOGS, "salecourse.log",
            _cols("courseid int, coursename, status, pointlistid int, majorid int, chapterid int, chaptername, "
                  "edusubjectid int, edusubjectname, teacherid int, teachername, coursemanager, "
                  "money decimal(18,2), dt, dn"),
            strict_ints=False,
        ),
        LogSpec(
            "dwd_course_pay", ORDER_LOGS, "coursepay.log",
            _cols("orderid, discount decimal(18,2), paymoney decimal(18,2), createtime timestamp, dt, dn"),
            keys={"createtime": ("createtime", "createitme")},
            strict_ints=False,
        ),
        LogSpec(
            "dwd_course_shopping_cart", ORDER_LOGS, "courseshoppingcart.log",
            _cols("courseid int, orderid, coursename, discount decimal(18,2), sellmoney decimal(18,2), "
                  "createtime timestamp, dt, dn"),
            strict_ints=False,
        ),
    ]
}

# The bucketed payment table reads the misspelt time key first.
BUCKETED_PAY_SPEC = LogSpec(
    "dwd_course_pay_cluster", ORDER_LOGS, "coursepay.log",
    SPECS["dwd_course_pay"].columns,
    keys={"createtime": ("createitme", "createtime")},
    strict_ints=False,
)
BUCKETED_CART_SPEC = LogSpec(
    "dwd_course_shopping_cart_cluster", ORDER_LOGS, "courseshoppingcart.log",
    SPECS["dwd_course_shopping_cart"].columns,
    strict_ints=False,
)

MEMBER_TABLES = ("dwd_member", "dwd_member_regtype", "dwd_base_ad", "dwd_base_website",
                 "dwd_pcentermempaymoney", "dwd_vip_level")
QUIZ_TABLES = tuple(t for t in SPECS if t.startswith("dwd_qz_"))
SALES_TABLES = ("dwd_sale_course", "dwd_course_pay", "dwd_course_shopping_cart")


def table_path(data_dir: str, table: str) -> str:
    """Where a raw table lives below a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has task slots.

    A small raw table can arrive as a single Parquet row group, which would
    leave JSON parsing to one task.  Large inputs already have many more
    partitions than slots and pass through unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def read_raw_logs(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw log table as ``(log, line)``; the answer table gets its single log name."""
    df = spread_small_input(spark.read.parquet(table_path(data_dir, table)))
    if "log" not in df.columns:
        df = df.select(F.lit(ANSWER_LOG_NAME).alias("log"), "line")
    return df.select("log", "line")


def scan_json_lines(raw: dict[str, DataFrame]) -> DataFrame:
    """Every line that is one JSON object, tagged with its source table.

    ``raw`` maps a table name to its ``(log, line)`` frame.  Blank, cut-off,
    array, scalar and ``null`` lines are dropped; repeated lines stay.
    """
    frames = [
        df.where(is_json_object("line")).select(F.lit(name).alias("table_name"), "log", "line")
        for name, df in raw.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def log_line_counts(spark: SparkSession, data_dir: str, tables=(DIMENSION_LOGS,)) -> dict[str, int]:
    """Lines per log file across the raw tables, in one pass over the ``log`` column only.

    A table loaded from one log has at most that many rows, and so has any
    table grouped on its own keys; these counts are the size bounds that
    decide which dimensions may be broadcast.
    """
    frames = [spark.read.parquet(table_path(data_dir, t)).select("log") for t in tables]
    logs = frames[0]
    for f in frames[1:]:
        logs = logs.unionByName(f)
    return {r["log"]: r["count"] for r in logs.groupBy("log").count().collect()}


class RawLogs:
    """The raw log tables below one data folder, each read once per job.

    Jobs that load several tables from one raw table share the read, so its
    files are listed once; line counts are computed once too.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}
        self._line_counts: dict[str, int] | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_raw_logs(self.spark, self.data_dir, name)
        return self._tables[name]

    def lines(self, spec: LogSpec) -> DataFrame:
        """The lines of one log file; the filter on ``log`` is pushed into the Parquet scan."""
        return self.table(spec.source).where(F.col("log") == spec.log).select("line")

    def line_counts(self) -> dict[str, int]:
        """Lines per dimension log, counted once per job."""
        if self._line_counts is None:
            self._line_counts = log_line_counts(self.spark, self.data_dir)
        return self._line_counts

    def bound(self, table: str) -> int | None:
        """An upper bound on the rows of ``table`` and of anything grouped from it on its keys.

        Only dimension logs are counted: they stay small, while counting a
        fact log would scan a table that grows with traffic.  Other tables
        have no bound (``None``), and a join that needs one counts instead.
        """
        spec = SPECS[table]
        if spec.source != DIMENSION_LOGS:
            return None
        return self.line_counts().get(spec.log, 0)

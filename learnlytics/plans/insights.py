"""Analyses across the cleaned tables and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.operators import difficulty, events, forecast, growth, learning, references, snapshots
from learnlytics.plans.warehouse import cleaned
from learnlytics.session import new_run_dir
from learnlytics.sinks import read_table, replace_table
from learnlytics.sources.logs import QUIZ_TABLES, RawLogs, table_path
from learnlytics.sources.messages import read_messages


def learner_study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study sessions per learner, with the time in which several videos played at once."""
    messages = read_messages(spark, table_path(data_dir, "learn_msgs"))
    return learning.study_sessions(events.clean_learn_events(messages).rows)


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per site and joining day, and how many of them answer questions on each later day."""
    logs = RawLogs(spark, data_dir)
    return learning.retention_cohorts(cleaned(logs, "dwd_member").rows,
                                      cleaned(logs, "dwd_qz_member_paper_question").rows)


def question_difficulty_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's chance of a right answer by an average learner, fitted over all exam answers."""
    answers = cleaned(RawLogs(spark, data_dir), "dwd_qz_member_paper_question").rows
    return difficulty.question_difficulty(answers, new_run_dir(spark, "question_difficulty_model"))


def warehouse_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that match nothing in the table they refer to, per foreign key, day and site."""
    logs = RawLogs(spark, data_dir)
    return references.audit_references(lambda table: cleaned(logs, table).rows)


def _written(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    replace_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema)


def acquisition_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the members won through each advert and registration channel have paid."""
    logs = RawLogs(spark, data_dir)
    tables = [cleaned(logs, t).rows for t in ("dwd_member", "dwd_member_regtype", "dwd_pcentermempaymoney")]
    return _written(growth.acquisition_revenue(*tables), "acquisition_revenue_report", ("dn",))


def registration_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """New registrations per platform and day, and how many view a page, play a video or answer within 24 hours."""
    def messages(table: str) -> DataFrame:
        return read_messages(spark, table_path(data_dir, table))

    timed = (*events.POSITION, "timestamp")
    return growth.activation_funnel(events.clean_register_events(messages("register_msgs")), {
        "viewed": events.clean_page_events(messages("page_msgs"), timed).rows.select("uid", "timestamp"),
        "played": events.clean_learn_events(messages("learn_msgs"), timed).rows.selectExpr("userid AS uid", "timestamp"),
        "answered": events.clean_answer_events(messages("quiz_msgs"), timed).rows.selectExpr("userid AS uid", "timestamp"),
    })


def dimension_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, site and day, how many entries of the daily snapshots came, went or changed."""
    logs = RawLogs(spark, data_dir)
    tables = ["dwd_sale_course", *[t for t in QUIZ_TABLES if t != "dwd_qz_member_paper_question"]]
    return snapshots.snapshot_changes({t: cleaned(logs, t).rows for t in tables})


def courseware_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five coursewares for each learner, by what learners with similar viewing watched."""
    plays = events.clean_learn_events(read_messages(spark, table_path(data_dir, "learn_msgs"))).rows
    return forecast.recommend_coursewares(_written(plays.select("userid", "cwareid").distinct(), "watched_coursewares"))


def learner_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each learner active on the last day answers questions again on the next one."""
    answers = cleaned(RawLogs(spark, data_dir), "dwd_qz_member_paper_question").rows
    return forecast.return_chances(_written(forecast.active_days(answers), "active_days"))

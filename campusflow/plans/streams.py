"""Jobs that run the streaming pipelines over the feeds in a tables folder until the input
available at start is consumed (``availableNow``), then return the final result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campusflow.plans.changes import ENROLMENT_START
from campusflow.session import new_output_dir
from campusflow.sources.tables import Tables
from campusflow.streaming import activity, enrolment, grades


def activity_log_stream(spark: SparkSession, root: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Stream the activity feed into the day-partitioned activity table."""
    t = Tables(spark, root)
    return activity.activity_log_stream(spark, root, t.login_info,
                                        out or new_output_dir(spark, "activity_log_stream"),
                                        max_files)


def activity_hourly_counts(spark: SparkSession, root: str, out: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Stream hourly event and user counts per normalized action."""
    return activity.activity_hourly_counts(
        spark, root, out or new_output_dir(spark, "activity_hourly_counts"), max_files)


def enrolment_stream(spark: SparkSession, root: str, start: datetime = ENROLMENT_START,
                     out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream interleaved enrol and withdraw requests to their outcomes."""
    t = Tables(spark, root)
    return enrolment.enrolment_stream(
        spark, root, t.course_selection, t.score_record, t.homework_log, t.student, t.semester,
        t.course, t.teacher, start, out or new_output_dir(spark, "enrolment_stream"),
        max_files=max_files)


def grade_stream(spark: SparkSession, root: str, out: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Stream grade submissions into the current score table."""
    t = Tables(spark, root)
    return grades.grade_stream(spark, root, t.course_selection, t.score_record,
                               out or new_output_dir(spark, "grade_stream"), max_files)


def replay_enrolment_requests(spark: SparkSession, root: str,
                              start: datetime = ENROLMENT_START) -> DataFrame:
    """The enrolment stream's decisions computed as one batch: ``seq, kind, outcome``."""
    from pyspark.sql import functions as F

    from campusflow.sources.requests import read_requests

    t = Tables(spark, root)
    labelled = enrolment.label_requests(
        read_requests(spark, root, ["enrol", "withdraw"]), t.course_selection, t.score_record,
        t.homework_log, t.student, t.semester, t.course, t.teacher, start,
        enrolment.WINDOW_DAYS)
    return enrolment.replay_requests(labelled).select("seq", "kind", "outcome").orderBy(
        F.col("seq"))

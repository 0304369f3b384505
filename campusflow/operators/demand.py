"""Course demand in the enrolment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.sources.requests import with_fields


def course_demand_topk(requests: DataFrame, semester: str, k: int = 20) -> DataFrame:
    """The ``k`` courses with the most distinct requesting students for ``semester``, whatever
    the outcome: ``rank, course_id, requesters`` (ties by course id).

    Distinct (course, student) pairs are counted per course map-side, so a heavily requested
    course costs no single task more than its distinct requesters; the top ``k`` is taken
    per partition before the final merge.
    """
    req = with_fields(requests, ["student_id", "semester", "course_id"])
    pairs = (req.where(F.col("body_ok") & (F.col("semester") == F.lit(semester))
                       & F.col("course_id").isNotNull() & F.col("student_id").isNotNull())
             .select("course_id", "student_id").distinct())
    counts = pairs.groupBy("course_id").agg(F.count("*").alias("requesters"))
    top = counts.orderBy(F.desc("requesters"), F.asc("course_id")).limit(k)
    ranked = Window.orderBy(F.desc("requesters"), F.asc("course_id"))
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "course_id",
                      F.col("requesters").cast("bigint"))


ENROLMENT_OUTCOMES = ["accepted", "already_selected", "course_full", "invalid_reference",
                      "window_closed", "bad_request"]


def enrolment_funnel(decisions: DataFrame) -> DataFrame:
    """Per requested (course, semester): how many enrolment requests there were and how each
    was decided. ``decisions`` is the output of ``apply_enrolments``; requests without a course
    or semester are left out. The outcome list is fixed, so the pivot needs no extra pass."""
    rows = decisions.where(F.col("course_id").isNotNull() & F.col("semester").isNotNull())
    counts = (rows.groupBy("course_id", "semester").pivot("outcome", ENROLMENT_OUTCOMES)
              .agg(F.count(F.lit(1))))
    return counts.select(
        "course_id", "semester",
        sum((F.coalesce(F.col(o), F.lit(0)) for o in ENROLMENT_OUTCOMES), F.lit(0))
        .cast("bigint").alias("requests"),
        *[F.coalesce(F.col(o), F.lit(0)).cast("bigint").alias(o) for o in ENROLMENT_OUTCOMES])

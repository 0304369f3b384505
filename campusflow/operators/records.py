"""Shared building blocks: distinct enrolments, each enrolment's score row, fixed-size dimensions.

Conventions used by every operator:

- Enrolments are ``course_selection`` rows with a repeated ``id`` counted once (repeats are exact
  copies of one enrolment).
- An enrolment's score row is its ``score_record`` row with the greatest ``id``; score rows that
  point at no enrolment drop out in the join.
- ``department`` and ``semester`` are fixed-size reference tables (a few dozen rows whatever the
  data volume), so they are broadcast. Every other join is left to the planner, whose broadcast
  threshold checks the measured size, and to AQE, which splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrolments(course_selection: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per enrolment id, with ``columns`` besides the id (all columns by default).

    Rows sharing an id are exact copies, so a whole-row ``distinct`` is exact. Hash-partitioning
    by id first lets the distinct run as a hash aggregate inside that one shuffle (id is part of
    its key), and leaves the enrolments partitioned by id, which is what the join to the score
    rows (keyed by enrolment id) needs: that join adds no second shuffle of the enrolment table.
    Naming the columns a job needs keeps the others out of the scan; since copies agree on
    every column, de-duplicating the projection is still exact.
    """
    if columns is not None:
        course_selection = course_selection.select("id", *[c for c in columns if c != "id"])
    return course_selection.repartition("id").distinct()


def latest_scores(score_record: DataFrame) -> DataFrame:
    """One row per ``course_selection_id``: the score row with the greatest id.

    One ``max_by`` per column keeps this a hash aggregate, which a struct of them would not.
    """
    parts = ["usual_score", "final_score", "total_score"]
    return (score_record.groupBy("course_selection_id")
            .agg(F.max("id").alias("score_id"), *[F.max_by(p, "id").alias(p) for p in parts]))


def with_scores(enrolment_rows: DataFrame, score_record: DataFrame,
                how: str = "left") -> DataFrame:
    """Attach each enrolment's score row (``score_id`` and the three parts)."""
    scores = latest_scores(score_record)
    joined = enrolment_rows.join(scores, enrolment_rows["id"] == scores["course_selection_id"],
                                 how)
    return joined.drop("course_selection_id")


def departments(department: DataFrame) -> DataFrame:
    """``dept_id, dept_name`` of the fixed-size department table, marked for broadcast."""
    return F.broadcast(department.select("dept_id", "dept_name"))


def semesters(semester: DataFrame) -> DataFrame:
    """The fixed-size semester table, marked for broadcast."""
    return F.broadcast(semester)


def filter_eq(df: DataFrame, **values) -> DataFrame:
    """Apply optional exact-equality filters; None or empty values are unused."""
    for column, value in values.items():
        if value is not None and str(value) != "":
            df = df.where(F.col(column) == F.lit(value))
    return df

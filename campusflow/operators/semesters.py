"""Semester and value lists: the distinct, ordered lists the screens offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.records import filter_eq, semesters


def semester_list(semester: DataFrame) -> DataFrame:
    """All semesters with their current flag and creation time, newest first."""
    return (semester.select(F.col("semester_id").alias("semester"), "is_current", "created_at")
            .orderBy(F.desc("semester")))


def teacher_semesters(class_offering: DataFrame, semester: DataFrame,
                      staff_id: str | None = None) -> DataFrame:
    """Per teacher, the semesters with an offering, with the semester's flag; newest first."""
    pairs = filter_eq(class_offering, staff_id=staff_id).select("staff_id", "semester").distinct()
    return (pairs.join(semesters(semester), F.col("semester") == F.col("semester_id"))
            .select("staff_id", "semester", "is_current", "created_at")
            .orderBy("staff_id", F.desc("semester")))


def offered_semesters(class_offering: DataFrame) -> DataFrame:
    """Distinct semesters used by any offering, newest first."""
    return class_offering.select("semester").distinct().orderBy(F.desc("semester"))


def student_semesters(course_selection: DataFrame, student_id: str | None = None) -> DataFrame:
    """Per student, the distinct semesters of their enrolments, oldest first."""
    rows = filter_eq(course_selection, student_id=student_id)
    return (rows.select("student_id", "semester").distinct()
            .orderBy("student_id", "semester"))


def credit_options(course: DataFrame) -> DataFrame:
    """Distinct non-null course credits in ascending numeric order."""
    return (course.select("credit").where(F.col("credit").isNotNull()).distinct()
            .orderBy("credit"))


def latest_semester(semester: DataFrame, class_offering: DataFrame) -> DataFrame:
    """The newest semester label overall (staff_id null) and per teacher with offerings.

    A teacher's newest semester counts only semesters present in the semester table; labels
    compare as text and the current flag plays no part.
    """
    overall = semester.agg(F.max("semester_id").alias("latest_semester")).select(
        F.lit(None).cast("string").alias("staff_id"), "latest_semester")
    known = semesters(semester.select(F.col("semester_id").alias("semester"))
                      .distinct().withColumn("known", F.lit(True)))
    per_teacher = (class_offering.select("staff_id", "semester")
                   .join(known, "semester", "left")
                   .groupBy("staff_id")
                   .agg(F.max(F.when(F.col("known"), F.col("semester"))).alias("latest_semester")))
    return overall.unionByName(per_teacher)


def unused_semesters(candidates: DataFrame, class_offering: DataFrame) -> DataFrame:
    """Candidate labels (column ``semester``) that no offering uses."""
    used = class_offering.select("semester").distinct()
    return candidates.select("semester").distinct().join(used, "semester", "left_anti")

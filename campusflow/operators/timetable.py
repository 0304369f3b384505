"""Timetable checks over enrolments and the class times of their offerings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.records import enrolments


def timetable_clashes(course_selection: DataFrame, class_offering: DataFrame) -> DataFrame:
    """Students enrolled in two or more offerings of one semester that share a class time.

    An enrolment's offering is the class_offering row with its semester, course and staff id.
    One row per (student, semester, class time) slot holding two or more distinct courses,
    with the sorted course ids; grouping by slot reports each clash once without pairing
    enrolments.
    """
    slots = (enrolments(course_selection)
             .join(class_offering.select("semester", "course_id", "staff_id", "class_time")
                   .distinct(), ["semester", "course_id", "staff_id"])
             .groupBy("student_id", "semester", "class_time")
             .agg(F.array_sort(F.collect_set("course_id")).alias("courses")))
    return (slots.where(F.size("courses") >= 2)
            .select("student_id", "semester", "class_time",
                    F.size("courses").cast("bigint").alias("clashing_courses"),
                    F.array_join("courses", ",").alias("course_ids")))

"""The course catalogue and the filters of the catalogue, user and transcript screens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.text import contains_ci, like_ci, used
from campusflow.operators.joins import join_small_side
from campusflow.operators.records import departments, filter_eq

COURSE_COLUMNS = ["course_id", "course_name", "credit", "credit_hours", "dept_id", "dept_name"]


def joined_list(values: Column) -> Column:
    """Distinct non-null values sorted and joined with ','; null when there are none."""
    arr = F.array_sort(F.collect_set(values))
    return F.when(F.size(arr) > 0, F.array_join(arr, ","))


def course_catalog(course: DataFrame, department: DataFrame, class_offering: DataFrame,
                   teacher: DataFrame) -> DataFrame:
    """Each course with department name and the sorted distinct teachers who ever taught it.

    ``teachers`` lists distinct names and ``staff_ids`` distinct ids of offerings whose teacher
    row exists, each sorted and comma-joined (not cut); both are null for a never-offered course.
    The teaching history is reduced to distinct (course, teacher) pairs and aggregated per course
    before it meets the course table, so the per-course lists never multiply rows.
    """
    taught = (class_offering.select("course_id", "staff_id").distinct()
              .join(teacher.select("staff_id", "name"), "staff_id")
              .groupBy("course_id")
              .agg(joined_list(F.col("name")).alias("teachers"),
                   joined_list(F.col("staff_id")).alias("staff_ids")))
    return (course.join(departments(department), "dept_id")
            .join(taught, "course_id", "left")
            .select(*COURSE_COLUMNS, "teachers", "staff_ids"))


def search_courses(course: DataFrame, department: DataFrame, class_offering: DataFrame,
                   teacher: DataFrame, course_id: str | None = None,
                   course_name: str | None = None, dept_id: str | None = None,
                   credit: int | str | None = None, teacher_name: str | None = None,
                   semester: str | None = None) -> DataFrame:
    """Catalogue search; every used argument filters the joined rows before grouping.

    Id, name and teacher name match as case-insensitive ``LIKE '%x%'`` patterns (``%`` and ``_``
    in the argument stay wildcards); department and semester compare exactly and credit as an
    integer. A teacher or semester filter therefore drops never-offered courses and narrows the
    teacher, staff id and semester lists to the matching offerings.
    """
    rows = (course.join(departments(department), "dept_id")
            .join(class_offering.select("course_id", "semester", "staff_id")
                  .withColumnRenamed("staff_id", "offer_staff"), "course_id", "left")
            .join(teacher.select(F.col("staff_id").alias("offer_staff"), "staff_id", "name"),
                  "offer_staff", "left"))
    if used(course_id):
        rows = rows.where(like_ci("course_id", course_id))
    if used(course_name):
        rows = rows.where(like_ci("course_name", course_name))
    if used(dept_id):
        rows = rows.where(F.col("dept_id") == F.lit(dept_id))
    if used(credit):
        rows = rows.where(F.col("credit") == F.lit(int(credit)))
    if used(teacher_name):
        rows = rows.where(like_ci("name", teacher_name))
    if used(semester):
        rows = rows.where(F.col("semester") == F.lit(semester))
    return (rows.groupBy(*COURSE_COLUMNS)
            .agg(joined_list(F.col("name")).alias("teachers"),
                 joined_list(F.col("staff_id")).alias("staff_ids"),
                 joined_list(F.col("semester")).alias("semesters")))


def filter_courses(courses: DataFrame, course_id: str | None = None,
                   course_name: str | None = None, dept_id: str | None = None,
                   credit: int | str | None = None) -> DataFrame:
    """Filter ``course_list`` rows: literal case-insensitive substrings, exact dept and credit."""
    out = courses
    if used(course_id):
        out = out.where(contains_ci("course_id", course_id))
    if used(course_name):
        out = out.where(contains_ci("course_name", course_name))
    if used(dept_id):
        out = out.where(F.col("dept_id") == F.lit(dept_id))
    if used(credit):
        out = out.where(F.col("credit") == F.lit(int(credit)))
    return out.select(*COURSE_COLUMNS)


def filter_users(directory: DataFrame, username: str | None = None, name: str | None = None,
                 role: str | None = None, dept_id: str | None = None) -> DataFrame:
    """Filter ``user_directory`` rows: substrings of username and name, exact role and dept."""
    out = directory
    if used(username):
        out = out.where(contains_ci("username", username))
    if used(name):
        out = out.where(contains_ci("name", name))
    return filter_eq(out, role=role, dept_id=dept_id)


def _keyword_semester(rows: DataFrame, keyword: str | None, semester: str | None,
                      columns: list[str], student_id: str | None) -> DataFrame:
    if used(semester) and semester != "all":
        rows = rows.where(F.col("semester") == F.lit(semester))
    if used(keyword):
        cond = None
        for c in columns:
            hit = F.coalesce(contains_ci(c, keyword), F.lit(False))
            cond = hit if cond is None else cond | hit
        rows = rows.where(cond)
    return filter_eq(rows, student_id=student_id)


def filter_student_courses(courses: DataFrame, keyword: str | None = None,
                           semester: str | None = None,
                           student_id: str | None = None) -> DataFrame:
    """Filter ``student_courses`` rows by semester ('all' or empty is unused) and a keyword
    found in course id, course name or teacher name."""
    return _keyword_semester(courses, keyword, semester,
                             ["course_id", "course_name", "teacher_name"], student_id)


def filter_student_scores(transcript: DataFrame, keyword: str | None = None,
                          semester: str | None = None,
                          student_id: str | None = None) -> DataFrame:
    """Filter ``student_scores`` rows by semester and a keyword in course id or name."""
    out = _keyword_semester(transcript, keyword, semester, ["course_id", "course_name"],
                            student_id)
    return out.select("id", "student_id", "semester", "course_id", "course_name",
                      "usual_score", "final_score", "total_score")


def course_teacher_pairs(class_offering: DataFrame, teacher: DataFrame) -> DataFrame:
    """Distinct (course, staff id) pairs of the teaching history with the teacher's name.

    The name is '' when no teacher row has that staff id; equal names stay separate pairs.
    """
    pairs = class_offering.select("course_id", "staff_id").distinct()
    return (pairs.join(teacher.select("staff_id", "name"), "staff_id", "left")
            .select("course_id", "staff_id", F.coalesce("name", F.lit("")).alias("name")))


def _cohort(student: DataFrame, dept_id: str) -> DataFrame:
    """The active students of a department."""
    return student.where((F.col("dept_id") == F.lit(dept_id)) & (F.col("status") == F.lit("active")))


def _catalogue(course: DataFrame, class_offering: DataFrame, dept_id: str) -> DataFrame:
    """The courses of a department, each with the smallest staff id that ever offered it."""
    offered = (class_offering.groupBy("course_id")
               .agg(F.min("staff_id").alias("default_staff_id")))
    return (course.where(F.col("dept_id") == F.lit(dept_id))
            .select("course_id", "dept_id").distinct().join(offered, "course_id", "left"))


def course_availability(student: DataFrame, course: DataFrame, class_offering: DataFrame,
                        course_selection: DataFrame, dept_id: str,
                        semester: str) -> DataFrame:
    """For a department's active students and its courses: selected, selectable or no_teacher.

    'selected' when the student has an enrolment for the course in ``semester``; else
    'no_teacher' when the course was never offered; else 'selectable'. The default teacher is the
    smallest staff id that ever offered the course. Course-level facts are aggregated before the
    student-by-course product, which is built by ``join_small_side`` so one department key never
    lands in one task.
    """
    cohort = _cohort(student, dept_id).select("student_id", "dept_id").distinct()
    catalogue = _catalogue(course, class_offering, dept_id)
    chosen = (course_selection.where(F.col("semester") == F.lit(semester))
              .select("student_id", "course_id").distinct()
              .withColumn("selected", F.lit(True)))
    pairs = join_small_side(cohort, catalogue, ["dept_id"])
    status = (F.when(F.col("selected"), F.lit("selected"))
              .when(F.col("default_staff_id").isNull(), F.lit("no_teacher"))
              .otherwise(F.lit("selectable")))
    return (pairs.join(chosen, ["student_id", "course_id"], "left")
            .select("student_id", "course_id", status.alias("status"), "default_staff_id"))


def course_availability_sets(student: DataFrame, course: DataFrame, class_offering: DataFrame,
                             course_selection: DataFrame, dept_id: str,
                             semester: str) -> DataFrame:
    """The facts of ``course_availability`` with one row per course instead of one per student and
    course: ``course_id, default_staff_id, n_selected, selected, n_others, others``.

    ``selected`` is the set of the department's active students who are enrolled in ``semester``,
    as bitmaps over their account numbers: bit ``p`` of the bitmap with number ``block`` stands for
    account ``(block - 1) * 32768 + p + 1``. All ``n_others`` other active students have the status
    ``others`` (selectable or no_teacher), so they are not listed.
    """
    cohort = _cohort(student, dept_id).groupBy("student_id").agg(F.min("user_id").alias("user_id"))
    catalogue = _catalogue(course, class_offering, dept_id).drop("dept_id")
    chosen = (course_selection.where(F.col("semester") == F.lit(semester))
              .select("student_id", "course_id").distinct()
              .join(catalogue.select("course_id"), "course_id", "left_semi")
              .join(cohort, "student_id"))
    blocks = chosen.groupBy("course_id", F.bitmap_bucket_number("user_id").alias("block")).agg(
        F.count("*").alias("n"),
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("bits"))
    sets = blocks.groupBy("course_id").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("set"))
    n_selected = F.coalesce("n", F.lit(0)).cast("bigint")
    return catalogue.join(sets, "course_id", "left").select(
        "course_id", "default_staff_id", n_selected.alias("n_selected"),
        F.coalesce("set", F.array().cast("array<struct<block: bigint, bits: binary>>"))
        .alias("selected"), (F.lit(cohort.count()) - n_selected).alias("n_others"),
        F.when(F.col("default_staff_id").isNull(), "no_teacher").otherwise("selectable")
        .alias("others"))

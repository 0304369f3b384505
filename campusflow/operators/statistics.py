"""Department, course, teacher and student statistics, for every key at once.

Three null policies are kept apart on purpose: course and teacher averages count an ungraded
enrolment as 0, a student's semester average skips it, and GPA skips a missing score row but
counts a null total as 0 points. Averages keep six decimals and GPA five (half up).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.scores import PASS_MARK, grade_points
from campusflow.operators.records import enrolments, filter_eq, with_scores

AVG_TYPE = "decimal(9,6)"
GPA_TYPE = "decimal(6,5)"
ZERO_SCORE = Decimal("0.00")


def department_statistics(department: DataFrame, course: DataFrame, student: DataFrame,
                          teacher: DataFrame) -> DataFrame:
    """Per department: distinct courses, students and teachers belonging to it, 0 when none.

    Each count is aggregated on its own table first and only then joined to the department
    list; joining the three tables per department first would multiply their rows.
    """
    def count_by_dept(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy("dept_id").agg(F.count_distinct(key).alias(name))

    out = department.select("dept_id", "dept_name")
    for df, key, name in [(course, "course_id", "course_count"),
                          (student, "student_id", "student_count"),
                          (teacher, "staff_id", "teacher_count")]:
        out = out.join(count_by_dept(df, key, name), "dept_id", "left")
    return out.select("dept_id", "dept_name",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["course_count", "student_count", "teacher_count"]])


def course_statistics(course: DataFrame, course_selection: DataFrame,
                      score_record: DataFrame) -> DataFrame:
    """Per course: enrolments over all semesters and the mean total, ungraded counting as 0."""
    scored = with_scores(enrolments(course_selection, ["course_id"]), score_record)
    stats = scored.groupBy("course_id").agg(
        F.count("*").alias("student_count"),
        F.avg(F.coalesce("total_score", F.lit(ZERO_SCORE))).alias("avg_score"))
    return (course.select("course_id", "course_name").join(stats, "course_id", "left")
            .select("course_id", "course_name",
                    F.coalesce("student_count", F.lit(0)).cast("bigint").alias("student_count"),
                    F.coalesce(F.col("avg_score").cast(AVG_TYPE), F.lit(Decimal("0")))
                    .cast(AVG_TYPE).alias("avg_score")))


def teacher_statistics(class_offering: DataFrame, course: DataFrame,
                       course_selection: DataFrame, score_record: DataFrame,
                       staff_id: str | None = None) -> DataFrame:
    """Per offering: count, mean parts and total, min and max total of every enrolment in that
    course and semester (co-teachers share students); a null part or no score row counts as 0.

    Enrolments are aggregated per (course, semester) map-side before meeting the offerings, so a
    campus-wide course never gathers its enrolment rows in one task.
    """
    scored = with_scores(enrolments(course_selection, ["course_id", "semester"]), score_record)
    stats = scored.groupBy("course_id", "semester").agg(
        F.count("*").alias("student_count"),
        F.avg(F.coalesce("usual_score", F.lit(ZERO_SCORE))).alias("avg_usual_score"),
        F.avg(F.coalesce("final_score", F.lit(ZERO_SCORE))).alias("avg_final_score"),
        F.avg(F.coalesce("total_score", F.lit(ZERO_SCORE))).alias("avg_total_score"),
        F.min(F.coalesce("total_score", F.lit(ZERO_SCORE))).alias("min_score"),
        F.max(F.coalesce("total_score", F.lit(ZERO_SCORE))).alias("max_score"))
    offers = filter_eq(class_offering, staff_id=staff_id).select("staff_id", "course_id",
                                                                  "semester")
    offers = offers.join(course.select("course_id", "course_name"), "course_id")
    zero6 = F.lit(Decimal("0")).cast(AVG_TYPE)
    return (offers.join(stats, ["course_id", "semester"], "left")
            .select("staff_id", "course_id", "course_name", "semester",
                    F.coalesce("student_count", F.lit(0)).cast("bigint").alias("student_count"),
                    *[F.coalesce(F.col(c).cast(AVG_TYPE), zero6).alias(c)
                      for c in ["avg_usual_score", "avg_final_score", "avg_total_score"]],
                    *[F.coalesce(c, F.lit(ZERO_SCORE)).cast("decimal(5,2)").alias(c)
                      for c in ["min_score", "max_score"]]))


def _course_enrolments(course_selection: DataFrame, course: DataFrame,
                       score_record: DataFrame, student_id: str | None = None) -> DataFrame:
    """Enrolments with their score row, then their course. Scores join first, on the id the
    enrolments are already partitioned by; the course table is the smaller side after."""
    enr = with_scores(filter_eq(enrolments(course_selection,
                                           ["student_id", "semester", "course_id"]),
                                student_id=student_id), score_record)
    return enr.join(course.select("course_id", "credit", F.col("dept_id").alias("course_dept")),
                    "course_id")


def _semester_aggregates() -> list:
    passed = F.col("total_score") >= F.lit(PASS_MARK)
    return [F.count("*").alias("course_count"),
            F.sum("credit").cast("bigint").alias("total_credits"),
            F.avg("total_score").cast(AVG_TYPE).alias("avg_score"),
            F.sum(F.when(passed, F.col("credit")).otherwise(F.lit(0)))
            .cast("bigint").alias("earned_credits")]


def student_semester_statistics(course_selection: DataFrame, course: DataFrame,
                                score_record: DataFrame,
                                student_id: str | None = None) -> DataFrame:
    """Per student and semester: courses, credits attempted, mean of non-null totals, and credits
    earned with a total of at least 60. Retakes count each time. Credits are null where no
    course that counts has any."""
    rows = _course_enrolments(course_selection, course, score_record, student_id)
    return rows.groupBy("student_id", "semester").agg(*_semester_aggregates())


def _gpa(points_rows: DataFrame) -> DataFrame:
    return points_rows.groupBy("student_id").agg(
        F.avg(grade_points("total_score")).alias("gpa"))


def student_gpa(student: DataFrame, course_selection: DataFrame, score_record: DataFrame,
                student_id: str | None = None) -> DataFrame:
    """Per student: unweighted mean grade points over enrolments with a score row, 0 if none."""
    graded = with_scores(filter_eq(enrolments(course_selection, ["student_id"]),
                                   student_id=student_id), score_record, "inner")
    students = filter_eq(student.select("student_id"), student_id=student_id)
    return (students.join(_gpa(graded), "student_id", "left")
            .select("student_id",
                    F.coalesce(F.col("gpa").cast(GPA_TYPE), F.lit(Decimal("0")).cast(GPA_TYPE))
                    .alias("gpa")))


def student_reports(student: DataFrame, course_selection: DataFrame, course: DataFrame,
                    score_record: DataFrame, student_id: str | None = None) -> DataFrame:
    """One nested report per student: per-semester statistics (sorted by semester, empty when
    none) and the unweighted GPA over course-matched enrolments with a score row."""
    rows = _course_enrolments(course_selection, course, score_record, student_id)
    per_semester = rows.groupBy("student_id", "semester").agg(*_semester_aggregates()) \
        .fillna(0, ["total_credits", "earned_credits"])
    nested = per_semester.groupBy("student_id").agg(
        F.array_sort(F.collect_list(F.struct("semester", "course_count", "total_credits",
                                             "avg_score", "earned_credits")))
        .alias("semester_statistics"))
    gpa = _gpa(rows.where(F.col("score_id").isNotNull()))
    students = filter_eq(student.select("student_id"), student_id=student_id)
    empty = F.array().cast(nested.schema["semester_statistics"].dataType)
    return (students.join(nested, "student_id", "left").join(gpa, "student_id", "left")
            .select("student_id",
                    F.coalesce("semester_statistics", empty).alias("semester_statistics"),
                    F.coalesce(F.col("gpa").cast(GPA_TYPE), F.lit(Decimal("0")).cast(GPA_TYPE))
                    .alias("gpa")))


def department_pass_rates(course_selection: DataFrame, course: DataFrame,
                          score_record: DataFrame) -> DataFrame:
    """Per course department and semester: enrolments, graded, passed and the pass rate."""
    rows = _course_enrolments(course_selection, course, score_record)
    graded = F.col("total_score").isNotNull()
    passed = F.col("total_score") >= F.lit(PASS_MARK)
    out = rows.groupBy(F.col("course_dept").alias("dept_id"), "semester").agg(
        F.count("*").alias("enrolments"),
        F.count(F.when(graded, 1)).alias("graded"),
        F.count(F.when(passed, 1)).alias("passed"))
    return out.withColumn(
        "pass_rate", F.when(F.col("graded") > 0, F.col("passed") / F.col("graded")))


def teacher_workload(class_offering: DataFrame, course: DataFrame,
                     course_selection: DataFrame) -> DataFrame:
    """Per teacher and semester: distinct courses taught, their credit hours, distinct students.

    Students are those enrolled in any of the teacher's (course, semester) offerings whatever
    staff id the enrolment names. Enrolments are reduced to distinct (course, semester, student)
    first so the join carries no repeats.
    """
    offers = class_offering.select("staff_id", "semester", "course_id").distinct()
    hours = (offers.join(course.select("course_id", "credit_hours"), "course_id", "left")
             .groupBy("staff_id", "semester")
             .agg(F.count("*").alias("offerings"),
                  F.coalesce(F.sum("credit_hours"), F.lit(0)).cast("bigint")
                  .alias("credit_hours")))
    takers = course_selection.select("course_id", "semester", "student_id").distinct()
    reached = (offers.join(takers, ["course_id", "semester"])
               .groupBy("staff_id", "semester")
               .agg(F.count_distinct("student_id").alias("students")))
    return (hours.join(reached, ["staff_id", "semester"], "left")
            .select("staff_id", "semester", F.col("offerings").cast("bigint"), "credit_hours",
                    F.coalesce("students", F.lit(0)).cast("bigint").alias("students")))


def course_retakes(course_selection: DataFrame, score_record: DataFrame) -> DataFrame:
    """Students who took a course in two or more distinct semesters, with the best total."""
    rows = with_scores(enrolments(course_selection, ["student_id", "course_id", "semester"]),
                       score_record)
    out = rows.groupBy("student_id", "course_id").agg(
        F.count_distinct("semester").alias("attempts"),
        F.max("total_score").alias("best_total"),
        F.array_join(F.array_sort(F.collect_set("semester")), ",").alias("semesters"))
    return out.where(F.col("attempts") >= 2)


def grade_band_distribution(course_selection: DataFrame, score_record: DataFrame) -> DataFrame:
    """Per course and semester, enrolments per grade band plus the ungraded ones."""
    rows = with_scores(enrolments(course_selection, ["course_id", "semester"]), score_record)
    t = F.col("total_score")
    bands = {
        "band_a": t >= 90,
        "band_b": (t >= 80) & (t < 90),
        "band_c": (t >= 70) & (t < 80),
        "band_d": (t >= 60) & (t < 70),
        "band_f": t < 60,
        "ungraded": t.isNull(),
    }
    return rows.groupBy("course_id", "semester").agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in bands.items()])


def score_percentiles_approx(course_selection: DataFrame, score_record: DataFrame,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of non-null totals per course and semester.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges sketches across
    tasks, so a huge course costs no more memory than a small one; its rank error is at most
    n / ``accuracy`` and the result is always one of the observed values.
    """
    rows = (with_scores(enrolments(course_selection, ["course_id", "semester"]), score_record)
            .where(F.col("total_score").isNotNull()))
    return rows.groupBy("course_id", "semester").agg(
        F.count("*").alias("graded"),
        F.percentile_approx("total_score", 0.5, accuracy).cast("decimal(5,2)")
        .alias("median_total"),
        F.percentile_approx("total_score", 0.9, accuracy).cast("decimal(5,2)")
        .alias("p90_total"))


def offering_fill_rates(class_offering: DataFrame, course_selection: DataFrame,
                        semester: str, capacity: int = 50) -> DataFrame:
    """For one semester, each offered course's enrolments against its capacity."""
    offered = (class_offering.where(F.col("semester") == F.lit(semester))
               .groupBy("course_id").agg(F.count_distinct("staff_id").alias("teachers")))
    enrolled = (enrolments(course_selection, ["course_id", "semester"])
                .where(F.col("semester") == F.lit(semester))
                .groupBy("course_id").agg(F.count("*").alias("enrolled")))
    e = F.coalesce("enrolled", F.lit(0)).cast("bigint")
    return (offered.join(enrolled, "course_id", "left")
            .select("course_id", F.lit(semester).alias("semester"),
                    F.col("teachers").cast("bigint"), e.alias("enrolled"),
                    F.greatest(F.lit(0), F.lit(capacity) - e).cast("bigint").alias("seats_left"),
                    (e > F.lit(capacity)).alias("over_capacity")))


def teacher_grade_drift(course_selection: DataFrame, score_record: DataFrame) -> DataFrame:
    """Per teacher, course and semester: the mean total of the enrolments naming that teacher
    against the mean of every enrolment of the course and semester, over graded enrolments
    (non-null total), and the difference. Both means are aggregated map-side per key before
    they meet, so a campus-wide course costs one small row per teacher."""
    rows = (with_scores(enrolments(course_selection, ["staff_id", "course_id", "semester"]),
                        score_record)
            .where(F.col("total_score").isNotNull()))
    own = rows.groupBy("staff_id", "course_id", "semester").agg(
        F.count("*").alias("graded"), F.avg("total_score").cast(AVG_TYPE).alias("teacher_mean"))
    overall = rows.groupBy("course_id", "semester").agg(
        F.count("*").alias("course_graded"),
        F.avg("total_score").cast(AVG_TYPE).alias("course_mean"))
    return (own.join(overall, ["course_id", "semester"])
            .select("staff_id", "course_id", "semester", "graded", "teacher_mean",
                    "course_graded", "course_mean",
                    (F.col("teacher_mean") - F.col("course_mean")).cast(AVG_TYPE)
                    .alias("drift")))

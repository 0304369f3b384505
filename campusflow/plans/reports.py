"""Jobs for the read views, catalogue, lists and statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import (activity, catalog, cohorts, demand, derive, grading, homework,
                                  quality, semesters, statistics, timetable, views)
from campusflow.operators.merge import assign_ids, max_value
from campusflow.session import new_output_dir
from campusflow.sources import requests as requests_source
from campusflow.sources.sinks import export_json, write_and_read, write_table
from campusflow.sources.snapshot import load_snapshot
from campusflow.sources.tables import Tables

# The term whose offerings and enrolments the per-semester screens show by default.
CURRENT_SEMESTER = "2026-2027-1"
# The term being enrolled for.
ENROLMENT_SEMESTER = "2026-2027-2"


def course_list(spark: SparkSession, root: str) -> DataFrame:
    """Every course with its department name, sorted by course id."""
    t = Tables(spark, root)
    return views.course_list(t.course, t.department)


def teacher_list(spark: SparkSession, root: str) -> DataFrame:
    """Every teacher with department name and rank, sorted by staff id."""
    t = Tables(spark, root)
    return views.teacher_list(t.teacher, t.department)


def student_courses(spark: SparkSession, root: str) -> DataFrame:
    """Every enrolment with course name, credit and teacher name."""
    t = Tables(spark, root)
    return views.student_courses(t.course_selection, t.course, t.teacher)


def student_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every student's transcript; ungraded enrolments keep null scores."""
    t = Tables(spark, root)
    return views.student_scores(t.course_selection, t.course, t.score_record)


def teacher_courses(spark: SparkSession, root: str) -> DataFrame:
    """Every offering with course details and the course's department."""
    t = Tables(spark, root)
    return views.teacher_courses(t.class_offering, t.course, t.department)


def teacher_semester_courses(spark: SparkSession, root: str,
                             semester: str = CURRENT_SEMESTER) -> DataFrame:
    """The offerings of one semester with course details."""
    t = Tables(spark, root)
    return views.teacher_semester_courses(t.class_offering, t.course, t.department, semester)


def teacher_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each teacher's offerings with class times, newest semester first."""
    t = Tables(spark, root)
    return views.teacher_schedule(t.class_offering, t.course)


def course_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every enrolled student of each course and semester, with scores."""
    t = Tables(spark, root)
    return views.course_roster(t.course_selection, t.student, t.score_record)


def graded_roster(spark: SparkSession, root: str) -> DataFrame:
    """The roster limited to enrolments that have a score row."""
    t = Tables(spark, root)
    return views.graded_roster(t.course_selection, t.student, t.score_record)


def ungraded_students(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled students with neither a usual nor a final score."""
    t = Tables(spark, root)
    return views.ungraded_students(t.course_selection, t.student, t.score_record)


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """One row per account with display name and department."""
    t = Tables(spark, root)
    return views.user_directory(t.login_info, t.student, t.teacher, t.department)


def resolve_identity(spark: SparkSession, root: str) -> DataFrame:
    """Every account's role id and display name, defaults included."""
    t = Tables(spark, root)
    return views.resolve_identity(t.login_info, t.student, t.teacher)


def course_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Courses with department and sorted distinct teacher names and ids."""
    t = Tables(spark, root)
    return catalog.course_catalog(t.course, t.department, t.class_offering, t.teacher)


def search_courses(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Catalogue search; every given filter applies before grouping."""
    t = Tables(spark, root)
    return catalog.search_courses(t.course, t.department, t.class_offering, t.teacher, **filters)


def filter_courses(spark: SparkSession, root: str, **filters) -> DataFrame:
    """The course list filtered by literal substrings, department and credit."""
    return catalog.filter_courses(course_list(spark, root), **filters)


def filter_users(spark: SparkSession, root: str, **filters) -> DataFrame:
    """The user directory filtered by substrings, role and department."""
    return catalog.filter_users(user_directory(spark, root), **filters)


def filter_student_courses(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Student courses filtered by semester and keyword."""
    return catalog.filter_student_courses(student_courses(spark, root), **filters)


def filter_student_scores(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Transcripts filtered by semester and keyword."""
    return catalog.filter_student_scores(student_scores(spark, root), **filters)


def course_teacher_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (course, teacher) pairs of the teaching history."""
    t = Tables(spark, root)
    return catalog.course_teacher_pairs(t.class_offering, t.teacher)


def course_availability(spark: SparkSession, root: str, dept_id: str = "01",
                        semester: str = ENROLMENT_SEMESTER) -> DataFrame:
    """Selected, selectable or no-teacher per cohort student and course."""
    t = Tables(spark, root)
    return catalog.course_availability(t.student, t.course, t.class_offering,
                                       t.course_selection, dept_id, semester)


def course_availability_sets(spark: SparkSession, root: str, dept_id: str = "01",
                             semester: str = ENROLMENT_SEMESTER) -> DataFrame:
    """Per course, the cohort's students who selected it as a set, and the status of the others."""
    t = Tables(spark, root)
    return catalog.course_availability_sets(t.student, t.course, t.class_offering,
                                            t.course_selection, dept_id, semester)


def semester_list(spark: SparkSession, root: str) -> DataFrame:
    """All semesters with their flag and creation time, newest first."""
    return semesters.semester_list(Tables(spark, root).semester)


def teacher_semesters(spark: SparkSession, root: str) -> DataFrame:
    """Per teacher, the semesters with an offering, newest first."""
    t = Tables(spark, root)
    return semesters.teacher_semesters(t.class_offering, t.semester)


def offered_semesters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct semesters used by any offering, newest first."""
    return semesters.offered_semesters(Tables(spark, root).class_offering)


def student_semesters(spark: SparkSession, root: str) -> DataFrame:
    """Per student, the distinct semesters of their enrolments."""
    return semesters.student_semesters(Tables(spark, root).course_selection)


def credit_options(spark: SparkSession, root: str) -> DataFrame:
    """Distinct course credits in ascending order."""
    return semesters.credit_options(Tables(spark, root).course)


def latest_semester(spark: SparkSession, root: str) -> DataFrame:
    """The newest semester overall and per teacher."""
    t = Tables(spark, root)
    return semesters.latest_semester(t.semester, t.class_offering)


def unused_semesters(spark: SparkSession, root: str) -> DataFrame:
    """Semester labels that no offering uses."""
    t = Tables(spark, root)
    candidates = t.semester.select(F.col("semester_id").alias("semester"))
    return semesters.unused_semesters(candidates, t.class_offering)


def department_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per department: distinct courses, students and teachers."""
    t = Tables(spark, root)
    return statistics.department_statistics(t.department, t.course, t.student, t.teacher)


def course_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per course: enrolments and the mean total (ungraded as 0)."""
    t = Tables(spark, root)
    return statistics.course_statistics(t.course, t.course_selection, t.score_record)


def teacher_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per offering: enrolment count and score averages, minimum, maximum."""
    t = Tables(spark, root)
    return statistics.teacher_statistics(t.class_offering, t.course, t.course_selection,
                                         t.score_record)


def student_semester_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per student and semester: courses, credits, mean, credits earned."""
    t = Tables(spark, root)
    return statistics.student_semester_statistics(t.course_selection, t.course, t.score_record)


def student_gpa(spark: SparkSession, root: str) -> DataFrame:
    """Per student: unweighted mean grade points, 0 when ungraded."""
    t = Tables(spark, root)
    return statistics.student_gpa(t.student, t.course_selection, t.score_record)


def department_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per course department and semester: graded, passed, pass rate."""
    t = Tables(spark, root)
    return statistics.department_pass_rates(t.course_selection, t.course, t.score_record)


def teacher_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per teacher and semester: courses, credit hours, students reached."""
    t = Tables(spark, root)
    return statistics.teacher_workload(t.class_offering, t.course, t.course_selection)


def course_retakes(spark: SparkSession, root: str) -> DataFrame:
    """Students who took a course in two or more semesters."""
    t = Tables(spark, root)
    return statistics.course_retakes(t.course_selection, t.score_record)


def grade_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per course and semester: enrolments per grade band."""
    t = Tables(spark, root)
    return statistics.grade_band_distribution(t.course_selection, t.score_record)


def score_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of totals."""
    t = Tables(spark, root)
    return statistics.score_percentiles_approx(t.course_selection, t.score_record)


def offering_fill_rates(spark: SparkSession, root: str,
                        semester: str = ENROLMENT_SEMESTER) -> DataFrame:
    """For one semester, each offered course's fill against capacity."""
    t = Tables(spark, root)
    return statistics.offering_fill_rates(t.class_offering, t.course_selection, semester)


def grade_points(spark: SparkSession, root: str) -> DataFrame:
    """Every score row's total with its grade points."""
    return grading.score_points(Tables(spark, root).score_record)


def preview_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per enrolment: stored total, else the blend of both parts."""
    t = Tables(spark, root)
    return grading.preview_totals(t.course_selection, t.score_record)


def stale_total_audit(spark: SparkSession, root: str) -> DataFrame:
    """Score rows whose total disagrees with its parts."""
    return grading.stale_total_audit(Tables(spark, root).score_record)


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """Scores and semester averages as display text."""
    t = Tables(spark, root)
    return grading.format_report(t.course_selection, t.student, t.score_record, t.course)


def semester_of(spark: SparkSession, root: str) -> DataFrame:
    """Homework submissions labelled with the semester of their date."""
    return grading.homework_semesters(Tables(spark, root).homework_log)


def _tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {n: t[n] for n in names}


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column rule violations of every table."""
    return quality.check_columns(_tables(spark, root, quality.COLUMN_CHECK_TABLES))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by two or more distinct rows."""
    return quality.check_keys(_tables(spark, root, quality.KEY_CHECK_TABLES))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key has no parent."""
    return quality.check_references(_tables(spark, root, quality.KEY_CHECK_TABLES))


def data_quality_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the violations and their counts per table and rule; returns the violations."""
    out = out or new_output_dir(spark, "data_quality_audit")
    violations = write_and_read(
        spark, quality.data_quality_audit(_tables(spark, root, quality.KEY_CHECK_TABLES)),
        f"{out}/violations")
    write_table(quality.audit_counts(violations), f"{out}/counts")
    return violations


def load_registrar_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate every extract, write clean tables and a quarantine; counts per table."""
    return load_snapshot(spark, root, out or new_output_dir(spark, "load_registrar_snapshot"))


def ingest_api_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the typed requests partitioned by kind and returns them."""
    out = out or new_output_dir(spark, "ingest_api_requests")
    typed = requests_source.ingest_api_requests(requests_source.read_requests(spark, root))
    return write_and_read(spark, typed, f"{out}/requests", ["kind"])


def flatten_grade_submissions(spark: SparkSession, root: str) -> DataFrame:
    """One row per submitted grade with its raw values."""
    return requests_source.flatten_grade_submissions(
        requests_source.read_requests(spark, root, ["grades"]))


def clamp_scores(spark: SparkSession, root: str) -> DataFrame:
    """Submitted values cleaned leniently, as the grading screen does."""
    t = Tables(spark, root)
    return grading.clamp_scores(flatten_grade_submissions(spark, root), t.course_selection,
                                t.score_record)


def fill_scores(spark: SparkSession, root: str, semester: str = CURRENT_SEMESTER,
                out: str | None = None) -> DataFrame:
    """Writes score_record with the filled rows appended under new ids; returns the new rows."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "fill_scores")
    filled = write_and_read(spark, grading.fill_scores(t.course_selection, t.score_record,
                                                       semester), f"{out}/filled")
    numbered = assign_ids(filled, "course_selection_id", max_value(t.score_record, "id"), "id")
    write_table(t.score_record.unionByName(
        numbered.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
        .select(*t.score_record.columns)), f"{out}/score_record")
    return filled


def recalculate_grades(spark: SparkSession, root: str, course_id: str | None = None,
                       semester: str | None = None, out: str | None = None) -> DataFrame:
    """Writes score_record with recomputed totals; returns the graded roster in scope."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "recalculate_grades")
    new_scores = write_and_read(
        spark, grading.recalculate_totals(t.score_record, t.course_selection, course_id,
                                          semester), f"{out}/score_record")
    return grading.recalculated_roster(new_scores, t.course_selection, t.student, course_id,
                                       semester)


def export_student_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes one JSON object per student (nulls and empty arrays kept); returns the reports."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "export_student_reports")
    reports = write_and_read(spark, statistics.student_reports(
        t.student, t.course_selection, t.course, t.score_record), f"{out}/reports")
    export_json(reports, f"{out}/json")
    return reports


def course_demand_topk(spark: SparkSession, root: str,
                       semester: str = ENROLMENT_SEMESTER) -> DataFrame:
    """The most requested courses of the enrolment semester."""
    return demand.course_demand_topk(requests_source.read_requests(spark, root, ["enrol"]),
                                     semester)


def active_users_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per day: estimated distinct users and exact events."""
    return activity.active_users_daily_approx(Tables(spark, root).user_activity_log)


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sessions split at gaps over thirty minutes."""
    return activity.activity_sessions(Tables(spark, root).user_activity_log)


# Seed of the repeatable draws of the seed-data jobs.
SEED = 42
# First day of the current term, from which assessment items are spaced.
TERM_START = datetime(2026, 9, 1)


def sample_offerings(spark: SparkSession, root: str, semester: str = ENROLMENT_SEMESTER,
                     seed: int = SEED) -> DataFrame:
    """Repeatable sample of enrolments for active students."""
    t = Tables(spark, root)
    return derive.sample_offerings(t.student, t.class_offering, semester, seed)


def expand_assessments(spark: SparkSession, root: str, semester: str = CURRENT_SEMESTER,
                       seed: int = SEED, out: str | None = None) -> DataFrame:
    """Writes homework_log with the homework items appended; returns every item."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "expand_assessments")
    items = write_and_read(spark, derive.expand_assessments(t.course_selection, semester,
                                                            TERM_START, seed), f"{out}/items")
    write_table(t.homework_log.unionByName(derive.homework_rows(items, t.homework_log)),
                f"{out}/homework_log")
    return items


def allocate_cohort(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes student with the new profiles appended; returns the new profiles."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "allocate_cohort")
    profiles = write_and_read(spark, derive.allocate_cohort(t.login_info, t.student, t.department),
                              f"{out}/profiles")
    write_table(t.student.unionByName(profiles, allowMissingColumns=True)
                .select(*t.student.columns), f"{out}/student")
    return profiles


def timetable_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Students with two courses at the same class time in a semester."""
    t = Tables(spark, root)
    return timetable.timetable_clashes(t.course_selection, t.class_offering)


def check_scores(spark: SparkSession, root: str) -> DataFrame:
    """Submitted score values that may not be stored, per grade element."""
    return quality.check_scores(flatten_grade_submissions(spark, root))


def check_semester_labels(spark: SparkSession, root: str) -> DataFrame:
    """Semester labels, stored or requested, that are missing or malformed."""
    stored = Tables(spark, root).semester.select(F.col("semester_id").alias("semester"))
    asked = requests_source.with_fields(
        requests_source.read_requests(spark, root, ["create_semester", "set_current"]),
        ["semester"]).where(F.col("body_ok")).select("semester")
    return quality.check_semester_labels(stored.unionByName(asked))


def teacher_grade_drift(spark: SparkSession, root: str) -> DataFrame:
    """A teacher's mean total against the whole course's mean."""
    t = Tables(spark, root)
    return statistics.teacher_grade_drift(t.course_selection, t.score_record)


def login_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Every login request with the account it names, or why it names none."""
    t = Tables(spark, root)
    return views.login_attempts(requests_source.read_requests(spark, root, ["login"]),
                                t.login_info, t.student, t.teacher)


def homework_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per course and semester, the share of late homework and how totals differ with it."""
    t = Tables(spark, root)
    return homework.homework_lateness(t.homework_log, t.homework_deadline, t.course_selection,
                                      t.score_record)


def coursework_results(spark: SparkSession, root: str) -> DataFrame:
    """Every enrolment's homework and quiz results beside its usual score."""
    t = Tables(spark, root)
    return homework.coursework_results(t.homework_log, t.quiz_log, t.course_selection,
                                       t.score_record)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per entry cohort and department, the students still enrolled in each later semester."""
    t = Tables(spark, root)
    return cohorts.cohort_retention(t.course_selection, t.student, t.semester)


def course_recommendations(spark: SparkSession, root: str,
                           semester: str = ENROLMENT_SEMESTER, out: str | None = None
                           ) -> DataFrame:
    """Five courses of the coming semester for every active student, by what past takers share."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "course_recommendations")
    return cohorts.course_recommendations(
        t.student, t.class_offering, t.course_selection, semester,
        lambda table, name: write_and_read(spark, table, f"{out}/{name}"))

"""Lists, transcripts, rosters and directories: the read views of the application, each over
every student, teacher or course at once. An optional id argument narrows a view to one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.records import (departments, enrolments, filter_eq, with_scores)
from campusflow.sources.requests import with_fields

SCORES = ["usual_score", "final_score", "total_score"]


def course_list(course: DataFrame, department: DataFrame) -> DataFrame:
    """Every course with its department name, sorted by course id (unknown departments drop)."""
    return (course.join(departments(department), "dept_id")
            .select("course_id", "course_name", "credit", "credit_hours", "dept_id", "dept_name")
            .orderBy("course_id"))


def teacher_list(teacher: DataFrame, department: DataFrame) -> DataFrame:
    """Every teacher with department name and rank, sorted by staff id."""
    return (teacher.join(departments(department), "dept_id")
            .select("staff_id", "name", "dept_name", "professional_ranks")
            .orderBy("staff_id"))


def student_courses(course_selection: DataFrame, course: DataFrame, teacher: DataFrame,
                    student_id: str | None = None) -> DataFrame:
    """Each enrolment with course name, credit and teacher name; unmatched enrolments drop."""
    enr = filter_eq(enrolments(course_selection), student_id=student_id)
    return (enr.join(course.select("course_id", "course_name", "credit"), "course_id")
            .join(teacher.select("staff_id", F.col("name").alias("teacher_name")), "staff_id")
            .select("id", "student_id", "semester", "course_id", "staff_id", "course_name",
                    "credit", "teacher_name"))


def student_scores(course_selection: DataFrame, course: DataFrame, score_record: DataFrame,
                   student_id: str | None = None) -> DataFrame:
    """Transcript: each enrolment with course name and its scores; ungraded rows keep nulls."""
    enr = with_scores(filter_eq(enrolments(course_selection), student_id=student_id),
                      score_record)
    return enr.join(course.select("course_id", "course_name"), "course_id").select(
        "id", "student_id", "semester", "course_id", "staff_id", "course_name", *SCORES)


def teacher_courses(class_offering: DataFrame, course: DataFrame, department: DataFrame,
                    staff_id: str | None = None, semester: str | None = None) -> DataFrame:
    """One row per offering with course details and the course's department name."""
    offers = filter_eq(class_offering, staff_id=staff_id, semester=semester)
    return (offers.select("staff_id", "semester", "course_id")
            .join(course.select("course_id", "course_name", "credit", "credit_hours", "dept_id"),
                  "course_id")
            .join(departments(department), "dept_id")
            .select("staff_id", "semester", "course_id", "course_name", "credit", "credit_hours",
                    "dept_id", "dept_name"))


def teacher_semester_courses(class_offering: DataFrame, course: DataFrame,
                             department: DataFrame, semester: str,
                             staff_id: str | None = None) -> DataFrame:
    """``teacher_courses`` for one semester; the filter reaches the scan."""
    return teacher_courses(class_offering, course, department, staff_id=staff_id,
                           semester=semester)


def teacher_schedule(class_offering: DataFrame, course: DataFrame,
                     staff_id: str | None = None) -> DataFrame:
    """Semester, course and class time per offering, newest semester first."""
    offers = filter_eq(class_offering, staff_id=staff_id)
    return (offers.join(course.select("course_id", "course_name"), "course_id")
            .select("staff_id", "semester", "course_id", "course_name", "class_time")
            .orderBy("staff_id", F.desc("semester"), "course_id"))


def _roster(course_selection: DataFrame, student: DataFrame, score_record: DataFrame,
            how: str, course_id: str | None, semester: str | None) -> DataFrame:
    enr = with_scores(filter_eq(enrolments(course_selection,
                                           ["course_id", "semester", "student_id"]),
                                course_id=course_id, semester=semester), score_record, how)
    return enr.join(student.select("student_id", "name"), "student_id").select(
        "id", "course_id", "semester", "student_id", "name", *SCORES)


def course_roster(course_selection: DataFrame, student: DataFrame, score_record: DataFrame,
                  course_id: str | None = None, semester: str | None = None) -> DataFrame:
    """Every enrolled student of each course and semester with scores, whoever teaches them."""
    return _roster(course_selection, student, score_record, "left", course_id, semester)


def graded_roster(course_selection: DataFrame, student: DataFrame, score_record: DataFrame,
                  course_id: str | None = None, semester: str | None = None) -> DataFrame:
    """The roster limited to enrolments that have a score row (even one with all parts null)."""
    return _roster(course_selection, student, score_record, "inner", course_id, semester)


def ungraded_students(course_selection: DataFrame, student: DataFrame,
                      score_record: DataFrame, course_id: str | None = None,
                      semester: str | None = None) -> DataFrame:
    """Enrolled students with neither a usual nor a final score (no score row included)."""
    roster = _roster(course_selection, student, score_record, "left", course_id, semester)
    return (roster.where(F.col("usual_score").isNull() & F.col("final_score").isNull())
            .select("id", "course_id", "semester", "student_id", "name"))


def _profiles(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One profile per user_id: the row with the smallest ``key``."""
    row = F.struct(key, *columns)
    return (table.groupBy("user_id").agg(F.min_by(row, key).alias("p"))
            .select("user_id", *[F.col(f"p.{c}").alias(c) for c in [key, *columns]]))


def user_directory(login_info: DataFrame, student: DataFrame, teacher: DataFrame,
                   department: DataFrame) -> DataFrame:
    """One row per account: display name, department and no password.

    The name is the student's, else the teacher's, else 'Admin'; the department comes from the
    student profile, else the teacher profile.
    """
    sp = _profiles(student, "student_id", ["name", "dept_id"]).select(
        "user_id", F.col("name").alias("s_name"), F.col("dept_id").alias("s_dept"))
    tp = _profiles(teacher, "staff_id", ["name", "dept_id"]).select(
        "user_id", F.col("name").alias("t_name"), F.col("dept_id").alias("t_dept"))
    rows = (login_info.select("user_id", "username", "role")
            .join(sp, "user_id", "left").join(tp, "user_id", "left")
            .select("user_id", "username", "role",
                    F.coalesce("s_name", "t_name", F.lit("Admin")).alias("name"),
                    F.coalesce("s_dept", "t_dept").alias("dept_id")))
    return (rows.join(departments(department), "dept_id", "left")
            .select("user_id", "username", "role", "name", "dept_id", "dept_name"))


def resolve_identity(login_info: DataFrame, student: DataFrame, teacher: DataFrame,
                     username: str | None = None) -> DataFrame:
    """Every account's role id and display name, with defaults when a profile is missing.

    Students and teachers take id and name from their profile, else 'S'/'T' + user_id and
    'Student '/'Teacher ' + user_id; admins are the user id and 'Administrator'; any other role
    text gives nulls. ``username`` compares ignoring case.
    """
    accounts = login_info.select("user_id", "username", "role")
    if username is not None and username != "":
        accounts = accounts.where(F.lower("username") == F.lower(F.lit(username)))
    sp = _profiles(student, "student_id", ["name"]).select(
        "user_id", "student_id", F.col("name").alias("s_name"))
    tp = _profiles(teacher, "staff_id", ["name"]).select(
        "user_id", "staff_id", F.col("name").alias("t_name"))
    uid = F.col("user_id").cast("string")
    role = F.col("role")
    joined = accounts.join(sp, "user_id", "left").join(tp, "user_id", "left")
    role_id = (F.when(role == "student", F.coalesce("student_id", F.concat(F.lit("S"), uid)))
               .when(role == "teacher", F.coalesce("staff_id", F.concat(F.lit("T"), uid)))
               .when(role == "admin", uid))
    name = (F.when(role == "student", F.coalesce("s_name", F.concat(F.lit("Student "), uid)))
            .when(role == "teacher", F.coalesce("t_name", F.concat(F.lit("Teacher "), uid)))
            .when(role == "admin", F.lit("Administrator")))
    return joined.select("user_id", "username", "role", role_id.alias("role_id"),
                         name.alias("name"))


def login_attempts(requests: DataFrame, login_info: DataFrame, student: DataFrame,
                   teacher: DataFrame) -> DataFrame:
    """Every login request with the identity of the account that it names.

    ``outcome`` is bad_request (the body is not a JSON object), unknown_user or found. Usernames
    compare ignoring case; of several such accounts the one with the smallest id counts.
    """
    owners = login_info.groupBy(F.lower("username").alias("_name")).agg(
        F.min("user_id").alias("user_id"))
    accounts = resolve_identity(login_info, student, teacher).drop("username").join(
        owners, "user_id")
    attempts = with_fields(requests.drop("user_id"), ["username"]).withColumn(
        "_name", F.lower("username"))
    outcome = (F.when(~F.col("body_ok"), "bad_request")
               .when(F.col("user_id").isNull(), "unknown_user").otherwise("found"))
    return attempts.join(accounts, "_name", "left").select(
        "seq", "received_at", outcome.alias("outcome"), "user_id", "role", "role_id", "name")

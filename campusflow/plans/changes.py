"""Jobs that apply request batches and write the new tables.

Each job decides the requests, stores the decisions, and builds the new tables from the stored
decisions, all in a fresh folder below the session's checkpoint folder. It returns the stored
per-request result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import admin, demand, enrolment, grades, replay
from campusflow.operators.merge import last_per_key
from campusflow.session import new_output_dir
from campusflow.sources.requests import (DELETE_COURSE_PATH, DELETE_USER_PATH,
                                         flatten_grade_submissions, read_requests, with_fields)
from campusflow.sources.sinks import write_and_read, write_table
from campusflow.sources.tables import Tables
from campusflow.streaming.enrolment import enrolled_after_stream

# Opening of the enrolment window for the term being enrolled for.
ENROLMENT_START = datetime(2026, 11, 1, tzinfo=timezone.utc)
# Body fields of the enrolment-side requests.
FIELDS = ["student_id", "semester", "course_id", "staff_id"]


def apply_enrolments(spark: SparkSession, root: str, start: datetime = ENROLMENT_START,
                     out: str | None = None) -> DataFrame:
    """Decide enrolment requests; writes the new enrolment table."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "apply_enrolments")
    requests = write_and_read(spark, with_fields(read_requests(spark, root, ["enrol"]), FIELDS),
                              f"{out}/requests")
    enrolled = write_and_read(spark, enrolment.requested(
        t.course_selection, requests, enrolment.GROUP), f"{out}/enrolled")
    labelled = write_and_read(spark, enrolment.label_enrolment_requests(
        requests, enrolled, t.student, t.semester, t.course, t.teacher, start),
        f"{out}/labelled")
    decisions = write_and_read(spark, enrolment.decide_enrolments(labelled, enrolled),
                               f"{out}/decided")
    stored = write_and_read(spark, enrolment.number_enrolments(decisions, t.course_selection),
                            f"{out}/decisions")
    write_table(enrolment.enrolled_after(t.course_selection, stored), f"{out}/course_selection",
                ["semester"])
    return stored.select("seq", "outcome", "enrolment_id")


def apply_withdrawals(spark: SparkSession, root: str, start: datetime = ENROLMENT_START,
                      out: str | None = None) -> DataFrame:
    """Decide withdrawal requests; writes the new enrolment table."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "apply_withdrawals")
    requests = write_and_read(
        spark, with_fields(read_requests(spark, root, ["withdraw"]), FIELDS), f"{out}/requests")
    decisions = enrolment.apply_withdrawals(requests, t.course_selection, t.score_record,
                                            t.homework_log, start)
    stored = write_and_read(spark, decisions, f"{out}/decisions")
    write_table(enrolment.withdrawn_after(t.course_selection, stored),
                f"{out}/course_selection", ["semester"])
    return stored.select("seq", "outcome")


def in_enrolment_window(spark: SparkSession, root: str,
                        start: datetime = ENROLMENT_START) -> DataFrame:
    """Enrol and withdraw requests that arrived inside the window."""
    return enrolment.in_enrolment_window(read_requests(spark, root, ["enrol", "withdraw"]), start)


def apply_grade_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every grade submission in seq order; writes the void submissions (seq, reason),
    the new score table, and returns one row per enrolment written to."""
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "apply_grade_submissions")
    requests = write_and_read(spark, read_requests(spark, root, ["grades"]), f"{out}/requests")
    flat = write_and_read(spark, flatten_grade_submissions(requests), f"{out}/elements")
    voids = write_and_read(spark, grades.void_submissions(requests, flat), f"{out}/void")
    writes = write_and_read(spark, grades.score_writes(flat, voids, t.course_selection,
                                                       requests), f"{out}/writes")
    new_scores = write_and_read(spark, grades.apply_score_writes(t.score_record, writes),
                                f"{out}/score_record")
    return grades.touched_scores(new_scores, writes)


def apply_grade_recalculations(spark: SparkSession, root: str, out: str | None = None
                               ) -> DataFrame:
    """Apply grade submissions and recalculation requests together in seq order; writes the new
    score table and returns one row per enrolment written to or recalculated.

    A course's grades are applied in three steps: those submitted before its last recalculation,
    the recalculation, and those after it.
    """
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "apply_grade_recalculations")
    requests = write_and_read(spark, read_requests(spark, root, ["grades", "calculate"]),
                              f"{out}/requests")
    submissions = requests.where("kind = 'grades'")
    flat = write_and_read(spark, flatten_grade_submissions(submissions), f"{out}/elements")
    voids = write_and_read(spark, grades.void_submissions(submissions, flat), f"{out}/void")
    last = write_and_read(spark, grades.recalculations(with_fields(
        requests.where("kind = 'calculate'"), ["course_id", "semester"])), f"{out}/last")
    return _graded(t.score_record, t.course_selection, submissions, flat, voids, last, out)


def _graded(score_record: DataFrame, course_selection: DataFrame, submissions: DataFrame,
            flat: DataFrame, voids: DataFrame, last: DataFrame, out: str) -> DataFrame:
    """Write the score table after grade submissions and the last recalculation of each course;
    returns one row per enrolment written to or recalculated."""
    spark = score_record.sparkSession
    timed = flat.join(last.drop("arrived"), ["course_id", "semester"], "left")
    later = F.coalesce(F.col("seq") > F.col("recalculated"), F.lit(False))

    def writes(some, name):
        return write_and_read(spark, grades.score_writes(
            some.drop("recalculated"), voids, course_selection, submissions), f"{out}/{name}")

    before, after = writes(timed.where(~later), "before"), writes(timed.where(later), "after")
    first = grades.apply_score_writes(score_record, before)
    middle = write_and_read(spark, grades.recalculated_scores(first, course_selection, last),
                            f"{out}/recalculated")
    new_scores = write_and_read(spark, grades.apply_score_writes(middle.drop("covered"), after),
                                f"{out}/score_record")
    touched = [x.select("course_selection_id")
               for x in (before, after, middle.where("covered"))]
    return grades.touched_scores(new_scores, touched[0].union(touched[1]).union(touched[2]))


def _decide(spark: SparkSession, root: str, job: str, kind: str, out: str | None, decide):
    out = out or new_output_dir(spark, job)
    requests = write_and_read(spark, read_requests(spark, root, [kind]), f"{out}/requests")
    return out, write_and_read(spark, decide(requests), f"{out}/decisions")


def assign_teaching(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide teaching assignments; writes the new offering table."""
    t = Tables(spark, root)
    out, decisions = _decide(spark, root, "assign_teaching", "assign", out, lambda r: admin
                             .assign_teaching(r, t.class_offering, t.teacher, t.course,
                                              t.semester))
    write_table(admin.offerings_after_assign(t.class_offering, decisions),
                f"{out}/class_offering", ["semester"])
    return decisions.select("seq", "outcome")


def remove_teaching(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide offering removals; writes the new offering table."""
    t = Tables(spark, root)
    out, decisions = _decide(spark, root, "remove_teaching", "remove", out, lambda r: admin
                             .remove_teaching(r, t.class_offering, t.course_selection))
    write_table(admin.offerings_after_remove(t.class_offering, decisions),
                f"{out}/class_offering", ["semester"])
    return decisions.select("seq", "outcome", "enrolment_count")


def create_semesters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide semester creation; writes the new semester table."""
    t = Tables(spark, root)
    out, decisions = _decide(spark, root, "create_semesters", "create_semester", out,
                             lambda r: admin.create_semesters(r, t.semester))
    write_table(admin.semesters_after_create(t.semester, decisions), f"{out}/semester")
    return decisions.select("seq", "outcome")


def add_courses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide course additions; writes the new course table."""
    t = Tables(spark, root)
    out, decisions = _decide(spark, root, "add_courses", "add_course", out,
                             lambda r: admin.add_courses(r, t.course, t.department))
    write_table(admin.courses_after_add(t.course, decisions), f"{out}/course")
    return decisions.select("seq", "outcome", "credit", "credit_hours")


def delete_courses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide course deletions; writes the new course table."""
    t = Tables(spark, root)
    out, decisions = _decide(spark, root, "delete_courses", "delete_course", out, lambda r: admin
                             .delete_courses(r, t.course, t.class_offering, t.course_selection,
                                             DELETE_COURSE_PATH))
    write_table(admin.courses_after_delete(t.course, decisions), f"{out}/course")
    return decisions.select("seq", "course_id", "outcome")


def create_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide account creation; writes accounts and profiles together."""
    t = Tables(spark, root)
    out, decisions = _decide(spark, root, "create_users", "create_user", out, lambda r: admin
                             .create_users(r, t.login_info, t.student, t.teacher,
                                           t.department))
    accounts, students, teachers = admin.accounts_after_create(t.login_info, t.student,
                                                               t.teacher, decisions)
    write_table(accounts, f"{out}/login_info")
    write_table(students, f"{out}/student")
    write_table(teachers, f"{out}/teacher")
    return decisions.select("seq", "outcome", "user_id", "role_id")


def delete_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide account deletions; writes accounts and profiles."""
    t = Tables(spark, root)
    out, decisions = _decide(spark, root, "delete_users", "delete_user", out, lambda r: admin
                             .delete_users(r, t.login_info, t.student, t.teacher,
                                           t.course_selection, t.class_offering,
                                           t.user_activity_log, DELETE_USER_PATH))
    accounts, students, teachers = admin.accounts_after_delete(t.login_info, t.student,
                                                               t.teacher, decisions)
    write_table(accounts, f"{out}/login_info")
    write_table(students, f"{out}/student")
    write_table(teachers, f"{out}/teacher")
    return decisions.select("seq", "user_id", "outcome")


def set_current_semester(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the per-request outcomes and the new semester table; returns the new flags."""
    t = Tables(spark, root)
    out, decisions = _decide(spark, root, "set_current_semester", "set_current", out,
                             lambda r: admin.set_current_semester(r, t.semester))
    return write_and_read(spark, admin.semesters_after_set_current(t.semester, decisions),
                          f"{out}/semester").select("semester_id", "is_current")


def enrolment_funnel(spark: SparkSession, root: str, start: datetime = ENROLMENT_START
                     ) -> DataFrame:
    """Per course and semester, the enrolment requests and how they were decided."""
    out = new_output_dir(spark, "enrolment_funnel")
    apply_enrolments(spark, root, start, out=out)
    return demand.enrolment_funnel(spark.read.parquet(f"{out}/decisions"))


def replay_request_log(spark: SparkSession, root: str, start: datetime = ENROLMENT_START,
                       capacity: int = enrolment.CAPACITY, out: str | None = None) -> DataFrame:
    """Apply the complete write log, all kinds of request interleaved in arrival order.

    Writes the new semester, login_info, student, teacher, course, class_offering,
    course_selection and score_record tables; returns ``seq, kind, outcome`` per request.
    """
    t = Tables(spark, root)
    out = out or new_output_dir(spark, "replay_request_log")

    def store(table: DataFrame, name: str) -> DataFrame:
        return write_and_read(spark, table, f"{out}/steps/{name}")

    requests = store(read_requests(spark, root, replay.KINDS), "requests")
    submissions = requests.where("kind = 'grades'")
    elements = store(flatten_grade_submissions(submissions), "elements")
    voids = store(grades.void_submissions(submissions, elements), "void")
    accounts = store(admin.new_accounts(requests.where("kind = 'create_user'"), t.login_info),
                     "accounts")
    labelled = store(replay.label(requests, elements, voids, accounts, t, start,
                                  enrolment.WINDOW_DAYS), "labelled")
    decided = store(replay.decide_log(labelled, t, store, capacity), "decided")
    _write_replayed(t, requests, elements, voids, accounts, decided, out)
    return decided.where("kind <> 'element'").select("seq", "kind", "outcome")


def _write_replayed(t: Tables, requests: DataFrame, elements: DataFrame, voids: DataFrame,
                    accounts: DataFrame, decided: DataFrame, out: str) -> None:
    """Write the eight tables that the decided log leaves behind."""
    def done(kind: str, fields: list[str]) -> DataFrame:
        return with_fields(requests.where(F.col("kind") == kind), fields) \
            .join(decided.select("seq", "outcome", "part").where("part = 0"), "seq")

    created = admin.semesters_after_create(t.semester, done("create_semester", ["semester"])
                                           .withColumn("created_at", admin.utc_wall_clock(
                                               "received_at")))
    write_table(admin.semesters_after_set_current(created, done("set_current", ["semester"])),
                f"{out}/semester")

    made = accounts.join(decided.where("kind = 'create_user'").select("seq", "outcome"), "seq") \
        .withColumn("created_at", admin.utc_wall_clock("received_at"))
    gone = done("delete_user", []).withColumn(
        "user_id", F.regexp_extract("path", DELETE_USER_PATH, 1).try_cast("bigint"))
    people = admin.accounts_after_delete(*admin.accounts_after_create(
        t.login_info, t.student, t.teacher, made), gone)
    for name, table in zip(["login_info", "student", "teacher"], people, strict=True):
        write_table(table, f"{out}/{name}")

    def lasting(table: DataFrame, new: DataFrame, removals: DataFrame, key: list[str]) -> DataFrame:
        rows = table.withColumn("seq", F.lit(-1).cast("long")).unionByName(
            new.select("seq", *table.columns))
        return replay.lasting(rows, removals, key)

    added = admin.new_courses(done("add_course", [])).where("outcome = 'added'") \
        .withColumns({"credit": F.col("new_credit"), "credit_hours": F.col("new_hours")})
    deleted = done("delete_course", []).where("outcome = 'deleted'").withColumn(
        "course_id", F.regexp_extract("path", DELETE_COURSE_PATH, 1))
    write_table(lasting(t.course, added, deleted, ["course_id"]).select(*t.course.columns),
                f"{out}/course")

    key = admin.OFFERING_KEY
    assigned = done("assign", [*key, "class_time"]).where("outcome in ('inserted', 'updated')") \
        .withColumn("class_time", admin.class_time("class_time"))
    removed = done("remove", key).where("outcome = 'removed'")
    offerings = last_per_key(lasting(t.class_offering, assigned, removed, key), key, "seq")
    write_table(offerings.select(*t.class_offering.columns), f"{out}/class_offering", ["semester"])

    changes = done("enrol", FIELDS).select("seq", "outcome", *FIELDS).unionByName(
        done("withdraw", FIELDS).select("seq", "outcome", *FIELDS))
    selection = write_and_read(t.spark, enrolled_after_stream(t.course_selection, changes),
                               f"{out}/course_selection", ["semester"])
    # A graded enrolment is never withdrawn, so all that grades were stored for are still there.
    landed = decided.where("outcome = 'landed'").select("seq", (F.col("part") - 1)
                                                        .alias("position"))
    last = grades.recalculations(done("calculate", ["course_id", "semester"]))
    _graded(t.score_record, selection, requests.where("kind = 'grades'"),
            elements.join(landed, ["seq", "position"], "left_semi"), voids, last, out)

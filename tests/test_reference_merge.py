"""A batch for several related tables, on small made-up rows."""

from datetime import datetime

import pytest

from campusflow.operators import reference_merge, statistics
from campusflow.sources.schemas import SCHEMAS

NOW = datetime(2027, 1, 8)


@pytest.fixture
def tables(spark):
    def table(name, *rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame(
            [tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema)

    return {
        "department": table("department", {"dept_id": "01", "dept_name": "Old", "address": "A"}),
        "semester": table("semester", {"semester_id": "2026-2027-2", "is_current": False}),
        "login_info": table("login_info", {"user_id": 7, "username": "ann", "role": "teacher"}),
        "teacher": table("teacher", {"staff_id": "T1", "user_id": 7, "name": "Ann",
                                     "dept_id": "01"}),
        "course": table("course", {"course_id": "C1", "course_name": "One", "credit": 2,
                                   "credit_hours": 20, "dept_id": "01"}),
        "class_offering": table("class_offering"),
    }


def batch(spark):
    rows = spark.createDataFrame
    return {
        "department": rows([("01", "Renamed"), ("02", "New"), (None, "No key")],
                           "dept_id string, dept_name string"),
        "login_info": rows([("ann", "teacher"), ("bob", "teacher"), ("cy", "teacher")],
                           "username string, role string"),
        "teacher": rows([("T1", "Ann B", "02", "ann"), ("T2", "Bob", "02", "bob"),
                         ("T3", "Cy", "09", "cy"), ("T4", "Di", "02", "nobody"),
                         ("T5", "No account", "02", None)],
                        "staff_id string, name string, dept_id string, username string"),
        "course": rows([("C1", "Uno", "02"), ("C2", "Two", "02"), ("C2", "Twin", "02"),
                        ("C9", "Lost", "09")],
                       "course_id string, course_name string, dept_id string"),
        "class_offering": rows(
            [("2026-2027-2", "C2", "T2", NOW), ("2026-2027-2", "C9", "T3", NOW),
             ("2000-2001-1", "C1", "T1", NOW)],
            "semester string, course_id string, staff_id string, class_time timestamp_ntz"),
    }


def test_parents_come_first_and_bad_rows_stop_nothing(spark, tables, tmp_path):
    result = reference_merge.merge_related(tables, batch(spark), f"{tmp_path}/once", NOW)
    found = {(r["table"], r["key"]): (r["outcome"], r["missing"]) for r in result.collect()}
    assert found == {
        ("department", "01"): ("updated", None), ("department", "02"): ("inserted", None),
        ("department", ""): ("rejected", "key"),
        ("login_info", "ann"): ("updated", None), ("login_info", "bob"): ("inserted", None),
        ("login_info", "cy"): ("inserted", None),
        ("teacher", "T1"): ("updated", None), ("teacher", "T2"): ("inserted", None),
        ("teacher", "T3"): ("rejected", "department 09"),
        ("teacher", "T4"): ("rejected", "login_info nobody"),
        ("teacher", "T5"): ("inserted", None),
        ("course", "C1"): ("updated", None), ("course", "C2"): ("inserted", None),
        ("course", "C9"): ("rejected", "department 09"),
        ("class_offering", "2026-2027-2|C2|T2"): ("inserted", None),
        ("class_offering", "2026-2027-2|C9|T3"): ("rejected", "course C9, teacher T3"),
        ("class_offering", "2000-2001-1|C1|T1"): ("rejected", "semester 2000-2001-1"),
    }
    after = {n: spark.read.parquet(f"{tmp_path}/once/{n}") for n in batch(spark)}
    assert {r.dept_id: (r.dept_name, r.address) for r in after["department"].collect()} == {
        "01": ("Renamed", "A"), "02": ("New", None)}
    ids = {r.username: r.user_id for r in after["login_info"].collect()}
    assert ids["ann"] == 7 and {ids["bob"], ids["cy"]} == {8, 9}
    assert {r.staff_id: (r.user_id, r.dept_id) for r in after["teacher"].collect()} == {
        "T1": (7, "02"), "T2": (ids["bob"], "02"), "T5": (None, "02")}
    assert {(r.course_id, r.course_name, r.credit, r.credit_hours)
            for r in after["course"].collect()} == {("C1", "Uno", 2, 20), ("C2", "Two", 4, 40)}
    assert spark.read.parquet(f"{tmp_path}/once/rejected").count() == 6

    again = reference_merge.merge_related({**tables, **after}, batch(spark), f"{tmp_path}/twice",
                                          NOW)
    assert again.where("outcome = 'inserted'").count() == 0
    for name, table in after.items():
        repeated = spark.read.parquet(f"{tmp_path}/twice/{name}")
        assert sorted(repeated.collect(), key=str) == sorted(table.collect(), key=str)


def test_credits_of_courses_without_any(spark):
    """Hand-worked rows: S1's only course has no credit, S2 passed one of two."""
    enrolled = spark.createDataFrame(
        [(1, "S1", "A", "C1", "T"), (2, "S2", "A", "C1", "T"), (3, "S2", "A", "C2", "T"),
         (4, "S3", "A", "C1", "T")], SCHEMAS["course_selection"])
    course = spark.createDataFrame([("C1", None, "01"), ("C2", 3, "01")],
                                   "course_id string, credit int, dept_id string")
    scores = spark.createDataFrame(
        [(1, 1, 90), (2, 2, 50), (3, 3, 60)], "id long, course_selection_id long, t int") \
        .selectExpr("id", "course_selection_id", "cast(t as decimal(5,2)) usual_score",
                    "cast(t as decimal(5,2)) final_score", "cast(t as decimal(5,2)) total_score")
    found = {r.student_id: (r.course_count, r.total_credits, r.earned_credits) for r in
             statistics.student_semester_statistics(enrolled, course, scores).collect()}
    assert found == {"S1": (1, None, None), "S2": (2, 3, 3), "S3": (1, None, 0)}
    student = spark.createDataFrame([("S1",)], "student_id string")
    report = statistics.student_reports(student, enrolled, course, scores).first()
    assert report.semester_statistics[0].total_credits == 0

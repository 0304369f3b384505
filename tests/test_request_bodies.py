"""Which request bodies count as usable, and the catalogue filters, on rows made up for the tests."""

import pytest

from campusflow.operators import catalog
from campusflow.sources import requests


@pytest.mark.parametrize("body, usable", [
    ('{"a": 1}', True), (' {"a": {"b": [1, 2]}}\n', True), ("{}", True), ('{"a":1} junk', False),
    ("{'a':1}", False), ('{"a":1}{"b":2}', False), ('{"a":1}, 1] x', False), ("[1]", False),
    ("3", False), ("", False), (None, False), ('{"a": 1, "a": 2}', True), ('{"a": "tru', False)])
def test_body_is_one_json_object(spark, body, usable):
    row = spark.createDataFrame([(body,)], "body string").select(requests.body_ok()).first()
    assert row[0] is usable


def test_grades_must_be_an_array(spark):
    bodies = ['{"grades": [{"student_id": "S1"}]}', '{"grades": "[{}]"}', '{"grades": {}}', "{}"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in rows.select(requests.grade_array()).collect()] == [
        ['{"student_id":"S1"}'], None, None, None]


def test_the_last_of_repeated_keys_counts(spark):
    body = ('{"course_id": "C0", "course_id": "C1", "semester": "A", "grades": 3, "grades": '
            '[{"student_id": "S1", "usual_score": 1, "usual_score": 2, "final_score": 3, '
            '"final_score": null}]}')
    rows = spark.createDataFrame([(1, body)], "seq long, body string")
    assert requests.with_fields(rows, ["course_id"]).first().course_id == "C1"
    found = requests.flatten_grade_submissions(rows).first()
    assert (found.course_id, found.student_id, found.usual_score_raw, found.final_score_raw) == (
        "C1", "S1", "2", None)


def test_course_filters(spark):
    rows = spark.createDataFrame(
        [("CS01", "C_D", 2, 20, "01", "CS"), ("CS02", "CXD", 3, 30, "01", "CS"),
         ("MA01", "50% C\\D", 3, 30, "02", "Maths")], catalog.COURSE_COLUMNS)

    def found(**filters):
        return {r.course_id for r in catalog.filter_courses(rows, **filters).collect()}

    assert found() == {"CS01", "CS02", "MA01"}
    assert found(course_id="cs") == {"CS01", "CS02"}
    assert found(course_name="c_d") == {"CS01"}
    assert found(course_name="%") == found(course_name="C\\D") == found(dept_id="02") == {"MA01"}
    assert found(credit="3", dept_id="01") == {"CS02"}

    department = spark.createDataFrame([("01", "CS"), ("02", "Maths")], "dept_id string, dept_name string")
    offering = spark.createDataFrame([("CS01", "T1", "A"), ("CS01", "T2", "B"), ("CS02", "T2", "A")],
                                     "course_id string, staff_id string, semester string")
    teacher = spark.createDataFrame([("T1", "Ann"), ("T2", "Bob")], "staff_id string, name string")

    def search(**filters):
        return {r.course_id: r.staff_ids for r in catalog.search_courses(
            rows.drop("dept_name"), department, offering, teacher, **filters).collect()}

    assert search() == {"CS01": "T1,T2", "CS02": "T2", "MA01": None}
    assert search(course_name="c_d") == {"CS01": "T1,T2", "CS02": "T2", "MA01": None}
    assert search(course_name="C\\D") == search(credit=3, dept_id="02") == {"MA01": None}
    assert search(teacher_name="ann") == {"CS01": "T1"}
    assert search(semester="A") == {"CS01": "T1", "CS02": "T2"}

"""Each job with reference SQL returns exactly the rows the SQL states, on the sf0.01 tables
and on the small tables with nulls, repeated rows and repeated keys."""

import pytest
from compare import compare
from conftest import data_dir

from campusflow.plans import changes, reports, streams
from campusflow.plans.reference_sql import reference_sql

SQL = reference_sql()
ORDERED = {"course_list", "teacher_list", "teacher_schedule", "semester_list",
           "teacher_semesters", "offered_semesters", "student_semesters", "credit_options"}


def job(name):
    return (getattr(reports, name, None) or getattr(changes, name, None)
            or getattr(streams, name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    diff = compare(job(name)(spark, root), SQL[name], root, ordered=name in ORDERED)
    assert diff == "", f"{name} at {scale}: {diff}"

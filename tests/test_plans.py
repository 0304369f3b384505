"""Physical plans: filters reach the Parquet scan, unused columns are not read, and no Python
runs outside the enrolment fold."""

import re

import pytest
from conftest import data_dir

from campusflow.plans import reports


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str, table: str) -> list[str]:
    found = []
    for line in plan.splitlines():
        if f"/{table}.parquet" in line:
            m = re.search(r"ReadSchema: struct<([^>]*)>", line)
            if m:
                found.append(m.group(1))
    return found


def test_semester_filter_reaches_the_scan(spark):
    plan = executed(reports.teacher_semester_courses(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "/class_offering.parquet" in line][0]
    assert "EqualTo(semester,2026-2027-1)" in scan


def test_unused_columns_are_not_read(spark):
    plan = executed(reports.student_gpa(spark, data_dir("sf0.01")))
    for schema in read_schemas(plan, "course_selection"):
        assert "staff_id" not in schema and "course_id" not in schema
    plan = executed(reports.course_statistics(spark, data_dir("sf0.01")))
    for schema in read_schemas(plan, "score_record"):
        assert "updated_at" not in schema


@pytest.mark.parametrize("name", ["student_semester_statistics", "teacher_statistics",
                                  "course_catalog", "search_courses", "activity_sessions",
                                  "active_users_daily_approx", "check_keys", "clamp_scores",
                                  "user_directory", "course_availability", "sample_offerings"])
def test_no_python_evaluation(spark, name):
    plan = executed(getattr(reports, name)(spark, data_dir("sf0.01")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"]:
        assert node not in plan


def test_sessions_read_the_log_once(spark):
    plan = executed(reports.activity_sessions(spark, data_dir("sf0.01")))
    assert len(read_schemas(plan, "user_activity_log")) == 1
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_references_read_each_child_once(spark):
    """Per reference, one scan of the child table and one of its parent."""
    from campusflow.sources.schemas import REFERENCES

    plan = executed(reports.check_references(spark, data_dir("sf0.01")))
    for table in ["course_selection", "score_record", "user_activity_log"]:
        ends = [end for child, _, parent, _ in REFERENCES for end in (child, parent)]
        assert len(read_schemas(plan, table)) <= ends.count(table)

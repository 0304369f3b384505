"""Filters of the screens and the combined audit, on rows made up for the test, and course
availability in both of its forms."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from conftest import data_dir

from campusflow.operators import catalog, merge, quality
from campusflow.plans import reports
from campusflow.sources.schemas import SCHEMAS
from campusflow.sources.tables import Tables


def test_user_filters(spark):
    rows = spark.createDataFrame([
        (1, "Ann_B", "Li Ming", "student", "01"), (2, "annab", "Wang", "teacher", "01"),
        (3, "carl", "li na", "student", "02"), (4, "100%", None, "admin", None),
    ], "user_id long, username string, name string, role string, dept_id string")

    def found(**filters):
        return {r.user_id for r in catalog.filter_users(rows, **filters).collect()}

    assert found() == {1, 2, 3, 4} == found(username="", name=None)
    assert found(username="ANN") == {1, 2}
    assert found(username="n_b") == {1}
    assert found(username="%") == {4}
    assert found(name="LI") == {1, 3}
    assert found(role="student") == {1, 3}
    assert found(role="Student") == set()
    assert found(dept_id="01") == {1, 2}
    assert found(name="li", dept_id="02") == {3}


def test_transcript_filters(spark):
    rows = spark.createDataFrame([
        (1, "S1", "2025-2026-1", "MA01", "Algebra", "Chen", None, None, None),
        (2, "S1", "2025-2026-2", "CS01", "Data_bases", "Mao", None, None, None),
        (3, "S2", "2025-2026-1", "CS02", None, "Chen", None, None, None),
    ], "id long, student_id string, semester string, course_id string, course_name string, "
       "teacher_name string, usual_score int, final_score int, total_score int")
    for filter_rows, by_teacher in ((catalog.filter_student_courses, {1, 3}),
                                    (catalog.filter_student_scores, set())):
        def found(**filters):
            return {r.id for r in filter_rows(rows, **filters).collect()}

        assert found() == {1, 2, 3} == found(semester="all", keyword="")
        assert found(semester="2025-2026-1") == {1, 3}
        assert found(keyword="cs0") == {2, 3}
        assert found(keyword="a_b") == {2}
        assert found(keyword="chen") == by_teacher
        assert found(student_id="S1") == {1, 2}
        assert found(student_id="S1", keyword="algebra", semester="2025-2026-1") == {1}
        assert found(student_id="S1", keyword="algebra", semester="2025-2026-2") == set()


def test_audit_finds_each_planted_violation(spark):
    born, at = date(2000, 1, 1), datetime(2026, 1, 1)
    rows = {
        "department": [("01", "Arts", None, None)],
        "semester": [("2025-2026-1", True, at)],
        "login_info": [(1, "ann", "student", at, at), (2, "ANN", "guest", at, at)],
        "student": [("S1", 1, "Ann", "F", born, None, None, "01", "active"),
                    ("S2", 9, None, "F", born, None, None, "01", "active")],
        "teacher": [("T1", 2, "Bo", "M", born, None, None, "07")],
        "course": [("C1", "x" * 101, 4, 40, "01")],
        "class_offering": [("2025-2026-1", "C1", "T1", at)],
        "course_selection": [(1, "S1", "2025-2026-1", "C1", "T1")] * 2,
        "score_record": [(1, 1, None, Decimal(101), None, None)],
        "homework_log": [(1, 5, None, None, None, None, None)],
        "user_activity_log": [(1, 1, "login", at, None, at)],
    }

    tables = {name: spark.createDataFrame(some, SCHEMAS[name]) for name, some in rows.items()}
    found = sorted(tuple(r) for r in quality.data_quality_audit(tables).collect())
    assert found == [
        ("course", "C1", "course_name", "length"),
        ("homework_log", "1", "course_selection_id", "orphan"),
        ("login_info", "2", "role", "domain"),
        ("login_info", "ann", "username", "duplicate_key"),
        ("score_record", "1", "final_score", "range"),
        ("student", "S2", "name", "not_null"),
        ("student", "S2", "user_id", "orphan"),
        ("teacher", "T1", "dept_id", "orphan"),
    ]


def test_id_ranges_hold_equally_many_rows(spark):
    # One key lies far from all others.
    rows = spark.range(10_000).union(spark.createDataFrame([(10**15,)], "id long"))
    bounds = merge.range_bounds(rows, "id", ranges=64, range_rows=1000)
    sizes = [r["count"] for r in rows.groupBy(merge.range_of(rows["id"], bounds)).count().collect()]
    assert len(sizes) == 11 and max(sizes) < 1200
    numbered = merge.assign_ids(rows, "id", 5)
    assert numbered.where("new_id <> least(id, 10000) + 6").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_availability_sets_hold_the_same_facts(spark, scale):
    root = data_dir(scale)
    accounts = {}
    for r in Tables(spark, root).student.where("dept_id = '01' and status = 'active'").collect():
        accounts[r.student_id] = min(r.user_id, accounts.get(r.student_id, r.user_id))
    found = set()
    for r in reports.course_availability_sets(spark, root).collect():
        chosen = {(s.block - 1) * 32768 + p + 1 for s in r.selected for p in range(32768)
                  if s.bits[p // 8] >> p % 8 & 1}
        assert (len(chosen), len(accounts) - len(chosen)) == (r.n_selected, r.n_others)
        found |= {(student, r.course_id, "selected" if account in chosen else r.others,
                   r.default_staff_id) for student, account in accounts.items()}
    assert found == {tuple(r) for r in reports.course_availability(spark, root).collect()}


def test_sessions_of_odd_events(spark):
    """Made-up events: copies, missing times and accounts, an id at two times, and sessions that
    reach over midnight."""
    from campusflow.operators.activity import activity_sessions

    def at(day, hour, minute):
        return datetime(2026, 1, day, hour, minute)

    rows = [(1, 7, at(1, 23, 40), None), (2, 7, None, at(2, 0, 10)), (3, 7, at(2, 0, 41), None),
            (3, 7, at(2, 0, 41), None), (3, 7, at(2, 0, 50), None), (4, 7, None, None),
            (4, 7, None, None), (5, 7, None, None), (None, 8, at(1, 9, 0), None),
            (None, 8, at(1, 9, 0), None), (6, None, at(1, 9, 0), None), (7, None, at(1, 9, 30), None)]
    rows += [(100 + i, 9, at(1 + i // 48, i // 2 % 24, i % 2 * 30), None) for i in range(120)]
    log = spark.createDataFrame(rows, "log_id long, user_id long, action_time timestamp, "
                                      "received_at timestamp")
    for slice_seconds in (86_400, 7200, 600):
        found = activity_sessions(log, slice_seconds=slice_seconds).collect()
        assert sorted(map(tuple, found)) == [
            (7, at(1, 23, 40), at(2, 0, 10), 2), (7, at(2, 0, 41), at(2, 0, 50), 2),
            (8, at(1, 9, 0), at(1, 9, 0), 1), (9, at(1, 0, 0), at(3, 11, 30), 120)]
    assert activity_sessions(log.limit(0)).isEmpty()


def test_orphans_are_distinct_rows(spark):
    """Made-up accounts and actions: copies, an id with two rows, missing values and a parent that
    comes twice; many rows share a value."""
    at = datetime(2026, 1, 1)
    users = [(1, "ann", "student", at, at)] * 2 + [(None, "bo", "student", at, at)]
    log = [(1, 5, "login", at, None, at)] * 2 + [
        (1, 5, "logout", at, None, at), (2, None, "login", at, None, at),
        (None, 6, None, None, None, None)] + [(i, 1, "login", at, None, at) for i in range(9, 99)]
    found = {}
    for join in ("10m", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", join)
        for some in (users, []):
            tables = {"login_info": spark.createDataFrame(some, SCHEMAS["login_info"]),
                      "user_activity_log": spark.createDataFrame(log, SCHEMAS["user_activity_log"])}
            found[join, len(some)] = sorted(
                (r.row_key or "", r.column, r.value)
                for r in quality.check_references(tables).collect())
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    orphans = [("", "user_id", "6"), ("1", "user_id", "5"), ("1", "user_id", "5")]
    assert found["10m", 3] == found["-1", 3] == orphans
    everything = sorted(orphans + [(str(i), "user_id", "1") for i in range(9, 99)])
    assert found["10m", 0] == found["-1", 0] == everything

"""Merges keep their laws; seed-data generators respect their ranges and repeat exactly."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from campusflow.operators import derive, merge
from campusflow.plans import reports
from campusflow.sources.tables import Tables

TABLE = "id string, name string, salary decimal(10,2), rank string, dept string"


def test_upsert_updates_listed_columns_and_is_idempotent(spark):
    table = spark.createDataFrame([
        ("T1", "Ann", Decimal("10.00"), "Lecturer", "01"),
        ("T2", "Bob", None, None, "02"),
    ], TABLE)
    batch = spark.createDataFrame([
        ("T1", "Changed", Decimal("11.00"), None, "09", 1),
        ("T1", "Changed", Decimal("12.00"), "Professor", "09", 2),
        ("T3", "Cy", Decimal("5.00"), None, "03", 3),
        (None, "No key", None, None, "04", 4),
    ], TABLE + ", seq int")
    once, changes = merge.upsert(table, batch, ["id"], ["salary", "rank"], "seq")
    rows = {r.id: tuple(r) for r in once.where(F.col("id").isNotNull()).collect()}
    assert rows["T1"] == ("T1", "Ann", Decimal("12.00"), "Professor", "01")
    assert rows["T2"] == ("T2", "Bob", None, None, "02")
    assert rows["T3"] == ("T3", "Cy", Decimal("5.00"), None, "03")
    twice, again = merge.upsert(once, batch, ["id"], ["salary", "rank"], "seq")
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()),
                                                                   key=str)
    assert {r.change for r in again.where(F.col("id").isNotNull()).collect()} == {"unchanged"}
    assert {r.id: r.change for r in changes.collect() if r.id} == {"T1": "updated",
                                                                  "T3": "inserted"}


def test_insert_missing_keeps_existing_rows(spark):
    table = spark.createDataFrame([("C1", "Old", None, None, "01")], TABLE)
    batch = spark.createDataFrame([
        ("C1", "NEW", None, None, "01", 1),
        ("C2", "First", None, None, "01", 2),
        ("C2", "Second", None, None, "01", 3),
    ], TABLE + ", seq int")
    once, inserted = merge.insert_missing(table, batch, ["id"], "seq")
    assert sorted((r.id, r.name) for r in once.collect()) == [("C1", "Old"), ("C2", "First")]
    twice, again = merge.insert_missing(once, batch, ["id"], "seq")
    assert again.count() == 0 and twice.count() == once.count()


def test_assign_ids_dense_and_ordered(spark):
    rows = spark.createDataFrame([(s,) for s in [5, 3, 10**12, 7, 2**40 + 1, 1]], "seq long")
    got = sorted((r.seq, r.new_id) for r in merge.assign_ids(rows, "seq", 100).collect())
    assert [i for _, i in got] == [101, 102, 103, 104, 105, 106]


def test_sample_offerings_laws(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    a = reports.sample_offerings(spark, root, seed=7)
    rows = a.collect()
    offered = {(r.semester, r.course_id, r.staff_id) for r in t.class_offering.collect()}
    n_courses = len({c for s, c, _ in offered if s == "2026-2027-2"})
    per_student = {}
    for r in rows:
        assert (r.semester, r.course_id, r.staff_id) in offered
        per_student.setdefault(r.student_id, []).append(r.course_id)
    for courses in per_student.values():
        assert len(courses) == len(set(courses))
        assert min(3, n_courses) <= len(courses) <= min(5, n_courses)
    active = {r.student_id for r in t.student.where("status = 'active'").collect()}
    assert set(per_student) == active
    shuffled = derive.sample_offerings(t.student.repartition(7), t.class_offering.repartition(3),
                                       "2026-2027-2", 7)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, rows))


def test_expand_assessments_laws(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    items = derive.expand_assessments(t.course_selection, "2026-2027-1",
                                      datetime(2026, 9, 1), 11).collect()
    by_key = {}
    for r in items:
        by_key.setdefault((r.course_selection_id, r.kind), []).append(r)
    for (_, kind), group in by_key.items():
        lo, hi, step, s_lo, s_hi = derive.ASSESSMENTS[kind]
        assert lo <= len(group) <= hi
        assert sorted(g.number for g in group) == list(range(1, len(group) + 1))
        for g in group:
            base = datetime(2026, 9, 1).toordinal() + step * (g.number - 1)
            assert 0 <= g.item_time.toordinal() - base <= derive.JITTER_DAYS
            assert s_lo <= g.score <= s_hi
    again = derive.expand_assessments(t.course_selection.repartition(5), "2026-2027-1",
                                      datetime(2026, 9, 1), 11).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, items))


def test_allocate_cohort(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    profiles = derive.allocate_cohort(t.login_info, t.student, t.department).orderBy("user_id").collect()
    lacking = sorted(r.user_id for r in t.login_info.where("role = 'student'").collect()
                     if r.user_id not in {s.user_id for s in t.student.collect()})
    assert [p.user_id for p in profiles] == sorted(set(lacking))
    depts = sorted({s.dept_id for s in t.student.collect()})
    for serial, p in enumerate(profiles, start=1):
        assert p.student_id == f"N{serial:07d}"
        assert p.name == f"Student {serial:03d}"
        assert p.dept_id == depts[(serial - 1) % len(depts)]
        assert (p.sex, p.date_of_birth, p.status) == ("M", date(2000, 1, 1), "active")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_users_within_five_percent(spark, scale):
    root = data_dir(scale)
    t = Tables(spark, root)
    exact = {r.day: (r.users, r.events) for r in t.user_activity_log.select(
        "log_id", "user_id", F.to_date(F.coalesce("action_time", "received_at")).alias("day"))
        .groupBy("day").agg(F.count_distinct("user_id").alias("users"),
                            F.count_distinct("log_id").alias("events")).collect()}
    got = {r.day: (r.active_users_estimate, r.events)
           for r in reports.active_users_daily_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for day, (estimate, events) in got.items():
        users, exact_events = exact[day]
        assert events == exact_events
        assert abs(estimate - users) <= 0.05 * users


def test_score_percentiles_within_rank_tolerance(spark):
    import math
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    from campusflow.operators.records import enrolments, with_scores
    totals = {}
    for r in with_scores(enrolments(t.course_selection), t.score_record).collect():
        if r.total_score is not None:
            totals.setdefault((r.course_id, r.semester), []).append(r.total_score)
    for r in reports.score_percentiles_approx(spark, root).collect():
        values = sorted(totals[(r.course_id, r.semester)])
        n = len(values)
        assert r.graded == n
        for q, got in [(0.5, r.median_total), (0.9, r.p90_total)]:
            exact = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - exact) <= tol for p in positions)

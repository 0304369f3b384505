"""Small operators on rows built here, including odd rows (nulls, repeats, bad text)."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal as D

from conftest import data_dir
from test_request_batches import ids, q, requests

import sequential as M
from campusflow.operators import grading, merge, quality
from campusflow.plans import streams
from campusflow.sources.sinks import bulk_load

SCORES = "id long, course_selection_id long, usual_score decimal(5,2), " \
         "final_score decimal(5,2), total_score decimal(5,2)"


def test_total_triggers(spark):
    rows = spark.createDataFrame([
        (1, 10, D("59.99"), D("60.00"), None),
        (2, 11, None, D("70.00"), D("55.00")),
        (3, 12, D("80.00"), None, None),
    ], SCORES)
    inserted = {r.id: r.total_score for r in grading.total_on_insert(rows).collect()}
    assert inserted == {1: D("60.00"), 2: D("55.00"), 3: None}
    changes = spark.createDataFrame([(1, None, D("90.00")), (3, D("90.00"), D("80.00"))],
                                    "id long, usual_score decimal(5,2), final_score decimal(5,2)")
    updated = {r.id: tuple(r)[2:] for r in grading.total_on_update(rows, changes).collect()}
    assert updated[1] == (None, D("90.00"), None)
    assert updated[2] == (None, D("70.00"), D("55.00"))
    assert updated[3] == (D("90.00"), D("80.00"), D("84.00"))


def test_check_scores_and_labels(spark):
    # Made-up submitted values, including junk text.
    grades = spark.createDataFrame([
        (1, 0, "85.5", None), (1, 1, "abc", "101"), (2, 0, " 88 ", "NaN"), (2, 1, "", "-1"),
        (3, 0, "1e2", "100.004"),
    ], "seq long, position int, usual_score_raw string, final_score_raw string")
    got = sorted(tuple(r) for r in quality.check_scores(grades).collect())
    assert got == [(1, 1, "final_score", "out_of_range"), (1, 1, "usual_score", "not_numeric"),
                   (2, 0, "final_score", "not_numeric"), (2, 1, "final_score", "out_of_range"),
                   (2, 1, "usual_score", "not_numeric"), (3, 0, "final_score", "out_of_range")]
    labels = spark.createDataFrame([("2026-2027-1",), ("2026-2028-2",), ("2026-2027-3",),
                                    (" 2026-2027-1",), ("",), (None,)], "semester string")
    got = sorted((r.label or "", r.rule) for r in quality.check_semester_labels(labels).collect())
    assert got == [("", "missing"), ("", "missing"), (" 2026-2027-1", "bad_format"),
                   ("2026-2027-3", "bad_format")]


def test_bulk_load_and_combine(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cs = spark.createDataFrame([(1, "S1", "2026-2027-1", "C1", "T1")],
                               "id long, student_id string, semester string, course_id string, "
                               "staff_id string")
    dept = spark.createDataFrame([("01", "CS", None, None)],
                                 "dept_id string, dept_name string, address string, "
                                 "phone_code string")
    both = merge.combine_batches(cs, cs)
    assert both.count() == 2
    assert bulk_load({"course_selection": both, "department": dept}, target) == [
        "department", "course_selection"]
    assert "semester=2026-2027-1" in os.listdir(f"{target}/course_selection")
    bulk_load({"course_selection": cs}, target)
    assert spark.read.parquet(f"{target}/course_selection").count() == 3


def test_batch_replay_equals_sequential(spark):
    root = data_dir("odd")
    enr = q(root, "SELECT DISTINCT id, student_id, semester, course_id FROM course_selection")
    refs = [ids(root, f"SELECT {c} FROM {t}") for c, t in [
        ("student_id", "student"), ("semester_id", "semester"), ("course_id", "course"),
        ("staff_id", "teacher")]]
    graded = {tuple(r) for r in q(root, "SELECT DISTINCT c.student_id, c.semester, c.course_id "
                                        "FROM course_selection c JOIN score_record s "
                                        "ON s.course_selection_id = c.id")}
    worked = {tuple(r) for r in q(root, "SELECT DISTINCT c.student_id, c.semester, c.course_id "
                                        "FROM course_selection c JOIN homework_log h "
                                        "ON h.course_selection_id = c.id")}
    mixed = ([(s, r, "enrol", b) for s, r, b, _ in requests(root, "POST", "/api/course-selection")]
             + [(s, r, "withdraw", b) for s, r, b, _ in
                requests(root, "DELETE", "/api/course-withdrawal")])
    expected = M.enrol_and_withdraw(mixed, enr, *refs, graded, worked)
    got = {r.seq: r.outcome for r in streams.replay_enrolment_requests(spark, root).collect()}
    assert got == expected


def test_join_small_side_salted_equals_broadcast(spark):
    from campusflow.operators.joins import join_small_side

    big = spark.createDataFrame([(f"S{i}", "01" if i % 3 else "02") for i in range(200)]
                                + [("S-null", None)], "student_id string, dept_id string")
    small = spark.createDataFrame([("C1", "01"), ("C2", "01"), ("C3", "02"), ("C4", None)],
                                  "course_id string, dept_id string")
    broadcast = sorted(map(tuple, join_small_side(big, small, ["dept_id"]).collect()))
    salted = sorted(map(tuple, join_small_side(big, small, ["dept_id"], row_limit=0,
                                               salts=7).collect()))
    assert broadcast == salted
    assert len(broadcast) == 133 * 2 + 67


def test_fill_scores_uniform_rule(spark):
    from campusflow.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.01"))
    rows = grading.fill_scores(t.course_selection, t.score_record, "2026-2027-1",
                               rule="uniform", seed=5).collect()
    again = grading.fill_scores(t.course_selection.repartition(3), t.score_record,
                                "2026-2027-1", rule="uniform", seed=5).collect()
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, again))
    for r in rows:
        assert D("60.00") <= r.usual_score <= D("95.00")
        assert D("60.00") <= r.final_score <= D("95.00")
        expected = (r.usual_score * D("0.4") + r.final_score * D("0.6")).quantize(D("0.01"))
        assert abs(r.total_score - expected) <= D("0.01")

"""Request batches decided in bulk equal the one-request-at-a-time models."""

import os
import tempfile

import duckdb
import pytest
import sequential as M
from conftest import data_dir

from campusflow.plans import changes


def q(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{root}/{name}'")
    return con.execute(sql).fetchall()


def requests(root, method, path, like=False):
    cond = f"path LIKE '{path}%'" if like else f"path = '{path}'"
    return q(root, f"SELECT DISTINCT seq, received_at, body, path FROM api_requests "
                   f"WHERE method = '{method}' AND {cond}")


def ids(root, sql):
    return {r[0] for r in q(root, sql)}


SCALES = ["sf0.01", "odd"]


def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("scale", SCALES)
def test_enrolments_and_withdrawals(spark, scale):
    root = data_dir(scale)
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
    enrol = [(s, r, "enrol", b) for s, r, b, _ in
             requests(root, "POST", "/api/course-selection")]
    withdraw = [(s, r, "withdraw", b) for s, r, b, _ in
                requests(root, "DELETE", "/api/course-withdrawal")]
    expected = M.enrol_and_withdraw(enrol, enr, *refs, graded, worked)
    got = {r.seq: (r.outcome, r.enrolment_id)
           for r in changes.apply_enrolments(spark, root, out=out_dir()).collect()}
    assert {s: o for s, (o, _) in got.items()} == expected
    accepted = sorted((s, i) for s, (o, i) in got.items() if o == "accepted")
    top = max(r[0] for r in enr)
    assert [i for _, i in accepted] == list(range(top + 1, top + 1 + len(accepted)))
    assert all(i is None for s, (o, i) in got.items() if o != "accepted")

    expected = M.enrol_and_withdraw(withdraw, enr, *refs, graded, worked)
    got = {r.seq: r.outcome
           for r in changes.apply_withdrawals(spark, root, out=out_dir()).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_grade_submissions(spark, scale):
    root = data_dir(scale)
    subs = [(s, b) for s, _, b, _ in requests(root, "POST", "/api/teacher/grades")]
    enr = q(root, "SELECT DISTINCT id, student_id, course_id, semester FROM course_selection")
    scores = {r[0]: list(r[1:]) for r in q(root, "SELECT id, course_selection_id, usual_score, "
                                                 "final_score, total_score FROM score_record")}
    scores, touched, void = M.apply_grades(subs, enr, scores)
    expected = {}
    for sid in sorted(scores):
        if scores[sid][0] in touched:
            expected[scores[sid][0]] = tuple(scores[sid][1:])
    out = out_dir()
    got = {r.course_selection_id: (r.usual_score, r.final_score, r.total_score)
           for r in changes.apply_grade_submissions(spark, root, out=out).collect()}
    assert got == expected
    assert {r.seq for r in spark.read.parquet(f"{out}/void").collect()} == void
    stamps = [r.updated_at for r in spark.read.parquet(f"{out}/score_record").collect()
              if r.course_selection_id in touched]
    assert stamps and all(s is not None and s.year >= 2026 for s in stamps)


@pytest.mark.parametrize("scale", [*SCALES, "made"])
def test_grade_recalculations(spark, scale, tmp_path):
    root = data_dir("odd" if scale == "made" else scale)
    if scale == "made":
        root = made_recalculations(root, str(tmp_path))
    subs, calculations = ([(s, b) for s, _, b, _ in requests(root, "POST", f"/api/teacher/{p}")]
                          for p in ("grades", "calculate-grades"))
    enr = q(root, "SELECT DISTINCT id, student_id, course_id, semester FROM course_selection")
    scores = {r[0]: list(r[1:]) for r in q(root, "SELECT id, course_selection_id, usual_score, "
                                                 "final_score, total_score FROM score_record")}
    scores, touched, _ = M.apply_grades(subs, enr, scores, calculations)
    expected = {r[0]: tuple(r[1:]) for _, r in sorted(scores.items()) if r[0] in touched}
    got = changes.apply_grade_recalculations(spark, root, out=out_dir()).collect()
    assert len(got) == len(expected)
    assert {r[0]: tuple(r)[1:] for r in got} == expected


def made_recalculations(root, folder):
    """The tables of ``root`` with made-up recalculations between its grade submissions: two of
    each graded course, and some whose body is unusable."""
    for name in ("course_selection", "score_record"):
        os.symlink(f"{root}/{name}.parquet", f"{folder}/{name}.parquet")
    con = duckdb.connect()
    con.execute(f"""COPY (
        WITH log AS (SELECT * REPLACE (seq * 3 AS seq) FROM '{root}/api_requests.parquet'),
        graded AS (SELECT * FROM log WHERE path = '/api/teacher/grades')
        SELECT * FROM log UNION ALL
        SELECT DISTINCT seq + k, received_at, user_id, method, '/api/teacher/calculate-grades',
               CASE WHEN seq % 7 = 0 THEN '[' || body || ']' ELSE body END
        FROM graded, (VALUES (-1), (-401)) AS shift(k) WHERE seq % 2 = 0
        ) TO '{folder}/api_requests.parquet'""")
    return folder


@pytest.mark.parametrize("scale", SCALES)
def test_teaching_requests(spark, scale):
    root = data_dir(scale)
    offerings = {tuple(r) for r in q(root, "SELECT semester, course_id, staff_id "
                                           "FROM class_offering")}
    assign = [(s, b) for s, _, b, _ in requests(root, "POST", "/api/admin/assign-course")]
    expected = M.assign_teaching(assign, offerings, ids(root, "SELECT staff_id FROM teacher"),
                                 ids(root, "SELECT course_id FROM course"),
                                 ids(root, "SELECT semester_id FROM semester"))
    got = {r.seq: r.outcome
           for r in changes.assign_teaching(spark, root, out=out_dir()).collect()}
    assert got == expected

    counts = {(r[0], r[1], r[2]): r[3] for r in q(
        root, "SELECT semester, course_id, staff_id, count(DISTINCT id) FROM course_selection "
              "GROUP BY ALL")}
    remove = [(s, b) for s, _, b, _ in requests(root, "DELETE", "/api/admin/remove-course")]
    expected = M.remove_teaching(remove, offerings, counts)
    got = {r.seq: (r.outcome, r.enrolment_count)
           for r in changes.remove_teaching(spark, root, out=out_dir()).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_semester_and_course_requests(spark, scale):
    root = data_dir(scale)
    sems = ids(root, "SELECT semester_id FROM semester")
    create = [(s, b) for s, _, b, _ in requests(root, "POST", "/api/admin/semesters")]
    got = {r.seq: r.outcome
           for r in changes.create_semesters(spark, root, out=out_dir()).collect()}
    assert got == M.create_semesters(create, sems)

    add = [(s, b) for s, _, b, _ in requests(root, "POST", "/api/admin/courses")]
    expected = M.add_courses(add, ids(root, "SELECT course_id FROM course"),
                             ids(root, "SELECT dept_id FROM department"))
    got = {r.seq: (r.outcome, r.credit, r.credit_hours)
           for r in changes.add_courses(spark, root, out=out_dir()).collect()}
    assert got == expected

    delete = [(s, p) for s, _, _, p in requests(root, "DELETE", "/api/admin/courses/", True)]
    expected = M.delete_courses(delete, ids(root, "SELECT course_id FROM course"),
                                ids(root, "SELECT course_id FROM class_offering"),
                                ids(root, "SELECT course_id FROM course_selection"))
    got = {r.seq: r.outcome
           for r in changes.delete_courses(spark, root, out=out_dir()).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_account_requests(spark, scale):
    root = data_dir(scale)
    create = [(s, b) for s, _, b, _ in requests(root, "POST", "/api/admin/users")]
    expected = M.create_users(
        create, q(root, "SELECT max(user_id) FROM login_info")[0][0],
        ids(root, "SELECT username FROM login_info"),
        set(q(root, "SELECT 'student', student_id FROM student "
                    "UNION SELECT 'teacher', staff_id FROM teacher")),
        ids(root, "SELECT dept_id FROM department"))
    got = {r.seq: (r.outcome, r.user_id, r.role_id)
           for r in changes.create_users(spark, root, out=out_dir()).collect()}
    assert got == expected

    delete = [(s, p) for s, _, _, p in requests(root, "DELETE", "/api/admin/users/", True)]
    accounts = dict(q(root, "SELECT DISTINCT user_id, role FROM login_info"))
    expected = M.delete_users(
        delete, accounts,
        ids(root, "SELECT s.user_id FROM student s JOIN course_selection c "
                  "ON c.student_id = s.student_id"),
        ids(root, "SELECT t.user_id FROM teacher t JOIN class_offering o "
                  "ON o.staff_id = t.staff_id"),
        ids(root, "SELECT user_id FROM user_activity_log"),
        ids(root, "SELECT t.user_id FROM teacher t JOIN course_selection c "
                  "ON c.staff_id = t.staff_id"))
    got = {r.seq: r.outcome
           for r in changes.delete_users(spark, root, out=out_dir()).collect()}
    assert got == expected


def test_set_current_semester(spark):
    root = data_dir("sf0.01")
    reqs = [(s, b) for s, _, b, _ in requests(root, "PUT", "/api/admin/semesters/current")]
    sems = ids(root, "SELECT semester_id FROM semester")
    winner = None
    for seq, body in sorted(reqs):
        o = M._obj(body)
        s = M._text(o.get("semester")) if o else None
        if o is not None and not M._empty(s) and s in sems:
            winner = s
    got = {r.semester_id: r.is_current
           for r in changes.set_current_semester(spark, root, out=out_dir()).collect()}
    if winner is None:
        expected = dict(q(root, "SELECT semester_id, is_current FROM semester"))
    else:
        expected = {s: s == winner for s in sems}
    assert got == expected


def test_enrolment_funnel_counts_decisions(spark):
    from collections import Counter

    root = data_dir("sf0.01")
    enr = q(root, "SELECT DISTINCT id, student_id, semester, course_id FROM course_selection")
    refs = [ids(root, f"SELECT {c} FROM {t}") for c, t in [
        ("student_id", "student"), ("semester_id", "semester"), ("course_id", "course"),
        ("staff_id", "teacher")]]
    reqs = requests(root, "POST", "/api/course-selection")
    enrol = [(s, r, "enrol", b) for s, r, b, _ in reqs]
    decided = M.enrol_and_withdraw(enrol, enr, *refs, set(), set())
    expected = Counter()
    for s, _, b, _ in reqs:
        f = M.parse(b, ["semester", "course_id"]) or {}
        if f.get("course_id") is not None and f.get("semester") is not None:
            expected[(f["course_id"], f["semester"], decided[s])] += 1
    got = Counter()
    for r in changes.enrolment_funnel(spark, root).collect():
        total = 0
        for o in ["accepted", "already_selected", "course_full", "invalid_reference",
                  "window_closed", "bad_request"]:
            if r[o]:
                got[(r.course_id, r.semester, o)] = r[o]
            total += r[o]
        assert total == r.requests
    assert got == expected

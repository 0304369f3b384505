"""Request parsing, score cleaning, quality checks, the snapshot loader and JSON export against
brute-force Python over the same rows."""

import json
import math
import os
import re
import tempfile
from collections import Counter

import pytest
import sequential as M
from conftest import data_dir
from test_request_batches import q

from campusflow.operators import quality
from campusflow.plans import reports
from campusflow.sources.schemas import DOMAINS, KEYS, LENGTHS, REFERENCES, REQUIRED, SCORE_COLUMNS

SCALES = ["sf0.01", "odd"]


def grade_elements(root):
    rows = q(root, "SELECT DISTINCT seq, body FROM api_requests "
                   "WHERE method = 'POST' AND path = '/api/teacher/grades'")
    out = {}
    for seq, body in rows:
        o = M._obj(body)
        if o is None or not isinstance(o.get("grades"), list):
            continue
        for pos, g in enumerate(o["grades"]):
            is_obj = isinstance(g, dict)
            out[(seq, pos)] = (
                M._text(o.get("course_id")), M._text(o.get("semester")),
                M._text(g.get("student_id")) if is_obj else None,
                M._text(g.get("usual_score")) if is_obj else None,
                M._text(g.get("final_score")) if is_obj else None,
                is_obj and "usual_score" in g, is_obj and "final_score" in g)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_grade_submissions(spark, scale):
    root = data_dir(scale)
    got = {(r.seq, r.position): tuple(r)[2:]
           for r in reports.flatten_grade_submissions(spark, root).collect()}
    assert got == grade_elements(root)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_api_requests(spark, scale):
    root = data_dir(scale)
    routes = {("POST", "/api/login"): "login", ("POST", "/api/course-selection"): "enrol",
              ("DELETE", "/api/course-withdrawal"): "withdraw",
              ("POST", "/api/teacher/grades"): "grades",
              ("POST", "/api/teacher/calculate-grades"): "calculate",
              ("POST", "/api/admin/assign-course"): "assign",
              ("DELETE", "/api/admin/remove-course"): "remove",
              ("POST", "/api/admin/semesters"): "create_semester",
              ("PUT", "/api/admin/semesters/current"): "set_current",
              ("POST", "/api/admin/courses"): "add_course",
              ("POST", "/api/admin/users"): "create_user"}
    expected = {}
    for seq, method, path, body in q(root, "SELECT DISTINCT seq, method, path, body "
                                           "FROM api_requests"):
        kind = routes.get((method, path), "other")
        if kind == "other" and method == "DELETE" and re.match(r"^/api/admin/courses/.+$", path):
            kind = "delete_course"
        elif kind == "other" and method == "DELETE" and re.match(r"^/api/admin/users/.+$", path):
            kind = "delete_user"
        o = M._obj(body)
        f = {k: (M._text(o.get(k)) if o is not None else None)
             for k in ("student_id", "semester", "course_id", "staff_id")}
        if kind == "delete_course":
            f["course_id"] = path[len("/api/admin/courses/"):]
        target = None
        if kind == "delete_user":
            tail = path[len("/api/admin/users/"):]
            target = int(tail) if re.fullmatch(r"\s*[+-]?\d+\s*", tail) else None
        count = (len(o["grades"]) if kind == "grades" and o is not None
                 and isinstance(o.get("grades"), list) else None)
        expected[seq] = (kind, o is not None, f["student_id"], f["semester"], f["course_id"],
                         f["staff_id"], target, count)
    got = {r.seq: (r.kind, r.body_ok, r.student_id, r.semester, r.course_id, r.staff_id,
                   r.target_user_id, r.grade_count)
           for r in reports.ingest_api_requests(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_clamp_scores(spark, scale):
    root = data_dir(scale)
    elements = grade_elements(root)
    enr = {}
    for eid, st, co, se in q(root, "SELECT DISTINCT id, student_id, course_id, semester "
                                   "FROM course_selection"):
        enr[(st, co, se)] = min(eid, enr.get((st, co, se), eid))
    latest = {}
    for sid, cid, u, f in q(root, "SELECT id, course_selection_id, usual_score, final_score "
                                  "FROM score_record ORDER BY id"):
        latest[cid] = (u, f)

    def clean(raw, prev):
        if raw is None or raw.strip() == "":
            return None
        if M.number_ok(raw) or (re.match(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$",
                                         raw) and math.isfinite(float(raw))):
            return min(100.0, max(0.0, float(raw)))
        return float(prev) if prev is not None else None

    expected = {}
    for (seq, pos), (co, se, st, u, f, _, _) in elements.items():
        prev = latest.get(enr.get((st, co, se)), (None, None))
        expected[(seq, pos)] = (st, clean(u, prev[0]), clean(f, prev[1]))
    got = {(r.seq, r.position): (r.student_id, r.usual_clean, r.final_clean)
           for r in reports.clamp_scores(spark, root).collect()}
    assert got == expected


def table_rows(root, name):
    con_rows = q(root, f"SELECT DISTINCT * FROM {name}")
    cols = [r[0] for r in q(root, f"DESCRIBE {name}")]
    return cols, con_rows


@pytest.mark.parametrize("scale", SCALES)
def test_check_columns(spark, scale):
    root = data_dir(scale)
    expected = Counter()
    for name in quality.COLUMN_CHECK_TABLES:
        cols, rows = table_rows(root, name)
        for row in rows:
            v = dict(zip(cols, row))
            key = None if row[0] is None else str(row[0])
            for c in REQUIRED.get(name, []):
                if v[c] is None:
                    expected[(name, key, c, "not_null")] += 1
            for c, domain in DOMAINS.get(name, {}).items():
                if v[c] is not None and v[c] not in domain:
                    expected[(name, key, c, "domain")] += 1
            for c in cols:
                if c in LENGTHS and isinstance(v[c], str) and len(v[c]) > LENGTHS[c]:
                    expected[(name, key, c, "length")] += 1
            for c in SCORE_COLUMNS.get(name, []):
                if v[c] is not None and not (0 <= v[c] <= 100):
                    expected[(name, key, c, "range")] += 1
    got = Counter(tuple(r) for r in reports.check_columns(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_check_keys_and_references(spark, scale):
    root = data_dir(scale)
    expected = {}
    for name in quality.KEY_CHECK_TABLES:
        cols, rows = table_rows(root, name)
        for key in KEYS[name]:
            names = [k[len("lower("):-1] if k.startswith("lower(") else k for k in key]
            groups = Counter()
            for row in rows:
                v = dict(zip(cols, row))
                parts = [v[n].lower() if k.startswith("lower(") and v[n] is not None else v[n]
                         for k, n in zip(key, names)]
                if any(p is None for p in parts):
                    continue
                groups["|".join(str(p) for p in parts)] += 1
            for value, n in groups.items():
                if n > 1:
                    expected[(name, ",".join(names), value)] = n
    got = {(r.table, r.key_columns, r.key_value): r.rows
           for r in reports.check_keys(spark, root).collect()}
    assert got == expected

    expected = Counter()
    for child, column, parent, parent_column in REFERENCES:
        parents = {r[0] for r in q(root, f"SELECT {parent_column} FROM {parent}")}
        cols, rows = table_rows(root, child)
        for row in rows:
            v = dict(zip(cols, row))
            if v[column] is not None and v[column] not in parents:
                expected[(child, None if row[0] is None else str(row[0]), column,
                          str(v[column]))] += 1
    got = Counter(tuple(r) for r in reports.check_references(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_counts(spark, scale):
    root = data_dir(scale)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.table: tuple(r)[1:]
           for r in reports.load_registrar_snapshot(spark, root, out=out).collect()}
    for name, (read, distinct, quarantined, written) in got.items():
        cols, rows = table_rows(root, name)
        assert read == q(root, f"SELECT count(*) FROM {name}")[0][0]
        assert distinct == len(rows)
        bad = 0
        for row in rows:
            v = dict(zip(cols, row))
            if any(v[c] is None for c in REQUIRED.get(name, [])) or any(
                    v[c] not in d for c, d in DOMAINS.get(name, {}).items()):
                bad += 1
        assert quarantined == bad and written == distinct - bad
    clean = spark.read.parquet(f"{out}/clean/course_selection")
    assert "semester" in clean.columns and clean.count() == got["course_selection"][3]


def test_export_student_reports_round_trip(spark):
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reports_df = reports.export_student_reports(spark, root, out=out)
    lines = []
    for name in sorted(os.listdir(f"{out}/json")):
        if name.endswith(".json"):
            with open(f"{out}/json/{name}") as fh:
                lines += [json.loads(line) for line in fh]
    assert len(lines) == reports_df.count() == len({d["student_id"] for d in lines})
    assert all("semester_statistics" in d and "gpa" in d for d in lines)
    assert any(d["semester_statistics"] == [] for d in lines) or all(
        d["semester_statistics"] for d in lines)
    stats = {(r.student_id, r.semester): tuple(r)[2:]
             for r in reports.student_semester_statistics(spark, root).collect()}
    for d in lines:
        for s in d["semester_statistics"]:
            key = (d["student_id"], s["semester"])
            if key in stats:
                assert stats[key][0] == s["course_count"]


def test_keys_of_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEY_ROWS", 10)
    rows = spark.range(205).selectExpr("cast(id % 200 as string) AS course_id", "id AS credit")
    found = quality.check_keys({"course": rows})
    assert found.rdd.getNumPartitions() == 21
    assert sorted((r.key_value, r.rows) for r in found.collect()) == [(str(i), 2) for i in range(5)]


def test_keys_of_small_tables_are_not_compared_in_one_task(spark):
    rows = spark.range(5).selectExpr("cast(id % 4 as string) AS course_id", "id AS credit")
    semesters = spark.range(3).selectExpr("cast(id as string) AS semester_id")
    found = quality.check_keys({"course": rows, "semester": semesters})
    assert found.rdd.getNumPartitions() == 4
    assert [(r.table, r.key_value, r.rows) for r in found.collect()] == [("course", "0", 2)]

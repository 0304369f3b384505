"""Streams end where their batch forms end, across several micro-batches and a restart.

The feed is split into several files; the stream first sees only part of them, stops, and is
started again on the same checkpoint after the rest arrive.
"""

import os
import shutil
import tempfile

import duckdb
import pytest
import sequential as M
from compare import compare
from conftest import data_dir
from test_request_batches import ids, q, requests

from campusflow.plans import streams
from campusflow.plans.reference_sql import reference_sql
from campusflow.sources.tables import Tables

PARTS = 4


def split_feed(root: str, table: str, order: str) -> tuple[str, list[str]]:
    """A folder with every table of ``root`` except ``table``, whose rows are written as
    PARTS files in ``order``; returns the folder and the part files (kept aside)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    aside = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(root):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            shutil.copy(os.path.join(root, name), folder)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{root}/{table}.parquet'").fetchone()[0]
    files = []
    for i in range(PARTS):
        path = os.path.join(aside, f"{table}-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{root}/{table}.parquet' ORDER BY {order} "
                    f"LIMIT {n // PARTS + 1} OFFSET {i * (n // PARTS + 1)}) TO '{path}' "
                    f"(FORMAT PARQUET)")
        files.append(path)
    return folder, files


def run_in_two_starts(job, spark, folder, files):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for f in files[: PARTS // 2]:
        shutil.copy(f, folder)
    job(spark, folder, out=out, max_files=1)
    for f in files[PARTS // 2:]:
        shutil.copy(f, folder)
    return job(spark, folder, out=out, max_files=1)


# Arrival orders: by seq, and newest first.
@pytest.mark.parametrize("scale, order", [("sf0.001", "seq"), ("odd", "seq DESC")])
def test_enrolment_stream_restart(spark, scale, order):
    root = data_dir(scale)
    folder, files = split_feed(root, "api_requests", order)
    result = run_in_two_starts(streams.enrolment_stream, spark, folder, files)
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
    rows = result.collect()
    assert len(rows) == len({r.seq for r in rows})
    assert {r.seq: r.outcome for r in rows} == expected


@pytest.mark.parametrize("scale, order", [("sf0.001", "seq"), ("odd", "seq DESC")])
def test_grade_stream_restart(spark, scale, order):
    root = data_dir(scale)
    folder, files = split_feed(root, "api_requests", order)
    result = run_in_two_starts(streams.grade_stream, spark, folder, files)
    subs = [(s, b) for s, _, b, _ in requests(root, "POST", "/api/teacher/grades")]
    enr = q(root, "SELECT DISTINCT id, student_id, course_id, semester FROM course_selection")
    scores = {r[0]: list(r[1:]) for r in q(root, "SELECT id, course_selection_id, usual_score, "
                                                 "final_score, total_score FROM score_record")}
    scores, touched, _ = M.apply_grades(subs, enr, scores)
    expected = {}
    for sid in sorted(scores):
        if scores[sid][0] in touched:
            expected[scores[sid][0]] = tuple(scores[sid][1:])
    got = {r.course_selection_id: (r.usual_score, r.final_score, r.total_score)
           for r in result.collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_activity_streams_restart(spark, scale):
    root = data_dir(scale)
    folder, files = split_feed(root, "user_activity_log", "received_at, log_id")
    logged = run_in_two_starts(streams.activity_log_stream, spark, folder, files)
    expected = q(root, "SELECT DISTINCT a.log_id, a.user_id, a.action, "
                       "COALESCE(a.action_time, a.received_at), a.ip_address "
                       "FROM user_activity_log a WHERE a.user_id IN (SELECT user_id FROM login_info)")
    got = [tuple(r) for r in logged.collect()]
    assert len(got) == len({r[0] for r in got})
    assert sorted(r[0] for r in got) == sorted(r[0] for r in expected)

    folder, files = split_feed(root, "user_activity_log", "received_at, log_id")
    counts = run_in_two_starts(streams.activity_hourly_counts, spark, folder, files)
    sql = reference_sql()["activity_hourly_counts"]
    assert compare(counts, sql, root) == ""


def test_feeds_stored_as_folders(spark, tmp_path):
    """A table of several files is a folder named like a table of one file."""
    root = data_dir("sf0.001")
    spark.read.parquet(f"{root}/user_activity_log.parquet").repartition(3).write.parquet(
        str(tmp_path / "user_activity_log.parquet"))
    counts = streams.activity_hourly_counts(spark, str(tmp_path))
    assert compare(counts, reference_sql()["activity_hourly_counts"], root) == ""


def test_hourly_counts_of_an_empty_feed(spark, tmp_path):
    assert streams.activity_hourly_counts(spark, str(tmp_path)).isEmpty()


def test_activity_log_keeps_late_rows(spark, tmp_path):
    """Files that arrive newest first lose nothing."""
    from campusflow.streaming.activity import activity_log_stream

    t = Tables(spark, data_dir("odd"))
    log = t.user_activity_log
    cuts = log.approxQuantile("log_id", [0.0, 0.5, 1.0], 0.01)
    feed = tmp_path / "feed"
    for part, rows in enumerate([log.where(log.log_id > cuts[1]), log.where(log.log_id <= cuts[1])]):
        rows.coalesce(1).write.parquet(str(tmp_path / f"part{part}"))
        source = next((tmp_path / f"part{part}").glob("part-*.parquet"))
        feed.mkdir(exist_ok=True)
        (feed / f"user_activity_log-{part}.parquet").write_bytes(source.read_bytes())
    stored = activity_log_stream(spark, str(feed), t.login_info, str(tmp_path / "out"), 1)
    expected = log.join(t.login_info, "user_id", "left_semi").select("log_id").distinct()
    assert stored.count() == expected.count()


def test_copies_that_arrive_later_are_known(spark, tmp_path, monkeypatch):
    """Made-up actions: a copy in a later file, and a day that several tasks write."""
    from campusflow.streaming import activity

    monkeypatch.setattr(activity, "DAY_ROWS", 10)
    # Tasks this small would be merged.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    feed = tmp_path / "feed"
    feed.mkdir()
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    for part in range(3):
        rows = spark.range(40 * part, 40 * part + 60).selectExpr(
            "id log_id", "id % 3 user_id", "'look' action",
            "timestamp'2026-01-05 10:00:00' action_time", "cast(null as string) ip_address",
            "timestamp'2026-01-05 10:00:01' received_at")
        rows.coalesce(1).write.parquet(str(tmp_path / f"part{part}"))
        source = next((tmp_path / f"part{part}").glob("part-*.parquet"))
        (feed / f"user_activity_log-{part}.parquet").write_bytes(source.read_bytes())
        found = activity.activity_log_stream(spark, str(feed), users, str(tmp_path / "out"), 1)
    assert sorted(r.log_id for r in found.collect()) == [i for i in range(140) if i % 3]
    unknown = spark.read.parquet(str(tmp_path / "out" / "unknown_users"))
    assert sorted(r.log_id for r in unknown.collect()) == list(range(0, 140, 3))
    written = list((tmp_path / "out" / "activity").glob("day=*/batch_id=0/part-*"))
    assert len(written) > 1
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_first_batch_is_not_compared_with_stored_rows(spark, tmp_path, monkeypatch):
    """Made-up actions: copies, an unknown user and missing values, all in one file."""
    from datetime import datetime

    from campusflow.sources.schemas import SCHEMAS
    from campusflow.streaming import activity

    at = datetime(2026, 1, 5, 10)
    rows = [(1, 1, "look", None, None, at)] * 2 + [
        (2, 3, "look", at, None, at), (3, None, "look", at, None, at), (4, 1, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMAS["user_activity_log"]).coalesce(1).write.parquet(
        str(tmp_path / "user_activity_log.parquet"))
    read = []
    stored = activity.read_stored
    monkeypatch.setattr(activity, "read_stored", lambda spark, path, schema: read.append(path)
                        or stored(spark, path, schema))
    out = str(tmp_path / "out")
    users = spark.createDataFrame([(1,)], "user_id long")
    found = activity.activity_log_stream(spark, str(tmp_path), users, out)
    assert [tuple(r) for r in found.collect()] == [(1, 1, "look", at, None)]
    assert {r.log_id for r in spark.read.parquet(f"{out}/unknown_users").collect()} == {2, 3}
    assert read == [f"{out}/activity"]


def test_score_log_holds_only_what_was_written(spark, tmp_path):
    """Made-up submissions: the second file holds an older one, a copy and an unknown student."""
    from decimal import Decimal

    from campusflow.sources.schemas import SCHEMAS
    from campusflow.streaming.grades import ScoreStore, grade_stream

    selection = spark.range(100).selectExpr(
        "id", "concat('S', id) student_id", "'2026-2027-1' semester", "'C1' course_id",
        "'T1' staff_id")
    scores = spark.range(50).selectExpr(
        "id + 1000 id", "id course_selection_id", "cast(50 as decimal(5,2)) usual_score",
        "cast(50 as decimal(5,2)) final_score", "cast(50 as decimal(5,2)) total_score",
        "cast(null as timestamp_ntz) updated_at")
    (tmp_path / "feed").mkdir()

    def submit(part, *rows):
        bodies = [(seq, f'{{"course_id": "C1", "semester": "2026-2027-1", "grades": [{{'
                        f'"student_id": "{who}", "usual_score": {usual}, "final_score": {final}}}]}}')
                  for seq, who, usual, final in rows]
        spark.createDataFrame(bodies, "seq long, body string").selectExpr(
            "seq", "timestamp'2026-12-01 10:00:00' received_at", "1L user_id", "'POST' method",
            "'/api/teacher/grades' path", "body").select(*SCHEMAS["api_requests"].fieldNames()) \
            .coalesce(1).write.parquet(str(tmp_path / part))
        source = next((tmp_path / part).glob("part-*.parquet"))
        (tmp_path / "feed" / f"api_requests-{part}.parquet").write_bytes(source.read_bytes())

    def run(out, share):
        rows = grade_stream(spark, str(tmp_path / "feed"), selection, scores, str(tmp_path / out),
                            merge_share=share).collect()
        return {r[0]: tuple(None if x is None else int(x) for x in r[1:]) for r in rows}

    submit("a", (5, "S1", 90, "null"), (6, "S70", 80, 80))
    for out, share in (("log", 1), ("merged", 0)):
        assert run(out, share) == {1: (90, None, 50), 70: (80, 80, 80)}
    submit("b", (2, "S1", 60, 70), (6, "S70", 80, 80), (7, "nobody", 1, 1), (8, "S71", 10, 20))
    for out, share in (("log", 1), ("merged", 0)):
        assert run(out, share) == {1: (90, None, 66), 70: (80, 80, 80), 71: (10, 20, 16)}
        table = ScoreStore(spark, scores, str(tmp_path / out)).rows().collect()
        assert sorted(r.id for r in table) == list(range(1000, 1052))
        assert sum(r.total_score != Decimal(50) for r in table) == 3
    log = spark.read.parquet(str(tmp_path / "log" / "score_log"))
    assert log.count() == 5 and not (tmp_path / "log" / "score_record").exists()

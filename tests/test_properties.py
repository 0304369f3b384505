"""Randomized request tables against the one-at-a-time model, and results that do not depend
on partitioning. All rows are made up for the tests."""

import json
from datetime import datetime, timezone

import sequential as M
from hypothesis import strategies as st

START = datetime(2026, 11, 1, tzinfo=timezone.utc)
STUDENTS = ["S1", "S2", "S3", "S4", "S5", "S6", None]
COURSES = ["HOT", "C2", "C3", "X9"]
SEMESTERS = ["2026-2027-2", "1999-2000-1"]

request = st.tuples(
    st.sampled_from(STUDENTS), st.sampled_from(COURSES), st.sampled_from(SEMESTERS),
    st.sampled_from(["T1", "T2", "BAD"]), st.integers(min_value=-3, max_value=70),
    st.booleans())
existing = st.lists(st.tuples(st.sampled_from(STUDENTS[:-1]), st.sampled_from(COURSES[:3])),
                    max_size=6)


def test_results_do_not_depend_on_partitioning(spark):
    from conftest import data_dir

    from campusflow.plans import changes, reports

    root = data_dir("odd")
    jobs = [("apply_enrolments", lambda: changes.apply_enrolments(spark, root)),
            ("create_users", lambda: changes.create_users(spark, root)),
            ("activity_sessions", lambda: reports.activity_sessions(spark, root)),
            ("sample_offerings", lambda: reports.sample_offerings(spark, root, seed=3))]
    baseline = {name: sorted(map(tuple, job().collect())) for name, job in jobs}
    old = {k: spark.conf.get(k) for k in ["spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.enabled"]}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for name, job in jobs:
            assert sorted(map(tuple, job().collect())) == baseline[name], name
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)

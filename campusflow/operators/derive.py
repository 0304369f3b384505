"""Seed-data generators: tables derived from other tables with repeatable pseudo-randomness.

Random draws are hashes of the row key and a seed, so results do not depend on partitioning or
task order and a rerun with the same seed gives the same rows.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.merge import assign_ids
from campusflow.operators.records import enrolments

# Range of the seeded draws: non-negative values below 2**31.
HASH_RANGE = 1 << 31


def draw(seed: int, *parts) -> Column:
    """A repeatable non-negative pseudo-random long from the seed and the given columns."""
    cols = [F.lit(seed), *[F.col(p) if isinstance(p, str) else p for p in parts]]
    return F.pmod(F.xxhash64(*cols), F.lit(HASH_RANGE))


def uniform(seed: int, lo: int, hi: int, *parts) -> Column:
    """A repeatable integer in lo..hi from the seed and the given columns."""
    return F.lit(lo) + F.pmod(draw(seed, *parts), F.lit(hi - lo + 1))


def sample_offerings(student: DataFrame, class_offering: DataFrame, semester: str, seed: int,
                     lo: int = 3, hi: int = 5) -> DataFrame:
    """For each active student, min(k, courses offered) distinct courses offered in
    ``semester`` (k uniform in lo..hi), each with one of the teachers offering it then.

    The offered courses are numbered 1..n in a seeded random order; a student takes the k
    consecutive positions (cyclically) from a seeded random start, which are distinct by
    construction. Students and positions meet in an equi-join on the position, so no
    student-by-course product is ever built.
    """
    offered = (class_offering.where(F.col("semester") == F.lit(semester))
               .groupBy("course_id")
               .agg(F.array_sort(F.collect_set("staff_id")).alias("teachers")))
    numbered = assign_ids(offered.withColumn("_h", draw(seed, "course_id")), "_h", 0, "pos",
                          tiebreak=["course_id"]).drop("_h")
    n = numbered.count()
    if n == 0:
        return student.sparkSession.createDataFrame(
            [], "student_id string, semester string, course_id string, staff_id string")
    k = F.least(uniform(seed, lo, hi, "student_id", F.lit("k")), F.lit(n))
    start = F.pmod(draw(seed, "student_id", F.lit("start")), F.lit(n))
    picks = (student.where(F.col("status") == "active").select("student_id").distinct()
             .withColumn("pos", F.explode(F.transform(
                 F.sequence(F.lit(0), k - 1), lambda i: F.pmod(start + i, F.lit(n)) + 1))))
    chosen = picks.join(numbered, "pos")
    teacher = F.element_at("teachers", (F.pmod(draw(seed, "student_id", "course_id"),
                                               F.size("teachers")) + 1).cast("int"))
    return chosen.select("student_id", F.lit(semester).alias("semester"), "course_id",
                         teacher.alias("staff_id"))


# Kinds of assessment: (items lo, items hi, days between items, score lo, score hi).
ASSESSMENTS = {"homework": (2, 4, 14, 70, 100), "quiz": (1, 3, 21, 60, 98)}
JITTER_DAYS = 5


def expand_assessments(course_selection: DataFrame, semester: str, start: datetime,
                       seed: int) -> DataFrame:
    """Homework and quiz items for every enrolment of ``semester``: numbered 1..n, item i at
    ``start`` + step*(i-1) days plus 0..5 days of jitter, with a score in the kind's range (two
    decimals)."""
    enr = enrolments(course_selection, ["semester"]).where(F.col("semester") == F.lit(semester)) \
        .select(F.col("id").alias("course_selection_id")).distinct()
    begin = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    parts = []
    for kind, (n_lo, n_hi, step, s_lo, s_hi) in ASSESSMENTS.items():
        count = uniform(seed, n_lo, n_hi, "course_selection_id", F.lit(kind))
        items = enr.withColumn("number", F.explode(F.sequence(F.lit(1), count)))
        jitter = uniform(seed, 0, JITTER_DAYS, "course_selection_id", F.lit(kind), "number")
        days = (F.col("number") - 1) * step + jitter
        cents = uniform(seed, s_lo * 100, s_hi * 100, "course_selection_id", F.lit(kind),
                        "number", F.lit("score"))
        parts.append(items.select(
            "course_selection_id", F.lit(kind).alias("kind"), F.col("number").cast("int"),
            (begin + F.make_dt_interval(days.cast("int"))).alias("item_time"),
            (cents.cast("decimal(7,0)") / F.lit(Decimal(100))).cast("decimal(5,2)")
            .alias("score")))
    return parts[0].unionByName(parts[1])


def homework_rows(items: DataFrame, homework_log: DataFrame) -> DataFrame:
    """Homework items as homework_log rows with new ids above every existing id."""
    from campusflow.operators.merge import max_value

    hw = items.where(F.col("kind") == "homework")
    order = F.col("course_selection_id") * 16 + F.col("number")
    numbered = assign_ids(hw.withColumn("_o", order), "_o", max_value(homework_log, "id"), "id",
                          tiebreak=["course_selection_id", "number"])
    return numbered.select(
        "id", "course_selection_id",
        F.concat(F.lit("Homework "), F.col("number").cast("string")).alias("title"),
        F.lit(None).cast("string").alias("description"),
        F.col("item_time").alias("submit_time"), "score",
        F.lit(None).cast("string").alias("attachment_url"))


NEW_STUDENT_SEX = "M"
NEW_STUDENT_BIRTH = date(2000, 1, 1)
NEW_STUDENT_STATUS = "active"


def allocate_cohort(login_info: DataFrame, student: DataFrame, department: DataFrame
                    ) -> DataFrame:
    """Profiles for student accounts without one: serial ids 'N' + 7 digits and names
    'Student ' + at least 3 digits in user-id order, departments dealt round-robin over the
    departments that have students (sorted by id). Ids that name no department are ignored.

    The department list has one entry per department, a short fixed list, so it is fetched once
    and inlined as a literal array.
    """
    accounts = (login_info.where(F.col("role") == "student").select("user_id").distinct()
                .join(student.select("user_id"), "user_id", "left_anti"))
    depts = sorted(r[0] for r in department.join(student, "dept_id", "left_semi")
                   .select("dept_id").distinct().collect())
    numbered = assign_ids(accounts, "user_id", 0, "serial")
    if not depts:
        dept = F.lit(None).cast("string")
    else:
        dept = F.element_at(F.array(*[F.lit(d) for d in depts]),
                            (F.pmod(F.col("serial") - 1, F.lit(len(depts))) + 1).cast("int"))
    return numbered.select(
        "user_id",
        F.format_string("N%07d", F.col("serial")).alias("student_id"),
        F.format_string("Student %03d", F.col("serial")).alias("name"),
        dept.alias("dept_id"), F.lit(NEW_STUDENT_SEX).alias("sex"),
        F.lit(NEW_STUDENT_BIRTH).alias("date_of_birth"),
        F.lit(NEW_STUDENT_STATUS).alias("status"))

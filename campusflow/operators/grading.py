"""Score rows: grade points, total previews and audits, recomputation, display formatting and
cleaning of submitted values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.scores import (blend_total, grade_points, is_number_text)
from campusflow.functions.text import semester_of
from campusflow.operators.records import enrolments, filter_eq, with_scores

SCORES = ["usual_score", "final_score", "total_score"]


def score_points(score_record: DataFrame) -> DataFrame:
    """Every distinct score row's stored total with its grade points."""
    return (score_record.dropDuplicates(["id"])
            .select("id", "total_score", grade_points("total_score").alias("points")))


def preview_totals(course_selection: DataFrame, score_record: DataFrame) -> DataFrame:
    """Per enrolment: the stored total, else the 40/60 blend of both parts, else null."""
    rows = with_scores(enrolments(course_selection, []), score_record)
    return rows.select("id", F.coalesce("total_score", blend_total("usual_score", "final_score"))
                       .cast("decimal(5,2)").alias("preview_total"))


def stale_total_audit(score_record: DataFrame) -> DataFrame:
    """Score rows whose stored total disagrees with the blend of its parts ('mismatch') or is
    kept while a part is missing ('stale')."""
    expected = blend_total("usual_score", "final_score")
    both = F.col("usual_score").isNotNull() & F.col("final_score").isNotNull()
    t = F.col("total_score")
    issue = (F.when(both & (t.isNull() | (t != F.col("expected_total"))), F.lit("mismatch"))
             .when(~both & t.isNotNull(), F.lit("stale")))
    return (score_record.dropDuplicates(["id"])
            .withColumn("expected_total", expected)
            .withColumn("issue", issue)
            .where(F.col("issue").isNotNull())
            .select("id", "course_selection_id", *SCORES, "expected_total", "issue"))


def recalculate_totals(score_record: DataFrame, course_selection: DataFrame,
                       course_id: str | None = None,
                       semester: str | None = None) -> DataFrame:
    """The score table with every in-scope total recomputed, with no null guard.

    A row with a missing part gets a null total (a stale total is cleared). Without filters every
    row is in scope; with them, rows of enrolments outside the course/semester keep their totals.
    """
    recomputed = blend_total("usual_score", "final_score")
    if (course_id is None or course_id == "") and (semester is None or semester == ""):
        return score_record.withColumn("total_score", recomputed)
    scope = (filter_eq(enrolments(course_selection, ["course_id", "semester"]),
                       course_id=course_id, semester=semester)
             .select(F.col("id").alias("course_selection_id"))
             .withColumn("in_scope", F.lit(True)))
    return (score_record.join(scope, "course_selection_id", "left")
            .withColumn("total_score",
                        F.when(F.col("in_scope"), recomputed).otherwise(F.col("total_score")))
            .select(*score_record.columns))


def recalculated_roster(new_scores: DataFrame, course_selection: DataFrame,
                        student: DataFrame, course_id: str | None = None,
                        semester: str | None = None) -> DataFrame:
    """The graded roster in scope after recomputation: one row per score row whose enrolment
    and student exist."""
    enr = filter_eq(enrolments(course_selection, ["course_id", "semester", "student_id"]),
                    course_id=course_id, semester=semester)
    enr = enr.select(F.col("id").alias("course_selection_id"), "course_id", "semester",
                     "student_id")
    return (new_scores.join(enr, "course_selection_id")
            .join(student.select("student_id", "name"), "student_id")
            .select(F.col("id").alias("score_id"), "course_selection_id", "course_id",
                    "semester", "student_id", "name", *SCORES))


def format_report(course_selection: DataFrame, student: DataFrame, score_record: DataFrame,
                  course: DataFrame) -> DataFrame:
    """Display text for roster scores and semester averages.

    Parts and total show two decimals (half up) or 'N/A'; the average is the student's mean of
    non-null totals in that semester over course-matched enrolments, two decimals, '0.00' when
    there is none. The mean is an exact decimal quotient rounded once, straight to cents.
    """
    rows = with_scores(enrolments(course_selection, ["student_id", "semester", "course_id"]),
                       score_record)
    averages = (rows.join(course.select("course_id"), "course_id")
                .groupBy("student_id", "semester")
                .agg((F.sum("total_score") / F.count("total_score")).alias("avg_total")))
    roster = rows.join(student.select("student_id").distinct(), "student_id")

    def text(c):
        return F.coalesce(F.col(c).cast("decimal(5,2)").cast("string"), F.lit("N/A"))

    return (roster.join(averages, ["student_id", "semester"], "left")
            .select("id", text("usual_score").alias("usual_text"),
                    text("final_score").alias("final_text"),
                    text("total_score").alias("total_text"),
                    F.coalesce(F.col("avg_total").cast("decimal(5,2)").cast("string"),
                               F.lit("0.00")).alias("avg_text")))


def _digit(c) -> F.Column:
    last = F.substring(c, -1, 1)
    return F.when(last.rlike("^[0-9]$"), last.cast("int")).otherwise(F.lit(0))


# Range of the seeded uniform score rule, in whole points (two decimals are drawn).
UNIFORM_SCORES = (60, 95)


def fill_scores(course_selection: DataFrame, score_record: DataFrame, semester: str,
                rule: str = "digits", seed: int = 0,
                uniform: tuple[int, int] = UNIFORM_SCORES) -> DataFrame:
    """A deterministic score row for each ungraded enrolment of ``semester``.

    Rule ``digits``: with a and b the last digits of the student and course ids,
    usual = 70 + (a*b) mod 30 and final = 65 + (a*b) mod 35. Rule ``uniform``: each part drawn
    uniformly in ``uniform`` with two decimals, from a hash of the enrolment id and ``seed``,
    so reruns give the same scores. The total is the 40/60 blend either way.
    """
    ungraded = (enrolments(course_selection, ["student_id", "course_id", "semester"])
                .where(F.col("semester") == F.lit(semester))
                .join(score_record.select(F.col("course_selection_id").alias("id")), "id",
                      "left_anti"))
    if rule == "uniform":
        lo, hi = uniform
        span = (hi - lo) * 100 + 1

        def part(name: str):
            cents = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(name)), F.lit(span))
            return ((F.lit(lo * 100) + cents).cast("decimal(7,0)")
                    / F.lit(Decimal(100))).cast("decimal(5,2)")

        usual, final = part("usual"), part("final")
    elif rule == "digits":
        ab = _digit(F.col("student_id")) * _digit(F.col("course_id"))
        usual = (F.lit(70) + F.pmod(ab, F.lit(30))).cast("decimal(5,2)")
        final = (F.lit(65) + F.pmod(ab, F.lit(35))).cast("decimal(5,2)")
    else:
        raise ValueError(f"unknown score rule: {rule}")
    return (ungraded.select(F.col("id").alias("course_selection_id"),
                            usual.alias("usual_score"), final.alias("final_score"))
            .withColumn("total_score", blend_total("usual_score", "final_score")))


def homework_semesters(homework_log: DataFrame) -> DataFrame:
    """Every homework submission labelled with the semester of its submission date."""
    return (homework_log.dropDuplicates(["id"])
            .select("id", "submit_time", semester_of("submit_time").alias("semester")))


def clamp_scores(grades: DataFrame, course_selection: DataFrame,
                 score_record: DataFrame) -> DataFrame:
    """Lenient cleaning of submitted values, as the grading screen does it.

    ``grades`` holds flattened submissions (see ``flatten_grade_submissions``). Per part: a
    missing, null or empty value gives null; a finite number is clamped to 0..100; anything else
    keeps the previous value, from the score row of the matching enrolment (smallest enrolment id
    if several), or null.
    """
    enr = (enrolments(course_selection, ["student_id", "course_id", "semester"])
           .groupBy("student_id", "course_id", "semester")
           .agg(F.min("id").alias("enrolment_id")))
    previous = with_scores(enr.withColumnRenamed("enrolment_id", "id"), score_record).select(
        "student_id", "course_id", "semester",
        F.col("usual_score").alias("prev_usual"), F.col("final_score").alias("prev_final"))
    rows = grades.join(previous, ["student_id", "course_id", "semester"], "left")

    def clean(raw, prev):
        r = F.trim(F.col(raw))
        value = r.try_cast("double")
        return (F.when(F.col(raw).isNull() | (r == ""), F.lit(None).cast("double"))
                .when(is_number_text(F.col(raw)) & (F.abs(value) < float("inf")),
                      F.least(F.lit(100.0), F.greatest(F.lit(0.0), value)))
                .otherwise(F.col(prev).cast("double")))

    return rows.select("seq", "position", "student_id",
                       clean("usual_score_raw", "prev_usual").alias("usual_clean"),
                       clean("final_score_raw", "prev_final").alias("final_clean"))


def total_on_insert(scores: DataFrame) -> DataFrame:
    """New score rows as the insert trigger stores them: the 40/60 blend when both parts exist,
    otherwise the supplied total (normally null)."""
    return scores.withColumn("total_score", F.coalesce(blend_total("usual_score", "final_score"),
                                                       F.col("total_score")))


def total_on_update(scores: DataFrame, changes: DataFrame) -> DataFrame:
    """Score rows after ``changes`` (id, usual_score, final_score) as the update trigger stores
    them: changed rows take the new parts; their total becomes the blend when both parts exist,
    otherwise the old total stays."""
    c = changes.select("id", F.col("usual_score").alias("_u"), F.col("final_score").alias("_f"),
                       F.lit(True).alias("_c"))
    joined = scores.join(c, "id", "left")
    changed = F.coalesce(F.col("_c"), F.lit(False))
    new_values = {
        "usual_score": F.col("_u"),
        "final_score": F.col("_f"),
        "total_score": F.coalesce(blend_total("_u", "_f"), F.col("total_score")),
    }
    return joined.select(*[
        F.when(changed, new_values[x]).otherwise(F.col(x)).alias(x) if x in new_values
        else F.col(x) for x in scores.columns])

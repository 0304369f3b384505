"""Homework and quiz results: hand-in times against deadlines, coursework against usual scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.records import enrolments, latest_scores, with_scores


def homework_lateness(homework_log: DataFrame, homework_deadline: DataFrame,
                      course_selection: DataFrame, score_record: DataFrame) -> DataFrame:
    """Per course and semester: homework handed in, how much of it late, and the mean total of
    enrolments with late homework against those without.

    Homework without a submission time or a deadline is left out; handing in at the deadline is on
    time. Homework is counted per enrolment before it meets the enrolment and score tables. Shares
    and means are rounded half up to six decimals; a mean of no totals is null.
    """
    due = (homework_deadline.where(F.col("due_time").isNotNull())
           .select(F.col("homework_id").alias("id"), "due_time"))
    judged = (homework_log.where(F.col("submit_time").isNotNull())
              .select("id", "course_selection_id", "submit_time").join(due, "id")
              .groupBy(F.col("course_selection_id").alias("id"))
              .agg(F.count("*").alias("submissions"),
                   F.count_if(F.col("submit_time") > F.col("due_time")).alias("late")))
    rows = with_scores(enrolments(course_selection, ["course_id", "semester"]).join(judged, "id"),
                       score_record)

    def mean(condition):
        total = F.when(condition, F.col("total_score"))
        return (F.sum(total) / F.count(total)).cast("decimal(9,6)")

    def whole(column):
        return F.sum(column).cast("decimal(18,0)")

    return (rows.groupBy("course_id", "semester")
            .agg(F.sum("submissions").alias("submissions"), F.sum("late").alias("late"),
                 (whole("late") / whole("submissions")).cast("decimal(7,6)").alias("late_share"),
                 mean(F.col("late") > 0).alias("avg_total_late"),
                 mean(F.col("late") == 0).alias("avg_total_on_time"))
            .withColumn("total_effect", (F.col("avg_total_late") - F.col("avg_total_on_time"))
                        .cast("decimal(10,6)")))


def coursework_results(homework_log: DataFrame, quiz_log: DataFrame, course_selection: DataFrame,
                       score_record: DataFrame) -> DataFrame:
    """Per enrolment with homework or quizzes: how many of each, their mean scores, and the usual
    score that the teacher gave for coursework.

    Each log is reduced to one row per enrolment before they meet, so neither multiplies the
    other. Ungraded work counts but is left out of the mean; a mean of no scores is null.
    """
    def results(log: DataFrame, kind: str) -> DataFrame:
        score = F.sum("score") / F.count("score")
        return log.groupBy(F.col("course_selection_id").alias("id")).agg(
            F.count("*").alias(f"{kind}_count"), score.cast("decimal(9,6)").alias(f"{kind}_avg"))

    work = results(homework_log, "homework").join(results(quiz_log, "quiz"), "id", "full")
    usual = latest_scores(score_record).select(F.col("course_selection_id").alias("id"),
                                               "usual_score")
    return (enrolments(course_selection, ["student_id", "semester", "course_id"])
            .join(work, "id").join(usual, "id", "left")
            .select(F.col("id").alias("course_selection_id"), "student_id", "semester",
                    "course_id", F.coalesce("homework_count", F.lit(0)).alias("homework_count"),
                    "homework_avg", F.coalesce("quiz_count", F.lit(0)).alias("quiz_count"),
                    "quiz_avg", "usual_score"))

"""Loading a historical semester batch so that a rerun changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.scores import blend_total
from campusflow.operators.merge import assign_ids, first_per_key, max_value, upsert

OFFERING_KEY = ["semester", "course_id", "staff_id"]
ENROLMENT_KEY = ["student_id", "semester", "course_id"]
# Hashed order keys for numbering batch rows: non-negative values below 2**40.
HASH_RANGE = 1 << 40


def _hash_order(*cols: str):
    return F.pmod(F.xxhash64(*cols), F.lit(HASH_RANGE))


def backfill_semester(class_offering: DataFrame, course_selection: DataFrame,
                      score_record: DataFrame, offerings: DataFrame, enrolment_batch: DataFrame,
                      score_batch: DataFrame) -> dict[str, DataFrame]:
    """Upsert offerings, insert unseen enrolments, add scores only for those enrolments.

    ``offerings``: semester, course_id, staff_id, class_time (upsert on the key, updating
    class_time). ``enrolment_batch``: student_id, semester, course_id, staff_id; a batch row
    whose (student, semester, course) already exists is skipped, the others get new ids above
    every existing id (one per key). ``score_batch``: student_id, semester, course_id,
    usual_score, final_score (of several rows for one enrolment, that with the highest usual score,
    then final score); a score row is added only for an enrolment inserted now, with the
    stored 40/60 total. Existing score rows are never touched, so running the same batch again
    inserts and updates nothing.

    Returns the new tables under their names and ``offering_changes`` (one row per batch
    offering key: inserted, updated or unchanged); see ``backfill_report``.
    """
    off_batch = offerings.withColumn("_order", _hash_order(*OFFERING_KEY))
    new_offerings, off_changes = upsert(class_offering, off_batch, OFFERING_KEY,
                                        ["class_time"], "_order")

    unseen = enrolment_batch.join(course_selection.select(*ENROLMENT_KEY).distinct(),
                                  ENROLMENT_KEY, "left_anti")
    unseen = first_per_key(unseen.withColumn("_order", _hash_order(*ENROLMENT_KEY, "staff_id")),
                           ENROLMENT_KEY, "_order")
    inserted = assign_ids(unseen, "_order", max_value(course_selection, "id"), "id",
                          tiebreak=ENROLMENT_KEY)
    inserted = inserted.select(*course_selection.columns)
    new_enrolments = course_selection.unionByName(inserted)

    scored = (score_batch.join(inserted.select(F.col("id").alias("course_selection_id"),
                                               *ENROLMENT_KEY), ENROLMENT_KEY)
              .groupBy("course_selection_id")
              .agg(F.max(F.struct("usual_score", "final_score")).alias("best"))
              .select("course_selection_id", "best.*"))
    new_scores = assign_ids(scored, "course_selection_id", max_value(score_record, "id"), "id")
    new_scores = new_scores.select(
        "id", "course_selection_id", F.col("usual_score").cast("decimal(5,2)"),
        F.col("final_score").cast("decimal(5,2)"),
        blend_total(F.col("usual_score").cast("decimal(5,2)"),
                    F.col("final_score").cast("decimal(5,2)")).alias("total_score"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    new_score_record = score_record.unionByName(new_scores.select(*score_record.columns))

    return {"class_offering": new_offerings, "course_selection": new_enrolments,
            "score_record": new_score_record, "offering_changes": off_changes}


def backfill_report(before: dict[str, DataFrame], after: dict[str, DataFrame],
                    offering_changes: DataFrame) -> DataFrame:
    """Per table: rows before and after, rows inserted and rows updated. Only offerings are
    ever updated (a changed class time); every other change is an insert."""
    spark = offering_changes.sparkSession
    updated = offering_changes.where(F.col("change") == "updated").count()
    rows = []
    for name in ["class_offering", "course_selection", "score_record"]:
        n_before, n_after = before[name].count(), after[name].count()
        rows.append((name, n_before, n_after - n_before,
                     updated if name == "class_offering" else 0, n_after))
    return spark.createDataFrame(rows, "table string, rows_before bigint, rows_inserted bigint, "
                                       "rows_updated bigint, rows_after bigint")

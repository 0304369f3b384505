"""Grade submissions arriving on a stream, ending where one batch of all of them ends.

Each micro-batch appends to a log the new score rows of the enrolments that it writes to, and no
others. Rows carry the place (seq, position) of their latest write, so files may arrive late, in any
order or twice. Once the log has grown to a share of the score table, both are merged into a new
table, so each row is rewritten only after many others have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import grades
from campusflow.operators.merge import max_value
from campusflow.sources.requests import distinct_requests, flatten_grade_submissions, request_kind
from campusflow.sources.schemas import SCHEMAS
from campusflow.sources.sinks import write_table
from campusflow.streaming.sources import (finish_run, last_run, read_stored, run_to_end,
                                          snapshot_path, stream_table)

# The share of the table's rows at which the log is merged into it.
MERGE_SHARE = 0.1
SCORE = SCHEMAS["score_record"].fieldNames()
PLACE = "struct<seq: bigint, position: int>"


class ScoreStore:
    """The score table that the stream keeps below ``out``: a merged table and a log of rows that
    were written after it. Until the first merge the table is the one given at the start."""

    def __init__(self, spark: SparkSession, start: DataFrame, out: str) -> None:
        self.spark, self.start, self.out = spark, start, out

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        """The merged table and the newest version of each row in the log."""
        merged = last_run(self.spark, self.out)
        table = (self.start if merged is None else self.spark.read.parquet(merged))
        if merged is None:
            table = table.select(*SCORE, *(F.lit(None).cast(PLACE).alias(c)
                                           for c in ("written", "blended")))
        log = read_stored(self.spark, f"{self.out}/score_log", f"{_ddl(table)}, run long")
        if merged is not None:
            log = log.where(F.col("run") > int(merged.rpartition("=")[2]))
        newest = log.groupBy("id").agg(F.max_by(F.struct(*table.columns), "run").alias("row"))
        return table, newest.select("row.*")

    def rows(self, of: DataFrame | None = None) -> DataFrame:
        """The current score rows with the places of their latest writes, or only those of the
        enrolments in ``of``."""
        table, log = self._parts()
        if of is not None:
            table, log = (part.join(of.select("course_selection_id"), "course_selection_id",
                                    "left_semi").select(*table.columns) for part in (table, log))
        return table.join(log.select("id"), "id", "left_anti").unionByName(log)

    def apply(self, writes: DataFrame) -> None:
        """Append the new score rows of the enrolments in ``writes`` to the log."""
        stored = self.rows(writes)
        earlier = stored.where(F.col("written").isNotNull()).select(
            "course_selection_id", "usual_score", "final_score",
            F.when(F.col("blended").isNotNull(), F.col("total_score")).alias("blend"),
            F.col("updated_at").alias("stamp"), "written", "blended")
        latest = grades.latest_writes(writes.unionByName(earlier))
        table, log = self._parts()
        greatest = max_value(table.select("id").union(log.select("id")), "id").first()[0]
        new = grades.apply_score_writes(stored.select(*SCORE), latest, id_base=greatest)
        write_table(new.join(latest.select("course_selection_id", "written", "blended"),
                             "course_selection_id").select(*stored.columns),
                    snapshot_path(self.out, "score_log"))

    def merge(self, share: float) -> None:
        """Write table and log as a new table if the log holds more than ``share`` of its rows."""
        table, log = self._parts()
        if log.count() > share * table.count():
            path = snapshot_path(self.out, "score_record")
            write_table(self.rows(), path)
            finish_run(self.spark, self.out, path)


def _ddl(table: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)


def grade_stream(spark: SparkSession, source_dir: str, course_selection: DataFrame,
                 score_record: DataFrame, out: str, max_files: int | None = None,
                 merge_share: float = MERGE_SHARE) -> DataFrame:
    """Run the stream to the end of its input; returns one row per enrolment written to over the
    stream, from its greatest-id score row: ``course_selection_id, usual_score, final_score,
    total_score``.

    ``ScoreStore(spark, score_record, out).rows()`` is the current score table. A later start on the
    same ``out`` takes the same tables, as they stood before the stream.
    """
    store = ScoreStore(spark, score_record, out)

    def apply(batch: DataFrame, batch_id: int) -> None:
        requests = distinct_requests(batch, ["grades"]).persist()
        flat = flatten_grade_submissions(requests).persist()
        writes = grades.score_writes(flat, grades.void_submissions(requests, flat),
                                     course_selection, requests).persist()
        if not writes.isEmpty():
            store.apply(writes)
        for part in (writes, flat, requests):
            part.unpersist()

    feed = stream_table(spark, source_dir, "api_requests", max_files)
    run_to_end(feed.where(request_kind() == "grades").writeStream.foreachBatch(apply)
               .option("checkpointLocation", f"{out}/_ck").trigger(availableNow=True).start())
    store.merge(merge_share)
    written = store.rows().where(F.col("written").isNotNull())
    return grades.touched_scores(written, written)

"""The user activity feed: ingestion into the activity table and hourly action counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.activity import event_time, utc_day, utc_hour
from campusflow.streaming.sources import read_stored, run_to_end, stream_table

ACTIVITY_COLUMNS = ["log_id", "user_id", "action", "action_time", "ip_address"]
STORED = ("log_id long, user_id long, action string, action_time timestamp, ip_address string, "
          "received_at timestamp, day date, batch_id long")
# Rows of one day that a task writes.
DAY_ROWS = 1_000_000


def _deliveries(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    """The feed with each re-delivered copy dropped (copies carry the same arrival time)."""
    return (stream_table(spark, source_dir, "user_activity_log", max_files)
            .dropDuplicates(["log_id"]))


def activity_log_stream(spark: SparkSession, source_dir: str, login_info: DataFrame, out: str,
                        max_files: int | None = None) -> DataFrame:
    """Append the feed to the activity table (partitioned by UTC day of the action time).

    Known users only, each log id once, a missing action time defaulted to the arrival time, no row
    dropped for lateness. Rows of unknown users go to ``<out>/unknown_users`` instead of failing the
    job. Copies of a row share its day, so new rows are compared with what is stored of their own
    days; the stream itself keeps no ids. Returns the activity table.
    """
    known = login_info.select("user_id").distinct().withColumn("known", F.lit(True))

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("action_time", event_time())
                .withColumn("day", utc_day(F.col("action_time")))
                .dropDuplicates(["log_id"]).join(known, "user_id", "left").persist())
        sizes = rows.groupBy("day").count().persist()
        days = [r.day for r in sizes.select("day").collect()]
        for name, wanted in (("activity", F.col("known").isNotNull()),
                             ("unknown_users", F.col("known").isNull())):
            new = rows.where(wanted)
            # Nothing is stored before the first batch.
            if batch_id > 0:
                # A batch that is repeated after a stop finds its own rows and writes them again.
                stored = read_stored(spark, f"{out}/{name}", STORED) \
                    .where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
                new = new.join(stored.select("day", "log_id"), ["day", "log_id"], "left_anti")
            # A day of many rows is written by several tasks.
            share = F.pmod(F.xxhash64("log_id"), F.ceil(F.col("count") / DAY_ROWS))
            (new.join(F.broadcast(sizes), "day").repartition("day", share)
             .select(*ACTIVITY_COLUMNS, "received_at", "day",
                     F.lit(batch_id).cast("long").alias("batch_id"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch_id").parquet(f"{out}/{name}"))
        sizes.unpersist()
        rows.unpersist()

    run_to_end(stream_table(spark, source_dir, "user_activity_log", max_files).writeStream
               .foreachBatch(append).option("checkpointLocation", f"{out}/_ck/activity")
               .trigger(availableNow=True).start())
    return read_stored(spark, f"{out}/activity", STORED).select(*ACTIVITY_COLUMNS)


def _versioned_sink(frame: DataFrame, out: str, name: str):
    """Write each micro-batch's updated windows to ``<out>/<name>/batch_id=<id>``; a batch
    replayed after a restart overwrites only its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .parquet(f"{out}/{name}/batch_id={batch_id}"))

    return (frame.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{out}/_ck/{name}").trigger(availableNow=True)
            .start())


def activity_hourly_counts(spark: SparkSession, source_dir: str, out: str,
                           max_files: int | None = None) -> DataFrame:
    """Hourly counts of actions (trimmed, lower-cased) by UTC hour of event time: distinct
    events and distinct users per window.

    Two native streaming aggregations in update mode over the de-duplicated feed: one counts
    events per window; the other first keeps each (window, action, user) once and then counts
    users. Neither aggregation evicts windows, so a late row updates its window however late it
    is; aggregation state is one row per window (hours x actions). Every micro-batch writes the
    new totals of the windows it touched; the answer per window is its newest total.
    """
    def rows() -> DataFrame:
        return (_deliveries(spark, source_dir, max_files)
                .select(utc_hour(event_time()).alias("window_start"),
                        F.lower(F.trim("action")).alias("action"), "user_id"))

    events = rows().groupBy("window_start", "action").agg(F.count("*").alias("events"))
    users = (rows().dropDuplicates(["window_start", "action", "user_id"])
             .groupBy("window_start", "action").agg(F.count("*").alias("users")))
    q1 = _versioned_sink(events, out, "events")
    q2 = _versioned_sink(users, out, "users")
    run_to_end(q1)
    run_to_end(q2)
    # A feed without files has written nothing.
    window = "window_start timestamp, action string, batch_id long"
    return current_hourly_counts(read_stored(spark, f"{out}/events/*", f"{window}, events long"),
                                 read_stored(spark, f"{out}/users/*", f"{window}, users long"))


def current_hourly_counts(events: DataFrame, users: DataFrame) -> DataFrame:
    """The newest totals per window from the per-batch updates."""
    def newest(df: DataFrame, column: str) -> DataFrame:
        return (df.groupBy("window_start", "action")
                .agg(F.max_by(column, "batch_id").alias(column)))

    return (newest(events, "events").join(newest(users, "users"), ["window_start", "action"])
            .select("window_start", "action", F.col("events").cast("bigint"),
                    F.col("users").cast("bigint")))

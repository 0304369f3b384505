"""User activity log: daily active users and sessions.

Re-deliveries of a log row are exact copies. The event time of a row is its action time, or its
arrival time when the action time is missing. Days and hours are UTC, computed from epoch
seconds so the session time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30 * 60
# Width of the time slices sessions are first cut in; a user's events are only ever sorted
# within one slice, so a very active account is split over many tasks.
SLICE_SECONDS = 86_400


def event_time(action_time: str = "action_time", received_at: str = "received_at") -> Column:
    return F.coalesce(F.col(action_time), F.col(received_at))


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


# Buckets of a day's sketch, as a power of two; 2^14 give about 0.8% standard error.
SKETCH_SIZE = 14


def active_users_daily_approx(activity: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per UTC day: an estimate of distinct active users and the exact number of distinct log
    ids.

    Rows are first reduced to one per (day, log id), which also drops re-delivered copies, and
    then sketched per day. Asking for the exact distinct count and the sketch in one aggregate
    would make Spark keep a sketch for every (day, log id) pair. The sketch lists the users of
    a quiet day one by one, so small counts come out right.
    """
    per_event = (activity.select("log_id", "user_id", utc_day(event_time()).alias("day"))
                 .where(F.col("day").isNotNull())
                 .groupBy("day", "log_id").agg(F.first("user_id").alias("user_id")))
    return per_event.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_size)).cast("double")
        .alias("active_users_estimate"), F.count("*").alias("events"))


def _join_close(rows: DataFrame, group: list[str], gap_seconds: int) -> DataFrame:
    """Joins the sessions of each group that are at most ``gap_seconds`` apart."""
    in_order = Window.partitionBy(*group).orderBy("session_start")
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order))
    return (rows.withColumn("_new", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)))
            .withColumn("_session", F.sum(F.col("_new").cast("int")).over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*group, "_session")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end"), F.sum("events").alias("events"))
            .drop("_session"))


def activity_sessions(activity: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                      slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Split each user's events into sessions; a gap of more than ``gap_seconds`` starts a new
    one (a gap of exactly ``gap_seconds`` stays in the session).

    Sessionising with one window per user would sort an account that holds a large share of
    all rows in a single task. Instead events are joined to sessions within (user, time slice)
    groups first, where copies of an event meet too. Only a session near the edge of its slice
    can go on in another one. Those of a user, at most two for each slice, are then put in order
    together and joined where an edge has cut them; all others stay in the group of their slice.
    Events without an account or any time are in no session.
    """
    def slice_of(time: str, later: int = 0) -> Column:
        return F.floor((F.unix_seconds(time) + later) / slice_seconds)

    in_slice = Window.partitionBy("user_id", "_slice").orderBy("session_start", "log_id")
    events = (activity.select("log_id", "user_id", event_time().alias("session_start"))
              .dropna(subset=["user_id", "session_start"])
              .withColumn("_slice", slice_of("session_start"))
              # Copies of an event share its rank.
              .withColumn("_copy", F.row_number().over(in_slice) > F.rank().over(in_slice))
              .where(~F.col("_copy"))
              .select("user_id", "_slice", "session_start",
                      F.col("session_start").alias("session_end"), F.lit(1).alias("events")))
    inside = ((slice_of("session_start", -gap_seconds) == F.col("_slice"))
              & (slice_of("session_end", gap_seconds) == F.col("_slice")))
    in_slices = (_join_close(events, ["user_id", "_slice"], gap_seconds)
                 .withColumn("_slice", F.when(inside, F.col("_slice"))))
    return (_join_close(in_slices, ["user_id", "_slice"], gap_seconds)
            .select("user_id", "session_start", "session_end",
                    F.col("events").cast("bigint")))

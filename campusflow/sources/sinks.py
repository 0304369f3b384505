"""Writing results: Parquet tables in fresh folders and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a new folder, optionally partitioned."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return a DataFrame over what was written.

    Later steps read the stored result instead of recomputing it, which also cuts the lineage:
    a lost executor re-reads files rather than replaying the whole plan.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, keeping null fields and empty arrays."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


# Tables in an order where every table comes after the tables it refers to.
LOAD_ORDER = ["department", "semester", "login_info", "student", "teacher", "course",
              "class_offering", "course_selection", "score_record", "homework_log",
              "user_activity_log", "api_requests"]


def bulk_load(tables: dict[str, DataFrame], target: str) -> list[str]:
    """Append rows to the tables below ``target``, parent tables first, enrolment-side facts
    partitioned by semester. Returns the table names in the order they were loaded."""
    from campusflow.sources.schemas import SEMESTER_PARTITIONED

    loaded = []
    for name in [n for n in LOAD_ORDER if n in tables] + [n for n in tables
                                                         if n not in LOAD_ORDER]:
        writer = tables[name].write.mode("append")
        if name in SEMESTER_PARTITIONED:
            writer = writer.partitionBy("semester")
        writer.parquet(f"{target.rstrip('/')}/{name}")
        loaded.append(name)
    return loaded

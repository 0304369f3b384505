"""Load the raw extracts into clean tables with a quarantine.

Each extract is read with its declared schema; exact repeated rows collapse to one; a distinct
row that misses a required value or holds an off-domain role, sex or status is quarantined with
the rule it failed; the rest is written as the clean table (enrolment-side facts partitioned by
semester, every table sorted within its files by its first column). The same input always gives
the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.schemas import DOMAINS, REQUIRED, SEMESTER_PARTITIONED
from campusflow.sources.sinks import write_and_read, write_table
from campusflow.sources.tables import scan_table

SNAPSHOT_TABLES = ["department", "semester", "login_info", "student", "teacher", "course",
                   "class_offering", "course_selection", "score_record", "homework_log",
                   "user_activity_log", "api_requests"]


def quarantine_rule(table: str) -> Column:
    """The first rule a row fails ('not_null:<column>' or 'domain:<column>'), else null."""
    expr = None
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED.get(table, [])]
    checks += [(f"domain:{c}", ~F.col(c).isin(*values))
               for c, values in DOMAINS.get(table, {}).items()]
    for rule, cond in checks:
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr if expr is not None else F.lit(None).cast("string")


def load_snapshot(spark: SparkSession, root: str, out: str,
                  tables: list[str] = SNAPSHOT_TABLES) -> DataFrame:
    """Validate and write every table; returns one row of counts per table:
    ``table, rows_read, rows_distinct, rows_quarantined, rows_written``."""
    reports = []
    for name in tables:
        raw = scan_table(spark, root, name)
        staged = write_and_read(
            spark, raw.distinct().withColumn("_rule", quarantine_rule(name)),
            f"{out}/_staged/{name}")
        clean = staged.where(F.col("_rule").isNull()).drop("_rule")
        partition = ["semester"] if name in SEMESTER_PARTITIONED else None
        # Sorting within files by the table's first key column keeps Parquet min/max statistics
        # tight, so filters on that id skip most row groups.
        clean = clean.sortWithinPartitions(*(partition or []), clean.columns[0])
        write_table(clean, f"{out}/clean/{name}", partition)
        write_table(staged.where(F.col("_rule").isNotNull())
                    .withColumnRenamed("_rule", "rule"), f"{out}/quarantine/{name}")
        counts = staged.agg(F.count("*").alias("rows_distinct"),
                            F.count("_rule").alias("rows_quarantined"))
        reports.append(counts.select(
            F.lit(name).alias("table"), F.lit(raw.count()).cast("bigint").alias("rows_read"),
            F.col("rows_distinct").cast("bigint"), F.col("rows_quarantined").cast("bigint"),
            (F.col("rows_distinct") - F.col("rows_quarantined")).cast("bigint")
            .alias("rows_written")))
    return reduce(DataFrame.unionByName, reports)

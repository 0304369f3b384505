"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campusflow.session import new_output_dir
from campusflow.sources.sinks import write_and_read


def store(table: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it from there.

    For tables that several later steps read: none of them computes it again, and a lost
    executor costs no more than the step at hand.
    """
    spark = table.sparkSession
    return write_and_read(spark, table, new_output_dir(spark, "corpus"))

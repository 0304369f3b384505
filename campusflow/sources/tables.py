"""Loading the academic tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Typed scan of one table; ``columns`` projects it so only those columns are read."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """The academic tables below one folder, each read on first use with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

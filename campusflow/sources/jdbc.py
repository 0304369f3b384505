"""Reading the source tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.sources.schemas import SCHEMAS


def jdbc_source(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                partition_column: str | None = None, lower_bound: int | None = None,
                upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Read one table in ``num_partitions`` parallel range queries on ``partition_column``
    (a numeric key such as ``id``), then cast it to the declared schema of that table.

    Without a partition column the table is read by one query; give one for anything large.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_tables(spark: SparkSession, url: str, properties: dict[str, str],
                partitioning: dict[str, tuple[str, int, int, int]]) -> dict[str, DataFrame]:
    """Every declared table from the database; ``partitioning`` maps a table name to
    (column, lower bound, upper bound, partitions) for parallel reads."""
    out = {}
    for name in SCHEMAS:
        spec = partitioning.get(name)
        if spec:
            out[name] = jdbc_source(spark, url, name, properties, *spec)
        else:
            out[name] = jdbc_source(spark, url, name, properties)
    return out

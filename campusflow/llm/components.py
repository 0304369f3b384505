"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.storage import store


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id of the undirected edges; a component's name is its least id.

    Each step gives every id the least label around it and then the label of that label, so a
    chain of n ids takes about log n steps. Nothing is collected but whether labels changed.
    """
    both = store(edges.select(F.inline(F.array(
        F.struct(F.col(a).alias("id"), F.col(b).alias("other")),
        F.struct(F.col(b).alias("id"), F.col(a).alias("other"))))).distinct())
    labels = both.groupBy("id").agg(F.min("other").alias("other")).select(
        "id", F.least("id", "other").alias("component"))
    changed = True
    while changed:
        near = both.join(labels.select(F.col("id").alias("other"), "component"), "other") \
            .groupBy("id").agg(F.min("component").alias("near"))
        better = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        step = store(better.join(jump, "label").select(
            "id", "old", F.least("label", "next").alias("component")))
        changed = not step.where("old <> component").isEmpty()
        labels = step.drop("old")
    return labels

"""One batch for several related tables, merged parents first.

A child row may name a parent that the same batch brings, so each table is merged before those
that refer to it. A row whose parent is missing even then is set aside with that parent's name,
and whatever refers to it is set aside too; everything else goes on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.defaults import apply_defaults
from campusflow.operators.merge import assign_ids, last_per_key, max_value
from campusflow.sources.sinks import write_and_read, write_table


@dataclass(frozen=True)
class Parent:
    """A reference to ``table``: the batch column ``column`` holds a value of ``key`` there.

    With ``takes`` the batch names the parent by a natural key, and the row stores the parent's
    column ``takes`` instead, which may have been given out in this very merge.
    """

    table: str
    column: str
    key: str
    takes: str | None = None


@dataclass(frozen=True)
class MergeRule:
    """How rows of a table are recognised, what they refer to and which id new rows are given."""

    key: list[str]
    parents: list[Parent] = field(default_factory=list)
    new_id: str | None = None


_DEPARTMENT = Parent("department", "dept_id", "dept_id")
# In an order where every table comes after those it refers to.
RULES = {
    "department": MergeRule(["dept_id"]),
    "semester": MergeRule(["semester_id"]),
    "login_info": MergeRule(["username"], new_id="user_id"),
    "student": MergeRule(["student_id"], [
        _DEPARTMENT, Parent("login_info", "username", "username", "user_id")]),
    "teacher": MergeRule(["staff_id"], [
        _DEPARTMENT, Parent("login_info", "username", "username", "user_id")]),
    "course": MergeRule(["course_id"], [_DEPARTMENT]),
    "class_offering": MergeRule(["semester", "course_id", "staff_id"], [
        Parent("semester", "semester", "semester_id"), Parent("course", "course_id", "course_id"),
        Parent("teacher", "staff_id", "staff_id")]),
}


def decide_rows(name: str, batch: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The batch rows of one table with ``outcome`` (inserted, updated or rejected) and
    ``missing``: the parents that a rejected row names in vain.

    A reference that is null or not given names nothing. A row without its whole key is rejected.
    Of rows with one key, the one with the greatest values counts, compared column by column.
    """
    rule = RULES[name]
    whole = F.lit(True)
    for column in rule.key:
        whole = whole & F.col(column).isNotNull()
    rows = last_per_key(batch.where(whole), rule.key, F.struct(*batch.columns)) \
        .select(*batch.columns).unionByName(batch.where(~whole))
    missing = [F.when(~whole, F.lit("key"))]
    for parent in [p for p in rule.parents if p.column in batch.columns]:
        found = f"_{parent.column}"
        known = tables[parent.table].select(
            F.col(parent.key).alias(parent.column), F.lit(True).alias(found),
            *([F.col(parent.takes)] if parent.takes else []))
        rows = rows.join(known, parent.column, "left")
        missing.append(F.when(F.col(parent.column).isNotNull() & F.col(found).isNull(),
                              F.concat_ws(" ", F.lit(parent.table), parent.column)))
    present = tables[name].select(*rule.key, F.lit(True).alias("_present"))
    named = F.concat_ws(", ", *missing)
    outcome = F.when(named != "", "rejected").when(F.col("_present"), "updated") \
        .otherwise("inserted")
    return rows.join(present, rule.key, "left").select(
        *[c for c in rows.columns if not c.startswith("_")], outcome.alias("outcome"),
        F.nullif(named, F.lit("")).alias("missing"))


def merged_table(name: str, table: DataFrame, decided: DataFrame, now) -> DataFrame:
    """The table after its decided rows: a known key changes in the columns given, nulls included,
    and a new row's other columns take their defaults; ``now`` stamps new rows."""
    rule = RULES[name]
    given = [c for c in decided.columns if c in table.columns]
    changed = [c for c in given if c not in rule.key and c != rule.new_id]
    updates = decided.where("outcome = 'updated'").select(
        *rule.key, *[F.col(c).alias(f"_{c}") for c in changed], F.lit(True).alias("_updated"))
    kept = table.join(updates, rule.key, "left").select(*[
        F.when(F.col("_updated"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
        if c in changed else F.col(c) for c in table.columns])
    new = decided.where("outcome = 'inserted'").select(*given)
    if rule.new_id:
        order = F.xxhash64(*rule.key)
        new = assign_ids(new.withColumn("_order", order), "_order", max_value(table, rule.new_id),
                         rule.new_id, tiebreak=rule.key)
    return kept.unionByName(apply_defaults(name, new.drop("_order"), now))


def merge_related(tables: dict[str, DataFrame], batch: dict[str, DataFrame], out: str, now
                  ) -> DataFrame:
    """Merge the batch rows of several tables and write each new table below ``out``.

    ``tables`` holds every table that the batch changes or names; ``batch`` has the columns that
    are given. Returns (table, key, outcome, missing), one row per batch key; the rejected ones
    are also written to ``<out>/rejected``. Merging the same batch again inserts nothing.
    """
    tables = dict(tables)
    results = None
    for name in [n for n in RULES if n in batch]:
        spark = batch[name].sparkSession
        # New ids must not change when a step is repeated, so decisions and tables are stored.
        decided = write_and_read(spark, decide_rows(name, batch[name], tables),
                                 f"{out}/decided/{name}")
        tables[name] = write_and_read(spark, merged_table(name, tables[name], decided, now),
                                      f"{out}/{name}")
        result = decided.select(F.lit(name).alias("table"),
                                F.concat_ws("|", *RULES[name].key).alias("key"), "outcome",
                                "missing")
        results = result if results is None else results.unionByName(result)
    write_table(results.where("outcome = 'rejected'"), f"{out}/rejected")
    return results

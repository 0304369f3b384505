"""Table-wide data-quality checks.

Parquet tables enforce no constraints, so the DDL's NOT NULL, ENUM, length, range, key and
foreign-key rules are checked over whole tables and every violation is reported as a row.
Violations are rare, so each check filters first and de-duplicates only the violating rows
(exact repeated rows report once) instead of de-duplicating whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.sources.schemas import (DOMAINS, KEYS, LENGTHS, REFERENCES, REQUIRED,
                                        SCORE_COLUMNS)

COLUMN_CHECK_TABLES = ["login_info", "student", "teacher", "course", "class_offering",
                       "course_selection", "score_record", "homework_log", "user_activity_log"]
KEY_CHECK_TABLES = ["department", "semester", *COLUMN_CHECK_TABLES]
# Rows whose keys a task compares.
KEY_ROWS = 500_000


def column_rules(table: str, columns: list[str]) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for every column rule of ``table``."""
    rules = []
    for c in REQUIRED.get(table, []):
        rules.append((c, "not_null", F.col(c).isNull()))
    for c, values in DOMAINS.get(table, {}).items():
        rules.append((c, "domain", F.col(c).isNotNull() & ~F.col(c).isin(*values)))
    for c in columns:
        if c in LENGTHS:
            rules.append((c, "length", F.length(c) > LENGTHS[c]))
    for c in SCORE_COLUMNS.get(table, []):
        rules.append((c, "range", (F.col(c) < 0) | (F.col(c) > 100)))
    return rules


def _violations(df: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per (distinct row, broken rule): ``row_key, column, rule``."""
    first = df.columns[0]
    hits = [F.when(F.coalesce(cond, F.lit(False)),
                   F.struct(F.lit(c).alias("column"), F.lit(rule).alias("rule")))
            for c, rule, cond in rules]
    flagged = df.withColumn("_v", F.array_compact(F.array(*hits)))
    return (flagged.where(F.size("_v") > 0).drop("_v").distinct()
            .withColumn("_v", F.array_compact(F.array(*hits)))
            .select(F.col(first).cast("string").alias("row_key"),
                    F.explode("_v").alias("v"))
            .select("row_key", "v.column", "v.rule"))


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Column rule violations of every table: ``table, row_key, column, rule``."""
    parts = [_violations(df, column_rules(name, df.columns))
             .select(F.lit(name).alias("table"), "row_key", "column", "rule")
             for name, df in tables.items() if name in COLUMN_CHECK_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _key_expr(part: str) -> tuple[Column, str]:
    if part.startswith("lower(") and part.endswith(")"):
        name = part[len("lower("):-1]
        return F.lower(F.col(name)), name
    return F.col(part), part


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more distinct rows: ``table, key_columns, key_value, rows``.

    Only the key and two 64-bit hashes of the row are shuffled. Almost every key is held by one
    row, so nothing is counted before that, and a larger table is dealt to more tasks, not to
    larger ones. Keys with a null part are not reported.
    """
    parts = []
    for name, df in tables.items():
        if name not in KEY_CHECK_TABLES:
            continue
        # Tables of one task each would all be united in a single one.
        tasks = max(2, 1 + df.count() // KEY_ROWS)
        for key in KEYS.get(name, []):
            exprs = [_key_expr(p) for p in key]
            # Hashes skip nulls, so where they stand is hashed too.
            nulls = F.array(*[F.col(c).isNull() for c in df.columns])
            keyed = df.select(*[e.alias(f"_k{i}") for i, (e, _) in enumerate(exprs)],
                              F.xxhash64(*df.columns, nulls).alias("_a"),
                              F.xxhash64(nulls, *df.columns).alias("_b"))
            kcols = [f"_k{i}" for i in range(len(exprs))]
            non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in kcols])
            keyed = keyed.where(non_null).repartition(tasks, *kcols)
            counted = (keyed.groupBy(*kcols).agg(F.count_distinct("_a", "_b").alias("rows"))
                       .where(F.col("rows") > 1))
            parts.append(counted.select(
                F.lit(name).alias("table"),
                F.lit(",".join(n for _, n in exprs)).alias("key_columns"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in kcols]).alias("key_value"),
                F.col("rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key has no parent: ``table, row_key, column, value``."""
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        df = tables[child]
        parents = tables[parent].select(F.col(parent_column).alias(column))
        # The few rows left are dealt anew by another column. Without that, Spark could not split
        # the join's rows of a value that a large part of them share.
        orphans = (df.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
                   .select(*df.columns).repartition(df.columns[0]).distinct())
        parts.append(orphans.select(F.lit(child).alias("table"),
                                    F.col(df.columns[0]).cast("string").alias("row_key"),
                                    F.lit(column).alias("column"),
                                    F.col(column).cast("string").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def data_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column, key and reference violation as ``table, row_key, column, rule``, with no
    row repeated."""
    cols = check_columns(tables)
    keys = check_keys(tables).select("table", F.col("key_value").alias("row_key"),
                                     F.col("key_columns").alias("column"),
                                     F.lit("duplicate_key").alias("rule"))
    refs = check_references(tables).select("table", "row_key", "column",
                                           F.lit("orphan").alias("rule"))
    return cols.unionByName(keys).unionByName(refs).distinct()


def audit_counts(violations: DataFrame) -> DataFrame:
    """Violations per table and rule."""
    return violations.groupBy("table", "rule").agg(F.count("*").alias("violations"))


def check_scores(grades: DataFrame) -> DataFrame:
    """Submitted score values that may not be stored: per flattened grade element (see
    ``flatten_grade_submissions``), ``not_numeric`` or ``out_of_range`` for a present, non-null
    part, usual before final: ``seq, position, column, rule``."""
    from campusflow.functions.scores import is_number_text

    hits = []
    for raw, column in [("usual_score_raw", "usual_score"), ("final_score_raw", "final_score")]:
        value = F.trim(F.col(raw)).try_cast("double")
        rule = (F.when(F.col(raw).isNull(), F.lit(None))
                .when(~is_number_text(F.col(raw)), F.lit("not_numeric"))
                .when(~value.between(0, 100), F.lit("out_of_range")))
        hits.append(F.when(rule.isNotNull(), F.struct(F.lit(column).alias("column"),
                                                       rule.alias("rule"))))
    return (grades.select("seq", "position", F.explode(F.array_compact(F.array(*hits)))
                          .alias("v"))
            .select("seq", "position", "v.column", "v.rule"))


def check_semester_labels(labels: DataFrame, column: str = "semester") -> DataFrame:
    """Labels that are empty or not four digits, '-', four digits, '-', then 1 or 2, with the
    rule broken: ``label, rule`` ('missing' or 'bad_format')."""
    from campusflow.functions.text import SEMESTER_LABEL

    c = F.col(column)
    rule = (F.when(c.isNull() | (c == ""), F.lit("missing"))
            .when(~c.rlike(SEMESTER_LABEL), F.lit("bad_format")))
    return labels.select(c.alias("label"), rule.alias("rule")).where(F.col("rule").isNotNull())

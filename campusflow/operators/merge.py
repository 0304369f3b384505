"""Table merges without in-place updates: surrogate ids, insert-or-update, insert-missing.

Parquet tables cannot be updated in place, so every merge returns a new DataFrame that the
caller writes to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of order-key ranges ``assign_ids`` numbers independently. The offsets table has one
# row per range, so it stays this small whatever the data volume.
ID_RANGES = 1024
# Rows worth a range of their own; fewer rows take fewer ranges.
RANGE_ROWS = 100_000


def range_bounds(rows: DataFrame, column: str, ranges: int = ID_RANGES,
                 range_rows: int = RANGE_ROWS) -> list | None:
    """The upper bounds, but for the last, of ranges of ``column`` that hold about equally many
    rows, however its values are spread; None if there are no values."""
    shares = [i / ranges for i in range(1, ranges)]
    n, cuts = rows.agg(F.count(column), F.percentile_approx(column, shares or [0.5],
                                                            10 * ranges)).first()
    if not n:
        return None
    used = min(ranges, -(-n // range_rows))
    return sorted({cuts[i * ranges // used - 1] for i in range(1, used)})


def range_of(column: Column, bounds: list, first: int = 0) -> Column:
    """The number of the range that a value falls in, by halving the bounds."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(column <= bounds[middle], range_of(column, bounds[:middle], first)) \
        .otherwise(range_of(column, bounds[middle + 1:], first + middle + 1))


def assign_ids(rows: DataFrame, order_col: str, base, id_col: str = "new_id",
               ranges: int = ID_RANGES, tiebreak: list[str] | None = None) -> DataFrame:
    """Give rows dense, increasing surrogate ids ``base + 1, base + 2, ...`` in ``order_col``
    order (the ``AUTO_INCREMENT`` of the enrolment database). ``order_col`` is numeric; rows
    with equal values are ordered by the ``tiebreak`` columns, which must make the order
    total for the ids to be repeatable.

    No global window over the rows: they are cut into at most ``ranges`` key ranges of about
    equally many rows (see ``range_bounds``), each range is numbered on its own with
    ``row_number`` and shifted by the number of rows in the ranges before it. Only the
    per-range counts (at most ``ranges`` rows) meet in one task and are broadcast. ``base`` is
    a number or a one-row, one-column DataFrame (such as ``max_value``), whose value is
    fetched.
    """
    bounds = range_bounds(rows, order_col, ranges)
    if isinstance(base, DataFrame):
        base = base.first()[0]
    base = int(base or 0)
    if bounds is None:
        return rows.withColumn(id_col, F.lit(None).cast("bigint"))
    keyed = rows.withColumn("_bucket", range_of(F.col(order_col), bounds))
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col, *(tiebreak or []))
    return (keyed.join(F.broadcast(offsets), "_bucket")
            .withColumn(id_col, (F.lit(base) + F.col("_offset")
                                 + F.row_number().over(within)).cast("bigint"))
            .drop("_bucket", "_offset"))


def max_value(df: DataFrame, column: str, alias: str = "max_value") -> DataFrame:
    """One-row DataFrame with the column's maximum (0 when the table is empty)."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias(alias))


def first_per_key(rows: DataFrame, key: list[str], order: Column | str) -> DataFrame:
    """The first row per key by ``order`` (map-side reduced with ``min_by``)."""
    order_col = F.col(order) if isinstance(order, str) else order
    cols = rows.columns
    return (rows.withColumn("_o", order_col)
            .groupBy(*key).agg(F.min_by(F.struct(*cols), "_o").alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def last_per_key(rows: DataFrame, key: list[str], order: Column | str) -> DataFrame:
    """The last row per key by ``order``."""
    order_col = F.col(order) if isinstance(order, str) else order
    cols = rows.columns
    return (rows.withColumn("_o", order_col)
            .groupBy(*key).agg(F.max_by(F.struct(*cols), "_o").alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def insert_missing(table: DataFrame, batch: DataFrame, key: list[str],
                   order: str) -> tuple[DataFrame, DataFrame]:
    """Insert batch rows whose key is unseen; existing rows stay untouched.

    Among batch rows with the same new key the first by ``order`` wins; rows missing a key part
    are skipped. Returns ``(new_table, inserted_rows)``. Applying the same batch again inserts
    nothing.
    """
    fresh = _keyed(batch, key).join(table.select(*key).distinct(), key, "left_anti")
    inserted = first_per_key(fresh, key, order).select(*table.columns)
    return table.unionByName(inserted), inserted


def upsert(table: DataFrame, batch: DataFrame, key: list[str], update_columns: list[str],
           order: str) -> tuple[DataFrame, DataFrame]:
    """Insert-or-update by key (``INSERT ... ON DUPLICATE KEY UPDATE``).

    The last batch row per key wins. For existing keys only ``update_columns`` change and the
    batch values overwrite, nulls included; other columns keep their stored values. New keys are
    inserted with all their batch values. A batch row with a missing key part is rejected
    without stopping the others. Returns ``(new_table, changes)`` where ``changes`` holds one
    row per batch key with ``change`` = 'inserted', 'updated' or 'unchanged', plus the rejected
    rows as 'rejected'. Applying the same batch twice gives the same table as once.
    """
    rejected = batch.where(~_key_present(key)).select(*key, F.lit("rejected").alias("change"))
    last = last_per_key(_keyed(batch, key).select(*table.columns, order), key, order).drop(order)
    src = last.select(*key, *[F.col(c).alias(f"_new_{c}") for c in table.columns
                              if c not in key]).withColumn("_in_batch", F.lit(True))
    dst = table.withColumn("_in_table", F.lit(True))
    joined = dst.join(src, key, "full_outer")
    merged = []
    for c in table.columns:
        if c in key:
            merged.append(F.col(c))
        elif c in update_columns:
            merged.append(F.when(F.col("_in_batch"), F.col(f"_new_{c}"))
                          .otherwise(F.col(c)).alias(c))
        else:
            merged.append(F.when(F.col("_in_table"), F.col(c))
                          .otherwise(F.col(f"_new_{c}")).alias(c))
    same = None
    for c in update_columns:
        eq = F.col(c).eqNullSafe(F.col(f"_new_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_in_table").isNull(), F.lit("inserted"))
              .when(F.col("_in_batch").isNull(), F.lit(None))
              .when(same, F.lit("unchanged")).otherwise(F.lit("updated")))
    out = joined.select(*merged, change.alias("_change"))
    changes = out.where(F.col("_change").isNotNull()).select(*key,
                                                             F.col("_change").alias("change"))
    return out.drop("_change"), changes.unionByName(rejected)


def _key_present(key: list[str]) -> Column:
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def _keyed(batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows whose key is complete; rows missing a key part cannot be merged."""
    return batch.where(_key_present(key))


def combine_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name before a load, keeping duplicates."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out

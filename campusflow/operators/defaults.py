"""DDL defaults and change stamps applied to incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.sources.schemas import (DEFAULTS, SCHEMAS, STAMPED_ON_INSERT,
                                        STAMPED_ON_UPDATE)


def apply_defaults(table: str, rows: DataFrame, now, previous: DataFrame | None = None,
                   key: list[str] | None = None) -> DataFrame:
    """Complete ``rows`` to the table's declared columns.

    Omitted columns take the DDL default (or null), while given nulls stay; insert stamps get ``now`` when missing.
    With ``previous`` and ``key``, update stamps are set to ``now`` on rows that differ from
    their previous version (compared null-safely) and kept on rows that do not.
    """
    schema = SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    stamp = F.lit(now).cast("timestamp_ntz")
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            c = F.col(field.name)
            if field.name in STAMPED_ON_INSERT.get(table, []):
                c = F.coalesce(c, stamp)
        elif field.name in defaults:
            c = F.lit(defaults[field.name])
        elif field.name in STAMPED_ON_INSERT.get(table, []):
            c = stamp
        else:
            c = F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    out = rows.select(*cols)
    stamped = STAMPED_ON_UPDATE.get(table, [])
    if previous is None or not key or not stamped:
        return out
    compared = [f.name for f in schema.fields if f.name not in key and f.name not in stamped
                and f.name not in STAMPED_ON_INSERT.get(table, [])]
    old = previous.select(*key, *[F.col(c).alias(f"_old_{c}") for c in compared],
                          F.lit(True).alias("_had"))
    joined = out.join(old, key, "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changed = F.col("_had").isNotNull() & ~same
    return joined.select(*[F.when(changed, stamp).otherwise(F.col(f.name)).cast(f.dataType)
                           .alias(f.name) if f.name in stamped else F.col(f.name)
                           for f in schema.fields])

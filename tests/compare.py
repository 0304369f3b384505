"""Row-set comparison between a Spark DataFrame and a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal


def duckdb_rows(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_counter(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def compare(df, sql: str, root: str, ordered: bool = False):
    """Return a description of the differences ('' when equal)."""
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    if ordered:
        g = [tuple(normalize(v) for v in r) for r in got]
        e = [tuple(normalize(v) for v in r) for r in expected]
        return "" if g == e else f"order differs: first {g[:3]} vs {e[:3]}"
    g, e = as_counter(got), as_counter(expected)
    if g == e:
        return ""
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    return (f"{sum((e - g).values())} rows missing, {sum((g - e).values())} extra; "
            f"missing {missing}; extra {extra}")

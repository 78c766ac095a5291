"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_rows(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; "
            f"extra {list(extra.items())[:3]}")
    return len(got)

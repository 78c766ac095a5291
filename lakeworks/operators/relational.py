"""Small relational operators: counts, previews, ordered top-k and tagged unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, label: str | None = None) -> DataFrame:
    """One row with the number of rows (duplicates counted), optionally labelled.

    Spark answers a bare count of a Parquet scan from row-group metadata.
    """
    out = df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
    return out.select(F.lit(label).alias("table_name"), "row_count") if label is not None else out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every named table, as one job."""
    parts = [row_count(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows (fewer when the table is smaller)."""
    return df.limit(n)


def newest(df: DataFrame, ts: str | Column, k: int | None = None,
           tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows by time descending; with ``k`` only the first ``k`` (a bounded top-k)."""
    order = [(F.col(ts) if isinstance(ts, str) else ts).desc()] + [F.col(c).asc() for c in tie_break]
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def union_tagged(parts: Mapping[str, DataFrame], tag_col: str = "tag") -> DataFrame:
    """UNION ALL of the inputs by column name, each row tagged with its input's key."""
    out = None
    for tag, df in parts.items():
        tagged = df.select(F.lit(tag).alias(tag_col), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out

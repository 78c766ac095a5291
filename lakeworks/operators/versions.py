"""Versioned reads of a load-stamped table.

A stamped table carries ``_load_id`` and ``_loaded_at`` on every row. The state
after a load is the rows with an id at or below it; the state at an instant is
the rows committed at or before it. As-of reads are inclusive and incremental
reads exclusive, so the two add up to the whole table at any instant.

Filters on ``_load_id`` prune partition folders when the table is partitioned by
it; filters on ``_loaded_at`` use Parquet min/max statistics.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.operators.tables import LOAD_ID, LOADED_AT


def read_as_of_time(df: DataFrame, ts: datetime) -> DataFrame:
    """Rows committed at or before ``ts``; none before the first load."""
    return df.filter(F.col(LOADED_AT) <= F.lit(ts))


def read_as_of_load(df: DataFrame, load_id: int) -> DataFrame:
    """Rows of loads up to and including ``load_id``."""
    return df.filter(F.col(LOAD_ID) <= F.lit(load_id))


def read_incremental(df: DataFrame, since: datetime) -> DataFrame:
    """Rows committed strictly after ``since``."""
    return df.filter(F.col(LOADED_AT) > F.lit(since))


def _per_load(df: DataFrame) -> DataFrame:
    # One row per load: a partial aggregate runs map-side, so only one row per
    # load and task crosses the shuffle, however large the table is.
    return df.groupBy(F.col(LOAD_ID).alias("load_id")).agg(
        F.min(LOADED_AT).alias("loaded_at"), F.count(F.lit(1)).alias("added_rows"))


def _in_load_order() -> Window:
    # The window runs over the per-load rows only (one per load, a few
    # thousand at most), never over table rows.
    return Window.orderBy("load_id")


def load_history(df: DataFrame) -> DataFrame:
    """(load_id, loaded_at, parent_id): parent is the previous load present, NULL first."""
    return (_per_load(df)
            .select("load_id", "loaded_at", F.lag("load_id").over(_in_load_order()).alias("parent_id"))
            .orderBy("load_id"))


def load_snapshots(df: DataFrame) -> DataFrame:
    """(load_id, loaded_at, added_rows, total_rows) with a running total in load order."""
    running = _in_load_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_per_load(df)
            .select("load_id", "loaded_at", "added_rows",
                    F.sum("added_rows").over(running).alias("total_rows"))
            .orderBy("load_id"))


def file_stats(table: DataFrame) -> DataFrame:
    """(file_path, rows, bytes) per data file, from Spark's hidden file metadata column.

    Only the metadata column is read, so the scan reads no data pages.
    """
    return (table.select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_size").alias("bytes"))
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes")))


def partition_stats(table: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows and distinct data files per partition value."""
    return (table.groupBy(*partition_cols)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.col("_metadata.file_path")).alias("files")))


def read_modified_since(table: DataFrame, since: datetime) -> DataFrame:
    """Rows stored in data files modified strictly after ``since`` (for tables without load
    stamps); the condition is on file metadata, so older files are skipped whole."""
    return table.filter(F.col("_metadata.file_modification_time") > F.lit(since))

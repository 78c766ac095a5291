"""Comparing two copies of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_copies(source: DataFrame, target: DataFrame) -> DataFrame:
    """Each distinct row that the two tables hold in different numbers, with ``source_copies`` and ``target_copies``.

    ``target`` must have ``source``'s columns, in any order. Rows are equal when all columns are; NULL equals NULL. Each side is
    counted before the shuffle, so a row that repeats very often costs one record a task.
    """
    columns = [F.col(f"`{c}`") for c in source.columns]
    sides = (source.select(*columns, F.lit(1).alias("_source"), F.lit(0).alias("_target"))
             .unionByName(target.select(*columns, F.lit(0).alias("_source"), F.lit(1).alias("_target"))))
    return (sides.groupBy(*columns)
            .agg(F.sum("_source").alias("source_copies"), F.sum("_target").alias("target_copies"))
            .where("source_copies != target_copies"))

"""Rewriting an archive of many small files into day partitions with files of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.columns import utc_date
from lakeworks.session import run_dir

MAX_FILE_BYTES = 128 << 20
ATTEMPTS = 3
DAY = "event_day"


def _files(archive: DataFrame, day: Column) -> DataFrame:
    """(event_day, path, bytes) of each data file's share in each day, by its share of the file's rows."""
    rows = archive.select(day.alias(DAY), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    by_file = rows.groupBy(DAY, "path").agg(F.count("*").alias("n"), F.max("size").alias("size"))
    whole = by_file.groupBy("path").agg(F.sum("n").alias("of"))
    return by_file.join(whole, "path").select(DAY, "path", (F.col("size") * F.col("n") / F.col("of")).alias("bytes"))


def _fingerprint(rows: DataFrame, columns: list[str]) -> tuple:
    """Row count and a sum of row hashes, which tells whether two tables hold the same rows in any order."""
    hashes = F.xxhash64(*[F.col(f"`{c}`") for c in columns]).cast("decimal(38,0)")
    return tuple(rows.agg(F.count("*"), F.sum(hashes)).first())


def compact_by_day(spark: SparkSession, source: str, time_col: str = "timestamp",
                   max_file_bytes: int = MAX_FILE_BYTES) -> tuple[str, DataFrame]:
    """Rewrite the Parquet archive at ``source`` into a fresh folder; returns its path and its rows.

    The new archive has one partition per UTC date of ``time_col``. Each day's rows are dealt evenly over as many files as its bytes
    need; no file exceeds ``max_file_bytes`` and a small day has one file. Sizes are estimated from the old files; if
    they turn out wrong, the rewrite is repeated with the sizes measured. The job fails if a row was lost or added.
    The old files stay, so that the caller can give them up after this returns.
    """
    archive = spark.read.parquet(source)
    columns = [c for c in archive.columns if c != DAY]
    expected = _fingerprint(archive, columns)
    sizes = _files(archive, utc_date(time_col)).groupBy(DAY).agg(F.sum("bytes").alias("bytes"))
    for _ in range(ATTEMPTS):
        target = run_dir(spark, "compacted")
        parts = sizes.select(F.col(DAY).alias("_day"), F.greatest(F.lit(1), F.ceil(F.col("bytes") / (0.75 * max_file_bytes))).alias("_parts"))
        # Files are numbered over all days (a row for each day), and each number is one task's.
        before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("_before", F.coalesce(F.sum("_parts").over(before), F.lit(0)))
        dealt = (archive.select(*[F.col(f"`{c}`") for c in columns], utc_date(time_col).alias(DAY),
                                F.monotonically_increasing_id().alias("_row"))
                 .join(parts, F.col(DAY).eqNullSafe(F.col("_day")))
                 .withColumn("_file", (F.col("_before") + F.pmod("_row", "_parts")).cast("int")))
        files = max(1, int(parts.agg(F.sum("_parts")).first()[0] or 0))
        dealt = dealt.repartitionById(files, "_file").drop("_row", "_day", "_parts", "_before", "_file")
        dealt.write.partitionBy(DAY).parquet(target)
        written = spark.read.schema(dealt.schema).parquet(target)
        if _fingerprint(written, columns) != expected:
            raise RuntimeError(f"{target} does not hold the rows of {source}; the old files are still needed")
        sizes = _files(written, F.col(DAY)).groupBy(DAY).agg(
            F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"), F.count("*").alias("files"))
        if not sizes.where((F.col("largest") > max_file_bytes) | (F.col("files") > 1 + 2 * F.col("bytes") / max_file_bytes)).head(1):
            return target, written
    raise RuntimeError(f"the files of {source} could not be brought to at most {max_file_bytes} bytes")


def with_files(archive: DataFrame) -> DataFrame:
    """A compacted archive's rows with ``event_day`` first, and the ``file_path`` and ``file_bytes`` of each row's file last."""
    kept = [F.col(f"`{c}`") for c in archive.columns if c != DAY]
    return archive.select(DAY, *kept, F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_size").alias("file_bytes"))

"""Reading the corpus tables and storing reused intermediate results."""

from __future__ import annotations

import atexit

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeworks.session import run_dir, ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read back.

    Used where several later steps read the result of a costly one: a lost executor then never
    repeats the costly step. The folder is removed when the Python process ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path, compression=compression)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``stored`` made, if the session still runs."""
    context = spark.sparkContext
    if context._jsc is None or context._jsc.sc().isStopped():
        return
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


def with_python(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable in the executors' Python processes."""
    ship_package(df.sparkSession)
    return df


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")

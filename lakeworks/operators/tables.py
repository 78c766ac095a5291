"""Lake-table operators: create, append, evolve, overwrite, copy and register.

Tables are catalog tables stored as Parquet. Versioning comes from two stamp
columns written with every load, ``_load_id`` (increasing) and ``_loaded_at``;
stamped tables are partitioned by ``_load_id`` so reads of a version prune whole
folders. There is no commit log: one writer appends at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.nested_types import merged_type, new_fields, shape_for_table

LOAD_ID = "_load_id"
LOADED_AT = "_loaded_at"


def quote_name(name: str) -> str:
    """Back-quote each part of a dotted table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _ddl_columns(schema: T.StructType, comments: Mapping[str, str] | None = None) -> str:
    parts = []
    for f in schema.fields:
        piece = f"`{f.name}` {f.dataType.simpleString()}"
        if comments and f.name in comments:
            piece += " COMMENT '" + comments[f.name].replace("'", "\\'") + "'"
        parts.append(piece)
    return ", ".join(parts)


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), location: str | None = None,
                 properties: Mapping[str, str] | None = None,
                 comments: Mapping[str, str] | None = None, provider: str = "parquet") -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the namespace created first when absent."""
    if "." in name:
        namespace = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}")
    sql = f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({_ddl_columns(schema, comments)}) USING {provider}"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        sql += f" LOCATION '{location}'"
    if properties:
        sql += " TBLPROPERTIES (" + ", ".join(f"'{k}'='{v}'" for k, v in properties.items()) + ")"
    spark.sql(sql)


def with_stamp(df: DataFrame, load_id: int, loaded_at: datetime) -> DataFrame:
    """Add the two load stamps as literal columns."""
    return (df.withColumn(LOAD_ID, F.lit(load_id).cast("bigint"))
              .withColumn(LOADED_AT, F.lit(loaded_at).cast("timestamp")))


def append_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                 location: str | None = None, properties: Mapping[str, str] | None = None,
                 comments: Mapping[str, str] | None = None) -> None:
    """Create the table from ``df``'s schema if absent, then append by column name.

    Duplicates are kept. Names match in any case and at every depth; a column or nested field that ``df`` lacks is
    filled with NULL, and one that the table lacks is an error. A new table is created by its first write (one job);
    an existing table keeps its partitioning. Rows are rebalanced on the
    partition columns first so each partition gets a few well-sized files; AQE
    splits a partition that is much larger than the rest instead of sending it
    to one task.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        if "." in name:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(name.rsplit('.', 1)[0])}")
        out = df.hint("rebalance", *partition_by) if partition_by else df
        writer = out.write.mode("errorifexists").format("parquet").partitionBy(*partition_by)
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(name)
        if properties:
            pairs = ", ".join(f"'{k}'='{v}'" for k, v in properties.items())
            spark.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES ({pairs})")
        for column, text in (comments or {}).items():
            spark.sql(f"ALTER TABLE {quote_name(name)} ALTER COLUMN `{column}` COMMENT "
                      "'" + text.replace("'", "\\'") + "'")
        return
    parts = partition_columns(spark, name)
    target = spark.table(name).schema
    unknown = sorted(new_fields(target, df.schema))
    if unknown:
        raise ValueError(f"{name} has no columns {unknown}; evolve_append adds them")
    out = df.to(shape_for_table(target, df.schema))
    if parts:
        out = out.hint("rebalance", *parts)
    out.write.mode("append").format("parquet").partitionBy(*parts).saveAsTable(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """The table's partition columns, in order."""
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def add_missing_columns(spark: SparkSession, name: str, schema: T.StructType) -> list[str]:
    """``ALTER TABLE ADD COLUMNS`` for fields of ``schema`` the table lacks (nullable)."""
    have = {c.lower() for c in spark.table(name).columns}
    new = [f for f in schema.fields if f.name.lower() not in have]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({cols})")
    return [f.name for f in new]


def add_nested_fields(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Give the table's nested columns the fields that only ``schema`` has; its files stay as they are.

    SQL can't change the type of a column here, so the table's entry in the session's catalog gets the merged type. Parquet
    readers fill a field that a file lacks with NULL.
    """
    session = spark._jsparkSession
    catalog, table = session.sessionState().catalog(), session.sessionState().sqlParser().parseTableIdentifier(quote_name(name))
    have = spark.table(name).schema
    known = T.StructType([f for f in schema.fields if f.name.lower() in {c.lower() for c in have.names}])
    catalog.alterTableSchema(table, session.parseDataType(merged_type(have, known).json()))
    spark.catalog.refreshTable(name)


def evolve_append(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> list[str]:
    """Add ``df``'s new columns and nested fields to the table, then append; older rows read NULL there.

    Fields are matched by name inside structs, arrays and map values too. Returns the dotted paths of what was added.
    """
    spark = df.sparkSession
    added = []
    if table_exists(spark, name):
        added = list(new_fields(spark.table(name).schema, df.schema))
        if len(add_missing_columns(spark, name, df.schema)) < len(added):
            add_nested_fields(spark, name, df.schema)
    append_table(df, name, partition_by)
    return added


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace the table's rows with ``df`` (the table is created when absent)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def copy_table(spark: SparkSession, source: str | DataFrame, target: str) -> None:
    """Exact copy of a table (or DataFrame) into a new table.

    The schema is kept as is: nested types, field order, NULL structs and field
    names with dots. An existing target fails the copy.
    """
    src = spark.table(source) if isinstance(source, str) else source
    src.write.mode("errorifexists").format("parquet").saveAsTable(target)


def create_table_as(spark: SparkSession, name: str, sql: str,
                    views: Mapping[str, DataFrame] | None = None) -> bool:
    """Materialise ``sql`` as a table only if the table does not exist yet.

    Returns True when the table was created. Running it again loads nothing.
    """
    for view_name, view_df in (views or {}).items():
        view_df.createOrReplaceTempView(view_name)
    existed = table_exists(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} USING parquet AS {sql}")
    return not existed


def fanout_append(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append the same rows to several tables, one after another (not atomic).

    Returns (target, row_count) with each target's row count afterwards; the
    counts are computed on the executors as one aggregate per table.
    """
    spark = df.sparkSession
    for name in names:
        append_table(df, name)
    counts = [spark.table(n).select(F.lit(n).alias("target"), F.count(F.lit(1)).alias("row_count"))
              for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def external_table(spark: SparkSession, name: str, path: str, file_format: str = "parquet",
                   partitioned: bool = True) -> DataFrame:
    """Register files in place as a table (no copy) and discover their partitions.

    Calling it again on an existing table rediscovers partitions added since.
    """
    if not table_exists(spark, name):
        spark.sql(f"CREATE TABLE {quote_name(name)} USING {file_format} LOCATION '{path}'")
    if partitioned and partition_columns(spark, name):
        spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
    return spark.table(name)


def register_table(spark: SparkSession, name: str, path: str, load_id: int | None = None,
                   file_format: str = "parquet") -> DataFrame:
    """Adopt a stamped table's files under a new name, optionally pinned to a load.

    The files are registered in place as ``<name>_files``; the pinned name is a
    view that keeps rows with ``_load_id <= load_id`` (pruned to those partition
    folders) from files that were there at the time. So later appends to the original never show through, even those
    that repeat an old load.
    """
    if load_id is None:
        return external_table(spark, name, path, file_format)
    files = f"{name}_files"
    external_table(spark, files, path, file_format)
    pinned = spark.table(files).where(F.col(LOAD_ID) <= load_id)
    newest = pinned.agg(F.unix_micros(F.max("_metadata.file_modification_time"))).first()[0] or 0
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS SELECT * FROM {quote_name(files)} "
              f"WHERE `{LOAD_ID}` <= {int(load_id)} AND _metadata.file_modification_time <= timestamp_micros({newest})")
    return spark.table(name)


def partitioned_load(df: DataFrame, name: str, by: str) -> DataFrame:
    """Write a table partitioned by column ``by``; returns (by, rows) per partition.

    The per-partition counts are read from the written table, grouped on the
    partition column alone, so Spark answers them from partition values.
    """
    out = df.hint("rebalance", by)
    out.write.mode("errorifexists").format("parquet").partitionBy(by).saveAsTable(name)
    table = df.sparkSession.table(name)
    return table.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def validate_rows(df: DataFrame, schema: T.StructType,
                  required: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, bad) against a target schema.

    Every target column must exist in ``df`` (else ``ValueError``). Values are
    cast with ``try_cast``; a bad row has a NULL required value or a value that
    does not cast, and carries a ``reasons`` array such as 'id_missing' or
    'age_not_castable'. Good rows come back cast to the target types.
    """
    absent = [f.name for f in schema.fields if f.name not in df.columns]
    if absent:
        raise ValueError(f"columns missing from the input: {absent}")
    must = set(required if required is not None else [f.name for f in schema.fields if not f.nullable])
    checks, cast_cols = [], []
    for f in schema.fields:
        src = F.col(f"`{f.name}`")
        cast = src.try_cast(f.dataType)
        cast_cols.append(cast.alias(f.name))
        if f.name in must:
            checks.append(F.when(src.isNull(), F.lit(f"{f.name}_missing")))
        checks.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"{f.name}_not_castable")))
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    checked = df.select(*cast_cols, reasons.alias("reasons"))
    good = checked.filter(F.size("reasons") == 0).drop("reasons")
    bad = df.select("*", reasons.alias("reasons")).filter(F.size("reasons") > 0)
    return good, bad

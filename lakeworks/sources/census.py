"""Schema censuses: the schema of every file in a folder, read from headers and
footers only.

Files are listed with Spark's ``binaryFile`` source without its ``content``
column, so listing reads no data. Each executor then opens its files through
PyArrow's filesystem layer and reads only the Avro header or the Parquet
footer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import ship_package

AVRO_MAGIC = b"Obj\x01"


def list_files(spark: SparkSession, root: str, suffix: str, recursive: bool = True) -> DataFrame:
    """(path, length) of files under ``root`` ending in ``suffix``; contents are not read."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", f"*{suffix}")
            .option("recursiveFileLookup", str(recursive).lower())
            .load(root)
            .select("path", "length"))


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


class _Truncated(ValueError):
    pass


def _read_long(buf, pos: int) -> tuple[int, int]:
    # Avro long: zig-zag encoded variable-length integer.
    shift = result = 0
    while True:
        if pos >= len(buf):
            raise _Truncated("truncated Avro header")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (result >> 1) ^ -(result & 1), pos


def avro_header_metadata(head: bytes) -> dict[str, bytes]:
    """The metadata map of an Avro object container file header."""
    if head[:4] != AVRO_MAGIC:
        raise ValueError("not an Avro object container file")
    pos, meta = 4, {}
    while True:
        count, pos = _read_long(head, pos)
        if count == 0:
            return meta
        if count < 0:
            count = -count
            _, pos = _read_long(head, pos)
        for _ in range(count):
            klen, pos = _read_long(head, pos)
            key = head[pos:pos + klen].decode("utf-8")
            pos += klen
            vlen, pos = _read_long(head, pos)
            meta[key] = bytes(head[pos:pos + vlen])
            pos += vlen
            if pos > len(head):
                raise _Truncated("truncated Avro header")


def avro_writer_schema(path: str, first_read: int = 1 << 16) -> str:
    """Writer schema text from an Avro file's header.

    Reads ``first_read`` bytes and, while the metadata map runs past what has
    been read, doubles the read; the data blocks after the header are never read.
    """
    with _open(path) as f:
        head = f.read(first_read)
        size = first_read
        while True:
            try:
                return avro_header_metadata(head)["avro.schema"].decode("utf-8")
            except _Truncated:
                more = f.read(size)
                if not more:
                    raise ValueError("Avro header ends before its metadata")
                head += more
                size *= 2


def avro_schema_census(spark: SparkSession, root: str) -> DataFrame:
    """(path, schema_json, error) for every '.avro' file; unreadable files get an error."""
    ship_package(spark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for p in pdf["path"]:
                try:
                    out.append((p, avro_writer_schema(p), None))
                except Exception as exc:
                    out.append((p, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "schema_json", "error"])

    return list_files(spark, root, ".avro").mapInPandas(
        run, "path string, schema_json string, error string")


# Avro-style names for Arrow types of Parquet columns; any timestamp and any
# date map to logical types, other types keep their Arrow name.
PARQUET_TO_AVRO = {"int64": "long", "int32": "int", "bool": "boolean", "string": "string",
                   "double": "double"}


def avro_type_of(arrow_type) -> str:
    """Avro-style type of one Arrow type, as JSON text."""
    name = str(arrow_type)
    if name in PARQUET_TO_AVRO:
        value = PARQUET_TO_AVRO[name]
    elif name.startswith("timestamp"):
        value = {"type": "long", "logicalType": "timestamp-millis"}
    elif name.startswith("date"):
        value = {"type": "int", "logicalType": "date"}
    else:
        value = name
    return json.dumps(value)


def parquet_schema_census(files: DataFrame) -> DataFrame:
    """One row per top-level column of each Parquet file in ``files`` (path, table_name).

    Columns: path, table_name, position (1-based), field_name, avro_type. Only
    the footer of each file is read.
    """
    ship_package(files.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq

        for pdf in batches:
            out = []
            for path, table in zip(pdf["path"], pdf["table_name"]):
                with _open_file(path) as f:
                    schema = pq.ParquetFile(f).schema_arrow
                for i, field in enumerate(schema, start=1):
                    out.append((path, table, i, field.name, avro_type_of(field.type)))
            yield pd.DataFrame(out, columns=["path", "table_name", "position", "field_name", "avro_type"])

    return files.select("path", "table_name").mapInPandas(
        run, "path string, table_name string, position int, field_name string, avro_type string")


def _open_file(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def record_schemas(columns: DataFrame, name: str = "ParquetSchema") -> DataFrame:
    """(path, schema_json): one Avro-style record schema per file from ``parquet_schema_census`` rows.

    Fields keep file column order. Grouping is per file, and a file has as many
    rows as it has top-level columns.
    """
    fields = F.sort_array(F.collect_list(F.struct("position", "field_name", "avro_type")))
    as_json = F.transform(fields, lambda f: F.struct(f.field_name.alias("name"),
                                                    F.parse_json(f.avro_type).alias("type")))
    record = F.struct(F.lit("record").alias("type"), F.lit(name).alias("name"), as_json.alias("fields"))
    return columns.groupBy("path").agg(F.to_json(record).alias("schema_json"))

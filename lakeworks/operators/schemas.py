"""Warehouse schema rules: translate Avro schemas and conform data to them.

Avro to warehouse: a union takes its first non-null branch; int and long are
INTEGER; float and double FLOAT; boolean BOOLEAN; bytes and fixed BYTES;
string, enum, map, null and unknown types STRING; record RECORD; an array takes
its item's type with mode REPEATED. Logical date is DATE, timestamp-millis and
timestamp-micros TIMESTAMP, decimal NUMERIC. Every other mode is NULLABLE.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.nested import join_path
from lakeworks.session import ship_package

AVRO_PRIMITIVES = {"int": "INTEGER", "long": "INTEGER", "float": "FLOAT", "double": "FLOAT",
                   "boolean": "BOOLEAN", "bytes": "BYTES", "fixed": "BYTES", "string": "STRING",
                   "enum": "STRING", "map": "STRING", "null": "STRING", "record": "RECORD"}
AVRO_LOGICAL = {"date": "DATE", "timestamp-millis": "TIMESTAMP", "timestamp-micros": "TIMESTAMP",
                "decimal": "NUMERIC"}


def _first_branch(t):
    if isinstance(t, list):
        branches = [b for b in t if b != "null"]
        return branches[0] if branches else "null"
    return t


def _full_name(name: str, namespace: str) -> str:
    return name if "." in name or not namespace else f"{namespace}.{name}"


def _named_types(schema, namespace: str = "") -> dict[str, tuple[dict, str]]:
    """Every record, enum and fixed type that a schema defines, by full name, with the namespace inside it."""
    if isinstance(schema, list):
        return {name: found for branch in schema for name, found in _named_types(branch, namespace).items()}
    if not isinstance(schema, dict):
        return {}
    named = {}
    if "name" in schema and schema.get("type") in ("record", "enum", "fixed"):
        full = _full_name(schema["name"], schema.get("namespace", namespace))
        namespace = full.rpartition(".")[0]
        named[full] = (schema, namespace)
    inner = [field["type"] for field in schema.get("fields", [])] + [schema.get(k) for k in ("type", "items", "values")]
    return named | _named_types(inner, namespace)


def avro_fields(schema) -> list[tuple[str, str, str]]:
    """(field_path, type, mode) for every field of an Avro record, nested fields after their parent.

    A type that is used again by its name counts as if written out there. A record inside itself is listed without its fields.
    """
    if isinstance(schema, str):
        schema = json.loads(schema)
    return _record_fields(schema, schema.get("namespace", ""), (), _named_types(schema), [schema])


def _record_fields(schema: dict, namespace: str, prefix: tuple[str, ...], named: dict, around: list[dict]) -> list[tuple[str, str, str]]:
    out = []
    for field in schema.get("fields", []):
        path = prefix + (field["name"],)
        t = _first_branch(field["type"])
        mode = "NULLABLE"
        if isinstance(t, dict) and t.get("type") == "array":
            t, mode = _first_branch(t["items"]), "REPEATED"
        inside = namespace
        if isinstance(t, str) and t not in AVRO_PRIMITIVES:
            t, inside = named.get(_full_name(t, namespace), (t, namespace))
        if isinstance(t, dict):
            logical = t.get("logicalType")
            kind = AVRO_LOGICAL.get(logical) or AVRO_PRIMITIVES.get(t.get("type"), "STRING")
        else:
            kind = AVRO_PRIMITIVES.get(t, "STRING")
        out.append((join_path(path), kind, mode))
        if kind == "RECORD" and not any(t is outer for outer in around):
            inside = t.get("namespace", inside)
            out.extend(_record_fields(t, inside, path, named, [*around, t]))
    return out


def warehouse_schemas(df: DataFrame, schema_col: str = "schema_json") -> DataFrame:
    """(schema_json, position, field_path, type, mode) for each distinct Avro schema.

    Only distinct schemas are translated (a lake has few), on the executors.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for s in pdf[schema_col]:
                for i, (p, t, m) in enumerate(avro_fields(s), start=1):
                    rows.append((s, i, p, t, m))
            yield pd.DataFrame(rows, columns=[schema_col, "position", "field_path", "type", "mode"])

    return (df.select(schema_col).filter(F.col(schema_col).isNotNull()).distinct()
            .mapInPandas(run, f"{schema_col} string, position int, field_path string, type string, mode string"))


def _changes(dt: T.DataType) -> bool:
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType, T.FloatType, T.MapType)):
        return True
    if isinstance(dt, T.StructType):
        return any(_changes(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _changes(dt.elementType)
    return False


def _conform(c: Column, dt: T.DataType) -> Column:
    if not _changes(dt):
        return c
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    if isinstance(dt, T.FloatType):
        return c.cast("double")
    if isinstance(dt, T.MapType):
        return F.to_json(c)
    if isinstance(dt, T.ArrayType):
        return F.transform(c, lambda e: _conform(e, dt.elementType))
    for f in dt.fields:
        if _changes(f.dataType):
            c = c.withField(f"`{f.name}`", _conform(c.getField(f.name), f.dataType))
    return c


def conform_to_warehouse(df: DataFrame) -> DataFrame:
    """Cast data to the warehouse type rules, recursively, in one projection.

    Integers widen to BIGINT, floats to DOUBLE, maps become JSON text; other
    types (decimals, strings, booleans, dates, timestamps, structs, arrays)
    keep their type. NULL structs stay NULL.
    """
    return df.select(*[_conform(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                       for f in df.schema.fields])

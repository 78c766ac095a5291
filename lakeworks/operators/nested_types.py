"""Matching the column types of a table and of a load by field name, at every depth."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import types as T


def _by_name(struct: T.StructType) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in struct.fields}


def new_fields(table: T.DataType, load: T.DataType, path: str = "") -> Iterator[str]:
    """Dotted paths of the fields that ``load`` has and ``table`` lacks; of a new struct only the struct itself."""
    if isinstance(table, T.StructType) and isinstance(load, T.StructType):
        known = _by_name(table)
        for field in load.fields:
            inner = f"{path}.{field.name}" if path else field.name
            if field.name.lower() in known:
                yield from new_fields(known[field.name.lower()].dataType, field.dataType, inner)
            else:
                yield inner
    elif isinstance(table, T.ArrayType) and isinstance(load, T.ArrayType):
        yield from new_fields(table.elementType, load.elementType, path)
    elif isinstance(table, T.MapType) and isinstance(load, T.MapType):
        yield from new_fields(table.valueType, load.valueType, path)


def merged_type(table: T.DataType, load: T.DataType) -> T.DataType:
    """The type of ``table`` with the new fields of ``load`` at the end of each struct; all fields may be NULL."""
    if isinstance(table, T.StructType) and isinstance(load, T.StructType):
        known, given = _by_name(table), _by_name(load)
        kept = [T.StructField(f.name, merged_type(f.dataType, given[name].dataType) if name in given else f.dataType,
                              True, f.metadata) for name, f in known.items()]
        return T.StructType(kept + [T.StructField(f.name, f.dataType) for name, f in given.items() if name not in known])
    if isinstance(table, T.ArrayType) and isinstance(load, T.ArrayType):
        return T.ArrayType(merged_type(table.elementType, load.elementType))
    if isinstance(table, T.MapType) and isinstance(load, T.MapType):
        return T.MapType(table.keyType, merged_type(table.valueType, load.valueType))
    return table


def shape_for_table(table: T.DataType, load: T.DataType) -> T.DataType:
    """The fields and order of ``table``, with the plain types that ``load`` has; Spark's write rules then convert these."""
    if isinstance(table, T.StructType) and isinstance(load, T.StructType):
        given = _by_name(load)
        return T.StructType([T.StructField(f.name, shape_for_table(f.dataType, given[name].dataType) if name in given else f.dataType)
                             for name, f in _by_name(table).items()])
    if isinstance(table, T.ArrayType) and isinstance(load, T.ArrayType):
        return T.ArrayType(shape_for_table(table.elementType, load.elementType))
    if isinstance(table, T.MapType) and isinstance(load, T.MapType):
        return T.MapType(load.keyType, shape_for_table(table.valueType, load.valueType))
    return table if isinstance(load, T.NullType) else load

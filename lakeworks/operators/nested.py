"""Nested-column operators: list leaves, flatten, rebuild and rewrite chosen leaves.

All of them turn a schema into one ``select`` of Column expressions, so the
work is a single projection in whole-stage code generation with no shuffle.

Paths are dotted strings; a name that itself contains a dot is written in
back-quotes (``meta.`ingest.batch```). A path may step through an array of
structs (``contacts.value`` is the ``value`` of every element).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.columns import trim_decimal_text

LEAF_SEPARATOR = "__"


def split_path(path: str) -> list[str]:
    """Split a dotted path; back-quoted parts may contain dots."""
    parts, buf, quoted = [], [], False
    for ch in path:
        if ch == "`":
            quoted = not quoted
        elif ch == "." and not quoted:
            parts.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
    parts.append("".join(buf))
    return parts


def join_path(parts: Sequence[str]) -> str:
    """Dotted path text, back-quoting names that contain a dot."""
    return ".".join(f"`{p}`" if "." in p else p for p in parts)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Leaf paths depth-first in schema order; arrays and maps count as leaves."""
    out = []
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, path))
        else:
            out.append(path)
    return out


def path_column(parts: Sequence[str]) -> Column:
    c = F.col(_q(parts[0]))
    for p in parts[1:]:
        c = c.getField(p)
    return c


def flatten_leaves(df: DataFrame, names: str = "path") -> DataFrame:
    """One column per leaf, in schema order.

    ``names="path"`` names each column by its path joined with ``__`` (always
    unique); ``names="leaf"`` uses the last segment and rejects collisions.
    """
    paths = leaf_paths(df.schema)
    if names == "leaf":
        labels = [p[-1] for p in paths]
        dupes = sorted({x for x in labels if labels.count(x) > 1})
        if dupes:
            raise ValueError(f"leaf names collide: {dupes}; use names='path'")
    else:
        labels = [LEAF_SEPARATOR.join(p) for p in paths]
    return df.select(*[path_column(p).alias(label) for p, label in zip(paths, labels)])


def rebuild_nested(flat: DataFrame, schema: T.StructType) -> DataFrame:
    """Reassemble structs from ``flatten_leaves(names='path')`` columns, in schema order.

    Leaves cannot tell a NULL struct from a struct of NULLs, so NULL structs
    come back as structs whose fields are all NULL.
    """
    def build(struct: T.StructType, prefix: tuple[str, ...]) -> list[Column]:
        cols = []
        for f in struct.fields:
            path = prefix + (f.name,)
            if isinstance(f.dataType, T.StructType):
                cols.append(F.struct(*build(f.dataType, path)).alias(f.name))
            else:
                cols.append(F.col(_q(LEAF_SEPARATOR.join(path))).cast(f.dataType).alias(f.name))
        return cols
    return flat.select(*build(schema, ()))


def default_text(c: Column, data_type: T.DataType) -> Column:
    """A leaf's text form: ``CAST(leaf AS STRING)``, decimals without trailing zeros."""
    s = c.cast("string")
    return trim_decimal_text(s) if isinstance(data_type, T.DecimalType) else s


def _field_type(dt: T.DataType, name: str, path: str) -> T.DataType:
    if isinstance(dt, T.ArrayType):
        dt = dt.elementType
    if not isinstance(dt, T.StructType) or name not in dt.names:
        raise ValueError(f"unknown path {path!r}: no field {name!r}")
    return dt[name].dataType


def _rewrite(c: Column, dt: T.DataType, rest: Sequence[str], fn, path: str) -> Column:
    """Rewrite the leaf at ``rest`` below column ``c`` of type ``dt``."""
    if isinstance(dt, T.ArrayType):
        # Each element is rewritten; NULL and empty arrays pass through unchanged.
        return F.transform(c, lambda e: _rewrite(e, dt.elementType, rest, fn, path))
    head, tail = rest[0], rest[1:]
    child_type = _field_type(dt, head, path)
    child = c.getField(head)
    new_child = fn(child, child_type) if not tail else _rewrite(child, child_type, tail, fn, path)
    # withField keeps the field's position and returns NULL for a NULL struct.
    return c.withField(_q(head), new_child)


def transform_paths(df: DataFrame, paths: Sequence[str],
                    fn: Callable[[Column], Column],
                    text_first: bool = True) -> DataFrame:
    """Replace each listed leaf with ``fn(leaf)``; shape, order and NULL parents stay.

    With ``text_first`` the function receives the leaf's text form; without it
    the function receives the value itself, which may be a whole array or
    struct. An unknown path raises ``ValueError``.
    """
    by_top: dict[str, list[list[str]]] = {}
    for path in paths:
        parts = split_path(path)
        if parts[0] not in df.columns:
            raise ValueError(f"unknown path {path!r}: no column {parts[0]!r}")
        by_top.setdefault(parts[0], []).append(parts)

    def leaf_fn(c: Column, dt: T.DataType) -> Column:
        return fn(default_text(c, dt)) if text_first else fn(c)

    out_cols = []
    for name in df.columns:
        field = df.schema[name]
        c = F.col(_q(name))
        for parts in by_top.get(name, []):
            path = join_path(parts)
            if len(parts) == 1:
                if text_first and isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
                    raise ValueError(f"path {path!r} is not a leaf")
                c = leaf_fn(c, field.dataType)
            else:
                c = _rewrite(c, field.dataType, parts[1:], leaf_fn, path)
        out_cols.append(c.alias(name))
    return df.select(*out_cols)


# Warehouse type names for Spark types, used when listing schema fields.
WAREHOUSE_TYPES = (
    (T.LongType, "INTEGER"), (T.IntegerType, "INTEGER"), (T.ShortType, "INTEGER"),
    (T.ByteType, "INTEGER"), (T.DoubleType, "FLOAT"), (T.FloatType, "FLOAT"),
    (T.DecimalType, "NUMERIC"), (T.StringType, "STRING"), (T.BooleanType, "BOOLEAN"),
    (T.DateType, "DATE"), (T.TimestampType, "TIMESTAMP"), (T.TimestampNTZType, "TIMESTAMP"),
    (T.BinaryType, "BYTES"), (T.StructType, "RECORD"), (T.MapType, "STRING"),
)


def warehouse_type(dt: T.DataType) -> str:
    for spark_type, name in WAREHOUSE_TYPES:
        if isinstance(dt, spark_type):
            return name
    return "STRING"


def schema_fields(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, str, str]]:
    """(field_path, type, mode) for every field depth-first; structs and children both.

    An array takes its element's type with mode REPEATED, and an array of
    structs also lists the struct's children.
    """
    out = []
    for f in schema.fields:
        path = prefix + (f.name,)
        dt, mode = f.dataType, "NULLABLE"
        if isinstance(dt, T.ArrayType):
            dt, mode = dt.elementType, "REPEATED"
        out.append((join_path(path), warehouse_type(dt), mode))
        if isinstance(dt, T.StructType):
            out.extend(schema_fields(dt, path))
    return out


def lookup_fields(schemas: Mapping[str, T.StructType], paths: Sequence[str]) -> list[tuple[str, str, str | None, str | None]]:
    """(name, path, type, mode) for every schema and requested path; type and mode are None where a schema lacks the path.

    Names match exactly. Back-quotes enclose a name that holds a dot.
    """
    rows = []
    for name, schema in schemas.items():
        known = {path: (kind, mode) for path, kind, mode in schema_fields(schema)}
        rows += [(name, path, *known.get(join_path(split_path(path)), (None, None))) for path in paths]
    return rows

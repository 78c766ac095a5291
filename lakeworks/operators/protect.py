"""Data protection: SQL functions, masks, column encryption, row policies, views.

These operators transform data; they do not enforce access. A reader with
direct access to the underlying files sees the original values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.columns import keep_last_mask, suffix_mask
from lakeworks.operators.nested import path_column, split_path, transform_paths
from lakeworks.operators.tables import quote_name


def define_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a scalar SQL function for the session, e.g.
    ``define_sql_function(spark, "strcon", "s STRING", "STRING", "concat(s, 'xyz')")``.

    SQL functions are inlined into the plan, so they run as built-in expressions.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def apply_sql_function(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Replace each listed top-level column with ``name(column)``."""
    return df.withColumns({c: F.call_function(name, F.col(c)) for c in columns})


def mask_suffix(df: DataFrame, column: str, keep: int = 5, prefix: str = "****") -> DataFrame:
    """A fixed prefix plus the last ``keep`` characters of a column."""
    return df.withColumn(column, suffix_mask(column, keep, prefix))


# Masking rules by name: each takes the column and its type.
MASK_RULES: dict[str, Callable[[Column, T.DataType], Column]] = {
    "hash": lambda c, dt: F.sha2(c.cast("string"), 256),
    "nullify": lambda c, dt: F.lit(None).cast(dt),
    "partial": lambda c, dt: keep_last_mask(c.cast("string"), 4, "X"),
}


def _leaf_type(schema: T.StructType, parts: Sequence[str]) -> T.DataType:
    dt: T.DataType = schema
    for p in parts:
        if isinstance(dt, T.ArrayType):
            dt = dt.elementType
        dt = dt[p].dataType
    return dt


def mask_by_policy(df: DataFrame, tags: Mapping[str, str], rules: Mapping[str, str],
                   cleared: Mapping[str, Sequence[str]], principal: str) -> DataFrame:
    """Apply each tagged path's rule unless ``principal`` is cleared for that tag.

    ``tags`` maps a path to a tag, ``rules`` a tag to a rule in ``MASK_RULES``,
    ``cleared`` a principal to the tags it may read in clear.
    """
    allowed = set(cleared.get(principal, ()))
    out = df
    for path, tag in tags.items():
        if tag in allowed:
            continue
        rule = MASK_RULES[rules[tag]]
        dt = _leaf_type(df.schema, split_path(path))
        out = transform_paths(out, [path], lambda c, r=rule, t=dt: r(c, t), text_first=False)
    return out


def encrypt_paths(df: DataFrame, paths: Sequence[str], key: bytes) -> DataFrame:
    """AES-GCM ciphertext (random nonce) of each listed leaf's text form; NULL stays NULL.

    The key travels in the query plan as a literal; take it from a secret store
    at run time and keep plan logging off where that matters.
    """
    k = F.lit(key)
    return transform_paths(df, paths, lambda c: F.aes_encrypt(c, k, F.lit("GCM")), text_first=True)


def decrypt_paths(df: DataFrame, paths: Sequence[str], key: bytes,
                  types: Mapping[str, T.DataType]) -> DataFrame:
    """Decrypt leaves written by ``encrypt_paths`` and cast them back to ``types``.

    A wrong key makes the authenticated decryption fail the job.
    """
    k = F.lit(key)
    out = df
    for path in paths:
        target = types[path]
        out = transform_paths(
            out, [path],
            lambda c, t=target: F.aes_decrypt(c, k, F.lit("GCM")).cast("string").cast(t),
            text_first=False)
    return out


def row_policy(df: DataFrame, grants: Mapping[str, Sequence[Column]], principal: str) -> DataFrame:
    """Rows for which any of the principal's predicates is true; no grant gives no rows.

    A NULL comparison counts as not true.
    """
    preds = list(grants.get(principal, ()))
    if not preds:
        return df.filter(F.lit(False))
    cond = preds[0]
    for p in preds[1:]:
        cond = cond | p
    return df.filter(F.coalesce(cond, F.lit(False)))


def restricted_view(spark: SparkSession, name: str, source: str, columns: Mapping[str, str], predicate: str = "true") -> DataFrame:
    """Publish the catalog view ``name`` (create or replace), which every session of the catalog can read.

    ``source`` is a table name or a file relation such as ``parquet.`/data/people.parquet```. ``columns`` maps each column of the view to
    its SQL expression; rows for which ``predicate`` is not true are hidden.
    """
    shown = ", ".join(f"{expression} AS `{column}`" for column, expression in columns.items())
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS SELECT {shown} FROM {source} WHERE {predicate}")
    return spark.table(name)


def leaf(path: str) -> Column:
    """Column for a dotted path (back-quoted parts may contain dots)."""
    return path_column(split_path(path))

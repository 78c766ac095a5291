"""Column-building helpers. All of them are built-in Spark expressions, so they
stay inside whole-stage code generation and never call Python per row."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Timestamp text with microseconds and offset, so text round trips keep every value.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# White space stripped from split text pieces: space, tab, CR and LF.
EDGE_WHITESPACE = "[ \t\r\n]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_name(resource_name: Column | str) -> Column:
    """Text after the last '/'; 'N/A' when NULL or empty; '' after a trailing '/'."""
    rn = col_of(resource_name)
    return (F.when(rn.isNull() | (rn == F.lit("")), F.lit("N/A"))
            .otherwise(F.substring_index(rn, "/", -1)))


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CRs and LFs (``trim`` removes only spaces)."""
    return F.regexp_replace(col_of(c), f"^{EDGE_WHITESPACE}+|{EDGE_WHITESPACE}+$", "")


def trim_decimal_text(s: Column) -> Column:
    """Drop trailing fractional zeros and a bare point from a decimal's text."""
    return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def suffix_mask(c: Column | str, keep: int = 5, prefix: str = "****") -> Column:
    """A fixed prefix followed by the last ``keep`` characters (code points); NULL stays NULL.

    Values of ``keep`` characters or fewer are shown whole after the prefix.
    """
    c = col_of(c)
    return F.concat(F.lit(prefix), F.substring(c, -int(keep), int(keep)))


def keep_last_mask(c: Column | str, keep: int = 4, fill: str = "X") -> Column:
    """Replace every character but the last ``keep`` with ``fill``; short values stay."""
    c = col_of(c)
    n = F.length(c)
    return F.when(n <= keep, c).otherwise(
        F.concat(F.repeat(F.lit(fill), n - keep), F.substring(c, -keep, keep)))


def whole_json(c: Column | str) -> Column:
    """The text as a VARIANT when all of it is one JSON value, else NULL.

    Spark's parser stops after the first value; as the only element of an array, nothing may follow it. The last value of a
    repeated key counts; Spark refuses such objects by default, so this changes the setting for the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(c) if isinstance(c, str) else c
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(values) == 1, F.get(values, 0))


def utc_date(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(timestamp)) / F.lit(86_400_000_000)).cast("int"))

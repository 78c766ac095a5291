"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in a few bits at most. Such pairs are
found by meeting in the middle: every fingerprint is sent to all bit patterns within half the allowed
distance, and two fingerprints within the whole distance always meet at one of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from lakeworks.llm.storage import stored, utf8, with_python
from lakeworks.operators.graph import connected_components

SEED = 42
SHINGLES_AT_ONCE = 1 << 16

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text's word shingles, repeats included.

    ASCII letters are lower-cased and words are split at ASCII white space. A text with fewer words
    than a shingle has one shingle of all its words; a text without words has fingerprint zero.
    A bit is set when it is set in over half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros((8, 8), dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        stop = min(total, start + SHINGLES_AT_ONCE)
        shingles = map(b" ".join, zip(*(words[start + k:stop + k] for k in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=stop - start)
        octets = hashes.view(np.uint8).reshape(-1, 8).astype(np.int64) + 256 * np.arange(8)
        ones += np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    bits = np.packbits((2 * ones > total).ravel(), bitorder="little")
    return int(bits.view("<i8")[0])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate component of every document.

    Returns one row per input row: the id, ``fingerprint`` (signed 64-bit integer), ``component_id``
    (the smallest id that can be reached over links) and ``component_size`` (rows in the component).
    ``max_bits`` is the largest number of differing bits that links two fingerprints; it must be even,
    so that both halves of a pair search equally far.

    Null and empty texts have fingerprint zero and are linked like any other. Repeated rows stay.
    A null id is never the smallest; a component of null ids only has a null ``component_id``.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    with_python(docs)

    @F.pandas_udf("long")
    def by_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    prints = stored(docs.select(F.col(id_col).alias("id"), by_text(utf8(text_col)).alias("fingerprint")), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"), F.count("*").alias("rows"))
    roots = connected_components(linked_fingerprints(distinct, max_bits), "fingerprint", "other")
    labelled = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("root", F.coalesce("root", "fingerprint")))
    components = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"),
                                              F.sum("rows").alias("component_size"))
    by_print = labelled.join(components, "root").select("fingerprint", "component_id", "component_size")
    return (prints.join(by_print, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id", "component_size"))


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``fingerprint``, ``other`` that connect all fingerprints within ``max_bits`` bits.

    ``distinct`` holds each ``fingerprint`` once. All fingerprints that meet at one bit pattern lie
    within ``max_bits`` of each other, so linking each to the smallest of them loses no connection.
    At most as many fingerprints can meet as there are patterns near one, whatever the data holds.
    """
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    near = distinct.select("fingerprint", F.explode(F.lit(signed)).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("pattern"))
    met = near.select("fingerprint", F.expr("min(fingerprint) OVER (PARTITION BY pattern)").alias("other"))
    return (met.where("fingerprint != other").distinct()
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest id.

    All columns stay. Rows with a null id stay, because no decision can name them.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("kept_id")).distinct()
    named = docs.join(kept, docs[id_col] == kept["kept_id"], "left_semi")
    return named.unionByName(docs.where(F.col(id_col).isNull()))

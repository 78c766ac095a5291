"""Exact duplicates of documents, with very large groups handled apart.

Digests that make up a noticeable share of all rows are found with Misra-Gries summaries. The row that
stays of each such group is settled by an aggregation and broadcast, so that its copies are dropped where they
are read. All other digests are shuffled as usual; none of them is large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from lakeworks.llm.storage import stored, with_python

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FREQUENT_SHARE = 1e-3


def digest(text: str | Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased, as lowercase hex; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER).cast("binary"), 256)


def add_counts(summary: Counter, counts: Counter, size: int) -> Counter:
    """Merge ``counts`` into a Misra-Gries summary of at most ``size`` keys.

    Each merge lowers all counters by the first one that doesn't fit, so a key's counter misses at most
    one part in ``size + 1`` of all rows seen.
    """
    merged = summary + counts
    if len(merged) <= size:
        return merged
    surplus = sorted(merged.values(), reverse=True)[size]
    return Counter({key: n - surplus for key, n in merged.items() if n > surplus})


def _summaries(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    summary, rows = Counter(), 0
    for batch in batches:
        rows += len(batch)
        summary = add_counts(summary, Counter(batch["digest"].value_counts().to_dict()), size)
    least = rows / size  # rarer keys can't tip the balance
    found = [(key, n) for key, n in summary.items() if n > least]
    yield pd.DataFrame(found, columns=["digest", "n"]).astype({"n": "int64"})


def frequent_digests(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Every ``digest`` that over ``share`` of the rows have, and perhaps some with over half of that.

    At most ``2 / share`` rows, whatever the data holds.
    """
    size = int(4 / share)
    with_python(digests)
    summaries = digests.select("digest").mapInPandas(lambda batches: _summaries(batches, size), "digest string, n long")
    return (summaries.groupBy("digest").agg(F.sum("n").alias("n"))
            .where(F.col("n") > F.lit(share / 2 * digests.count())).select("digest"))


def _frequent_winners(digests: DataFrame, share: float) -> DataFrame:
    """The row that stays and the exact size of each frequent group; at most ``2 / share`` rows."""
    frequent = F.broadcast(frequent_digests(digests, share))
    return (digests.join(frequent, "digest").groupBy("digest")
            .agg(F.max(F.struct("id", "row")).alias("winner"), F.count("*").alias("size")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     share: float = FREQUENT_SHARE) -> DataFrame:
    """Which rows are copies: one row per input row, dropped ones too.

    Texts are equal when they are identical after lower-casing A-Z only; null counts as empty. Returns the
    id, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` and ``text_sha256``. Exactly one
    row of each group is kept, also where rows with the largest id repeat. A null id is smaller than any other.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), digest(text_col).alias("digest"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
    winners = stored(_frequent_winners(digests, share), "frequent-digests")
    marked = digests.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    settled = marked.where("size IS NOT NULL")
    others = (marked.where("size IS NULL")
              .withColumn("winner", F.max(F.struct("id", "row")).over(group))
              .withColumn("size", F.count("*").over(group)))
    return settled.unionByName(others).select(
        F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          share: float = FREQUENT_SHARE) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id.

    All columns stay as they are. Copies in frequent groups are dropped before anything is shuffled.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), digest(text_col).alias("digest"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
    winners = stored(_frequent_winners(digests, share), "frequent-digests").select(
        "digest", F.col("winner.id").alias("winner_id"))
    packed = docs.select(digest(text_col).alias("digest"), F.struct(*docs.columns).alias("doc"))
    doc_id = F.col("doc").getField(id_col)
    left = (packed.join(F.broadcast(winners), "digest", "left")
            .where(F.col("winner_id").isNull() | (doc_id == F.col("winner_id"))))
    order = Window.partitionBy("digest").orderBy(doc_id.desc_nulls_last())
    return left.withColumn("place", F.row_number().over(order)).where("place = 1").select("doc.*")

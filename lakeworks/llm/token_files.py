"""Token ids of a whole corpus in compact files, and reading them back.

Ids are numbered anew by how often they occur, so that frequent ones fit into one byte. Each document's new ids are
stored in as few whole bytes as they need; the number of bytes of each stands apart in control bytes, two bits an id.
The files are Parquet, so that Spark commits, lists, splits and prunes them like any other table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeworks.llm.bpe import as_bytes, ship_tokenizer, token_table
from lakeworks.llm.storage import stored, with_python

# The byte lengths of the four ids that a control byte describes, for each of its 256 values.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1


def pack_ids(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    octets = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    lengths = 1 + (numbers >= 1 << 8).astype(np.uint8) + (numbers >= 1 << 16) + (numbers >= 1 << 24)
    codes = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    codes[:len(numbers)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    longest = lengths.max(initial=1)
    return control.tobytes(), octets[:, :longest][np.arange(longest) < lengths[:, None]].tobytes()


def unpack_ids(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack_ids`` stored."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    octets = np.zeros((n, 4), dtype=np.uint8)
    longest = lengths.max(initial=1)
    octets[:, :longest][np.arange(longest) < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return octets.view("<u4").ravel()


def _encoded(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """The ids of every document with ``end_id`` after them, as little-endian 16- or 32-bit integers."""
    name = ship_tokenizer(docs, tokenizer_file)

    @F.pandas_udf("width int, ids binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = token_table(name)
        width = 2 if max(table.vocabulary.size, end_id + 1) <= 1 << 16 else 4
        for texts in batches:
            yield pd.DataFrame({"width": width, "ids": [np.append(ids, end_id).astype(f"<u{width}").tobytes()
                                                        for ids in table.encode(texts)]})

    return docs.select(F.col(id_col).alias("id"), encoded(F.coalesce(text_col, F.lit(""))).alias("tokens")).select(
        "id", "tokens.*")


def id_counts(encoded: DataFrame) -> DataFrame:
    """How often each token ``id`` occurs in all documents; every task counts its own first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for width, ids in zip(batch["width"], batch["ids"]):
                found = np.bincount(np.frombuffer(ids, dtype=f"<u{width}"), minlength=len(totals))
                found[:len(totals)] += totals
                totals = found
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"token": seen, "n": totals[seen]})

    return encoded.select("width", "ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the token ids of all documents in ascending id order to the new folder ``path``.

    ``path/ids`` holds the numbering of the vocabulary and ``path/tokens`` the documents: rows are sorted within each
    file, and ``part`` numbers the files in order. ``end_id`` follows each document; a null text counts as empty. A null id
    comes first. Repeated ids stand side by side in any order. The numbering has at most one row for each token.
    """
    encoded = stored(_encoded(docs, tokenizer_file, end_id, id_col, text_col), "token-ids")
    counts = id_counts(encoded).toPandas().sort_values(["n", "token"], ascending=[False, True])
    spark = docs.sparkSession
    tokens = counts["token"].to_numpy(dtype=np.int64)
    spark.createDataFrame(pd.DataFrame({"rank": np.arange(len(tokens)), "token": tokens}), "rank long, token long"
                          ).coalesce(1).write.parquet(f"{path}/ids")
    ranks = np.zeros(tokens.max(initial=0) + 1, dtype=np.uint32)
    ranks[tokens] = np.arange(len(tokens))
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("start_in_part long, n_tokens long, control binary, data binary")
    def packed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        total = 0
        for widths, ids in batches:
            numbers = [shared.value[np.frombuffer(i, dtype=f"<u{width}")] for width, i in zip(widths, ids)]
            lengths = np.array([len(n) for n in numbers], dtype=np.int64)
            parts = [pack_ids(n) for n in numbers]
            yield pd.DataFrame({"start_in_part": total + np.cumsum(lengths) - lengths, "n_tokens": lengths,
                                "control": [p[0] for p in parts], "data": [p[1] for p in parts]})
            total += lengths.sum()

    (encoded.repartitionByRange("id").sortWithinPartitions("id")
     .select(F.spark_partition_id().alias("part"), F.col("id").alias(id_col), packed("width", "ids").alias("doc"))
     .select("part", id_col, "doc.*").write.parquet(f"{path}/tokens"))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of the token files in ``path``.

    Returns the id, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` as little-endian unsigned
    32-bit integers.
    """
    numbering = spark.read.parquet(f"{path}/ids").toPandas().sort_values("rank")
    shared = spark.sparkContext.broadcast(numbering["token"].to_numpy(dtype=np.uint32))
    docs = with_python(spark.read.parquet(f"{path}/tokens"))

    @F.pandas_udf("binary")
    def unpacked(n_tokens: pd.Series, control: pd.Series, data: pd.Series) -> pd.Series:
        return pd.Series([as_bytes(shared.value[unpack_ids(c, d, n)]) for n, c, d in zip(n_tokens, control, data)])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that its size is known: one row for each file, which Spark need not shuffle the documents to join.
    parts = stored(docs.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
                   .select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")), "parts")
    return docs.join(parts, "part").select(
        id_col, (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens",
        unpacked("n_tokens", "control", "data").alias("ids"))

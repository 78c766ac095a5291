"""Packing tokenised documents into sequences of a fixed length with little padding.

Pieces are packed by length alone: lengths are placed longest first, each into the emptiest open packs that have
room, many equal packs at a time. The plan grows with the number of lengths, not with the documents; each document
finds its place in it by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window, functions as F

from lakeworks.llm.bpe import CHARS_AT_ONCE, PIECES, PairMerger, WordTable, as_bytes, byte_symbols, ship_tokenizer
from lakeworks.llm.storage import stored

# The number of the one token of the byte-level vocabulary that texts may name but that no merge makes.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PLACES = "length long, first_rank long, end_rank long, first_sequence long, offset long"


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length in packs of ``capacity`` tokens.

    Each place is (length, first rank, end rank, first sequence, offset): the pieces of that length with
    these ranks go to consecutive sequences from the first one on, each at the same offset.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    open_packs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: (first sequence, number)
    places, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, end = 0, histogram[length]
        while rank < end:
            room = max((r for r, packs in open_packs.items() if packs and r >= length), default=None)
            if room is None:
                room, first, number = capacity, sequences, end - rank
                sequences += number
            else:
                first, number = open_packs[room].pop()
            used = min(number, end - rank)
            if used < number:
                open_packs[room].append((first + used, number - used))
            open_packs[room - length].append((first, used))
            places.append((length, rank, rank + used, first, capacity - room))
            rank += used
    return places


def ranked(pieces: DataFrame, by: str, order: list[str], rows_per_group: int = 10_000) -> DataFrame:
    """``pieces`` with ``rank``, their number from 0 among the rows with an equal value of ``by``.

    Rows are numbered within hashed groups of about ``rows_per_group`` rows, which then get an offset each; so a value
    that many rows share is numbered by many tasks.
    """
    groups = pieces.count() // rows_per_group + 1
    spread = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = spread.groupBy(by, "_group").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(by).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(by, "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(by, "_group").orderBy(*order))
    return (spread.withColumn("_place", within).join(offsets, [by, "_group"])
            .withColumn("rank", F.col("_place") - 1 + F.col("_before")).drop("_group", "_place", "_before"))


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each one is placed.

    ``length`` holds each piece's tokens, from 1 to ``capacity``; all other columns stay. ``order`` names columns that
    tell pieces apart. Pieces that are equal in all of them may change places. No rows give no sequences.
    """
    histogram = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = pieces.sparkSession.createDataFrame(plan_packs(histogram, capacity), PLACES)
    own = ranked(pieces, "length", order)
    placed = own.join(F.broadcast(places), (own["length"] == places["length"]) & (own["rank"] >= places["first_rank"])
                      & (own["rank"] < places["end_rank"])).drop(places["length"])
    return (placed.withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
            .drop("rank", "first_rank", "end_rank", "first_sequence"))


def token_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks that the file ``path`` lists, one in a line."""
    with open(SparkFiles.get(path), "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of the file ``path``."""
    return tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=token_ranks(path), special_tokens=SPECIAL_TOKENS)


def halves(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens that ``token`` is merged from."""
    parts = [token[k:k + 1] for k in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda k: ranks.get(parts[k] + parts[k + 1], len(ranks)))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


@cache
def long_run_table(path: str) -> WordTable:
    """The same vocabulary for texts with white space too long for the pattern search of ``byte_encoding``."""
    ranks, symbols = token_ranks(path), byte_symbols()

    def spelled(token: bytes) -> str:
        return "".join(symbols[byte] for byte in token)

    merges = [[spelled(half) for half in halves(token, ranks)] for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    special = dict.fromkeys(("single_word", "lstrip", "rstrip", "normalized"), False) | {"special": True}
    return WordTable(PairMerger(json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "normalizer": None, "post_processor": None, "decoder": None,
        "model": {"type": "BPE", "vocab": {spelled(token): rank for token, rank in ranks.items()}, "merges": merges,
                  "end_of_word_suffix": None},
        "added_tokens": [{"content": token, "id": number, **special} for token, number in SPECIAL_TOKENS.items()],
        "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}})))


def encode(text: str, path: str) -> np.ndarray:
    """The token ids of a whole text."""
    try:
        return byte_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of about a million white-space characters or more
        return next(long_run_table(path).encode([text]))


def in_steps(texts: pd.Series, chars: int = CHARS_AT_ONCE) -> Iterator[pd.Series]:
    """``texts`` in order, in slices of about ``chars`` characters, so that only one slice's results are held at a time."""
    before = texts.str.len().cumsum().shift(fill_value=0)
    for _, some in texts.groupby(before.to_numpy(dtype="int64") // chars, sort=False):
        yield some


def token_pieces(docs: DataFrame, ranks_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 1024) -> DataFrame:
    """Every document's token ids with ``end_id`` after them, cut every ``capacity`` tokens.

    ``ranks_file`` lists a byte-level BPE vocabulary: base64 of each token, and its rank.

    Returns one row per piece: the id, ``start`` (the document's tokens before the piece), ``length``, ``doc_tokens``,
    ``ids`` as little-endian unsigned 32-bit integers, and their checksum ``ids_crc32``. A null text counts as empty.
    """
    name = ship_tokenizer(docs, ranks_file)
    step = 4 * capacity

    def cut(ids: np.ndarray) -> list[bytes]:
        data = as_bytes(np.append(ids, end_id))
        return [data[at:at + step] for at in range(0, len(data), step)]

    @F.pandas_udf("doc_tokens long, pieces array<binary>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for some in in_steps(texts):
                pieces = [cut(encode(t, name)) for t in some]
                yield pd.DataFrame({"doc_tokens": [sum(map(len, p)) // 4 for p in pieces], "pieces": pieces})

    rows = docs.select(id_col, encoded(F.coalesce(text_col, F.lit(""))).alias("doc")).select(
        id_col, "doc.doc_tokens", F.posexplode("doc.pieces").alias("piece", "ids"))
    return rows.select(id_col, (F.col("piece").cast("long") * capacity).alias("start"),
                       (F.length("ids") / 4).cast("long").alias("length"), "doc_tokens", "ids", F.crc32("ids").alias("ids_crc32"))


def pack_documents(docs: DataFrame, ranks_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``. The pieces of a sequence follow each
    other without gaps; what is missing to ``capacity`` at its end is padding. Each token lies in exactly one piece.
    Repeated rows are packed once each.
    """
    pieces = stored(token_pieces(docs, ranks_file, end_id, id_col, text_col, capacity), "pieces", compression="zstd")
    return pack_pieces(pieces, [id_col, "start", "ids_crc32"], capacity)

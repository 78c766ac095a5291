"""Encoding, packing and token files, against the tokenizers library and exact round trips."""

import os
import random
import time
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, strategies as st
from tokenizers import Tokenizer

from lakeworks.llm import bpe, packing, queries, token_files

PARTS = ["  ", " ", "\n", "\t", "<|endoftext|>", "a", "aaaa", "the", "'s", "'ll", "é", "é", "漢字", "12", "½", "!!", " ",
         "\x1c", "\x85", "　", "😀", "İ", "ß", "\0", "<|", "|>", "\r\n", "Σ", "ΑΣ", "<|startoftext|>", "Ａ"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as definition:
        table = bpe.WordTable(bpe.PairMerger(definition.read()), chars_kept=2000)
    draw = random.Random(7)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(25))) for _ in range(3000)]
    for text, ids in zip(texts, table.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        if name.startswith("byte"):
            assert table.vocabulary.decode(ids) == text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_character_between_letters(tokenizer_dir, name):
    with open(os.path.join(tokenizer_dir, name), encoding="utf-8") as file:
        definition = file.read()
    library, table = Tokenizer.from_str(definition), bpe.WordTable(bpe.PairMerger(definition))
    texts = [f"a{chr(c)}b" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(texts), 50_000):
        some = texts[start:start + 50_000]
        expected = library.encode_batch(some, add_special_tokens=False)
        assert [t for t, ids, e in zip(some, table.encode(some), expected) if ids.tolist() != e.ids] == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_huge_word(tokenizer_dir, name):
    with open(os.path.join(tokenizer_dir, name), encoding="utf-8") as file:
        table = bpe.WordTable(bpe.PairMerger(file.read()))
    text = "one " + "".join(random.Random(2).choices("abcdef", k=1_500_000)) + " two"
    start = time.process_time()
    whole, = table.encode([text])
    assert time.process_time() - start < 20 and len(whole) > 100_000
    assert whole.tolist() == table.vocabulary.library.encode(text, add_special_tokens=False).ids


def library_ids(tokenizer_dir, name, docs):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    return [(r["doc_id"], library.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs.collect()]


def test_round_trip(docs, tokenizer_dir):
    found = bpe.encode_and_decode(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).collect()
    expected = library_ids(tokenizer_dir, "byte_bpe_50k.json", docs)
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found] == expected
    assert [r["decoded"] for r in found] == [r["text"] or "" for r in docs.collect()]


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50)))
def test_plan_places_every_piece_once(histogram):
    used, ranks = {}, {}
    for length, first, end, sequence, offset in packing.plan_packs(histogram, 64):
        ranks.setdefault(length, []).extend(range(first, end))
        for k in range(end - first):
            used.setdefault(sequence + k, []).append((offset, length))
    assert {length: sorted(r) for length, r in ranks.items()} == {length: list(range(n)) for length, n in histogram.items()}
    for pieces in used.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64


def test_packed_pieces_hold_all_tokens(docs, tokenizer_dir):
    pieces = packing.pack_documents(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), capacity=128).collect()
    expected = sorted(zlib.crc32(np.array([*ids, 0], "<u4").tobytes()) for _, ids in
                      library_ids(tokenizer_dir, "byte_bpe_50k.json", docs) if len(ids) < 128)
    assert sorted(p["ids_crc32"] for p in pieces if p["doc_tokens"] <= 128) == expected
    assert all(zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"] for p in pieces)
    assert len({(p["sequence_id"], p["offset"]) for p in pieces}) == len(pieces)
    assert not packing.pack_documents(docs.limit(0), os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")).count()


def test_sequences_hold_the_ids_of_all_documents(docs, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    found = {}
    for p in sorted(queries.pack(docs.where("doc_id IS NOT NULL").distinct()).collect(), key=lambda p: p["start"]):
        found.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    expected = library_ids(tokenizer_dir, "byte_bpe_50k.json", docs.where("doc_id IS NOT NULL").distinct())
    assert found == {doc_id: [*ids, 0] for doc_id, ids in expected}


def test_ids_are_made_for_few_texts_at_a_time():
    texts = pd.Series(["a" * 300] * 1_000 + ["b" * 5_000, ""] + ["c"] * 10, index=range(5, 1_017))
    steps = list(packing.in_steps(texts, chars=1_000))
    assert pd.concat(steps).equals(texts)
    assert all(some.str.len().iloc[:-1].sum() <= 1_000 for some in steps) and len(steps) < 400
    assert not list(packing.in_steps(texts[:0]))


def test_very_long_white_space(spark, tokenizer_dir):
    # Made-up texts with two million spaces, at the end and before a word.
    docs = spark.createDataFrame([(1, "It's 漢字<|endoftext|>" + " " * 2_000_000), (2, "a\n" + " " * 2_000_000 + "the end")], "doc_id long, text string")
    pieces = packing.token_pieces(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), end_id=0).orderBy("doc_id", "start").collect()
    for doc_id, ids in library_ids(tokenizer_dir, "byte_bpe_50k.json", docs):
        assert b"".join(p["ids"] for p in pieces if p["doc_id"] == doc_id) == np.array([*ids, 0], "<u4").tobytes()


@given(st.lists(st.integers(0, (1 << 32) - 1) | st.integers(0, 300)))
def test_packed_numbers_come_back(numbers):
    control, data = token_files.pack_ids(np.array(numbers, dtype=np.uint32))
    assert token_files.unpack_ids(control, data, len(numbers)).tolist() == numbers


def test_token_files_come_back_in_order(spark, docs, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = docs.where("doc_id IS NOT NULL").distinct()
    token_files.write_token_files(docs.repartition(4), str(tmp_path / "files"), path, end_id=2)
    at = 0
    expected = sorted(library_ids(tokenizer_dir, "word_bpe_49k.json", docs))
    for row, (doc_id, ids) in zip(token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect(), expected):
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, at, [*ids, 2])
        at += row["n_tokens"]
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path, end_id=2)
    assert not token_files.read_token_files(spark, str(tmp_path / "none")).count()

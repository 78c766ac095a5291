"""Byte-pair encoding of whole texts, and back.

Texts are cut at spaces into words, distinct words are encoded once, and the ids of a text are gathered from
the table of its words. New words are encoded together: their symbols lie in one flat array, and every round
merges the lowest-ranked pair of each word, found by binary search in the sorted list of mergeable pairs.

Two rare kinds of words go to the tokenizers library instead: those with characters that Python's Unicode tables don't know,
as newer tables may class or lower-case them differently, and huge ones, which would need as many rounds as they are long.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from lakeworks.llm.storage import with_python

# The pieces that byte-level vocabularies merge within: contractions, letters, digits, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Marks between words and between pieces. As bytes, they are none of UTF-8.
WORD_END, PIECE_END = "\udcfe", "\udcff"
CHARS_AT_ONCE = 1 << 20
CHARS_KEPT = 6 << 20
LONGEST_WORD = 20_000
NO_RANK = np.iinfo(np.int32).max

_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` at ``starts`` with ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return flat[:0]
    return flat[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class PairMerger:
    """A BPE vocabulary over byte symbols that encodes many words at a time and decodes ids."""

    def __init__(self, definition: str):
        """``definition`` is the JSON text of a tokenizer file.

        Understood are byte-level vocabularies, and those that compose and lower-case characters, drop white
        space, split by a pattern of their own and mark the last symbol of each piece.
        """
        self.definition = definition
        tokenizer = json.loads(definition)
        model, vocabulary = tokenizer["model"], tokenizer["model"]["vocab"]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        if any(regex.search(r"\s", token) for token in self.added):
            raise ValueError("added tokens with white space are not supported")
        self.lowers = bool(tokenizer["normalizer"])
        splitters = (tokenizer["pre_tokenizer"].get("pretokenizers") or [{}])[0]
        own = splitters["pattern"]["Regex"] if splitters.get("behavior") == "Removed" else PIECES
        # Inside words, a mark is neither white space nor a sign.
        own = own.replace(r"[^\s", rf"[^{WORD_END}\s").replace(r"(?!\S)", rf"(?![^\s{WORD_END}])")
        self.pieces = regex.compile(own.replace(r"\s", r"\p{White_Space}") + "|" + WORD_END)
        self.split_added = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")" if self.added else r"(?!)")

        symbols, suffix = byte_symbols(), model["end_of_word_suffix"] or ""
        self.size = max([*vocabulary.values(), *self.added.values()]) + 1
        # A pair of ids makes one key; for vocabularies of up to 65,535 tokens, 32 bits hold it.
        self.id_type = np.uint32 if self.size < 1 << 16 else np.uint64
        # From 256 on stand the bytes that end a piece.
        self.of_byte = np.array([vocabulary[s + end] for end in ("", suffix) for s in symbols], dtype=self.id_type)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=self.id_type)
        order = np.argsort(keys)
        # After the sorted pairs stands one that no two symbols make: it has no rank.
        self.keys = np.append(keys[order], np.iinfo(self.id_type).max)
        self.ranks = np.append(order, NO_RANK).astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=self.id_type)[order]
        # Every word starts as bytes, so their pairs are searched for once.
        self.byte_rules = self._rules(self.of_byte[:, None], self.of_byte).astype(np.int32)

        byte_of = {s: byte for byte, s in enumerate(symbols)}
        spelled = [b""] * self.size
        for token, number in {**vocabulary, **self.added}.items():
            spelled[number] = b"".join(bytes([byte_of[c]]) if c in byte_of else c.encode() for c in token)
        self.token_bytes = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.token_lengths = np.array([len(s) for s in spelled], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizers library with the same vocabulary."""
        library = Tokenizer.from_str(self.definition)
        library.no_truncation()
        library.no_padding()
        return library

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each word has."""
        joined = "".join([word + WORD_END for word in words])
        unknown = {c for c in set(joined) if unicodedata.category(c) == "Cn"}
        if not unknown and max(map(len, words), default=0) <= LONGEST_WORD:
            return self._encode_known(words, joined)
        apart = {k for k, word in enumerate(words) if len(word) > LONGEST_WORD or not unknown.isdisjoint(word)}
        known = ["" if k in apart else word for k, word in enumerate(words)]
        ids, lengths = self._encode_known(known, "".join([word + WORD_END for word in known]))
        each = np.split(ids, np.cumsum(lengths)[:-1])
        for k in apart:
            each[k] = np.array(self.library.encode(words[k], add_special_tokens=False).ids, dtype=self.id_type)
        return np.concatenate(each), np.array([len(i) for i in each], dtype=np.int64)

    def _encode_known(self, words: list[str], joined: str) -> tuple[np.ndarray, np.ndarray]:
        """The same by merging pairs; ``joined`` holds the words with a mark after each."""
        if self.split_added.search(joined):
            return self._encode_with_added(words)
        if self.lowers:
            # Each character by itself: a sigma at the end of a word is no special case.
            joined = (joined if joined.isascii() else unicodedata.normalize("NFC", joined).replace("Σ", "σ")).lower()
        data = np.frombuffer(PIECE_END.join(self.pieces.findall(joined)).encode("utf-8", "surrogateescape"), dtype=np.uint8)
        visible = data < 0xFE
        piece, word = np.cumsum(data == 0xFF), np.cumsum(data == 0xFE)
        data, piece, word = data[visible], piece[visible], word[visible]
        last = np.flatnonzero(np.diff(piece, append=-1))
        data = data.astype(np.int32)
        data[last] += 256
        word_of_piece = np.zeros(piece[-1] + 1 if len(piece) else 0, dtype=np.int64)
        word_of_piece[piece[last]] = word[last]
        ids, piece = self.merge(data, piece)
        return ids, np.bincount(word_of_piece[piece], minlength=len(words))

    def _encode_with_added(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that hold texts of added tokens, which are never split or merged."""
        parts = [self.split_added.split(word) for word in words]
        owners = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        flat = [part for p in parts for part in p]
        plain = ["" if part in self.added else part for part in flat]
        ids, lengths = self._encode_known(plain, "".join([word + WORD_END for word in plain]))
        each = np.split(ids, np.cumsum(lengths)[:-1])
        each = [np.array([self.added[part]], dtype=self.id_type) if part in self.added else i for part, i in zip(flat, each)]
        return np.concatenate(each), np.bincount(owners, [len(i) for i in each], len(words)).astype(np.int64)

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair of symbols stands in the sorted pairs; the last place if it can't be merged."""
        pair = left * self.id_type(self.size) + right
        at = np.searchsorted(self.keys, pair)
        return np.where(self.keys[at] == pair, at, len(self.keys) - 1)

    def merge(self, data: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs of all pieces until none is left; ``piece`` numbers each byte's piece, ascending.

        The last byte of each piece is given plus 256.
        """
        none = len(self.keys) - 1
        symbols, rule = self.of_byte[data], np.full(len(data), none, dtype=np.int32)
        rule[:-1] = np.where(data[:-1] < 256, self.byte_rules[data[:-1], data[1:]], none)
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            rank = self.ranks[rule]
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
            final = lowest == NO_RANK
            done.append((symbols[final], piece[final]))
            first = np.flatnonzero((rank == lowest) & ~final)
            if not len(first):
                break
            # Where one symbol repeats, its pairs overlap: from the left of such a run, every other pair counts.
            run = np.r_[True, first[1:] != first[:-1] + 1]
            place = np.arange(len(first))
            first = first[(place - place[run][np.cumsum(run) - 1]) % 2 == 0]
            symbols[first] = self.merged[rule[first]]
            stays = ~final
            stays[first + 1] = False
            at = (np.cumsum(stays) - 1)[first]
            symbols, piece, rule = symbols[stays], piece[stays], rule[stays]
            changed = np.concatenate([at, at[at > 0] - 1])
            rule[changed] = none
            changed = changed[changed < len(symbols) - 1]
            changed = changed[piece[changed] == piece[changed + 1]]
            rule[changed] = self._rules(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, piece
        ids, pieces = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(pieces, kind="stable")
        return ids[order], pieces[order]

    def decode(self, ids: np.ndarray) -> str:
        """The text of byte-level ids; bytes that are no UTF-8 become replacement characters."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes().decode(
            "utf-8", "replace")


class WordTable(dict):
    """Numbers of the words seen, and the token ids of each.

    A text's words are cut before each space that a visible character follows, where no token can reach across.
    The first word of a text, which has no space before it, is held as a tuple. Once the words seen have
    ``chars_kept`` characters, only the most used ones stay, so the table's memory is bounded.
    """

    def __init__(self, vocabulary: PairMerger, chars_kept: int = CHARS_KEPT):
        super().__init__()
        self.vocabulary, self.chars_kept = vocabulary, chars_kept
        self.new = []
        self.ids = np.zeros(0, dtype=np.uint32)
        # For each word: where its ids start, their number, its characters, and how often it was seen.
        self.starts = self.lengths = self.chars = self.uses = np.zeros(0, dtype=np.int64)

    def __missing__(self, word):
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def _forget_rare(self) -> None:
        """Keep repeated words only, the most used first, up to half of the characters allowed."""
        order = np.argsort(-self.uses, kind="stable")
        fits = (np.cumsum(self.chars[order]) <= self.chars_kept // 2) & (self.uses[order] > 1)
        kept = np.sort(order[fits])
        words = list(self)
        self.clear()
        self.update((words[k], number) for number, k in enumerate(kept.tolist()))
        self.ids = gather(self.ids, self.starts[kept], self.lengths[kept])
        self.lengths, self.chars = self.lengths[kept], self.chars[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Halved, so that words that were common only once give way in time.
        self.uses = self.uses[kept] // 2

    def _learn(self) -> None:
        words = [w[0] if isinstance(w, tuple) else " " + w for w in self.new]
        self.new = []
        ids, lengths = self.vocabulary.encode_words(words)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.chars = np.concatenate([self.chars, np.fromiter(map(len, words), dtype=np.int64, count=len(words))])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), dtype=np.int64)])

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The token ids of each text, as unsigned 32-bit integers."""
        waiting, chars = [], 0
        for text in texts:
            words = _WORD_START.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")
            words[0] = (words[0],)
            waiting.append(np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words)))
            chars += len(text)
            if chars >= CHARS_AT_ONCE:
                yield from self._gather(waiting)
                waiting, chars = [], 0
        yield from self._gather(waiting)

    def _gather(self, waiting: list[np.ndarray]) -> Iterator[np.ndarray]:
        if self.new:
            self._learn()
        for numbers in waiting:
            yield gather(self.ids, self.starts[numbers], self.lengths[numbers])
        if waiting:
            self.uses += np.bincount(np.concatenate(waiting), minlength=len(self.uses))
        if self.chars.sum() > self.chars_kept:
            self._forget_rare()


@cache
def token_table(path: str) -> WordTable:
    """A table for the tokenizer file ``path``, which ``ship_tokenizer`` sent to the executors.

    Later tasks of the same Python process go on with the words that earlier ones have learned.
    """
    with open(SparkFiles.get(path), encoding="utf-8") as definition:
        return WordTable(PairMerger(definition.read()))


def ship_tokenizer(df: DataFrame, tokenizer_file: str) -> str:
    """Send a tokenizer file to every executor; returns the name to open it by there."""
    with_python(df).sparkSession.sparkContext.addFile(tokenizer_file)
    return os.path.basename(tokenizer_file)


def as_bytes(ids: np.ndarray) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return ids.astype("<u4").tobytes()


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns one row per input row: the id, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``. ``tokenizer_file`` holds a byte-level BPE vocabulary as JSON. The texts of its added tokens become those
    tokens. A null text counts as empty and has no ids.
    """
    name = ship_tokenizer(docs, tokenizer_file)

    @F.pandas_udf("n_tokens long, ids binary, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = token_table(name)
        for texts in batches:
            ids = list(table.encode(texts))
            yield pd.DataFrame({"n_tokens": [len(i) for i in ids], "ids": [as_bytes(i) for i in ids],
                                "decoded": [table.vocabulary.decode(i) for i in ids]})

    return docs.select(id_col, encoded(F.coalesce(text_col, F.lit(""))).alias("encoded")).select(id_col, "encoded.*")

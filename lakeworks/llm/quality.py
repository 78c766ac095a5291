"""Quality rules for texts, mainly how much of a text repeats itself.

Repetition is measured by coverage: the share of a text's characters that lie inside word sequences or lines
which occur more than once in it. Sequences of several lengths are compared by rolling hashes in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lakeworks.llm.storage import utf8, with_python

WINDOW = 8
_SYMBOLS = bytes(b"#*$%&|<>")
_NOT_SYMBOLS = bytes(sorted(set(range(256)) - set(_SYMBOLS)))
_CONTINUATION = bytes(range(0x80, 0xC0))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityLimits:
    """The largest shares that an acceptable text may have."""

    min_words: int = 20
    repeat_words: float = 0.30
    # Share of word characters in repeated sequences of so many words.
    repeated_ngrams: dict[int, float] = field(default_factory=lambda: {3: 0.60, 5: 0.45, 10: 0.30})
    # Share of word characters in lines that repeat an earlier one.
    repeated_lines: float = 0.30
    symbols_per_word: float = 0.30
    exclamations_per_word: float = 0.50


def window_hashes(words: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """A 64-bit hash of every run of so many word numbers, for each of the sizes."""
    mixed = (words.astype(np.uint64) + np.uint64(1)) * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    hashes, rolling = {}, np.zeros(len(words), dtype=np.uint64)
    for size in range(1, max(sizes) + 1):
        if size > len(words):
            break
        count = len(words) - size + 1
        rolling = rolling[:count] * _MULTIPLIER + mixed[size - 1:]
        if size in sizes:
            hashes[size] = rolling
    return hashes


def repeated_words(hashes: np.ndarray, size: int) -> np.ndarray:
    """Marks the words that lie in a run of ``size`` words found twice or more, the first time included."""
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes) + size - 1, dtype=bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
        edges = np.zeros(len(covered) + 1, dtype=np.int32)
        starts = np.flatnonzero(twice[at] == hashes)
        edges[starts] += 1
        edges[starts + size] -= 1
        covered = np.cumsum(edges[:-1]) > 0
    return covered


def measure(text: bytes, limits: QualityLimits) -> tuple:
    """The counts of one UTF-8 text and whether it passes; columns as in ``MEASURES``."""
    words = text.split()
    n_words = len(words)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=n_words)
    chars_of = np.array([len(w.translate(None, _CONTINUATION)) for w in numbers], dtype=np.int64)
    chars = chars_of[ids] if n_words else chars_of
    word_chars = int(chars.sum())
    n_symbols = len(text.translate(None, _NOT_SYMBOLS))

    seen, n_dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += sum(len(w.translate(None, _CONTINUATION)) for w in line.split())
        elif line and not line.isspace():
            seen.add(line)

    hashes = window_hashes(ids, [WINDOW, *limits.repeated_ngrams])
    n_repeat_words = int(repeated_words(hashes[WINDOW], WINDOW).sum()) if WINDOW in hashes else 0
    base_failed = n_words < limits.min_words or n_repeat_words > limits.repeat_words * n_words
    coverage = {size: float(chars[repeated_words(hashes[size], size)].sum()) / word_chars if size in hashes else 0.0
                for size in limits.repeated_ngrams}
    lines = dup_line_chars / word_chars if word_chars else 0.0
    kept = (not base_failed and lines <= limits.repeated_lines
            and all(coverage[size] <= most for size, most in limits.repeated_ngrams.items())
            and n_symbols <= limits.symbols_per_word * n_words
            and text.count(b"!") <= limits.exclamations_per_word * n_words)
    return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, lines,
            max(coverage.values(), default=0.0))


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
            "kept boolean, repeated_line_share double, repeated_ngram_share double")


def measured(docs: DataFrame, text_col: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """``docs`` with a struct column ``quality`` of each whole text's measures.

    ``n_words`` counts words between ASCII white space, ``word_chars`` their code points, ``n_symbols`` the
    characters #*$%&|<>, ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` words in 8-word runs
    found more than once. ``base_failed`` tells whether the text is too short or repeats too many of these runs; ``kept``
    whether it passes every limit. A null text counts as one without words. Rows don't affect each other.
    """
    with_python(docs)
    names = [c.split()[0] for c in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(text, limits) for text in texts], columns=names)

    return docs.withColumn("quality", quality(utf8(text_col)))


def keep_good(docs: DataFrame, text_col: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` whose text passes every limit, with their columns as they are."""
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("text"))
    return measured(packed, "text", limits).where("quality.kept").select("doc.*")

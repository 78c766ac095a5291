"""Stretches of text that repeat themselves with some period, counted in words.

Periods below 16 words are found by comparing every word with the one so many places before it. Longer periods are found
scale by scale. At scale ``t``, the surroundings of a word alone decide whether its position is selected: the ``t`` words
from it, or those ``t`` words further on, must have the smallest hash nearby. Equal passages therefore hold selected
positions at equal places, and two selected positions followed by the same ``2 t`` words propose their distance as a
period. Nothing is selected inside stretches whose period is at most ``t / 3``; where two such stretches touch, their
alignment gives the missing periods.

All comparisons use exact names of word sequences, so a found run is a run and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeworks.llm.storage import utf8, with_python

SMALL_PERIODS = 16
_FIRST_SCALE = 2  # 2 ** 2 words, which serves periods from 16 to 31
_WORDS_AT_ONCE = 400_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sequence_names(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number for the sequence of so many words from each position.

    Two positions have the same number if and only if their sequences are equal. Numbers from ``len(words)`` on
    stand for sequences that occur once. The list ends where no longer sequence occurs twice.
    """
    size = len(words)
    once = np.arange(size, 2 * size, dtype=np.int32)
    names, places, keys = [], np.arange(size), words.astype(np.int64)
    while True:
        _, numbers, counts = np.unique(keys, return_inverse=True, return_counts=True)
        twice = counts[numbers] > 1
        if names and not twice.any():
            return names
        named = once.copy()
        named[places[twice]] = numbers[twice]
        names.append(named)
        width = 2 ** (len(names) - 1)
        places = np.flatnonzero((named[:-width] < size) & (named[width:] < size)) if width < size else np.zeros(0, np.int64)
        keys = named[places] * np.int64(size) + named[places + width]


def _small_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    for period in range(1, SMALL_PERIODS):
        same = np.flatnonzero(words[period:] == words[:-period])
        starts = same[np.diff(same, prepend=-2) != 1]
        ends = same[np.diff(same, append=len(words) + 1) != 1] + 1
        keep = ends - starts >= max(period, 4 - period)
        yield np.stack([starts[keep], ends[keep] + period, np.full(keep.sum(), period)], axis=1)


def selected_positions(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Marks the selected positions; ``names`` are those of ``2 ** scale`` words, ``runs`` the runs with shorter periods."""
    width = 2 ** scale
    periodic = np.zeros(len(names) + 1, dtype=np.int32)
    inside = runs[(runs[:, 2] <= width // 3) & (runs[:, 1] - runs[:, 0] >= width)]
    np.add.at(periodic, inside[:, 0], 1)
    np.add.at(periodic, inside[:, 1] - width + 1, -1)
    hashes = names.astype(np.uint64) * _MULTIPLIER
    never = np.uint64(2 ** 64 - 1)
    hashes[np.cumsum(periodic[:-1]) > 0] = never
    least = hashes.copy()
    for step in range(scale):
        np.minimum(least[:-2 ** step], least[2 ** step:], out=least[:-2 ** step])
    chosen = np.zeros(len(names), dtype=bool)
    here, there = hashes[:-width], hashes[width:]
    nearby = np.minimum(least[:-width], there)
    chosen[:-width] = ((nearby == here) | (nearby == there)) & (nearby < never)
    return chosen


def _extended(names: list[np.ndarray], starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """The longest run with each period around each position, as rows ``start, end, period``."""
    size = len(names[0])
    left, right = starts.copy(), starts.copy()
    for scale in reversed(range(len(names))):
        name, width = names[scale], 2 ** scale
        other = right + periods
        right += width * ((other < size) & (name[np.minimum(right, size - 1)] == name[np.minimum(other, size - 1)]))
        before = np.maximum(left - width, 0)
        left -= width * ((left >= width) & (name[before] == name[before + periods]))
    found = np.stack([left, right + periods, periods], axis=1)
    return found[right - left >= periods]


def _from_equal_contexts(names: list[np.ndarray], scale: int, runs: np.ndarray) -> np.ndarray:
    width, contexts = 2 ** scale, names[scale + 1]
    places = np.flatnonzero(selected_positions(names[scale], scale, runs) & (contexts < len(contexts)))
    places = places[np.argsort(contexts[places], kind="stable")]
    same, starts, periods = contexts[places], [places[:0]], [places[:0]]
    for step in count(1):  # equal contexts are over width / 3 apart, so this ends after a few steps
        gaps = places[step:] - places[:-step]
        near = (same[step:] == same[:-step]) & (gaps < 8 * width)
        if not near.any():
            break
        near &= gaps >= 4 * width
        starts.append(places[:-step][near])
        periods.append(gaps[near])
    return _extended(names, np.concatenate(starts), np.concatenate(periods))


def _from_touching_runs(names: list[np.ndarray], scale: int, runs: np.ndarray) -> Iterator[np.ndarray]:
    """Runs whose two periods lie in two touching stretches of one much smaller period."""
    width, words = 2 ** scale, names[0]
    dense = runs[(runs[:, 2] <= width // 3) & (runs[:, 1] - runs[:, 0] >= 4 * width)]
    dense = dense[np.lexsort((dense[:, 0], dense[:, 2]))]
    touching = (dense[1:, 2] == dense[:-1, 2]) & (dense[1:, 0] <= dense[:-1, 1])
    for (start, end, small), (next_start, next_end, _) in zip(dense[:-1][touching], dense[1:][touching]):
        level = int(small).bit_length() - 1
        name, rest = names[level], small - 2 ** level
        aligned = np.flatnonzero((name[start:start + small] == name[next_start])
                                 & (name[start + rest:start + rest + small] == name[next_start + rest]))
        if not len(aligned):
            continue
        least, most = 4 * width, min(8 * width - 1, end - start, next_end - next_start)
        periods = np.arange(least + (next_start - start - aligned[0] - least) % small, most + 1, small)
        first, last = np.maximum(start, next_start - periods), np.minimum(end, next_end - periods)
        whole = (first == 0) | (words[first - 1] != words[first - 1 + periods])
        whole &= (last + periods == len(words)) | (words[last] != words[np.minimum(last + periods, len(words) - 1)])
        keep = whole & (last - first >= periods)
        yield np.stack([first, last + periods, periods], axis=1)[keep]


def _with_least_period(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, ordered by start and period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(words: np.ndarray, min_length: int = 12) -> np.ndarray:
    """All runs in a sequence of word numbers, as rows ``start, end, period`` ordered by start and period.

    A run has a smallest period, is at least twice as long and ``min_length`` words long, and no neighbouring word
    continues it.
    """
    if not len(words):
        return np.zeros((0, 3), dtype=np.int64)
    names = sequence_names(words)
    runs = _with_least_period(np.concatenate(list(_small_periods(words))))
    for scale in range(_FIRST_SCALE, len(names) - 1):
        found = [_from_equal_contexts(names, scale, runs), *_from_touching_runs(names, scale, runs)]
        runs = _with_least_period(np.concatenate([runs, *found]))
    return runs[runs[:, 1] - runs[:, 0] >= min_length]


def _described(texts: list[list[bytes]], min_length: int) -> list[pa.Array]:
    """Number of words, runs and shortened text of each text, given as its words."""
    numbers, taken = [], 0
    for words in texts:  # a word gets another number in each text, so no run crosses a border
        distinct = dict(zip(dict.fromkeys(words), count(taken)))
        numbers.append(np.fromiter(map(distinct.__getitem__, words), np.int64, len(words)))
        taken += len(distinct)
    lengths = np.array([len(words) for words in texts], dtype=np.int64)
    borders = np.concatenate([[0], np.cumsum(lengths)])
    runs = periodic_runs(np.concatenate(numbers), min_length)
    starts, ends, periods = runs.T
    depth = np.zeros(borders[-1] + 1, dtype=np.int64)
    np.add.at(depth, starts + periods, 1)
    np.add.at(depth, ends, -1)
    repeated = np.cumsum(depth[:-1]) > 0
    shortened = []
    for words, start, end in zip(texts, borders[:-1], borders[1:]):
        again = repeated[start:end]
        shortened.append(b" ".join([w for w, r in zip(words, again.tolist()) if not r] if again.any() else words))
    text_of_run = np.searchsorted(borders, starts, side="right") - 1
    rows = pa.StructArray.from_arrays([starts - borders[text_of_run], ends - starts, periods], fields=list(_RUN))
    offsets = np.searchsorted(starts, borders).astype(np.int32)
    return [pa.array(lengths), pa.ListArray.from_arrays(offsets, rows), pa.array(shortened, pa.binary())]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """The periodic runs of each text.

    Words are separated by white space (ASCII) and equal only if they are identical. Returns one row per input row: the id,
    ``n_words``, ``runs`` (an array of ``start``, ``length`` and ``period`` in words, ordered by start and period) and
    ``shortened``: the text without the repeats, that is, each run cut to its first period, words joined by one space.

    A null or empty text has no words and no runs. Repeated rows and null ids stay as they are; other columns don't matter.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, size = 0, [], 0
            for row, text in enumerate(batch["text"]):
                texts.append(text.as_py().split())
                size += len(texts[-1])
                if size >= _WORDS_AT_ONCE or row == batch.num_rows - 1:
                    ids = batch["id"].slice(first, len(texts))
                    yield pa.RecordBatch.from_arrays([ids, *_described(texts, min_length)], ["id", "n_words", "runs", "shortened"])
                    first, texts, size = row + 1, [], 0

    rows = with_python(docs).select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shape = f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, shortened binary"
    return rows.mapInArrow(described, shape).select(F.col("id").alias(id_col), "n_words", "runs",
                                                    F.col("shortened").cast("string").alias("shortened"))

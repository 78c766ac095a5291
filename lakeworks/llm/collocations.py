"""Phrases whose words stand together more often than their parts let expect.

Phrases are counted one length after the other. Tasks count in numpy and leave out a phrase if one of the two phrases
that it extends by a word is rare, so that only a small part of all word sequences is shuffled. The counts then form two
streams: in prefix order, sorted by all words but the last, and in suffix order, sorted by all words but the first. Each
length is merged in lockstep with the next shorter one; that gives the counts of the beginnings, of the endings and of the
extensions on either side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from lakeworks.llm.storage import stored, utf8, with_python

PHRASE_ENDS = b".,;:!?\n\x0b\f\r"
UNKNOWN = "und"
_BORDER = b"\xff"  # occurs in no UTF-8 text
_DELIMITED = bytes.maketrans(PHRASE_ENDS + b"\t", _BORDER * len(PHRASE_ENDS) + b" ")
_WORDS_AT_ONCE = 2_000_000
_FILTER_BITS = 27
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("n", pa.int64())])


def _words(text: bytes) -> list[bytes]:
    """The words of a text with A-Z lower-cased, and a border wherever a phrase can't continue."""
    return text.lower().translate(_DELIMITED).replace(_BORDER, b" \xff ").split()


def _hashes(words: Iterable[bytes | str], size: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, size)


def _slots(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A number below ``2 ** _FILTER_BITS`` for each row of hashes: that of the language, then those of the words."""
    mixed = np.zeros(1, dtype=np.uint64)
    for column in columns:
        mixed = (mixed ^ column) * _MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


class _Counter:
    """Counts the phrases of one length in texts of one language."""

    def __init__(self, lang: str, size: int, frequent: np.ndarray | None):
        self.lang, self.size, self.frequent = lang, size, frequent
        self.numbers, self.texts = {_BORDER: 0}, []
        self.taken = 0

    def add(self, text: bytes) -> None:
        words = [*_words(text), _BORDER]
        numbers = self.numbers
        for word in dict.fromkeys(words):
            if word not in numbers:
                numbers[word] = len(numbers)
        self.texts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        self.taken += len(words)

    def counts(self) -> pa.RecordBatch:
        """The number of occurrences of each phrase that may be frequent."""
        size = self.size
        words = np.concatenate([*self.texts, np.zeros(size, dtype=np.int64)])
        inside = np.convolve(words == 0, np.ones(size, dtype=np.int64), "valid") == 0
        if self.frequent is not None:
            hashes = _hashes(self.numbers, len(self.numbers))[words]
            shorter = _slots([_hashes([self.lang], 1), *(hashes[place:len(words) - size + 2 + place] for place in range(size - 1))])
            known = (self.frequent[shorter >> 3] >> (shorter & 7) & 1).astype(bool)
            inside &= known[:-1] & known[1:]
        places = np.flatnonzero(inside)
        keys = words[places]
        for place in range(1, size):
            if place > 1:  # small numbers again, so that the next product fits
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(self.numbers) + words[places + place]
        _, first, found = np.unique(keys, return_index=True, return_counts=True)
        at = places[first]
        vocabulary = pa.array(list(self.numbers), pa.binary())
        phrases = pc.binary_join_element_wise(*(vocabulary.take(pa.array(words[at + place])) for place in range(size)), b" ")
        return pa.RecordBatch.from_arrays([pa.repeat(self.lang, len(at)), phrases, pa.array(found)], schema=_COUNTS)


def phrase_counts(texts: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """How often each phrase of ``size`` words occurs, per language.

    ``texts`` has the columns ``lang`` and ``text`` (UTF-8 bytes). ``frequent`` marks the slots of the phrases with one
    word less that occur often enough; phrases that extend others may be missing or counted as well.
    """
    spark = texts.sparkSession
    shared = None if frequent is None else spark.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, _Counter] = {}
        waiting = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang not in counters:
                    counters[lang] = _Counter(lang, size, None if shared is None else shared.value)
                before = counters[lang].taken
                counters[lang].add(text.as_py())
                waiting += counters[lang].taken - before
                if waiting >= _WORDS_AT_ONCE:
                    yield from (c.counts() for c in counters.values())
                    counters, waiting = {}, 0
        yield from (c.counts() for c in counters.values())

    found = with_python(texts).mapInArrow(counted, "lang string, phrase binary, n long")
    return found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def _slot_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """One bit for every slot, set where one of the ``phrases`` of ``size`` words has it; 16 MB, however many there are."""
    @F.pandas_udf("long")
    def slot(langs: pd.Series, texts: pd.Series) -> pd.Series:
        words = _hashes((w for t in texts for w in t.split(" ")), size * len(texts)).reshape(-1, size)
        return pd.Series(_slots([_hashes(langs, len(langs)), *words.T]))

    parts = (phrases.select(slot("lang", "phrase").alias("slot")).groupBy(F.expr("cast(slot div 64 as int)").alias("part"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas())
    bits = np.zeros(2 ** _FILTER_BITS // 64, dtype="<i8")
    bits[parts["part"]] = parts["bits"]
    return bits.view(np.uint8)


def frequent_phrases(docs: DataFrame, text_col: str, lang_col: str, longest: int, min_count: int) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words in each language, and for each length the phrases that occur ``min_count`` times or more."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), utf8(text_col).alias("text"))
    words = stored(phrase_counts(texts, 1), "word-counts")
    streams = [words.where(F.col("n") >= min_count)]
    for size in range(2, longest + 1):
        longer = phrase_counts(texts, size, _slot_filter(streams[-1], size - 1)).where(F.col("n") >= min_count)
        streams.append(stored(longer, f"phrases-of-{size}-words"))
    return words.groupBy("lang").agg(F.sum("n").alias("n")), streams


def _with_parts(phrases: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """``phrases`` of ``size`` words with the counts of all their beginnings and all their endings, shortest first."""
    prefix = F.substring_index("phrase", " ", size - 1)
    suffix = F.substring_index("phrase", " ", 1 - size)
    beginnings = shorter.select("lang", F.col("phrase").alias("prefix"), "beginnings").hint("merge")
    endings = shorter.select("lang", F.col("phrase").alias("suffix"), "endings").hint("merge")
    return (phrases.select("lang", "phrase", "n", prefix.alias("prefix"), suffix.alias("suffix"))
            .join(beginnings, ["lang", "prefix"]).join(endings, ["lang", "suffix"])
            .select("lang", "phrase", "n", "prefix", "suffix", F.concat("beginnings", F.array("n")).alias("beginnings"),
                    F.concat("endings", F.array("n")).alias("endings")))


def _extensions(longer: DataFrame) -> DataFrame:
    """The count of the most frequent phrase with one more word at either end."""
    sides = [longer.groupBy("lang", F.col(side).alias("phrase")).agg(F.max("n").alias("longer")) for side in ("prefix", "suffix")]
    return sides[0].unionByName(sides[1]).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, min_count: int = 30,
                 inside_percent: int = 80, per_lang: int = 2000) -> DataFrame:
    """The ``per_lang`` phrases of each language whose words belong together most clearly.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs; A-Z count as a-z. Every
    phrase of 2 to ``longest`` words that occurs ``min_count`` times or more is cut in two where that makes the least of its
    score, two million times its count by the summed counts of both parts. A phrase is left out if a longer one that holds it
    is found at least ``inside_percent`` times as often in a hundred.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its parts), ``n`` (words in that
    language) and ``score``. The more frequent phrase comes first among equal scores, then the smaller in byte order. A null
    language counts as ``und``, a null text as empty. Repeated rows count each time; other columns don't matter.
    """
    totals, streams = frequent_phrases(docs, text_col, lang_col, longest, min_count)
    parts = [streams[0].withColumns({"beginnings": F.array("n"), "endings": F.array("n")})]
    for size in range(2, longest + 1):
        parts.append(stored(_with_parts(streams[size - 1], parts[-1], size), f"parts-of-{size}-words"))
    scored = []
    for size in range(2, longest + 1):
        phrases = parts[size - 1]
        if size < longest:  # any longer phrase is rarer than the one between, so one more word is enough
            phrases = (phrases.join(_extensions(parts[size]).hint("merge"), ["lang", "phrase"], "left")
                       .where(f"longer IS NULL OR 100BD * longer < {inside_percent}BD * n"))
        cuts = F.array(*(F.struct(
            F.expr(f"2000000BD * n div (cast(beginnings[{k - 1}] as decimal(20, 0)) + endings[{size - k - 1}])").alias("score"),
            F.lit(k).alias("cut"), F.col("beginnings")[k - 1].alias("l"), F.col("endings")[size - k - 1].alias("r"))
            for k in range(1, size)))
        scored.append(phrases.select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("least"))
                      .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))
    found = scored[0]
    for other in scored[1:]:
        found = found.unionByName(other)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that no task sorts all phrases of one.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= per_lang)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= per_lang).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

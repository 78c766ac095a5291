"""Licence notices in texts, found by their rarest words.

Each notice is looked up by the one of its mandatory words that the fewest documents have. Where that word occurs, the places
of the notice's other rare words are intersected by their positions relative to it: most of them must agree on where the notice
starts. Its key phrase must then stand there in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, functions as F

from lakeworks.llm.exact_dedup import LOWER, UPPER

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PLACES = "array<struct<label: string, start: bigint, share: double, phrase: boolean>>"


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower case; ``key`` is the part of ``text`` that must be there word for word."""

    label: str
    key: str
    text: str

    @property
    def key_at(self) -> int:
        """Words of the text before the key phrase."""
        words, key = self.text.split(), self.key.split()
        return next(k for k in range(len(words)) if words[k:k + len(key)] == key)


# Phrases that alone settle a licence.
PHRASES = [
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
]
# Names of licences, and passages of their texts of which a part may be worded differently.
NAMES = {
    "agpl": "gnu affero general public license",
    "epl": "eclipse public license",
    "gpl": "gnu general public license",
    "lgpl": "gnu lesser general public license",
    "mpl": "mozilla public license",
}
PASSAGES = [
    Notice("apache-2", "licensed under the apache license",
           "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("isc", "permission to use copy modify and or distribute this software",
           "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Notice("mit", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    Notice("zlib", "provided as is without any express or implied warranty",
           "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
]
# The ways to name a Creative Commons licence, and those to write each of its conditions after that.
CREATIVE_COMMONS = {
    "creative commons attribution": {"nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"],
                                     "nd": ["noderivatives", "no derivatives", "noderivs", "no derivs"]},
    "creativecommons org licenses by": {"nc": ["nc"], "sa": ["sa"], "nd": ["nd"]},
    "cc by": {"nc": ["nc"], "sa": ["sa"], "nd": ["nd"]},
}
# Rare words of a notice that are compared by position.
ANCHORS = 6


def creative_commons() -> list[Notice]:
    """A notice for every way to write each of the six licences."""
    notices = []
    for name, conditions in CREATIVE_COMMONS.items():
        for label in ("", "nc", "nd", "sa", "nc nd", "nc sa"):
            for written in product(*(conditions[part] for part in label.split())):
                phrase = " ".join([name, *written])
                notices.append(Notice("-".join(["cc-by", *label.split()]), phrase, phrase))
    # Without a version or condition, "cc by" may well be about letters.
    versions = [Notice("cc-by", f"cc by {version}", f"cc by {version}") for version in ("1 0", "2 0", "2 5", "3 0", "4 0")]
    return [notice for notice in notices if notice.key != "cc by"] + versions


NOTICES = [Notice(label, name, name) for label, name in NAMES.items()] + PASSAGES + creative_commons()


def words_of(text: str | Column) -> Column:
    """The words of a text with A-Z lower-cased: runs of letters, digits and all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of ``words`` each word of a small vocabulary occurs; absent words are left out."""
    present = words.select(F.explode(F.array_intersect(F.lit(vocabulary), "words")).alias("word"))
    return {row["word"]: row["count"] for row in present.groupBy("word").count().collect()}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: list[Notice] = PHRASES,
                  notices: list[Notice] = NOTICES) -> DataFrame:
    """Licence labels of every whole text and where its licence phrases stand.

    Returns one row per input row: the id, ``n_words``, ``places`` (an array of ``label``, ``start`` of the key phrase in words from 0,
    ``share`` of the notice's words found at their place, and ``phrase``: whether it is one of ``phrases``). A notice counts where its
    key phrase stands and at least half of its rarest words are where the notice has them, unless the key phrase of another notice
    stands there that begins with the same words and goes on. All places of ``phrases`` count. A null text has no words;
    overlapping places all count.
    """
    words = docs.select(F.col(id_col).alias("id"), words_of(text_col).alias("words"))
    frequency = document_frequencies(words, sorted({word for notice in phrases + notices for word in notice.text.split()}))

    def posting(notice: Notice, phrase: bool) -> tuple[str, Column]:
        key, text = notice.key.split(), notice.text.split()
        rarest = min(range(len(key)), key=lambda k: (frequency[key[k]], k))
        anchors = sorted(range(len(text)), key=lambda k: (frequency.get(text[k], 0), k))[:ANCHORS]
        longer = [n.key.split()[len(key):] for n in notices if n.key.startswith(notice.key + " ") and not phrase]
        return key[rarest], F.struct(
            F.lit(notice.label).alias("label"), F.lit(phrase).alias("phrase"), F.lit(key[rarest]).alias("word"),
            F.lit(notice.key_at + rarest).alias("at"), F.lit(notice.key_at).alias("key_at"), F.lit(key).alias("key"),
            F.lit(text).alias("text"), F.array(*[F.struct(F.lit(text[k]).alias("word"), F.lit(k).alias("at")) for k in anchors]).alias("anchors"),
            F.array(*map(F.lit, longer)).cast("array<array<string>>").alias("longer"))

    # A notice with a key word that no document has can't be anywhere.
    wanted = [(n, True) for n in phrases] + [(n, False) for n in notices if n not in phrases]
    possible = [posting(n, phrase) for n, phrase in wanted if all(word in frequency for word in n.key.split())]
    if not possible:
        return words.select(F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"),
                            F.array().cast(PLACES).alias("places"))
    postings = F.array(*[struct for _, struct in possible])
    rare = sorted({word for word, _ in possible})
    found = F.array_compact(F.transform("words", lambda word, k: F.when(word.isin(rare), k)))

    def stands(phrase: Column, start: Column) -> Column:
        return F.slice("words", start + 1, F.size(phrase)) == phrase

    def share(start: Column, text: Column) -> Column:
        return F.size(F.filter(text, lambda word, k: F.get(F.col("words"), start + k) == word)) / F.size(text)

    def places(k: Column) -> Column:
        here = F.filter(postings, lambda p: (p["word"] == F.get(F.col("words"), k)) & (k - p["at"] + p["key_at"] >= 0))
        agreed = F.filter(here, lambda p: 2 * F.size(F.filter(
            p["anchors"], lambda a: F.get(F.col("words"), k - p["at"] + a["at"]) == a["word"])) >= F.size(p["anchors"]))
        whole = F.filter(agreed, lambda p: stands(p["key"], k - p["at"] + p["key_at"]) & ~F.exists(
            p["longer"], lambda rest: stands(rest, k - p["at"] + p["key_at"] + F.size(p["key"]))))
        return F.transform(whole, lambda p: F.struct(p["label"].alias("label"), (k - p["at"] + p["key_at"]).cast("long").alias("start"),
                                                     share(k - p["at"], p["text"]).alias("share"), p["phrase"].alias("phrase")))

    return (words.withColumn("found", found)
            .select(F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"),
                    F.flatten(F.transform("found", places)).cast(PLACES).alias("places")))

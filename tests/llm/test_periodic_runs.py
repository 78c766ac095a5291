"""Periodic runs, against a search that tries every period at every word."""

import random

import numpy as np
from hypothesis import given, settings, strategies as st

from lakeworks.llm import periodic_runs
from lakeworks.llm.periodic_runs import find_runs


def plain_runs(words, min_length=12):
    """``(start, end, period)`` of every run, found by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= min_length:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def same_runs(words):
    assert list(map(tuple, periodic_runs.periodic_runs(np.array(words, dtype=np.int64)).tolist())) == plain_runs(words)


def nested_text(rng, size):
    """Made-up word numbers in which pieces repeat inside larger pieces that repeat again."""
    words = [rng.randrange(3) for _ in range(rng.randint(1, 6))]
    while len(words) < size:
        piece = words[rng.randrange(len(words)):][:rng.randint(1, len(words))]
        words = rng.choice([piece * rng.randint(2, 6) + words, words + piece * rng.randint(1, 4), words + [rng.randrange(4)] + words,
                            words + [rng.randrange(9)]])
    return words[:size]


def test_against_every_period():
    rng = random.Random(11)
    for size in [1, 2, 11, 12, 13, 40, 90, 200, 420] * 25:
        same_runs(nested_text(rng, size))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=150))
def test_two_words_only(words):
    same_runs(words)


def test_structured_sequences():
    fibonacci, other = [0, 1], [0]
    while len(fibonacci) < 700:
        fibonacci, other = fibonacci + other, fibonacci
    parity = [bin(i).count("1") % 2 for i in range(1024)]
    for words in [fibonacci, parity, [0] * 300, [0, 1] * 200 + [1, 0] * 180, ([0] * 40 + [1]) * 6 + [0] * 70,
                  [0, 0, 1] * 90 + [0, 1, 0] * 90, ([0, 1] * 30 + [2]) * 5, list(range(130)) * 3, [0, 1, 2] * 50 + [1, 2, 0] * 60 + [5] + [0, 1, 2] * 50]:
        same_runs(words)


def test_find_runs(spark, docs):
    docs = docs.union(spark.createDataFrame([(50, "x " + "A b\tc\n" * 5 + "d", "en", "", 1)], docs.schema))
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert find_runs(docs).count() == docs.count()
    assert found[50].runs == [(1, 15, 3)] and found[50].shortened == "x A b c d" and found[50].n_words == 17
    assert found[0].runs == found[1].runs == [] and found[0].shortened == "" and found[0].n_words == 0
    assert found[7].runs == [(0, 30_000, 1)] and found[7].shortened == "word"
    assert found[8].runs == [(0, 72, 8)] and found[8].shortened == "a b c d e f g h"
    assert found[3].runs == [] and found[None].shortened == "no id"
    assert find_runs(docs.limit(0)).count() == 0

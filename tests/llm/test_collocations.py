"""Phrases that belong together, against plain counts of all word sequences."""

import random
import re
from collections import Counter, defaultdict

from lakeworks.llm import queries
from lakeworks.llm.collocations import collocations
from lakeworks.llm.storage import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count, per_lang):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        frequent = {p: c for p, c in found.items() if len(p) > 1 and c >= min_count}
        hidden = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * c >= 80 * found[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:per_lang], 1)]
    return sorted(result)


def test_made_up_texts(spark):
    rng = random.Random(3)
    words = ["New", "york", "é", "a", "b", "C", "d e", "\x1cf", "of", "the"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words[:rng.randint(2, 10)]) + rng.choice([" ", " ", "\t", "  ", ", ", "\n", ".x "])
                                                   for _ in range(rng.randint(0, 90)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("de", ";;"), ("en", "new york " * 20_000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, slot int").repartition(5)
    for min_count, per_lang in [(5, 40), (30, 2000)]:
        assert sorted(map(tuple, collocations(docs, min_count=min_count, per_lang=per_lang).collect())) == plain_collocations(rows, min_count, per_lang)
    assert collocations(docs.limit(0)).count() == 0


def test_every_column_of_the_job(spark, mid_dir):
    rows = [(r.lang, r.text) for r in read_table(spark, mid_dir, "documents").collect()]
    found = queries.common_phrases(spark, mid_dir)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 30, 2000)

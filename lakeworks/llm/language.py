"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines, one for each pair of classes, decide both steps. Their features are hashed runs of three
bytes of the lower-cased text, so no word list and no script is special.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from lakeworks.llm.storage import with_python

UNKNOWN = "und"
FEATURES = 1 << 12
BYTES_AT_ONCE = 1 << 20

# Closely related languages by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
    "uralic": "et fi hu",
}


def family_of(language: str) -> str:
    """The family of a language code, or the code itself."""
    return next((name for name, codes in FAMILIES.items() if language.lower() in codes.split()), language)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def features(text: str) -> np.ndarray:
    """How often each hashed three-byte run occurs in a whole text: square roots, scaled to length one."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, max(len(data) - 2, 0), BYTES_AT_ONCE):
        part = data[start:start + BYTES_AT_ONCE + 2].astype(np.uint32)
        runs = (part[:-2] << np.uint32(16)) + (part[1:-1] << np.uint32(8)) + part[2:]
        counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    root = np.sqrt(counts)
    return root / max(np.sqrt(counts.sum()), 1.0)


def support_vectors(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine for labels +1 and -1, by dual coordinate descent."""
    order, alpha, weights = np.random.default_rng(0), np.zeros(len(x)), np.zeros(x.shape[1])
    scale = np.einsum("ij,ij->i", x, x) + 0.5 / cost
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            gradient = y[i] * (weights @ x[i]) - 1 + alpha[i] * 0.5 / cost
            step = max(alpha[i] - gradient / scale[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                weights += step * y[i] * x[i]
    return weights


@dataclass(frozen=True)
class PairwiseClassifier:
    """One linear separator for each pair of classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseClassifier:
        classes = sorted(set(labels))
        weights = []
        for a, b in combinations(classes, 2):
            rows = np.isin(labels, [a, b])
            weights.append(support_vectors(x[rows], np.where(labels[rows] == a, 1.0, -1.0)))
        return cls(classes, np.array(weights).reshape(-1, x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, and its certainty from 0 to 1 against the closest other."""
        margins = np.zeros((len(self.classes), len(self.classes)))
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), self.weights @ x):
            margins[a, b], margins[b, a] = margin, -margin
        best = max(range(len(self.classes)), key=lambda k: ((margins[k] > 0).sum(), margins[k].sum()))
        closest = np.delete(margins[best], best).min(initial=np.inf)
        return self.classes[best], float(1 / (1 + np.exp(-4 * closest)))


@dataclass(frozen=True)
class LanguageModel:
    """A classifier of families, and one of languages for each family."""

    families: PairwiseClassifier
    languages: dict[str, PairwiseClassifier]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        families = np.array([family_of(language) for language in languages], dtype=object)
        return cls(PairwiseClassifier.fit(x, families),
                   {f: PairwiseClassifier.fit(x[families == f], languages[families == f]) for f in set(families)})

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how certain it is; ``und`` for a text without letters."""
        if not text or not has_letter(text) or not self.languages:
            return UNKNOWN, 0.0
        x = features(text)
        family, certain = self.families.predict(x)
        language, more = self.languages[family].predict(x)
        return language, certain * more


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = 500) -> LanguageModel:
    """Fit a model to at most ``per_language`` rows of each language, chosen by a hash of their ids.

    Rows without a language or text are left out. With no rows left, the model answers ``und`` to everything.
    """
    known = with_python(labelled).where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"))
    # A little more than needed passes the draw, so that only few rows are sorted.
    share = F.least(F.lit(1.0), F.lit(2.0 * per_language) / F.col("rows"))
    drawn = (known.join(F.broadcast(sizes), "lang").where(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003)
             .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
             .where(F.col("place") <= per_language))

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float16).tobytes() if has_letter(t) else None for t in texts], dtype=object)

    rows = drawn.select("lang", "draw", vector("text").alias("x")).where("x IS NOT NULL").toPandas().sort_values(["lang", "draw"])
    x = np.frombuffer(b"".join(rows["x"]), dtype=np.float16).reshape(-1, FEATURES).astype(np.float64)
    return LanguageModel.fit(x, rows["lang"].to_numpy(dtype=object))


def predicted(text: str | Column, model: LanguageModel, df: DataFrame) -> Column:
    """A struct column with the language ``lang`` of each whole text of ``df`` and its ``score`` from 0 to 1."""
    shared = with_python(df).sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return language(text)


def in_training(id_col: str) -> Column:
    """Whether a row may be learned from: two thirds of all ids, by their checksum."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 != 1


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             per_language: int = 500) -> DataFrame:
    """``docs`` with a struct column ``language``: the predicted ``lang`` and its ``score``.

    The model is learned from the labelled rows of two thirds of the ids. A text that is null or has no letter is ``und``
    with score 0. Equal texts get equal answers; no other column of a row has a say in its prediction.
    """
    model = train(docs.where(in_training(id_col)), id_col, text_col, lang_col, per_language)
    return docs.withColumn("language", predicted(text_col, model, docs))


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that aren't ``und``: those whose text has a letter, with their columns as they are.

    A text in a language that was not learned stays too, as the learned one that is most like it. Without any labelled row there is nothing to compare with, and all texts with a letter stay.
    """
    model = train(docs.where(in_training(id_col)), id_col, text_col, lang_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), predicted(F.col(text_col), model, docs).alias("language"))
    return packed.where(F.col("language.lang") != UNKNOWN).select("doc.*")

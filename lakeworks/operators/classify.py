"""Request-category classifier trained on labelled samples, with held-out folds.

Features are counts of all word unigrams and bigrams of the body, hashed to a fixed number of
columns, so no vocabulary is built and no term is left out. The model is complement naive Bayes: each fit is
one aggregation pass, and the model's size doesn't depend on the data. Little smoothing is used, as it is added for every hashed column.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.text import label_value, parse_labelled
from lakeworks.session import cut_lineage


def fold_of(key: str, folds: int) -> F.Column:
    """Fold number: the CRC-32 of the key's UTF-8 bytes modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("binary")), F.lit(folds)).cast("int")


def terms(df: DataFrame, text: str) -> DataFrame:
    """Adds ``_terms``: lower-cased word unigrams and bigrams of ``text``."""
    from pyspark.ml.feature import NGram

    tok = df.withColumn("_tok", F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))),
                                                     F.lit(r"[\p{L}\p{N}]+"), 0))
    tok = NGram(n=2, inputCol="_tok", outputCol="_bi").transform(tok)
    return tok.withColumn("_terms", F.concat("_tok", "_bi")).drop("_tok", "_bi")


def labelled_samples(samples: DataFrame, key: str = "file_name", text: str = "text") -> DataFrame:
    """Well-formed samples as (key, body, label); the label is the category without its prefix."""
    parsed = parse_labelled(samples, text)
    return (parsed.filter(~F.col("malformed"))
            .select(key, "body", label_value("category").alias("label")))


def cross_validated_predictions(samples: DataFrame, key: str = "file_name", folds: int = 5,
                                features: int = 1 << 18, smoothing: float = 1e-3) -> DataFrame:
    """(key, label, predicted): each sample predicted by a model that never saw its fold."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer

    # Every fold fits three stages on these rows; materialise them once in the
    # checkpoint folder instead of re-tokenising the texts for every fit.
    data = cut_lineage(terms(samples, "body").withColumn("_fold", fold_of(key, folds)))

    def fit_fold(f: int) -> DataFrame:
        train = data.filter(F.col("_fold") != f)
        test = data.filter(F.col("_fold") == f)
        pipeline = Pipeline(stages=[
            StringIndexer(inputCol="label", outputCol="_y", handleInvalid="keep"),
            HashingTF(inputCol="_terms", outputCol="features", numFeatures=features),
            NaiveBayes(featuresCol="features", labelCol="_y", smoothing=smoothing, modelType="complement",
                       predictionCol="_pred"),
        ])
        model = pipeline.fit(train)
        labels = model.stages[0].labelsArray[0]
        decoded = IndexToString(inputCol="_pred", outputCol="predicted", labels=list(labels))
        return decoded.transform(model.transform(test)).select(key, "label", "predicted")

    # The folds are independent small fits; submitting them from parallel
    # threads lets Spark schedule their jobs side by side.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        preds = list(pool.map(fit_fold, range(folds)))
    out = preds[0]
    for p in preds[1:]:
        out = out.unionByName(p)
    return out

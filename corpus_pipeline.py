"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's result to the cluster's
shared folder and reads it back, so that a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm import exact_dedup, language, quality, queries, simhash
from lakeworks.llm.storage import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are too short, repeat themselves or consist of symbols."""
    return quality.keep_good(docs)


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without any letter, whose language is undetermined."""
    return language.keep_identified(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1,024."""
    return queries.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("language", documents_in_known_languages),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the pieces of the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

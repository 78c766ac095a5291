"""The text-corpus jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeworks.llm import (bpe, collocations, exact_dedup, html_text, language, licenses, packing, quality, simhash,
                           token_files, url_filters, vector_search)
from lakeworks.llm.storage import read_table
from lakeworks.session import run_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
DOCUMENT_END = 2


def _tokenizer(file_name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint of 3-word shingles, and its group of documents within 2 bits."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    encoded = bpe.encode_and_decode(read_table(spark, data_dir, "documents"), _tokenizer(BYTE_VOCABULARY))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def pack(docs: DataFrame) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, _tokenizer(BYTE_RANKS), end_id=0, capacity=1024)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    packed = pack(read_table(spark, data_dir, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compact token files and list what reading them back gives."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer(WORD_VOCABULARY), DOCUMENT_END)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's repetition and symbol counts, and whether it is good enough to keep."""
    return quality.measured(read_table(spark, data_dir, "documents")).select("doc_id", "quality.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, learned from two thirds of the documents."""
    docs = language.identify(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", (~language.in_training("doc_id")).alias("held_out"),
                       F.col("language.lang").alias("lang_pred"), "language.score")


URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rules and by the pages its address is equivalent to."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(pages, rules, url_filters.page_links(pages))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of each document, and how many licence phrases stand where."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter("places", lambda p: p["phrase"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(phrases, lambda p: p["start"])
    return scanned.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = html_text.extract_articles(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the greatest inner product for every hundredth one, in steps of 1/1024."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return vector_search.top_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most clearly."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))

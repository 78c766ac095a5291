"""Text, retrieval and lookup jobs over the support-mail tables, search results,
knowledge-base pages, embeddings and currency tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import lookups, retrieval, text
from lakeworks.operators.tables import copy_table
from lakeworks.plans.common import read_table
from lakeworks.session import cut_lineage, run_dir, run_namespace
from lakeworks.sources import files

CHUNK_SIZE = 512
CHUNK_OVERLAP = 100


def labelled_email_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each labelled sample into body, labels and a malformed flag."""
    samples = read_table(spark, data_dir, "labelled_emails")
    return text.parse_labelled(samples).select(
        "file_name", "body", "category", "subcategory", "mainask", "malformed")


_PIECES_SQL = """
WITH s AS (SELECT file_name, string_split_regex(text, '~{14}') AS p FROM labelled_emails),
t AS (SELECT file_name, len(p) AS n,
        regexp_replace(p[1], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS body,
        regexp_replace(p[2], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS category,
        regexp_replace(p[3], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS subcategory,
        regexp_replace(p[4], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS mainask
      FROM s)
"""

LABELLED_EMAIL_PARSE_SQL = _PIECES_SQL + """
SELECT file_name, body, category, subcategory, mainask,
       NOT (n >= 4 AND coalesce(starts_with(lower(category), 'category:'), false)
            AND coalesce(starts_with(lower(subcategory), 'subcategory:'), false)
            AND coalesce(starts_with(lower(mainask), 'mainask:'), false)) AS malformed
FROM t
"""


def guideline_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guideline text before the first delimiter, stripped."""
    docs = read_table(spark, data_dir, "guideline_docs")
    return text.guideline_text(docs).select("doc_name", "guideline")


GUIDELINE_TEXT_EXTRACT_SQL = """
SELECT doc_name,
       regexp_replace(split_part(text, '~~~~~~~~~~~~~~', 1), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')
         AS guideline
FROM guideline_docs
"""


def text_chunking(spark: SparkSession, data_dir: str) -> DataFrame:
    """512-character windows with 100 characters of overlap over each sample text."""
    samples = read_table(spark, data_dir, "labelled_emails")
    return (text.chunk_text(samples, "text", CHUNK_SIZE, CHUNK_OVERLAP)
            .select("file_name", F.col("chunk_no").cast("int"), F.col("offset").cast("int"), "chunk"))


TEXT_CHUNKING_SQL = """
SELECT file_name, CAST(o // 412 AS INTEGER) AS chunk_no, CAST(o AS INTEGER) AS "offset",
       substring(text, o + 1, 512) AS chunk
FROM (SELECT file_name, text, unnest(range(0, length(text), 412)) AS o FROM labelled_emails)
"""


def write_word_counts(spark: SparkSession, lines: DataFrame, column: str = "line") -> DataFrame:
    """Count the words of ``lines``, write them as 'word: count' text lines to a fresh
    folder, and return the counts parsed back from that output."""
    counts = text.word_count(lines, column)
    out = run_dir(spark, "word-count")
    counts.select(F.format_string("%s: %d", "word", "count").alias("value")).write.text(out)
    lines = spark.read.text(out)
    return lines.select(F.regexp_extract("value", r"^(.*): (\d+)$", 1).alias("word"),
                        F.regexp_extract("value", r"^(.*): (\d+)$", 2).cast("bigint").alias("count"))


def text_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every line of every sample text, written as 'word: count' lines."""
    samples = read_table(spark, data_dir, "labelled_emails")
    return write_word_counts(spark, text.split_lines(samples, "text"))


def word_count_of_files(spark: SparkSession, root: str, suffix: str = ".txt") -> DataFrame:
    """Word counts over the lines of every text file under ``root``."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
             .text(root).select(F.col("value").alias("line")))
    return write_word_counts(spark, lines)


TEXT_WORD_COUNT_SQL = """
SELECT word, count(*) AS "count"
FROM (SELECT unnest(regexp_extract_all(text, '[^\\s\\pZ\\x0b\\x1c-\\x1f\\x85]+')) AS word FROM labelled_emails)
GROUP BY word
"""


def email_body_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject line plus inline plain-text parts of each raw email."""
    return text.email_text(read_table(spark, data_dir, "raw_emails"))


def retrieval_context_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit titles of each search result joined in rank order."""
    results = read_table(spark, data_dir, "search_results")
    return retrieval.assemble_context(results).select("result_id", "hit_count", "context")


RETRIEVAL_CONTEXT_ASSEMBLY_SQL = """
WITH p AS (
  SELECT result_id,
         CASE WHEN json_valid(hits) AND json_type(CAST(hits AS JSON)) = 'ARRAY' THEN CAST(hits AS JSON) END AS j
  FROM search_results)
SELECT result_id, CAST(coalesce(json_array_length(j), 0) AS INTEGER) AS hit_count,
       coalesce(array_to_string(list_transform(CAST(json_extract(j, '$[*]') AS JSON[]),
                lambda e: coalesce(json_extract_string(e, '$.title'), '')), ''), '') AS context
FROM p
"""


def search_hit_page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search result's first hit with its knowledge-base page as context."""
    return lookups.top_hit_join(read_table(spark, data_dir, "search_results"),
                                read_table(spark, data_dir, "kb_pages"))


SEARCH_HIT_PAGE_CONTEXT_SQL = """
WITH p AS (
  SELECT result_id,
         CASE WHEN json_valid(hits) AND json_type(CAST(hits AS JSON)) = 'ARRAY' THEN CAST(hits AS JSON) END AS j
  FROM search_results),
f AS (SELECT result_id, TRY_CAST(json_extract_string(j, '$[0].id') AS BIGINT) AS page_id,
             json_extract_string(j, '$[0].title') AS title FROM p)
SELECT f.result_id, f.page_id, f.title, coalesce(k.html, '') AS context
FROM f LEFT JOIN kb_pages k ON k.page_id = f.page_id
"""


def currency_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversion request answered with the as-of rate or an error."""
    return lookups.exchange_rate_join(read_table(spark, data_dir, "rate_requests"),
                                      read_table(spark, data_dir, "fx_rates"))


CURRENCY_RATE_LOOKUP_SQL = """
WITH q AS (
  SELECT request_id, upper(currency_from) AS f, upper(currency_to) AS t, currency_date AS d,
         coalesce(length(upper(currency_from)) = 3 AND length(upper(currency_to)) = 3, false) AS code_ok,
         currency_date IS NULL OR lower(currency_date) = 'latest' AS latest,
         CASE WHEN regexp_full_match(currency_date, '\\d{4}-\\d{2}-\\d{2}')
              THEN TRY_CAST(try_strptime(currency_date, '%Y-%m-%d') AS DATE) END AS day
  FROM rate_requests),
k AS (SELECT *, CASE WHEN latest THEN DATE '9999-12-31' ELSE day END AS probe FROM q),
m AS (SELECT k.*, r.rate_date, r.rate FROM k ASOF LEFT JOIN fx_rates r
      ON r.base = k.f AND r.quote = k.t AND k.probe >= r.rate_date)
SELECT request_id, f AS currency_from, t AS currency_to,
       CASE WHEN code_ok AND (latest OR day IS NOT NULL) THEN rate_date END AS rate_date,
       CASE WHEN code_ok AND (latest OR day IS NOT NULL) THEN rate END AS rate,
       CASE WHEN NOT code_ok THEN 'invalid_currency'
            WHEN NOT latest AND day IS NULL THEN 'invalid_date'
            WHEN rate IS NULL THEN 'no_rate' END AS error
FROM m
"""


def nearest_chunk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five nearest other vectors of every embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return retrieval.knn_self_join(vectors, "vec_id", "embedding", k=5)


NEAREST_CHUNK_SEARCH_SQL = """
WITH d AS (
  SELECT a.vec_id AS query_id, b.vec_id AS neighbor_id,
         list_sum(list_transform(list_zip(a.embedding::DOUBLE[], b.embedding::DOUBLE[]),
                                 lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS distance
  FROM embeddings a JOIN embeddings b ON a.vec_id <> b.vec_id
  WHERE a.embedding IS NOT NULL AND b.embedding IS NOT NULL AND len(a.embedding) = len(b.embedding)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM d)
SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM r WHERE rank <= 5
"""


def approximate_nearest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest neighbours of every embedding (LSH buckets)."""
    vectors = read_table(spark, data_dir, "embeddings")
    return retrieval.approx_knn_self_join(vectors, "vec_id", "embedding", k=5)


def text_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One embedding per labelled sample text (dense vectors learned from the samples)."""
    samples = read_table(spark, data_dir, "labelled_emails")
    encoder = retrieval.LearnedEncoder().fit(samples, "text")
    return encoder.transform(samples, "text").select("file_name", "embedding")


def _chunk_rows(df: DataFrame, filename: str, text_col: str) -> DataFrame:
    chunks = text.chunk_text(df, text_col, CHUNK_SIZE, CHUNK_OVERLAP, out="document")
    return chunks.withColumn("filename", F.col(filename)).withColumn("offset", F.col("offset").cast("int"))


def index_rows(samples: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Retrieval index rows before embedding: labelled sample body chunks and
    unlabelled guideline chunks. ``id`` is a hash of filename and offset, stable
    across runs."""
    parsed = text.parse_labelled(samples)
    sample_rows = _chunk_rows(parsed, "file_name", "body").select(
        "filename", "offset", "document", "category", "subcategory", "mainask")
    guide_rows = _chunk_rows(text.guideline_text(guidelines), "doc_name", "guideline").select(
        "filename", "offset", "document")
    rows = sample_rows.unionByName(guide_rows, allowMissingColumns=True)
    return rows.withColumn("id", F.substring(
        F.sha2(F.concat_ws("#", F.col("filename"), F.col("offset").cast("string")), 256), 1, 32))


def build_index(samples: DataFrame, guidelines: DataFrame,
                encoder: retrieval.HashedTfidfEncoder | None = None
                ) -> tuple[DataFrame, retrieval.HashedTfidfEncoder]:
    """Embedded index rows and the encoder (fitted on the index documents unless given).

    The chunk rows are materialised once, since fitting and encoding both read them.
    """
    rows = cut_lineage(index_rows(samples, guidelines))
    if encoder is None:
        encoder = retrieval.HashedTfidfEncoder().fit(rows, "document")
    embedded = encoder.transform(rows, "document")
    return (embedded.select("id", "filename", "offset", "document", "embedding",
                            "category", "subcategory", "mainask"), encoder)


def refresh_index(index: DataFrame, samples: DataFrame, guidelines: DataFrame, encoder: retrieval.HashedTfidfEncoder) -> DataFrame:
    """The retrieval index of today's texts, with vectors taken from an earlier ``index`` where a chunk is unchanged.

    A chunk is unchanged when file name, offset and text are. Only the others go to the encoder; ``embedded_now``
    marks them. Chunks of texts that are gone or shorter now are left out, and labels are always today's.
    """
    chunk = ["filename", "offset", "document"]
    rows = cut_lineage(index_rows(samples, guidelines).join(index.select(*chunk, "embedding"), chunk, "left"))
    columns = ["id", *chunk, "embedding", "category", "subcategory", "mainask"]
    kept = rows.where("embedding IS NOT NULL").select(*columns, F.lit(False).alias("embedded_now"))
    new = encoder.transform(rows.where("embedding IS NULL").drop("embedding"), "document")
    return kept.unionByName(new.select(*columns, F.lit(True).alias("embedded_now")))


def relative_corpus(spark: SparkSession, root: str, base: str | None = None, suffix: str = ".txt") -> DataFrame:
    """(name, text) per file under ``root``, named by its path relative to ``base`` (default ``root``)."""
    tail = re.sub(r"^[a-z][a-z0-9+.-]*:", "", (base or root).rstrip("/"))
    rows = files.scan_corpus(spark, root, suffix)
    return rows.select(F.regexp_replace("path", "^.*?" + re.escape(tail) + "/", "").alias("name"), "text")


def index_from_folders(spark: SparkSession, root: str,
                       encoder: retrieval.HashedTfidfEncoder | None = None
                       ) -> tuple[DataFrame, retrieval.HashedTfidfEncoder]:
    """The retrieval index from text files: labelled samples under ``<root>/samples`` and
    guidelines under ``<root>/guidelines``; file names are kept relative to ``root``."""
    base = root.rstrip("/")
    samples = relative_corpus(spark, f"{base}/samples", base).withColumnRenamed("name", "file_name")
    guides = relative_corpus(spark, f"{base}/guidelines", base).withColumnRenamed("name", "doc_name")
    return build_index(samples, guides, encoder)


def triage_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the retrieval index of labelled samples and guidelines."""
    index, _ = build_index(read_table(spark, data_dir, "labelled_emails"),
                           read_table(spark, data_dir, "guideline_docs"))
    name = f"{run_namespace(spark, 'triage')}.triage_index"
    copy_table(spark, index, name)
    return spark.table(name)


def email_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold held-out predictions of each well-formed sample's request category."""
    from lakeworks.operators import classify

    samples = classify.labelled_samples(read_table(spark, data_dir, "labelled_emails"))
    return classify.cross_validated_predictions(samples, "file_name", folds=5)


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays with no fixing inside each currency pair's range of fixings."""
    return lookups.rate_gaps(read_table(spark, data_dir, "fx_rates"))


FX_RATE_GAPS_SQL = """
WITH span AS (SELECT base, quote, min(rate_date) AS lo, max(rate_date) AS hi FROM fx_rates GROUP BY ALL),
days AS (SELECT base, quote, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS missing_date
         FROM span)
SELECT d.base, d.quote, d.missing_date FROM days d
WHERE isodow(d.missing_date) < 6
  AND NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.base = d.base AND r.quote = d.quote
                  AND r.rate_date = d.missing_date)
"""


def dangling_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search hits whose id is not a page id or names no knowledge-base page."""
    return lookups.dangling_hits(read_table(spark, data_dir, "search_results"),
                                 read_table(spark, data_dir, "kb_pages"))


DANGLING_SEARCH_HITS_SQL = """
WITH p AS (
  SELECT result_id,
         CASE WHEN json_valid(hits) AND json_type(CAST(hits AS JSON)) = 'ARRAY' THEN CAST(hits AS JSON) END AS j
  FROM search_results),
h AS (
  SELECT result_id, CAST(i + 1 AS INTEGER) AS rank,
         json_extract_string(j, '$[' || i || '].id') AS hit_id
  FROM (SELECT result_id, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM p WHERE j IS NOT NULL))
SELECT result_id, rank, hit_id,
       CASE WHEN TRY_CAST(hit_id AS BIGINT) IS NULL THEN 'not_a_page_id' ELSE 'missing_page' END AS reason
FROM h
WHERE TRY_CAST(hit_id AS BIGINT) IS NULL
   OR TRY_CAST(hit_id AS BIGINT) NOT IN (SELECT page_id FROM kb_pages)
"""

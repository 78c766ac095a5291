import numpy as np
import pandas as pd
import pytest
from lakeworks.plans import text as jobs

from compare import assert_same_rows

CASES = [
    (jobs.labelled_email_parse, jobs.LABELLED_EMAIL_PARSE_SQL),
    (jobs.guideline_text_extract, jobs.GUIDELINE_TEXT_EXTRACT_SQL),
    (jobs.text_chunking, jobs.TEXT_CHUNKING_SQL),
    (jobs.text_word_count, jobs.TEXT_WORD_COUNT_SQL),
    (jobs.retrieval_context_assembly, jobs.RETRIEVAL_CONTEXT_ASSEMBLY_SQL),
    (jobs.search_hit_page_context, jobs.SEARCH_HIT_PAGE_CONTEXT_SQL),
    (jobs.currency_rate_lookup, jobs.CURRENCY_RATE_LOOKUP_SQL),
    (jobs.nearest_chunk_search, jobs.NEAREST_CHUNK_SEARCH_SQL),
    (jobs.fx_rate_gaps, jobs.FX_RATE_GAPS_SQL),
    (jobs.dangling_search_hits, jobs.DANGLING_SEARCH_HITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_classifier_quality(spark, mid_dir):
    rows = jobs.email_category_classifier(spark, mid_dir).collect()
    assert rows and sum(r.label == r.predicted for r in rows) / len(rows) >= 0.8
    assert len({r.file_name for r in rows}) == len(rows)


def test_approximate_bounds(spark, mid_dir):
    exact = {(r.query_id, r.rank): (r.neighbor_id, r.distance) for r in jobs.nearest_chunk_search(spark, mid_dir).collect()}
    approx = jobs.approximate_nearest_chunks(spark, mid_dir).collect()
    truth = {(q, n) for (q, _), (n, _) in exact.items()}
    hits = sum((r.query_id, r.neighbor_id) in truth for r in approx)
    assert hits / len(truth) >= 0.9
    by_q = {}
    for r in approx:
        by_q.setdefault(r.query_id, []).append(r)
    for rs in by_q.values():
        rs.sort(key=lambda r: r.rank)
        assert len(rs) <= 5 and len({r.neighbor_id for r in rs}) == len(rs)
        assert all(a.distance <= b.distance for a, b in zip(rs, rs[1:]))


def test_index_ids_stable_and_distinct(spark, small_dir):
    idx = jobs.triage_index_build(spark, small_dir)
    rows = idx.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert all(len(r.embedding) == len(rows[0].embedding) for r in rows)
    assert all(r.category is None for r in rows if not r.filename.startswith("samples"))


def test_rate_lookup_cases(spark):
    from datetime import date
    from lakeworks.operators import lookups
    rates = spark.createDataFrame([
        ("USD", "EUR", date(2024, 3, 1), 0.9), ("USD", "EUR", date(2024, 3, 4), 0.91),
        ("USD", "EUR", date(2024, 3, 4), 0.91),  # a fixing delivered twice
        ("EUR", "USD", date(2024, 3, 1), 1.1)], "base string, quote string, rate_date date, rate double")
    reqs = spark.createDataFrame([
        (1, "usd", "eur", "2024-03-03"), (2, "USD", "EUR", "latest"), (3, "USD", "EUR", None),
        (4, "USD", "EUR", "2024-02-29"), (5, "USD", "EUR", "2024-04-09"), (6, " usd", "EUR", "latest"),
        (7, "USD", "EUR", "31/03/2024"), (8, "USD", "EUR", "2024-02-30"), (9, "CHF", "CHF", "latest"),
        (10, None, "EUR", "latest")], "request_id bigint, currency_from string, currency_to string, currency_date string")
    got = {r.request_id: (r.rate_date and str(r.rate_date), r.rate, r.error)
           for r in lookups.exchange_rate_join(reqs, rates).collect()}
    assert got == {1: ("2024-03-01", 0.9, None), 2: ("2024-03-04", 0.91, None), 3: ("2024-03-04", 0.91, None),
                   4: (None, None, "no_rate"), 5: ("2024-03-04", 0.91, None), 6: (None, None, "invalid_currency"),
                   7: (None, None, "invalid_date"), 8: (None, None, "invalid_date"), 9: (None, None, "no_rate"),
                   10: (None, None, "invalid_currency")}

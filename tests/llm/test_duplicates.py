"""Exact and near duplicates and components, against brute force."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from lakeworks.llm import exact_dedup, simhash
from lakeworks.llm.storage import read_table
from lakeworks.operators.graph import connected_components


def components(n, links):
    """The smallest member of each node's component."""
    root = list(range(n))
    for a, b in links:
        a, b = sorted((root[a], root[b]))
        root = [a if r == b else r for r in root]
    return root


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_components(spark, links):
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()}
    expected = components(20, links)
    assert all(found.get(k, k) == expected[k] for k in range(20))


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    assert connected_components(chain, "id", "next").agg(F.max("root"), F.count("*")).first() == (0, 300)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + size]), 42) for k in range(len(words) - size + 1)] if words else []
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_near_duplicates_match_all_pairs(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    rows = docs.select("doc_id", "text").orderBy("doc_id").collect()
    prints = np.array([plain_fingerprint(r["text"]) for r in rows], dtype=np.uint64)
    near = zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2))
    first = components(len(rows), {(a, b) for a, b in near if a < b})
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    for k, row in enumerate(rows):
        assert found[row["doc_id"]]["fingerprint"] % (1 << 64) == prints[k]
        assert found[row["doc_id"]]["component_id"] == rows[first[k]]["doc_id"]


def test_links_need_not_be_direct(spark):
    prints = [0, 0b11, 0b1111, 0b111 << 60, -1]
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2)
    roots = {r["node"]: r["root"] for r in connected_components(links, "fingerprint", "other").collect()}
    assert roots == {0b11: 0, 0b1111: 0}


def test_exact_duplicates_match_grouping(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[hashlib.sha256((r["text"] or "").encode().lower()).hexdigest()].append(r["doc_id"])
    # With a share this large or small, either way of settling a group does all the work.
    for share in (0.9, 0.01):
        found = exact_dedup.exact_duplicates(docs, share=share).collect()
        assert len(found) == sum(map(len, groups.values()))
        for r in found:
            ids = groups[r["text_sha256"]]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), r["doc_id"] == max(ids))


def test_frequent_digests_are_found(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("digest"))
    assert [r["digest"] for r in exact_dedup.frequent_digests(rows.repartition(7), 0.01).collect()] == ["hot"]
    summary = exact_dedup.add_counts(Counter("aaab"), Counter("cda"), 2)
    assert summary == Counter(a=3)


def test_odd_rows(spark, docs):
    exact = exact_dedup.exact_duplicates(docs).collect()
    assert len(exact) == docs.count() and sum(r["kept"] for r in exact) == len({r["text_sha256"] for r in exact})
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.schema == docs.schema and left.count() == len({r["text_sha256"] for r in exact})
    near = simhash.drop_near_duplicates(docs)
    assert near.schema == docs.schema and near.where("text = 'no id'").count() == 1
    none = docs.limit(0)
    assert not exact_dedup.exact_duplicates(none).count() and not simhash.drop_near_duplicates(none).count()

"""Exact search by inner product, against brute force."""

import numpy as np
import pytest

from lakeworks.llm import queries, vector_search
from lakeworks.llm.storage import read_table

LARGEST = 2 ** 63 - 1


def plain_search(queries, vectors, k):
    """``(query id, rank, id, score)`` of the best matches of each query row."""
    found = []
    for query_id, query in queries:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != query_id)
        found += [(query_id, rank, i, max(-LARGEST, min(LARGEST, -s))) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def searched(spark, queries, vectors, k, **options):
    shape = "vec_id long, vector array<long>, score string"
    tables = [spark.createDataFrame([(*row, "x") for row in rows], shape).repartition(3) for rows in (queries, vectors)]
    return sorted(map(tuple, vector_search.top_products(*tables, k, **options).collect()))


def test_ties_repeats_and_short_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-2, 3, 4).tolist()) for i in range(60)] + [(7, [1, 1, 1, 1]), (90, []), (91, [2]), (-5, [0, 0, 0, 0])]
    some = vectors[:9] + [vectors[3], (1000, [1, -1, 0, 2, 9])]
    assert searched(spark, some, vectors, 6, tile_rows=7) == plain_search(some, vectors, 6)


@pytest.mark.parametrize("size", [1, 2 ** 30, 2 ** 40])
def test_products_are_exact(spark, size):
    vectors = [(i, [size + i, -size, i % 3]) for i in range(12)]
    if size < 2 ** 40:
        assert searched(spark, vectors, vectors, 20) == plain_search(vectors, vectors, 20)
    else:  # beyond 64 bits
        a, b = np.array([[size, size]]), np.array([[size, size], [1, 2], [-size, -size]])
        assert vector_search.products(a, b).tolist() == [[LARGEST, 3 * size, -LARGEST]]


def test_missing_values_and_empty_tables(spark):
    vectors = [(1, [1, 2]), (None, [9, 9]), (2, None), (3, [1, None]), (4, [1, 1])]
    assert searched(spark, vectors, vectors, 3) == [(1, 1, 4, 3), (4, 1, 1, 3)]
    assert searched(spark, [], vectors, 3) == searched(spark, vectors, [], 3) == []


def test_every_column_of_the_job(spark, small_dir):
    rows = [(r.vec_id, [int(np.floor(1024 * float(x))) for x in r.embedding]) for r in read_table(spark, small_dir, "embeddings").collect()]
    found = queries.best_matching_vectors(spark, small_dir)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search([r for r in rows if r[0] % 100 == 0], rows, 10)


def test_grid_copies_few_vectors():
    assert vector_search.grid_shape(10, 1000, 400) == (2, 200)
    assert vector_search.grid_shape(0, 0, 8) == (1, 8)

"""The rows with the greatest inner products for each query vector, exactly.

Queries and candidates are packed into tiles of a few thousand vectors. Tiles meet in the cells of a grid: a query tile
goes to every column of one grid row, a candidate tile to every row of one grid column. Each pair of tiles takes one
matrix product, of which only the best of each query leave the task. Their lists are merged per cell, then per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lakeworks.llm.storage import stored, with_python

TILE_ROWS = 4096
_ROWS_AT_ONCE = 256
_LEAST = np.iinfo(np.int64).min
_TILE = "first long, ids binary, kind string, numbers binary"


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors without nulls as the rows of a matrix, short ones filled up with zeros."""
    offsets = vectors.offsets.to_numpy()
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.values.to_numpy()[offsets[0]:offsets[-1]]
    return matrix


def _narrow(matrix: np.ndarray) -> np.ndarray:
    """``matrix`` in the smallest integer type that holds its numbers."""
    for kind in (np.int16, np.int32):
        if matrix.min(initial=0) >= np.iinfo(kind).min and matrix.max(initial=0) <= np.iinfo(kind).max:
            return matrix.astype(kind)
    return matrix


def _tiles(batches: Iterator[pa.RecordBatch], tile_rows: int) -> Iterator[pa.RecordBatch]:
    """Tiles of the rows ``(place, id, vector)``, each sorted by id."""
    for batch in batches:
        for start in range(0, batch.num_rows, tile_rows):
            part = batch.slice(start, tile_rows).sort_by("id")
            matrix = _narrow(_matrix(part["vector"]))
            first = pa.compute.min(part["place"]).as_py()
            yield pa.RecordBatch.from_pylist(
                [{"first": first, "ids": part["id"].to_numpy().tobytes(), "kind": matrix.dtype.str,
                  "numbers": matrix.tobytes()}],
                pa.schema([("first", pa.int64()), ("ids", pa.binary()), ("kind", pa.string()), ("numbers", pa.binary())]))


def tiles(rows: DataFrame, id_col: str, vector: Column, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``rows`` packed into tiles; ``first`` tells tiles apart. Rows without id or with a null in the vector are left out."""
    usable = rows.select(F.monotonically_increasing_id().alias("place"), F.col(id_col).cast("long").alias("id"),
                         vector.cast("array<long>").alias("vector")).where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return with_python(usable).mapInArrow(lambda batches: _tiles(batches, tile_rows), _TILE)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices; those beyond 64 bits become the nearest 64-bit number."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    largest = [max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in (left, right)]
    bound = width * largest[0] * largest[1]
    if bound < 2 ** 53:  # every partial sum is a whole number that a double holds exactly
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    if bound < 2 ** 63:
        return left @ right.T
    return np.clip(left.astype(object) @ right.T.astype(object), _LEAST + 1, -(_LEAST + 1)).astype(np.int64)


def best_of_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` greatest scores in each row, leftmost first among equals; ``_LEAST`` never counts."""
    at = scores.shape[1] - min(k, scores.shape[1])
    limits = np.partition(scores, at, axis=1)[:, at]
    rows, columns = np.nonzero((scores >= limits[:, None]) & (scores > _LEAST))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def _rows(numbers: bytes, kind: str, count: int) -> np.ndarray:
    flat = np.frombuffer(numbers, kind)
    return flat.reshape(count, len(flat) // count).astype(np.int64)


def _best_pairs(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for pair in batch.itertuples():
            query_ids, ids = np.frombuffer(pair.query_ids, np.int64), np.frombuffer(pair.ids, np.int64)
            queries = _rows(pair.query_numbers, pair.query_kind, len(query_ids))
            vectors = _rows(pair.numbers, pair.kind, len(ids))
            for start in range(0, len(query_ids), _ROWS_AT_ONCE):
                some = query_ids[start:start + _ROWS_AT_ONCE]
                scores = products(queries[start:start + _ROWS_AT_ONCE], vectors)
                own = np.searchsorted(ids, some), np.searchsorted(ids, some, side="right")
                for row in np.flatnonzero(own[1] > own[0]):
                    scores[row, own[0][row]:own[1][row]] = _LEAST
                rows, columns = best_of_tile(scores, k)
                yield pd.DataFrame({"tile": pair.tile, "row": start + rows, "query_id": some[rows], "column": pair.column,
                                    "below": -scores[rows, columns], "id": ids[columns]})


def _merged(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    return lists.groupBy(*keys).agg(F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))


def grid_shape(queries: int, vectors: int, cells: int) -> tuple[int, int]:
    """Rows and columns of about ``cells`` cells for which the fewest vectors are copied."""
    rows = max(1, min(cells, round(math.sqrt(cells * queries / max(vectors, 1)))))
    return rows, max(1, cells // rows)


def top_products(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector",
                 tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for every query row, all of them if there are fewer.

    Both tables hold an integer id and a vector of integers. Returns ``query_id``, ``rank`` (from 1), the id and
    ``score``; the smaller id comes first among equal scores. Candidates with the query's own id don't count.

    Rows whose id or vector is null, or whose vector holds a null, take no part. A shorter vector counts as if it were
    filled up with zeros. A repeated query row gets its own list; a repeated candidate counts each time. Other columns don't
    matter. Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    query_tiles = stored(tiles(queries, id_col, F.col(vector_col), tile_rows), "query-tiles")
    vector_tiles = stored(tiles(vectors, id_col, F.col(vector_col), tile_rows), "vector-tiles")
    cells = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows, columns = grid_shape(query_tiles.count(), vector_tiles.count(), cells)

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = query_tiles.select(
        F.col("first").alias("tile"), F.col("ids").alias("query_ids"), F.col("kind").alias("query_kind"),
        F.col("numbers").alias("query_numbers"), F.pmod(F.xxhash64("first"), F.lit(rows)).cast("int").alias("line"),
        each(columns).alias("column"))
    right = vector_tiles.select("ids", "kind", "numbers", each(rows).alias("line"),
                                F.pmod(F.xxhash64("first"), F.lit(columns)).cast("int").alias("column"))
    best = left.join(right, ["line", "column"]).mapInPandas(
        lambda batches: _best_pairs(batches, k), "tile long, row int, query_id long, column int, below long, id long")
    key = ["tile", "row", "query_id"]
    lists = best.groupBy(*key, "column").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("below", "id"))), 1, k).alias("top"))
    return (_merged(lists, key, k).select("query_id", F.posexplode("top").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_col),
                    (-F.col("hit.below")).alias("score")))

"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakeworks.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that has an edge to another node.

    Returns ``node`` and ``root``, the smallest node of its component. Nodes may have any type that
    can be ordered. Edges with a null end and edges from a node to itself say nothing and are left
    out; a node with only such edges gives no row.

    Links are kept as (larger node, smaller node). Each round hangs every node under the smallest
    node known near it, seen first from the smaller end of its links and then from the larger one,
    until only stars remain. This takes a number of rounds that grows with the logarithm of the
    longest path. A node with very many links costs one row per task in the minima, and its join
    is an ordinary one that adaptive execution can split.
    """
    links = cut_lineage(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root")))
        .distinct())
    before = _signature(links)
    while before[0]:
        links = cut_lineage(_link_larger(_link_smaller(links)))
        after = _signature(links)
        if after == before:
            break
        before = after
    return links


def _link_smaller(links: DataFrame) -> DataFrame:
    """Replace the smaller end of each link by the smallest node next to it."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    nearest = both.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("nearest"))
    return links.join(nearest, "root").select("node", F.least("root", "nearest").alias("root"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of them."""
    nearest = links.groupBy("node").agg(F.min("root").alias("nearest"))
    moved = links.join(nearest, "node").where("root != nearest")
    return (moved.select(F.col("root").alias("node"), F.col("nearest").alias("root"))
            .unionByName(nearest.withColumnRenamed("nearest", "root")).distinct())


def _signature(links: DataFrame) -> tuple[int, int | None]:
    """Number of links and a hash of the set of them."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())

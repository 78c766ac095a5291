"""Groups of linked addresses: connected components by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakeworks.llm.storage import stored


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """The group of every node that is linked to another one, over any number of links.

    Returns ``node`` and ``root``, the smallest node of its group. Links with a null end and links from a node to itself
    are left out; a node with only such links gives no row.

    In each round every node joins the one of its neighbours, itself included, that comes first in an order drawn anew for
    the round, and the links are rewritten to the nodes so joined. That leaves at most a fixed share of the nodes in
    expectation, whatever the graph looks like, so long chains of redirects take few rounds. A node with very many links
    is one row per task in the minima, and only its number of distinct neighbours crosses the network.
    """
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node != other")
    edges = stored(ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "links")
    rounds = []
    while not edges.isEmpty():
        def place(node: str, salt: int = len(rounds)):
            return F.struct(F.xxhash64(node, F.lit(salt)).alias("order"), F.col(node).alias("to"))

        joined = stored(edges.groupBy("node").agg(F.min(place("other")).alias("first"))
                        .select("node", F.least("first", place("node"))["to"].alias("to")), "joined-nodes")
        rounds.append(joined)
        moved = edges.join(joined, "node").select(F.col("to").alias("a"), F.col("other").alias("node"))
        edges = stored(moved.join(joined, "node").where("a != to").select(F.col("a").alias("node"), F.col("to").alias("other"))
                       .distinct(), "links")
    if not rounds:
        return edges.select("node", F.col("other").alias("root"))
    group = rounds.pop()
    while rounds:
        # Nodes that ended as a group of their own in a round have no row in the later ones.
        later = group.select(F.col("node").alias("to"), F.col("to").alias("last"))
        group = rounds.pop().join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    group = stored(group, "groups")
    return group.join(group.groupBy("to").agg(F.min("node").alias("root")), "to").select("node", "root")

"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import stored


def join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` for every i, in place.

    ``parent[x]`` is the smallest member of x's set before and after.
    """
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        flatten(parent)


def flatten(parent: np.ndarray) -> None:
    """Point every member straight at its set's smallest member, in place."""
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return
        parent[:] = up


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Add to each (a, b) the smallest node among a and all that a is paired with.

    The minima are stored first: the join then shuffles both sides afresh, and
    adaptive execution can split a node with very many neighbours.
    """
    lowest = stored(pairs.groupBy("a").agg(F.min("b").alias("low"))
                    .select("a", F.least("a", "low").alias("low")), "lowest")
    return pairs.join(lowest, "a")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to its component: (node, root).

    ``root`` is the smallest node reachable.  Rounds of large-star and
    small-star steps turn each component into a star; the number of rounds
    grows with the logarithm of the longest path.  Nodes without edges do not
    appear; self-loops and repeated edges do no harm.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a <> b").distinct())

    edges = stored(clean(edges), "edges")
    before, now = None, _state(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_with_lowest(both).where("b > a")
                       .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large")
        small = _with_lowest(large)
        edges = stored(clean(small.select("a", F.col("low").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")))), "edges")
        before, now = now, _state(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def component_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Give every node of ``members(node, id)`` the smallest id of its component.

    ``members`` holds each node once, with the smallest id among its rows.
    Returns (node, component_id); a component whose ids are all null gets null.
    """
    rooted = members.join(connected_components(edges), "node", "left").select(
        "node", "id", F.coalesce("root", "node").alias("root"))
    # Stored, like the minima above, so that the members of one large component need not meet in one task.
    lowest = stored(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "lowest")
    return stored(rooted.join(lowest, "root").select("node", "component_id"), "components")

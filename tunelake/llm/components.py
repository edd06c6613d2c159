"""Connected components of a graph given as an edge table.

Alternates two star steps: every node points its larger neighbours, then its
smaller ones, at its smallest neighbour.  The edge table never grows beyond a
constant factor and converges in a logarithmic number of rounds.  Only sizes and
checksums of the edge table reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.scratch import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def _larger_to_root(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = both.join(_smallest_neighbour(both), "a").where("b > a")
    return found.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _smaller_to_root(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them (every edge has a > b)."""
    moved = edges.join(_smallest_neighbour(edges), "a")
    own = moved.select("a", F.col("root").alias("b"))
    others = moved.where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return own.union(others).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph.

    `edges` holds two id columns `a` and `b`; edges of a node with itself and
    edges with a null end are ignored.  Returns (node, component) for every node
    that has an edge to another node; `component` is the smallest id reachable.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        current = stored(_smaller_to_root(_larger_to_root(current)), "edges")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

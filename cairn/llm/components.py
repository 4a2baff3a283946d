"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sinks.workspace import staged


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges (a, b)``; ``label`` is the smallest node of
    its component, itself included.

    Edges are replaced, in turn, by edges from each larger neighbour of a node to the smallest
    neighbour, and from all smaller ones to it, until every component is a star. Only minima
    are taken per node, so a node with any number of edges is no burden to one task.
    """
    edges = staged(_tidy(edges), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = _tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = edges.join(least, "a")
        edges = down.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        edges = staged(_tidy(edges), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

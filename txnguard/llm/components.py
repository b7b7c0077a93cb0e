"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from txnguard.llm.workspace import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b`` long); component is the smallest node reachable.

    Each round links neighbours to the smallest node they know, first outward and then
    inward, which shortens paths by about half. A round is two joins of edges with one row
    per node; a node with very many edges is an ordinary skewed join key, which adaptive
    execution splits. Self-links and repeated edges are allowed; no edges give no rows.
    """
    edges = work.store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), f"{name}-0")
    seen, step = _state(edges), 0
    while seen[0]:
        step += 1
        edges = work.store(_inward(_outward(edges)), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        now = _state(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the edge set; it stops changing when every node points at its root."""
    key = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(key.cast("decimal(20,0)")), F.bit_xor(key)).first())


def _outward(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _inward(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()

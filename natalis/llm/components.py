"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.storage import stored


def _nearest(edges: DataFrame, towards: str) -> DataFrame:
    """Join every neighbour of ``a`` that lies on one side of it to the least neighbour."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return edges.join(least, "a").where(towards).selectExpr("b as a", "least as b").where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is its component's least node.

    Alternates two steps that keep components as they are: larger neighbours
    move to the least neighbour, then smaller ones do. Paths shorten by about
    half each time, until every node hangs directly on its root. No step gathers
    a component in one place.
    """
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct())
    state = None
    while True:
        both = edges.union(edges.selectExpr("b as a", "a as b"))
        large = _nearest(both, "b > a").distinct()
        small = _nearest(large, "b > least").union(
            large.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.selectExpr("a as node", "b as root").union(edges.selectExpr("b as node", "b as root").distinct())
        state = now

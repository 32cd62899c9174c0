"""Connected components in rounds that grow with the logarithm of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import stage


def _minimum(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node ``u``, itself included."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = both.join(_minimum(both), "u").where("v > u")
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    linked = edges.join(_minimum(edges), "u")
    below = linked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return below.unionByName(_minimum(edges).select("u", F.col("m").alias("v"))).where("u != v").distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour that has none itself."""
    ends = edges.selectExpr("u as node", "1 as links", "0 as linked").union(edges.selectExpr("v", "0", "1"))
    roles = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return roles.where("links > 1 or (links = 1 and linked = 1)").isEmpty()


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges (u, v)``.

    ``component`` is the smallest node id reachable. Each round links nodes to
    smaller ones, first around their larger and then around their smaller
    neighbours, until every component is a star around its smallest node. The
    edge count never grows, and a long path halves each round. Self-loops make
    a component of one node; rows with a null end are ignored.
    """
    edges = edges.where("u is not null and v is not null").select("u", "v")
    ids = edges.select(F.col("u").alias("node")).union(edges.select(F.col("v").alias("node"))).distinct()
    current = stage(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), job)
    while not _is_settled(current):
        current = stage(_small_star(_large_star(current)), job)
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return ids.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))

"""Links whose removal splits a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.components import connected_components
from forumlens.operators.iterative import shortest_routes, stage, write_counted

_TOTALS = ["x", "y", "n"]


def _totals() -> list:
    return [F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("n").alias("n")]


def _below(values: DataFrame, folder: str) -> DataFrame:
    """``values (node, up, x, y, n)`` with the totals over each node and all nodes below it.

    After k steps a node holds the totals of everything less than 2^k levels below
    and knows the node 2^k levels above, to which it hands them in the next step.
    Steps grow with the logarithm of the depth.
    """
    k = 0
    while True:
        path = f"{folder}/below_{k}"
        climbing = write_counted(values, path, n=F.count("up"))["n"]
        values = values.sparkSession.read.parquet(path)
        if not climbing:
            return values
        below = values.where("up is not null")
        handed = below.select(F.col("up").alias("node"), *_TOTALS).groupBy("node").agg(*_totals())
        further = below.select(F.col("node").alias("up"), F.col("up").alias("next"))
        added = values.join(handed.select("node", *(F.col(c).alias(f"more_{c}") for c in _TOTALS)), "node", "left")
        values = added.join(further, "up", "left").select(
            "node", F.col("next").alias("up"),
            *(F.expr(f"{c} ^ coalesce(more_{c}, 0)").alias(c) for c in ("x", "y")), F.expr("n + coalesce(more_n, 0)").alias("n"),
        )
        k += 1


def critical_links(edges: DataFrame, folder: str) -> DataFrame:
    """``(node_a, node_b, cut_off)``: links of ``edges (src, dst)`` that lie on no ring, whatever their direction.

    ``cut_off`` counts the nodes of the smaller part that is left when the link goes.
    Repeated edges, both directions and self-loops change nothing; rows with a null
    end are ignored.

    Breadth-first search gives each connected group a tree. A link outside the tree
    closes a ring through the tree links between its ends. It puts the same random
    128 bits on both ends; below any tree link on its ring lies just one of them.
    So the exclusive or over all nodes below a tree link is zero if no ring goes
    through it, and otherwise only by a chance of 2^-128.
    """
    links = stage(
        edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), folder, "undirected"
    )
    groups = connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v")), "critical-link-groups")
    roots = groups.where("node = component").select(F.col("node").alias("source"))
    ways = links.union(links.select("b", "a")).select(
        F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1.0).alias("weight"), F.lit(None).cast("string").alias("edge_id")
    )
    tree = stage(shortest_routes(ways, stage(roots, folder, "roots"), f"{folder}/search").select("source", "node", F.col("prev_node").alias("up")), folder, "tree")
    in_tree = tree.where("up is not null").select(F.least("node", "up").alias("a"), F.greatest("node", "up").alias("b"))
    ends = links.join(in_tree, ["a", "b"], "left_anti").select(
        F.explode(F.array("a", "b")).alias("node"), F.xxhash64("a", "b", F.lit(1)).alias("x"), F.xxhash64("a", "b", F.lit(2)).alias("y"), F.lit(0).alias("n")
    )
    own = tree.select("node", F.lit(0).cast("bigint").alias("x"), F.lit(0).cast("bigint").alias("y"), F.lit(1).alias("n"))
    values = own.union(ends).groupBy("node").agg(*_totals()).join(tree.select("node", "up"), "node").select("node", "up", *_TOTALS)
    below = _below(values, folder).where("x = 0 and y = 0").select("node", "n")
    sizes = tree.groupBy("source").agg(F.count("*").alias("size"))
    return tree.where("up is not null").join(below, "node").join(sizes, "source").select(
        F.least("node", "up").alias("node_a"), F.greatest("node", "up").alias("node_b"), F.least("n", F.col("size") - F.col("n")).alias("cut_off")
    )

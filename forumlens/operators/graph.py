"""Single-pass operators over directed edge tables ``(src, dst)``.

Hub nodes receive a large share of edges, so grouping uses mergeable
aggregates (counts, min/max, flags) that Spark combines before the shuffle.
Lists are only built where a list per node is the requested result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.relational import sorted_lists, top_one
from forumlens.session import stage


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the endpoints of every edge, keeping self-loops and repeats.

    The flat form suits graphs with huge hubs: no per-node list is built.
    """
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(*others, F.col("dst").alias("src"), F.col("src").alias("dst"))


def adjacency_lists(edges: DataFrame, key: str = "src", value: str = "dst") -> DataFrame:
    """``(node, neighbors)``: for each ``key`` node, its ``value`` nodes sorted
    ascending (code-point order for text), one entry per edge."""
    return sorted_lists(edges.select(F.col(key).alias("node"), value), "node", value, "neighbors").drop("n")


def reverse_graph(edges: DataFrame) -> DataFrame:
    """In-neighbour list per node with at least one incoming edge."""
    return adjacency_lists(edges, key="dst", value="src")


def node_degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every node, in one aggregation (no join).

    Each edge contributes an out-count to its source and an in-count to its
    target; the two halves are stacked and summed per node.
    """
    stacked = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return stacked.groupBy(F.col("e.node").alias("node")).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"), F.sum("e.i").cast("bigint").alias("in_degree")
    )


def most_followed_node(edges: DataFrame) -> DataFrame:
    """The node with the most incoming edges; ties go to the smallest id."""
    counts = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return top_one(counts, [F.col("in_degree").desc(), F.col("node").asc()])


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` with edges both ways.

    Each edge is keyed by its ordered endpoint pair and flagged by direction;
    a pair is reciprocal when both flags occur. One aggregation, no self-join.
    """
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    keyed = edges.where(F.col("src") != F.col("dst")).select(
        a.alias("a"), b.alias("b"), (F.col("src") < F.col("dst")).alias("forward")
    )
    return (
        keyed.groupBy("a", "b")
        .agg(F.bool_or("forward").alias("f"), F.bool_or(~F.col("forward")).alias("r"))
        .where(F.col("f") & F.col("r"))
        .select("a", "b")
    )


def weighted_adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(node, out_edges)``: each node's ``(dst, weight)`` entries sorted by
    dst then weight, one per edge."""
    entries = edges.select(F.col("src").alias("node"), F.struct("dst", "weight").alias("e"))
    return sorted_lists(entries, "node", "e", "out_edges").drop("n")


def road_node_stats(edges: DataFrame) -> DataFrame:
    """Out-degree and min/max/total outgoing weight per source node."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        F.sum("weight").alias("total_weight"),
    )


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """``(node, neighbors, triangles, coefficient)`` for every end of ``edges``, whatever their direction.

    Nodes are numbered by rising degree, and each keeps only the neighbours with a
    greater number. No such list is longer than the square root of twice the number
    of links, not even a hub's, and every triangle is found once, from its lowest
    node. ``coefficient`` is null for nodes with fewer than two neighbours.
    """
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    links = stage(
        edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "triangle-links"
    )
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("neighbors"))
    ranked = degrees.repartitionByRange("neighbors", "node").sortWithinPartitions("neighbors", "node")
    nodes = stage(ranked.withColumn("id", F.monotonically_increasing_id()), "triangle-nodes")
    for end in ("a", "b"):
        links = links.join(nodes.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")), end)
    above = stage(
        links.groupBy(F.least("a_id", "b_id").alias("low")).agg(F.sort_array(F.collect_list(F.greatest("a_id", "b_id"))).alias("above")),
        "triangle-lists",
    )
    wedges = above.select("low", "above", F.posexplode("above").alias("at", "middle")).select(
        "low", "middle", F.slice("above", F.col("at") + 2, F.size("above")).alias("rest")
    ).where(F.size("rest") > 0)
    closed = wedges.join(above.select(F.col("low").alias("middle"), F.col("above").alias("theirs")), "middle").select(
        "low", "middle", F.explode(F.array_intersect("rest", "theirs")).alias("high")
    )
    triangles = closed.select(F.explode(F.array("low", "middle", "high")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))
    counted = ends.join(nodes, "node", "left").join(triangles, "id", "left").fillna(0, ["neighbors", "triangles"])
    pairs = F.col("neighbors") * (F.col("neighbors") - 1) / 2
    return counted.select("node", "neighbors", "triangles", F.when(F.col("neighbors") > 1, F.col("triangles") / pairs).alias("coefficient"))

"""Strongly connected components by labels that travel along edges both ways.

Every node learns the smallest label among the nodes that reach it and among
those it reaches. Where both are the same node, the node lies on a cycle with it,
so the two share a component. Nodes of one component always agree in both labels,
so edges between nodes that do not are dropped, and what is left goes on with
smaller groups. Labels follow a random order of the nodes, so that a long chain of
components falls apart in the middle rather than one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.iterative import SpreadEdges, stage, write_counted


def _numbered(nodes: DataFrame) -> DataFrame:
    """``(node, id)`` with different numbers in the order of a hash."""
    mixed = nodes.withColumn("_h", F.xxhash64("node")).repartitionByRange("_h").sortWithinPartitions("_h", "node")
    return mixed.select("node", F.monotonically_increasing_id().alias("id"))


def _trimmed(links: DataFrame) -> DataFrame:
    """``links`` without those from nodes that nothing leads to, or to nodes that lead nowhere: they are on no cycle."""
    entered = links.select(F.col("dst").alias("src")).distinct()
    left = links.select(F.col("src").alias("dst")).distinct()
    return links.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def _exchange(state: DataFrame, spread: SpreadEdges) -> DataFrame:
    """One round: nodes whose labels changed tell their neighbours; the smallest label wins."""
    own = F.struct(F.lit(True).alias("own"), "node", "before", "after", "hub")
    told = F.struct(
        F.lit(False).alias("own"), F.col("dst").alias("node"),
        F.when(F.col("forward"), F.col("before")).alias("before"), F.when(~F.col("forward"), F.col("after")).alias("after"),
        F.col("dst_hub").alias("hub"),
    )
    joined = state.join(spread.cold, (F.col("node") == F.col("src")) & F.col("changed"), "left")
    records = joined.select(F.explode(F.when(F.col("dst").isNull(), F.array(own)).otherwise(F.array(own, told))).alias("r"))
    if spread.has_hubs:
        records = records.union(spread.from_hubs(state.where("changed")).select(told))
    merged = records.groupBy(F.col("r.node").alias("node")).agg(
        F.max("r.hub").alias("hub"), F.min("r.before").alias("before"), F.min("r.after").alias("after"),
        F.min(F.when(F.col("r.own"), F.col("r.before"))).alias("b"), F.min(F.when(F.col("r.own"), F.col("r.after"))).alias("a"),
    )
    return merged.select("node", "before", "after", ((F.col("before") < F.col("b")) | (F.col("after") < F.col("a"))).alias("changed"), "hub")


def _labels(links: DataFrame, folder: str, per_round: int) -> DataFrame:
    """``(node, before, after)``: the smallest id that reaches each node of ``links``, and the smallest it reaches."""
    spark = links.sparkSession
    both = links.withColumn("forward", F.lit(True)).union(links.select("dst", "src", F.lit(False)))
    spread = SpreadEdges(both, folder, "links")
    node = F.col("src")
    state = both.select(node.alias("node")).distinct().join(F.broadcast(spread.hubs), F.col("node") == F.col("hub"), "left").select(
        "node", F.col("node").alias("before"), F.col("node").alias("after"), F.lit(True).alias("changed"), F.col("hub").isNotNull().alias("hub")
    )
    k, changed = 0, 1
    while changed:
        steps = []
        for _ in range(per_round):
            state = _exchange(state, spread)
            if spread.has_hubs:
                steps.append(state.cache())
        k += 1
        changed = write_counted(state, f"{folder}/labels_{k}", n=F.count_if("changed"))["n"]
        state = spark.read.parquet(f"{folder}/labels_{k}")
        for step in steps:
            step.unpersist()
    spread.unpersist()
    return state.select("node", "before", "after")


def strong_components(edges: DataFrame, folder: str, per_round: int = 4) -> DataFrame:
    """``(node, component)`` for every end of the directed ``edges (src, dst)``.

    ``component`` is the smallest node id that the node reaches and that reaches
    it. Repeated edges and self-loops change nothing, rows with a null end are
    ignored. Rounds grow with the longest shortest path, not with the number of
    components. All steps are written under ``folder``, which must be new.
    """
    edges = edges.where("src is not null and dst is not null").select("src", "dst")
    ids = stage(_numbered(edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()), folder, "nodes")
    links = edges.where("src != dst").distinct()
    for end in ("src", "dst"):
        links = links.join(ids.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")), end)
    links = stage(links.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), folder, "links")
    found, k = [], 0
    while True:
        k += 1
        links = stage(_trimmed(_trimmed(links)), f"{folder}/{k}", "trimmed")
        if links.isEmpty():
            break
        labels = _labels(links, f"{folder}/{k}", per_round)
        found.append(labels.where("before = after").select(F.col("node").alias("id"), F.col("before").alias("root")))
        open_ends = labels.where("before != after")
        for end in ("src", "dst"):
            links = links.join(open_ends.select(F.col("node").alias(end), F.struct("before", "after").alias(f"{end}_labels")), end)
        links = links.where("src_labels = dst_labels").select("src", "dst")
    if not found:
        return ids.select("node", F.col("node").alias("component"))
    rooted = ids.join(reduce(DataFrame.union, found), "id", "left").select("node", F.coalesce("root", "id").alias("root"))
    names = rooted.groupBy("root").agg(F.min("node").alias("component"))
    return rooted.join(names, "root").select("node", "component")

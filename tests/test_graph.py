import heapq
import random

import pytest

from forumlens.operators import graph as ops
from forumlens.operators.components import connected_components
from forumlens.sources.edges import read_edges
from forumlens.sources.sinks import write_adjacency, write_distances
from tests.conftest import lines_df

# Hand-written follower lines with comments, separators, repeats and junk.
EDGE_LINES = ["# FromNodeId ToNodeId", "1 2", "1 2", "10   2", "3/2", "2 2", "A B ignored",
              "4 5 # kept, as the mark comes after both ids", "6 7#dropped", "8"]

# Hand-written road lines: a small weighted graph plus one unparsable line.
ROAD_LINES = ["0 0 1 10.0", "1 0 2 5.0", "2 2 1 3.0", "3 1 3 1.0", "4 2 3 9.0", "5 3 0 7.0",
              "6 3 10 0.5", "7 4 0 1.0", "8 2 1 4.0", "bad line", "9 5  6 1.0", "10 5 6 NaN",
              "11 5 6 1,5", "12 x 6 1.0", "", "13 5 6 Infinity"]


def _edges(spark):
    return read_edges(lines_df(spark, EDGE_LINES))


def test_read_and_reverse(spark):
    e = {(r.src, r.dst) for r in _edges(spark).collect()}
    assert e == {("1", "2"), ("10", "2"), ("3", "2"), ("2", "2"), ("a", "b"), ("4", "5")}
    rev = {r.node: r.neighbors for r in ops.reverse_graph(_edges(spark)).collect()}
    assert rev == {"2": ["1", "1", "10", "2", "3"], "5": ["4"], "b": ["a"]}


def test_adjacency_output_format(spark, scratch):
    path = f"{scratch}/adj"
    write_adjacency(ops.reverse_graph(_edges(spark)), path)
    lines = {r.value for r in spark.read.text(path).collect()}
    assert "2\t\t1,1,10,2,3," in lines
    assert len([f for f in spark.read.text(path).inputFiles()]) <= 3


def test_degrees_and_reciprocal(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "a"), ("a", "a"), ("c", "a")], "src string, dst string")
    deg = {r.node: (r.out_degree, r.in_degree) for r in ops.node_degrees(edges).collect()}
    assert deg == {"a": (2, 4), "b": (2, 1), "c": (1, 0)}
    assert [(r.a, r.b) for r in ops.reciprocal_edges(edges).collect()] == [("a", "b")]
    assert [(r.node, r.in_degree) for r in ops.most_followed_node(edges).collect()] == [("a", 4)]


def _bellman_ford(edges, source):
    """Bellman-Ford in plain Python (handles negative weights)."""
    nodes = {u for u, _, _ in edges} | {v for _, v, _ in edges}
    if source not in {u for u, _, _ in edges}:
        return {}
    dist = {source: 0.0}
    for _ in range(len(nodes)):
        changed = False
        for u, v, w in edges:
            if u in dist and dist[u] + w < dist.get(v, float("inf")):
                dist[v] = dist[u] + w
                changed = True
        if not changed:
            return dist
    raise AssertionError("negative cycle")


def _dijkstra(edges, source):
    adj = {}
    for u, v, w in edges:
        adj.setdefault(u, []).append((v, w))
    if source not in adj:
        return {}
    dist, heap = {source: 0.0}, [(0.0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in adj.get(u, []):
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return dist


def test_distance_results_are_superseded_not_deleted(spark, scratch):
    df = spark.createDataFrame([(0, 0, 0.0), (0, 1, 2.5)], "source bigint, node bigint, dist double")
    first = write_distances(df, scratch, 0)
    second = write_distances(df.where("node = 0"), scratch, 0)
    assert first.endswith("/result-0") and second.endswith("/result-0.v2")
    assert [r.value for r in spark.read.text(first).collect()] == ["0 0 0.0", "0 1 2.5"]
    assert [r.value for r in spark.read.text(second).collect()] == ["0 0 0.0"]


def test_long_path_is_one_component(spark):
    # A path of 1,000 nodes settles in about ten rounds; a self-loop stands alone.
    edges = spark.range(999).selectExpr("id as u", "id + 1 as v").unionByName(spark.sql("select 5000L as u, 5000L as v"))
    got = {r.node: r.component for r in connected_components(edges, "path").collect()}
    assert got == {**dict.fromkeys(range(1000), 0), 5000: 5000}

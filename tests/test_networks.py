"""Related posts, critical links and pairs within hops, against plain Python on graphs made up here."""

import random
from collections import defaultdict

import pytest
from forumlens.operators.bridges import critical_links
from forumlens.operators.related import related_posts

LINKS = "src bigint, dst bigint"


def reached(neighbours, start):
    """Nodes by their distance from ``start``."""
    hops, front = {start: 0}, [start]
    for node in front:
        for other in neighbours[node]:
            if other not in hops:
                hops[other] = hops[node] + 1
                front.append(other)
    return hops


def cuts(edges):
    """``(a, b, smaller part)`` of every link without which its ends are apart."""
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    found = set()
    for a, b in {(min(e), max(e)) for e in edges if e[0] != e[1]}:
        whole = len(reached(neighbours, a))
        neighbours[a].remove(b)
        neighbours[b].remove(a)
        part = reached(neighbours, a)
        if b not in part:
            found.add((a, b, min(len(part), whole - len(part))))
        neighbours[a].add(b)
        neighbours[b].add(a)
    return found


def pairs(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
    at = defaultdict(int)
    for start in {n for e in edges for n in e}:
        for hops in reached(neighbours, start).values():
            at[hops] += 1
    return [sum(at[h] for h in range(k + 1)) for k in range(len(at))]


@pytest.mark.parametrize("seed, nodes, links", [(1, 60, 66), (2, 60, 45)])
def test_critical_links_of_random_graphs(spark, scratch, seed, nodes, links):
    rng = random.Random(seed)
    edges = [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(links)]
    edges += [(b, a) for a, b in edges[:5]] + edges[5:8] + [(3, 3)]
    # A chain with a ring at its end, apart from the rest.
    edges += [(i, i + 1) for i in range(100, 120)] + [(120, 118)]
    found = critical_links(spark.createDataFrame([*edges, (None, 1), (1, None)], LINKS), f"{scratch}/g").collect()
    want = cuts(edges)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_related_posts_of_busy_users(spark):
    rng = random.Random(3)
    # User 0 likes every post and user 1 every second one; both matter for posts with few others.
    likes = {(p, 0) for p in range(80)} | {(p, 1) for p in range(0, 80, 2)} | {(rng.randrange(80), rng.randrange(2, 30)) for _ in range(150)}
    users = defaultdict(set)
    for post, user in likes:
        users[post].add(user)
    want = []
    for p, mine in users.items():
        near = [(-len(mine & u) / len(mine | u), -len(mine & u), q) for q, u in users.items() if q != p and mine & u]
        want += [(p, rank, q, -n, -s) for rank, (s, n, q) in enumerate(sorted(near)[:10], 1)]
    rows = [*likes, *list(likes)[:9], (None, 1), (5, None)]
    found = related_posts(spark.createDataFrame(rows, "post_id bigint, user_id bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(want)

"""Counts over comments and votes, against plain Python on tables with nulls and repeated keys."""

import re
from collections import Counter, defaultdict

import pytest

from forumlens.operators import activity, comments
from forumlens.operators.votes import dedupe_votes
from forumlens.plans.comments import COMMENT_SCHEMA, loaded_comments
from forumlens.session import read_table

PLAIN = re.compile(r"0|[1-9][0-9]*", re.ASCII)
# Comments made up here, with ids that are no plain numbers and scores that are no integers.
MADE_UP = [
    ("x1", ("007",), ("3", "a", ""), ("7",)), ("x2", ("7",), ("-2", "b", ""), ("007",)), ("x3", ("",), ("4.5", "c", ""), ("7",)),
    ("x4", (None,), (None, None, None), (None,)), ("x5", (" 7",), ("+1", "d", ""), ("",)), ("x6", ("9" * 25,), (" 5", "e", ""), ("only",)),
]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/odd"
    table = loaded_comments(spark, folder).union(spark.createDataFrame(MADE_UP, COMMENT_SCHEMA)).cache()
    votes = read_table(spark, folder, "votes").cache()
    yield table, votes, table.select("postInfo.PostId", "userInfo.UserId", "commentInfo.Score").collect()
    table.unpersist()
    votes.unpersist()


def plain_ids(values):
    """How often each value occurs that is a bigint in its plain decimal form."""
    return Counter(int(v) for v in values if v and PLAIN.fullmatch(v) and int(v) < 2**63)


def test_comments_per_post(tables):
    table, _, rows = tables
    want = Counter(r.PostId for r in rows if r.PostId is not None)
    assert "" in want and sorted(map(tuple, comments.comments_per_post(table).collect())) == sorted(want.items())


def test_comment_score_by_user(tables):
    table, _, rows = tables
    scores = defaultdict(list)
    for r in rows:
        if r.UserId:
            scores[r.UserId].append(r.Score)
    found = {r.user_id: (r.n, r.avg_score) for r in comments.comment_score_by_user(table).collect()}
    assert found.keys() == scores.keys() and found["only"] == (1, None)
    for user, held in scores.items():
        numbers = [int(s) for s in held if s and re.fullmatch(r"-?[0-9]+", s, re.ASCII)]
        assert found[user] == (len(held), pytest.approx(sum(numbers) / len(numbers)) if numbers else None)


def test_post_engagement(tables):
    table, votes, rows = tables
    cast = votes.select("post_id", "vote_type_id").collect()
    n, favorites = Counter(v.post_id for v in cast), Counter(v.post_id for v in cast if v.vote_type_id == 5)
    written = plain_ids(r.PostId for r in rows)
    found = activity.post_engagement(votes, table).select("post_id", "votes", "favorites", "comments").collect()
    assert sorted(map(tuple, found)) == [(p, n[p], favorites[p], written[p]) for p in sorted(n.keys() | written.keys())]


def test_user_activity(tables):
    table, votes, rows = tables
    current = dedupe_votes(votes).cache()
    favorites = Counter(v.user_id for v in current.collect() if v.vote_type_id == 5 and v.user_id is not None)
    written = plain_ids(r.UserId for r in rows)
    found = activity.user_activity(current, table).select("user_id", "comments", "favorites").collect()
    assert sorted(map(tuple, found)) == [(u, written[u], favorites[u]) for u in sorted(favorites.keys() | written.keys())]
    current.unpersist()

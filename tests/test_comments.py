import datetime as dt
import re

import pytest

from forumlens.operators import comments as ops
from forumlens.operators.votes import dedupe_votes
from forumlens.plans import comments as comment_jobs
from forumlens.plans.activity import post_score_at_comment
from forumlens.sources.comments import STORE_SCHEMA, parse_comment_lines
from forumlens.sources import tables
from tests import brute
from tests.conftest import lines_df

# Invented export lines: escapes, padding, an extra attribute and an anonymous row.
DUMP = [
    '<row Id="1" PostId="7" Score="2" Text=" a &amp; b " CreationDate="2024-01-01T00:00:00.000" UserId="007"/>',
    '<row Id="2" PostId="7" Score="0" Text="&quot;hi&quot;" CreationDate="2024-01-02T00:00:00.000" UserId="7"/>',
    '  <row Id="10" PostId="9" Score="1" Text="again" CreationDate="2024-01-03T00:00:00.000" UserId="7" Extra="x"/>',
    '<row Id="11" PostId="9" Score="0" Text="anonymous" CreationDate="2024-01-04T00:00:00.000"/>',
]
BAD = ['<?xml version="1.0"?>', "<comments>", "", '<other Id="4"/>', "</comments>",
       '<row Id="5" Text="a & b"/>', '<row PostId="1"/>', '<row Id="6"/><row Id="7"/>',
       '<comments><row Id="8"/></comments>']


def test_load_keyed_table(spark):
    table = ops.load_comments(lines_df(spark, DUMP), None)
    rows = {r.row_key: r for r in table.collect()}
    assert sorted(rows) == ["1", "10", "11", "2"]
    assert rows["1"].commentInfo.Text == " a & b "
    assert rows["2"].commentInfo.Text == '"hi"'
    assert rows["11"].userInfo.UserId == ""
    stats = {r.row_key: r["count"] for r in ops.user_comment_counts(table).collect()}
    assert stats == {"007": 1, "7": 2}
    # Reloading the same export changes nothing.
    again = ops.load_comments(lines_df(spark, DUMP), table)
    assert sorted(map(str, again.collect())) == sorted(map(str, table.collect()))


def test_reasons(spark):
    got = {r.line: r.reason for r in parse_comment_lines(lines_df(spark, BAD)).collect()}
    assert got == {
        '<?xml version="1.0"?>': "malformed", "<comments>": "malformed", "": "blank",
        '<other Id="4"/>': "not_row", "</comments>": "malformed", '<row Id="5" Text="a & b"/>': "malformed",
        '<row PostId="1"/>': "missing_id", '<row Id="6"/><row Id="7"/>': "malformed",
        '<comments><row Id="8"/></comments>': "not_row",
    }


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_parser_matches_python_xml(spark, data_root, sf):
    lines = spark.read.parquet(f"{data_root}/{sf}/comment_dump.parquet")
    got = {r.line_no: (r.reason, None if r.reason else tuple(r[a] for a in brute.ATTRS))
           for r in parse_comment_lines(lines).collect()}
    for r in lines.collect():
        reason, attrs = brute.classify_comment_line(r.line)
        assert got[r.line_no] == (reason, tuple(attrs[a] for a in brute.ATTRS) if attrs else None), r.line


def test_load_keeps_other_rows_and_latest_line_wins(spark, data_root):
    data_dir = f"{data_root}/odd"
    lines = spark.read.parquet(f"{data_dir}/comment_dump.parquet").collect()
    latest = {}
    for r in sorted(lines, key=lambda r: r.line_no):
        reason, attrs = brute.classify_comment_line(r.line)
        if reason is None:
            latest[attrs["Id"]] = attrs
    store = {r.row_key: r for r in spark.read.parquet(f"{data_dir}/comment_store.parquet").collect()}
    got = {r.row_key: r for r in comment_jobs.load_comments(spark, data_dir).collect()}
    assert set(got) == set(store) | set(latest)
    for k, r in got.items():
        if k in latest:
            a = latest[k]
            assert (r.postInfo.PostId, r.commentInfo.Score, r.commentInfo.Text, r.commentInfo.CreationDate,
                    r.userInfo.UserId) == (a["PostId"], a["Score"], a["Text"], a["CreationDate"], a["UserId"])
        else:
            assert r == store[k]
    changes = {r.row_key: r.change for r in comment_jobs.comment_changes(spark, data_dir).collect()}
    assert set(changes) == set(latest)
    assert {c for k, c in changes.items() if k not in store} <= {"insert"}


def test_user_stats_upsert_keeps_stale_users(spark, data_root):
    data_dir = f"{data_root}/odd"
    old = {r.row_key: (r.stats["count"] if r.stats else None) for r in spark.read.parquet(f"{data_dir}/comment_user_stats.parquet").collect()}
    loaded = comment_jobs.load_comments(spark, data_dir)
    counted = {r.row_key: r["count"] for r in ops.user_comment_counts(loaded).collect()}
    got = {r.row_key: r["count"] for r in comment_jobs.user_comment_stats(spark, data_dir).collect()}
    assert got == {**old, **counted}


def test_user_stats_reads_only_user_id(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    table = f"{scratch}/comments"
    comment_jobs.run_load_comments(spark, data_dir, table, f"{scratch}/q")
    comments = tables.read_table(spark, table, STORE_SCHEMA)
    plan = ops.user_comment_counts(comments)._jdf.queryExecution().executedPlan().toString()
    assert "struct<userInfo:struct<UserId:string>>" in plan.replace(" ", "")
    assert "commentInfo" not in plan


def test_versioned_load_is_idempotent(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    table = f"{scratch}/comments"
    v1 = comment_jobs.run_load_comments(spark, data_dir, table, f"{scratch}/q")
    v2 = comment_jobs.run_load_comments(spark, data_dir, table, f"{scratch}/q")
    a = spark.read.parquet(v1)
    b = spark.read.parquet(v2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = [r.row_key for r in b.select("row_key").collect()]
    assert keys == sorted(keys)
    stats = comment_jobs.run_user_comment_stats(spark, data_dir, table, f"{scratch}/stats")
    assert spark.read.parquet(stats).select("row_key", "stats.count").count() > 0


def _get(struct, field):
    return None if struct is None else struct[field]


def test_summaries(spark, data_root):
    data_dir = f"{data_root}/odd"
    loaded = comment_jobs.load_comments(spark, data_dir).collect()
    users = {}
    for r in loaded:
        u = _get(r.userInfo, "UserId")
        if u:
            users[u] = users.get(u, 0) + 1
    top = comment_jobs.most_active_commenter(spark, data_dir).collect()
    best = max(users.values())
    assert [(t.user_id, t.n) for t in top] == [(min(u for u, n in users.items() if n == best), best)]
    per_day = {r.day.isoformat(): r.n for r in comment_jobs.comments_per_day(spark, data_dir).collect()}
    assert sum(per_day.values()) <= len(loaded)
    approx = {r.post_id: r.commenters for r in comment_jobs.approx_commenters_per_post(spark, data_dir).collect()}
    exact = {}
    for r in loaded:
        if _get(r.userInfo, "UserId") and _get(r.postInfo, "PostId") is not None:
            exact.setdefault(r.postInfo.PostId, set()).add(r.userInfo.UserId)
    assert set(approx) == set(exact)
    assert all(abs(approx[p] - len(s)) <= 0.05 * len(s) for p, s in exact.items())
    words = {r.letter: (r.n, r.avg_length) for r in comment_jobs.comment_word_length_unicode(spark, data_dir).collect()}
    pairs = [p for r in loaded if _get(r.commentInfo, "Text") is not None
             for p in brute.unicode_words(r.commentInfo.Text)]
    exp = {}
    for letter, length in pairs:
        n, s = exp.get(letter, (0, 0))
        exp[letter] = (n + 1, s + length)
    assert {k: v[0] for k, v in words.items()} == {k: v[0] for k, v in exp.items()}
    assert all(words[k][1] == pytest.approx(v[1] / v[0]) for k, v in exp.items())


def test_fail_mode_rejects_bad_export(spark, data_root, scratch):
    with pytest.raises(ValueError):
        comment_jobs.run_load_comments(spark, f"{data_root}/sf0.1", f"{scratch}/t", f"{scratch}/q", on_error="fail")
    assert tables.latest_version(spark, f"{scratch}/t") is None


def test_line_table_from_text_files(spark, scratch):
    from forumlens.sources.lines import read_line_table
    from forumlens.sources.edges import read_edges

    path = f"{scratch}/edges.txt"
    with open(path, "w") as f:
        f.write("# comment\n1 2\n2\t3\n")
    rows = read_line_table(spark, path).orderBy("line_no").collect()
    assert [r.line for r in rows] == ["# comment", "1 2", "2\t3"]
    assert [(r.src, r.dst) for r in read_edges(read_line_table(spark, path)).orderBy("line_no").collect()] == [("1", "2"), ("2", "3")]


def test_exactly_one_row_element(spark):
    # Invented lines, some broken on purpose.
    expected = {
        '<row Id="1"></row><row Id="2"></row>': "malformed", '<row Id="3"></row>junk</row>': "malformed",
        '<row Id="3"></row>junk': "malformed", '<row Id="3"/><!-- note -->': "malformed",
        '<?xml version="1.0"?><row Id="3"/>': "malformed", '<row Id="3" Id="4"/>': "malformed",
        '<row Id="3"></line><line></row>': "malformed", '<row Id="3"/></line><line>': "malformed",
        '<row id="5"/>': "missing_id", '<row Id=""/>': "missing_id", '<row Text=" Id=\'7\'"/>': "missing_id",
        '<\u0440\u044f\u0434 Id="1"/>': "not_row", '<Row Id="1"/>': "not_row", "just text": "malformed",
        '<row Id="6">\n</row>': None, '<row Id="6" id="7"/>': None, '<row Id="6" Text="a id=1 &#10;"/>': None,
    }
    got = {r.line: r for r in parse_comment_lines(lines_df(spark, list(expected))).collect()}
    assert {line: r.reason for line, r in got.items()} == expected
    assert {r.Id for r in got.values() if r.reason is None} == {"6"}
    assert got['<row Id="6" Text="a id=1 &#10;"/>'].Text == "a id=1 \n"


def test_retention_and_text_lengths(spark, data_root):
    data_dir = f"{data_root}/odd"
    months, lengths = {}, {}
    for r in comment_jobs.load_comments(spark, data_dir).collect():
        user, created = _get(r.userInfo, "UserId"), _get(r.commentInfo, "CreationDate") or ""
        post, text = _get(r.postInfo, "PostId"), _get(r.commentInfo, "Text")
        if post is not None:
            lengths.setdefault(post, []).extend([] if text is None else [len(text)])
        try:
            day = dt.datetime.strptime(created[:10], "%Y-%m-%d") if len(created) >= 10 else None
        except ValueError:
            day = None
        if user and day:
            months.setdefault(user, set()).add(day.year * 12 + day.month - 1)
    users = {}
    for active in months.values():
        for m in active:
            users[min(active), m - min(active)] = users.get((min(active), m - min(active)), 0) + 1
    got = {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_since): (r.users, r.cohort_users)
           for r in comment_jobs.commenter_retention(spark, data_dir).collect()}
    assert got == {k: (n, users[k[0], 0]) for k, n in users.items()}
    means = {r.post_id: r.avg_length for r in comment_jobs.comment_length_by_post(spark, data_dir).collect()}
    assert means == {p: pytest.approx(sum(v) / len(v)) if v else None for p, v in lengths.items()}


def test_post_score_when_commenting(spark, data_root):
    data_dir = f"{data_root}/odd"
    votes = dedupe_votes(spark.read.parquet(f"{data_dir}/votes.parquet")).collect()
    expected = {}
    for r in comment_jobs.load_comments(spark, data_dir).collect():
        post, created = _get(r.postInfo, "PostId") or "", _get(r.commentInfo, "CreationDate") or ""
        if re.fullmatch(r"0|[1-9][0-9]*", post, re.ASCII) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}", created, re.ASCII):
            at = dt.datetime.fromisoformat(created)
            expected[r.row_key] = (int(post), at, sum(
                {2: 1, 3: -1}.get(v.vote_type_id, 0) for v in votes if v.post_id == int(post) and v.creation_time <= at))
    got = {r.row_key: (r.post_id, r.commented_at, r.score) for r in post_score_at_comment(spark, data_dir).collect()}
    assert got == expected

import datetime as dt

from pyspark.sql import functions as F

from forumlens.operators import votes as ops
from forumlens.plans import votes as vote_jobs
from forumlens.sources.votes import parse_vote_lines, quarantine_reasons
from tests.conftest import lines_df

SCHEMA = ("vote_id bigint, post_id bigint, vote_type_id int, user_id bigint, bounty_amount int, "
          "creation_time timestamp_ntz, loaded_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def _votes(spark, spec):
    """Rows from (post_id, vote_type_id, [users]) groups, one row per listed user."""
    rows, vid = [], 0
    for post, vtype, users in spec:
        for u in users:
            vid += 1
            rows.append((vid, post, vtype, u, None, T0, T0 + dt.timedelta(minutes=5)))
    return spark.createDataFrame(rows, SCHEMA)


SPEC = [
    (9, 5, [1, 2, 3, 4, 5, 6]), (10, 5, [1, 2, 3, 4, 5, 6]), (100, 5, [1, 1, 2, 3, 4, 5]),
    (7, 5, [1, 2, 3, 4, 5]), (10, 3, [1]), (9, 3, [2]), (7, 4, [1, 2]),
]


def test_rarest_type_ties_go_to_lowest_id(spark):
    r = ops.rarest_vote_type(_votes(spark, SPEC)).collect()
    assert [(x.vote_type_id, x.n, x.post_ids) for x in r] == [(3, 2, [9, 10])]
    r = ops.rarest_vote_type_distinct_posts(_votes(spark, SPEC)).collect()
    assert [(x.vote_type_id, x.n, x.post_ids) for x in r] == [(4, 1, [7])]
    assert ops.rarest_vote_type(spark.createDataFrame([], SCHEMA)).count() == 0


def test_favorite_posts_threshold_and_order(spark):
    v = _votes(spark, SPEC)
    assert [r.post_id for r in ops.favorite_posts(v).collect()] == [100, 10, 9]
    assert [r.post_id for r in ops.favorite_posts(v, distinct=True).collect()] == [10, 9]


def test_dedupe_applies_corrections(spark):
    rows = [
        (1, 10, 2, None, None, T0, T0),
        (1, 10, 2, None, None, T0, T0),                                  # exact repeat
        (2, 11, 2, None, None, T0, T0),
        (2, 11, 3, None, None, T0, T0 + dt.timedelta(days=1)),          # later correction
        (3, 12, 2, None, None, T0, T0),
        (3, 13, 2, None, None, T0, T0),                                  # tie on loaded_at: greater post wins
    ]
    d = {r.vote_id: (r.post_id, r.vote_type_id) for r in ops.dedupe_votes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert d == {1: (10, 2), 2: (11, 3), 3: (13, 2)}
    score = {r.post_id: (r.up, r.down, r.score) for r in ops.post_vote_score(ops.dedupe_votes(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert score == {10: (1, 0, 1), 11: (0, 1, -1), 13: (1, 0, 1)}


def test_late_votes_strictly_after_a_day(spark):
    rows = [
        (1, 1, 2, None, None, T0, T0 + dt.timedelta(hours=24)),
        (2, 1, 2, None, None, T0, T0 + dt.timedelta(hours=24, microseconds=999_999)),
        (3, 1, 2, None, None, T0, T0 + dt.timedelta(days=3, seconds=5)),
    ]
    got = {r.vote_id: r.lag_seconds for r in ops.late_votes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {2: 86400, 3: 3 * 86400 + 5}


def test_vote_line_validation(spark):
    # Invented vote lines, including padded, short, non-numeric and out-of-range fields.
    lines = [
        "Id,PostId,VoteTypeId,UserId,CreationTime",
        "1,9,5,1,2024-01-01T00:00:00.000",
        "2,9,2,,2024-01-01T00:00:00.000\r",
        "3,9,2,,2024-01-01T00:00:00.000,50",
        "",
        " 4,9,2,,2024-01-01T00:00:00.000",
        "5,NaN,2,,2024-01-01T00:00:00.000",
        "6,9,2",
        "7,9,5.0,,2024-01-01T00:00:00.000",
        "8,9,99999999999,,2024-01-01T00:00:00.000",
        "9,9,2,,2024-02-30T00:00:00.000",
        "10,-9,-2,,2024-01-01T00:00:00.000",
        "1,9,3,,2024-01-02T00:00:00.000",
    ]
    kinds = [r.kind for r in parse_vote_lines(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert kinds == ["header", "valid", "valid", "valid", "blank", "invalid", "invalid", "invalid",
                     "invalid", "invalid", "invalid", "valid", "valid"]
    known = spark.createDataFrame([(3,)], "vote_id bigint")
    new = {r.vote_id: (r.post_id, r.vote_type_id, r.user_id) for r in vote_jobs.new_votes(lines_df(spark, lines), known).collect()}
    assert new == {1: (9, 5, 1), 2: (9, 2, None), 10: (-9, -2, None)}


def test_heavy_hitters_and_sketch_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    votes = vote_jobs._votes(spark, data_dir)
    total = votes.count()
    exact = {r.post_id: r.n for r in votes.groupBy("post_id").count().withColumnRenamed("count", "n").collect()}
    got = {r.post_id: r.n for r in vote_jobs.heavy_hitter_posts(spark, data_dir).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.009 * total for p in got)
    voters = {r.post_id: r.voters for r in vote_jobs.approx_voters_per_post(spark, data_dir).collect()}
    truth = {r.post_id: r.c for r in votes.where("user_id IS NOT NULL").groupBy("post_id")
             .agg(F.count_distinct("user_id").alias("c")).collect()}
    assert set(voters) == set(truth)
    assert all(abs(voters[p] - c) <= 0.05 * c for p, c in truth.items())


def test_ingest_appends_once(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    appended, quarantine = f"{scratch}/appended", f"{scratch}/quarantine"
    first = vote_jobs.run_ingest_vote_lines(spark, data_dir, appended, quarantine).count()
    assert first == vote_jobs.ingest_vote_lines(spark, data_dir).count() > 0
    again = vote_jobs.run_ingest_vote_lines(spark, data_dir, appended, quarantine).count()
    assert again == first
    again = vote_jobs.run_ingest_vote_lines(spark, data_dir, appended, quarantine, batch_id="retry").count()
    assert again == first


def test_first_fault_of_invalid_lines(spark):
    # Invented lines, broken on purpose.
    time = "2024-01-01T00:00:00.000"
    expected = {
        "1,2,3": "short_line", f" 1,x,2,,{time}": "bad_id", f"1,,2,,{time}": "bad_post",
        f"1,2,3000000000,,{time}": "bad_type", f"1,2,3, ,{time}": "bad_user", "1,2,3,,2024-02-30T00:00:00.000": "bad_time",
    }
    lines = lines_df(spark, [*expected, f"1,2,3,,{time}\r", ""])
    assert {r.line: r.reason for r in quarantine_reasons(lines).collect()} == expected

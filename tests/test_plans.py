import pytest

from forumlens import session
from forumlens.operators import votes as vote_ops
from forumlens.plans import comments, votes, words
from forumlens.sources.comments import latest_comments
from forumlens.sources.votes import first_valid_votes


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(votes.favorite_posts(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(vote_type_id), EqualTo(vote_type_id,5)]" in plan
    assert "ReadSchema: struct<post_id:bigint,vote_type_id:int>" in plan


@pytest.mark.parametrize("job", [words.word_counts, votes.dedupe_votes, comments.load_comments,
                                 votes.rarest_vote_type])
def test_results_do_not_depend_on_partition_count(spark, data_root, job):
    data_dir = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(str, job(spark, data_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(str, job(spark, data_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("latest, table", [(vote_ops.dedupe_votes, "votes"), (first_valid_votes, "vote_lines"), (latest_comments, "comment_dump")])
def test_files_are_not_sorted_whole(spark, data_root, latest, table):
    plan = _plan(latest(spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")))
    above, below = plan.split("Exchange", 1)
    assert "Sort" in above and "Sort" not in below


@pytest.mark.parametrize("latest, table", [(vote_ops.dedupe_votes, "votes"), (first_valid_votes, "vote_lines")])
def test_parts_to_sort_grow_in_number(spark, data_root, monkeypatch, latest, table):
    rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
    monkeypatch.setattr(session, "SORTED_ROWS", 40)
    assert f", {rows.count() // 40 + 1}), REPARTITION" in _plan(latest(rows))

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from forumlens.plans import comments as comment_jobs
from forumlens.plans import streams
from forumlens.plans import votes as vote_jobs
from forumlens.plans import words as word_jobs


def _split(src, dst_dir, name, order, parts=4):
    """Write ``src`` sorted by ``order`` as ``parts`` files named ``<name>-NN.parquet``."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}-{i:02d}.parquet")
        files.append((path, table.slice(i * size, size)))
    return files


def _arrive(files, upto):
    for path, chunk in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(chunk, path)


def _run_in_two_parts(spark, data_root, scratch, name, order, job, run_id):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox, exist_ok=True)
    files = _split(f"{data_root}/sf0.01/{name}.parquet", inbox, name, order)
    _arrive(files, 2)
    job(spark, inbox, run_id=run_id, max_files_per_trigger=1)
    _arrive(files, len(files))
    # A second call with the same run id resumes from the committed offsets.
    return job(spark, inbox, run_id=run_id, max_files_per_trigger=1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_length_stream(spark, data_root, scratch):
    got = _run_in_two_parts(spark, data_root, scratch, "corpus_lines", "loaded_at", streams.word_length_stream, "w1")
    exp = word_jobs.merge_word_length_totals(spark, f"{data_root}/sf0.01")
    assert {r.letter: (r.total, r.n) for r in got.collect()} == {r.letter: (r.total, r.n) for r in exp.collect()}


def test_favorite_and_hourly_streams(spark, data_root, scratch):
    got = _run_in_two_parts(spark, data_root, scratch, "votes", "loaded_at", streams.favorite_posts_stream, "f1")
    exp = vote_jobs.favorite_posts(spark, f"{data_root}/sf0.01")
    assert sorted(r.post_id for r in got.collect()) == sorted(r.post_id for r in exp.collect())
    got = streams.hourly_vote_counts_stream(spark, os.path.join(scratch, "inbox"), run_id="h1")
    votes = spark.read.parquet(f"{data_root}/sf0.01/votes.parquet")
    exp = votes.selectExpr(
        "window(creation_time, '1 hour').start AS window_start", "vote_type_id",
        "loaded_at >= window(creation_time, '1 hour').end + INTERVAL 2 HOURS AS late",
    ).groupBy("window_start", "vote_type_id").agg(F.count(F.lit(1)), F.count_if("late"))
    assert _rows(got.select("window_start", "vote_type_id", "n", "n_late")) == _rows(exp)


def test_comment_streams(spark, data_root, scratch):
    got = _run_in_two_parts(spark, data_root, scratch, "comment_dump", "line_no", streams.comment_user_counts_stream, "c1")
    from forumlens.sources.comments import latest_comments
    latest = latest_comments(spark.read.parquet(f"{data_root}/sf0.01/comment_dump.parquet"))
    exp = latest.where("UserId <> ''").groupBy("UserId").count()
    assert _rows(got) == _rows(exp)
    inbox = os.path.join(scratch, "inbox")
    pq.write_table(pq.read_table(f"{data_root}/sf0.01/comment_store.parquet"), os.path.join(inbox, "comment_store.parquet"))
    table = streams.load_comments_stream(spark, inbox, run_id="l1", max_files_per_trigger=1)
    exp = comment_jobs.load_comments(spark, f"{data_root}/sf0.01")
    assert _rows(table) == _rows(exp)


def test_vote_lines_stream_ingest(spark, data_root, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox, exist_ok=True)
    pq.write_table(pq.read_table(f"{data_root}/sf0.01/votes.parquet"), os.path.join(inbox, "votes.parquet"))
    got = _run_in_two_parts(spark, data_root, scratch, "vote_lines", "line_no", streams.vote_lines_stream_ingest, "v1")
    exp = vote_jobs.ingest_vote_lines(spark, f"{data_root}/sf0.01")
    assert _rows(got) == _rows(exp)

"""Jobs joining votes with the loaded comment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import activity as ops
from forumlens.operators.votes import dedupe_votes
from forumlens.plans import votes as vote_jobs
from forumlens.plans.comments import COMMENT_SCHEMA, loaded_comments, run_load_comments
from forumlens.session import read_table
from forumlens.sources import tables
from forumlens.sources.lines import read_line_table


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_engagement(vote_jobs.vote_history(spark, data_dir), loaded_comments(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    current = dedupe_votes(vote_jobs.vote_history(spark, data_dir))
    return ops.user_activity(current, loaded_comments(spark, data_dir))


def post_score_at_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    current = dedupe_votes(vote_jobs.vote_history(spark, data_dir))
    return ops.post_score_at_comment(current, loaded_comments(spark, data_dir))


def refresh_post_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per post as they stand once ``vote_lines`` and ``comment_dump`` are loaded; writes nothing."""
    new = vote_jobs.ingest_vote_lines(spark, data_dir)
    current = dedupe_votes(vote_jobs.vote_history(spark, data_dir)).unionByName(new, allowMissingColumns=True)
    return ops.post_totals(current, new, loaded_comments(spark, data_dir))


def run_refresh_post_totals(
    spark: SparkSession, data_dir: str, vote_files: str | list[str] | None = None, comment_files: str | list[str] | None = None
) -> DataFrame:
    """Load raw votes and comments and publish the totals per post that follow.

    ``vote_files`` and ``comment_files`` are text files or folders of them, read in
    the order of their names; without them the tables ``vote_lines`` and
    ``comment_dump`` are loaded. Under ``data_dir``, new votes join the history that
    all vote jobs read, comments go to the table ``comments``, invalid lines to
    ``vote_lines_rejected`` and ``comment_lines_rejected``, and the totals to
    ``post_totals``. Run it again after a stop: known votes and comments are not
    loaded twice, and ``new_votes`` counts what this run appended.
    """
    folder = data_dir.rstrip("/")
    lines = read_line_table(spark, vote_files) if vote_files else read_table(spark, data_dir, "vote_lines")
    new = vote_jobs.append_new_votes(
        spark, data_dir, lines, vote_jobs.added_votes_table(data_dir), f"{folder}/vote_lines_rejected"
    )
    dump = read_line_table(spark, comment_files) if comment_files else None
    run_load_comments(spark, data_dir, f"{folder}/comments", f"{folder}/comment_lines_rejected", lines=dump)
    comments = tables.read_table(spark, f"{folder}/comments", COMMENT_SCHEMA)
    totals = ops.post_totals(dedupe_votes(vote_jobs.vote_history(spark, data_dir)), new, comments)
    tables.write_version(totals, f"{folder}/post_totals", "post_id")
    return tables.read_table(spark, f"{folder}/post_totals")

"""Streaming jobs over the tables of a data folder.

Each function streams one input table as files arriving in ``data_dir``,
runs until every available file is processed (``availableNow``), and returns
the published result. The run folder under the checkpoint root keeps the
offsets, the state and the result tables; calling again with the same
``run_id`` resumes from the last committed batch and picks up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.session import read_table, run_folder
from forumlens.sources.tables import is_folder
from forumlens.streaming import jobs


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name``: the part files in the folder ``<data_dir>/<name>.parquet``,
    or the files ``<data_dir>/<name>*.parquet`` where that is no folder."""
    folder = f"{data_dir.rstrip('/')}/{name}.parquet"
    pattern = f"{name}*.parquet"
    if is_folder(spark, folder):
        schema, reader, data_dir = spark.read.parquet(folder).schema, spark.readStream, folder
    else:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(data_dir).schema
        reader = spark.readStream.option("pathGlobFilter", pattern)
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def _run(query) -> None:
    query.awaitTermination()


def word_length_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = run_folder(spark, "word_length_stream", run_id)
    _run(jobs.start_word_length_stream(table_stream(spark, data_dir, "corpus_lines", max_files_per_trigger), work))
    return jobs.word_length_stream_result(spark, work)


def favorite_posts_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = run_folder(spark, "favorite_posts_stream", run_id)
    _run(jobs.start_favorite_posts_stream(table_stream(spark, data_dir, "votes", max_files_per_trigger), work))
    return jobs.favorite_posts_stream_result(spark, work)


def hourly_vote_counts_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = run_folder(spark, "hourly_vote_counts_stream", run_id)
    _run(jobs.start_hourly_vote_counts_stream(table_stream(spark, data_dir, "votes", max_files_per_trigger), work))
    return jobs.hourly_vote_counts_stream_result(spark, work)


def comment_user_counts_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = run_folder(spark, "comment_user_counts_stream", run_id)
    _run(jobs.start_comment_user_counts_stream(table_stream(spark, data_dir, "comment_dump", max_files_per_trigger), work))
    return jobs.comment_user_counts_stream_result(spark, work)


def load_comments_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = run_folder(spark, "load_comments_stream", run_id)
    initial = read_table(spark, data_dir, "comment_store")
    _run(jobs.start_load_comments_stream(table_stream(spark, data_dir, "comment_dump", max_files_per_trigger), initial, work))
    return jobs.load_comments_stream_result(spark, work)


def vote_lines_stream_ingest(spark: SparkSession, data_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = run_folder(spark, "vote_lines_stream_ingest", run_id)
    known = read_table(spark, data_dir, "votes")
    _run(jobs.start_vote_lines_stream_ingest(table_stream(spark, data_dir, "vote_lines", max_files_per_trigger), known, work))
    return jobs.vote_lines_stream_ingest_result(spark, work)

"""Comment jobs over ``comment_dump``, ``comment_store`` and ``comment_user_stats``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import comments as ops
from forumlens.session import read_table, stage
from forumlens.sources import comments as dump
from forumlens.sources import tables

COMMENT_SCHEMA = dump.STORE_SCHEMA


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_dump")


def loaded_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment table after loading ``comment_dump`` into ``comment_store``."""
    return ops.load_comments(_dump(spark, data_dir), read_table(spark, data_dir, "comment_store"))


def load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_comments(spark, data_dir)


def run_load_comments(
    spark: SparkSession, data_dir: str, table: str, quarantine_table: str, batch_id: str | None = None,
    on_error: str = "skip", lines: DataFrame | None = None,
) -> str:
    """Load ``comment_dump``, or ``lines (line_no, line)``, into the versioned comment ``table``.

    A table without versions starts from ``comment_store``. Invalid lines go
    to ``quarantine_table`` with their line_no and reason, as a batch named
    ``batch_id`` or else by the content of the export. The new version is
    written sorted by row_key and published only when complete; loading the
    same export again publishes an identical version. With
    ``on_error="fail"`` an export holding any invalid line is rejected before
    anything is written.
    """
    lines = _dump(spark, data_dir) if lines is None else lines
    current = tables.read_table(spark, table, dump.STORE_SCHEMA)
    if current is None:
        current = read_table(spark, data_dir, "comment_store")
    parsed = stage(dump.parse_comment_lines(lines.select("line_no", "line")), "parsed-comments")
    bad = dump.invalid_lines(parsed)
    if on_error == "fail":
        first = bad.orderBy("line_no").limit(1).collect()
        if first:
            raise ValueError(f"comment export line {first[0].line_no} is {first[0].reason}")
    tables.append_batch(bad, quarantine_table, batch_id or tables.content_id(lines))
    return tables.write_version(ops.store_latest(dump.latest_parsed(parsed), current), table, "row_key")


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_exports")


def comment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment of ``comment_exports`` as it stood after any export."""
    return ops.comment_versions(ops.comment_sightings(dump.parse_comment_lines(_exports(spark, data_dir))))


def run_load_comment_exports(
    spark: SparkSession, lines: DataFrame, table: str, sightings_table: str, quarantine_table: str
) -> str:
    """Load export files into the versioned comment ``table`` and return its new version.

    ``lines`` holds one or more files as ``file_id, line_no, line, exported_at``.
    Files may come in any order and in any number of runs. What every export said
    is kept in ``sightings_table``, so a late file can start a version between two
    known ones; only comments that occur in ``lines`` are worked out again. Invalid
    lines go to ``quarantine_table`` with their reason. If a run was stopped, run it
    again with the same lines: nothing is stored twice.
    """
    batch = tables.content_id(lines)
    parsed = stage(dump.parse_comment_lines(lines), "parsed-exports")
    tables.append_batch(dump.invalid_lines(parsed), quarantine_table, batch)
    seen = ops.comment_sightings(parsed)
    tables.append_batch(seen, sightings_table, batch)
    new = tables.read_batch(spark, sightings_table, batch)
    touched = new.select("row_key").distinct()
    known = tables.read_batches(spark, sightings_table, new.schema).join(touched, "row_key", "left_semi")
    return tables.write_version(
        tables.upsert(ops.comment_versions(known), tables.read_table(spark, table), "row_key"), table, "row_key"
    )


def quarantine_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump.quarantine_comment_lines(_dump(spark, data_dir))


def user_comment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = ops.user_comment_counts(loaded_comments(spark, data_dir))
    return ops.upsert_user_stats(counts, read_table(spark, data_dir, "comment_user_stats"))


def run_user_comment_stats(spark: SparkSession, data_dir: str, comments_table: str, stats_table: str) -> str:
    """Count comments per user in the latest version of ``comments_table``
    (reading only UserId) and upsert the counts into ``stats_table``, stored as
    ``row_key, stats.count``. A stats table without versions starts from
    ``comment_user_stats``."""
    from pyspark.sql import functions as F

    comments = tables.read_table(spark, comments_table, dump.STORE_SCHEMA)
    stats = tables.read_table(spark, stats_table, "row_key string, stats struct<count:bigint>")
    if stats is None:
        stats = read_table(spark, data_dir, "comment_user_stats")
    merged = ops.upsert_user_stats(ops.user_comment_counts(comments), stats)
    return tables.write_version(
        merged.select("row_key", F.struct("count").alias("stats")), stats_table, "row_key"
    )


def comments_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.comments_per_post(loaded_comments(spark, data_dir))


def comments_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.comments_per_day(loaded_comments(spark, data_dir))


def most_active_commenter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.most_active_commenter(loaded_comments(spark, data_dir))


def approx_commenters_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_commenters_per_post(loaded_comments(spark, data_dir))


def comment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.comment_changes(_dump(spark, data_dir), read_table(spark, data_dir, "comment_store"))


def comment_length_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.comment_length_by_post(loaded_comments(spark, data_dir))


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.commenter_retention(loaded_comments(spark, data_dir))


def comment_score_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.comment_score_by_user(loaded_comments(spark, data_dir))


def comment_word_length_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.comment_word_length_unicode(loaded_comments(spark, data_dir))

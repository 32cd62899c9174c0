"""Streaming jobs: word-length totals, vote counts, comment loading and vote ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.text import ascii_words
from forumlens.operators.votes import FAVORITE
from forumlens.session import stage
from forumlens.sources import comments as dump
from forumlens.sources import tables
from forumlens.sources import votes as vote_lines

WORD_TOTALS_SCHEMA = "letter string, total bigint, n bigint, avg_length double"
POST_COUNTS_SCHEMA = "post_id bigint, n bigint"
HOURLY_SCHEMA = "window_start timestamp_ntz, vote_type_id int, n bigint, n_late bigint"
ID_USER_SCHEMA = "Id string, line_no bigint, UserId string"
USER_COUNTS_SCHEMA = "user_id string, n bigint"
APPENDED_SCHEMA = vote_lines.VOTE_LINE_SCHEMA + ", loaded_at timestamp_ntz"
QUARANTINE_VOTES_SCHEMA = "line_no bigint, line string"


def _start(df: DataFrame, work_dir: str, handler, output_mode: str = "update", trigger: dict | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(handler)
    if df.isStreaming and output_mode:
        writer = writer.outputMode(output_mode)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _append_changes(updates: DataFrame, table: str, batch_id: int) -> None:
    """Append the rows an update-mode aggregation emitted in this batch.

    Only changed keys are written, so a batch costs what it changed, not the
    size of the result; a replayed batch finds its folder committed and
    writes nothing.
    """
    tables.append_batch(updates.withColumn("_batch", F.lit(batch_id).cast("bigint")), table, f"{batch_id:012d}")


def read_changes(spark: SparkSession, table: str, schema: str, key: list[str]) -> DataFrame:
    """Current result of a change log: for each key, its row from the latest batch."""
    log = tables.read_batches(spark, table, schema + ", _batch bigint")
    cols = [c.split()[0] for c in schema.split(", ")]
    value_cols = [c for c in cols if c not in key]
    latest = log.groupBy(*key).agg(F.max(F.struct("_batch", *value_cols)).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols]).select(*cols)


def read_result(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest version of a streaming result table (empty if none yet)."""
    return tables.read_table(spark, table, schema) or spark.createDataFrame([], schema)


# --- word-length totals -------------------------------------------------------

def start_word_length_stream(lines: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-letter ``(total, n, avg_length)`` current as corpus lines arrive.

    The running sums live in Spark's state store; every batch appends the
    letters it touched to the change log ``<work_dir>/totals``, and the
    current result is each letter's latest row. No watermark: a late document
    is counted whenever it arrives.
    """
    totals = ascii_words(lines, "value").groupBy("letter").agg(
        F.sum("length").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_changes(batch.withColumn("avg_length", F.col("total") / F.col("n")), f"{work_dir}/totals", batch_id)

    return _start(totals, work_dir, handle, trigger=trigger)


def word_length_stream_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_changes(spark, f"{work_dir}/totals", WORD_TOTALS_SCHEMA, ["letter"])


# --- favourite posts ----------------------------------------------------------

def start_favorite_posts_stream(votes: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep favourite-row counts per post current; the state store holds the
    counts and the change log ``<work_dir>/counts`` the published rows."""
    counts = votes.where(F.col("vote_type_id") == FAVORITE).groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_changes(batch, f"{work_dir}/counts", batch_id)

    return _start(counts, work_dir, handle, trigger=trigger)


def favorite_posts_stream_result(spark: SparkSession, work_dir: str, more_than: int = 5) -> DataFrame:
    return read_changes(spark, f"{work_dir}/counts", POST_COUNTS_SCHEMA, ["post_id"]).where(F.col("n") > more_than)


# --- hourly vote counts -------------------------------------------------------

def start_hourly_vote_counts_stream(
    votes: DataFrame, work_dir: str, late_after_hours: int = 2, trigger: dict | None = None
) -> StreamingQuery:
    """Hourly counts per vote type by creation time, with the rows that arrived
    ``late_after_hours`` or more after their window closed flagged as late.

    No row is dropped (no watermark), so a late row updates its old window,
    and the updated window is re-published.
    """
    w = votes.select(F.window("creation_time", "1 hour").alias("w"), "vote_type_id", "loaded_at")
    late = F.col("loaded_at") >= F.col("w.end") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    counts = w.groupBy("w", "vote_type_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), "vote_type_id", "n", "n_late")
        _append_changes(rows, f"{work_dir}/hourly", batch_id)

    return _start(counts, work_dir, handle, trigger=trigger)


def hourly_vote_counts_stream_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_changes(spark, f"{work_dir}/hourly", HOURLY_SCHEMA, ["window_start", "vote_type_id"])


# --- comment user counts ------------------------------------------------------

def start_comment_user_counts_stream(lines: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-user comment counts where each Id counts once, for the user on its
    latest valid line.

    ``<work_dir>/ids`` keeps the current (line_no, UserId) per Id. Each batch
    finds the Ids whose latest line moved, and applies +1 to the new user and
    -1 to the old one in ``<work_dir>/users``, so work per batch follows the
    batch, not the history.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = dump.latest_comments(batch).select("Id", "line_no", "UserId")
        ids = tables.read_version_at_most(spark, f"{work_dir}/ids", batch_id, ID_USER_SCHEMA)
        if ids is None:
            ids = spark.createDataFrame([], ID_USER_SCHEMA)
        old = ids.select("Id", F.col("line_no").alias("old_line"), F.col("UserId").alias("old_user"))
        moved = latest.join(old, "Id", "left").where(F.col("old_line").isNull() | (F.col("line_no") > F.col("old_line")))
        moved = moved.cache()
        delta = (
            moved.select(F.col("UserId").alias("user_id"), F.lit(1).alias("d"))
            .unionByName(moved.where(F.col("old_line").isNotNull()).select(F.col("old_user").alias("user_id"), F.lit(-1).alias("d")))
            .where(F.col("user_id") != "")
            .groupBy("user_id").agg(F.sum("d").cast("bigint").alias("d"))
        )
        users = tables.read_version_at_most(spark, f"{work_dir}/users", batch_id, USER_COUNTS_SCHEMA)
        if users is None:
            users = spark.createDataFrame([], USER_COUNTS_SCHEMA)
        counts = users.join(delta, "user_id", "full").select(
            "user_id", (F.coalesce("n", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("n")
        ).where(F.col("n") > 0)
        new_ids = ids.join(moved.select("Id"), "Id", "left_anti").unionByName(moved.select("Id", "line_no", "UserId"))
        tables.write_version_at(new_ids, f"{work_dir}/ids", batch_id + 1, "Id")
        tables.write_version_at(counts, f"{work_dir}/users", batch_id + 1, "user_id")
        moved.unpersist()

    return _start(lines, work_dir, handle, output_mode=None, trigger=trigger)


def comment_user_counts_stream_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_result(spark, f"{work_dir}/users", USER_COUNTS_SCHEMA)


# --- comment table loading ----------------------------------------------------

def start_load_comments_stream(
    lines: DataFrame, initial: DataFrame, work_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each batch of export lines into the keyed comment table
    ``<work_dir>/comments`` (seeded with ``initial`` rows) and quarantine its
    invalid lines under ``<work_dir>/quarantine``."""
    table = f"{work_dir}/comments"
    tables.write_version_at(initial.select(*[f.name for f in initial.schema.fields]), table, 0, "row_key")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = stage(dump.parse_comment_lines(batch.select("line_no", "line")), "parsed-comments")
        tables.append_batch(dump.invalid_lines(parsed), f"{work_dir}/quarantine", f"{batch_id:08d}")
        current = tables.read_version_at_most(spark, table, batch_id, dump.STORE_SCHEMA)
        fresh = dump.nest_families(stage(dump.latest_parsed(parsed), "latest-comments"))
        tables.write_version_at(tables.upsert(fresh, current, "row_key"), table, batch_id + 1, "row_key")

    return _start(lines, work_dir, handle, output_mode=None, trigger=trigger)


def load_comments_stream_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_result(spark, f"{work_dir}/comments", dump.STORE_SCHEMA)


# --- vote line ingest ---------------------------------------------------------

def start_vote_lines_stream_ingest(
    lines: DataFrame, known_votes: DataFrame, work_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each batch's new valid votes to ``<work_dir>/appended`` exactly
    once, skipping Ids in ``known_votes`` or appended before, and quarantine
    its invalid lines."""
    appended = f"{work_dir}/appended"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{batch_id:08d}"
        tables.append_batch(vote_lines.quarantine_vote_lines(batch), f"{work_dir}/quarantine", name)
        if tables.is_committed(spark, f"{appended}/{tables.BATCH_PREFIX}{name}"):
            return
        candidates = vote_lines.first_valid_votes(batch)
        known = known_votes.select("vote_id").unionByName(tables.read_batches(spark, appended, APPENDED_SCHEMA).select("vote_id"))
        seen = known.join(candidates.select("vote_id"), "vote_id", "left_semi")
        fresh = candidates.join(seen, "vote_id", "left_anti").withColumn(
            "loaded_at", F.localtimestamp().cast("timestamp_ntz")
        )
        tables.append_batch(fresh, appended, name)

    return _start(lines, work_dir, handle, output_mode=None, trigger=trigger)


def vote_lines_stream_ingest_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return tables.read_batches(spark, f"{work_dir}/appended", APPENDED_SCHEMA).drop("loaded_at")

"""Comment-table jobs: loading by key, per-user and per-post summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.parse import INTEGER_TEXT, iso_date_or_null
from forumlens.operators.relational import count_by_key, distinct_count_sketch, top_one
from forumlens.operators.words import unicode_word_length_stats
from forumlens.session import stage
from forumlens.sources.comments import latest_comments, nest_families
from forumlens.sources.tables import upsert

def _user():
    return F.col("userInfo.UserId")


def _post():
    return F.col("postInfo.PostId")


def load_comments(lines: DataFrame, store: DataFrame | None) -> DataFrame:
    """The comment table after loading the export ``lines`` into ``store``.

    Every valid Id replaces the stored row with that key; all other stored
    rows stay. Loading the same export again gives the same table.
    """
    return store_latest(latest_comments(lines), store)


def store_latest(latest: DataFrame, store: DataFrame | None) -> DataFrame:
    """The comment table after storing decoded comments, one per Id.

    The comments are written once, since both the keys to replace and the new
    rows come from them.
    """
    return upsert(nest_families(stage(latest, "latest-comments")), store, "row_key")


def _with_user(table: DataFrame) -> DataFrame:
    return table.where(_user().isNotNull() & (_user() != ""))


def user_comment_counts(table: DataFrame) -> DataFrame:
    """Comments per non-empty UserId: ``(row_key, count)``; reads only UserId."""
    users = table.select(_user().alias("row_key"))
    return count_by_key(users.where(F.col("row_key").isNotNull() & (F.col("row_key") != "")), "row_key", "count")


def upsert_user_stats(counts: DataFrame, stats: DataFrame | None) -> DataFrame:
    """The stats table after writing ``counts``: matching users are overwritten,
    all other stored users keep their counts. Flat ``(row_key, count)``."""
    old = None if stats is None else stats.select("row_key", F.col("stats.count").alias("count"))
    return upsert(counts, old, "row_key")


def comments_per_post(table: DataFrame) -> DataFrame:
    """Comment rows per PostId (exact text; null PostIds left out)."""
    return count_by_key(table.where(_post().isNotNull()).select(_post().alias("post_id")), "post_id")


def comments_per_day(table: DataFrame) -> DataFrame:
    """Comment rows per creation day (first ten characters as yyyy-MM-dd)."""
    day = iso_date_or_null(F.substring("commentInfo.CreationDate", 1, 10))
    return count_by_key(table.select(day.alias("day")).where(F.col("day").isNotNull()), "day")


def most_active_commenter(table: DataFrame) -> DataFrame:
    """The UserId with the most comments (ties: smallest in string order)."""
    counts = count_by_key(_with_user(table).select(_user().alias("user_id")), "user_id")
    return top_one(counts, [F.col("n").desc(), F.col("user_id").asc()])


def approx_commenters_per_post(table: DataFrame) -> DataFrame:
    """Estimated distinct commenters per post (HLL sketch per post)."""
    return (
        _with_user(table).where(_post().isNotNull())
        .groupBy(_post().alias("post_id"))
        .agg(distinct_count_sketch(_user()).alias("commenters"))
    )


def comment_changes(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Classify each valid Id of the export against the stored table as
    ``insert``, ``same`` or ``update``. A null stored value equals nothing."""
    latest = latest_comments(lines)
    stored = store.select(
        F.col("row_key").alias("Id"),
        F.col("postInfo.PostId").alias("s_PostId"), F.col("commentInfo.Score").alias("s_Score"),
        F.col("commentInfo.Text").alias("s_Text"), F.col("commentInfo.CreationDate").alias("s_CreationDate"),
        F.col("userInfo.UserId").alias("s_UserId"), F.lit(True).alias("stored"),
    )
    fields = ["PostId", "Score", "Text", "CreationDate", "UserId"]
    same = F.lit(True)
    for f in fields:
        same = same & F.coalesce(F.col(f) == F.col(f"s_{f}"), F.lit(False))
    joined = latest.join(stored, "Id", "left")
    change = F.when(F.col("stored").isNull(), "insert").when(same, "same").otherwise("update")
    return joined.select(F.col("Id").alias("row_key"), change.alias("change"))


VERSION_VALUES = {"PostId": "post_id", "Score": "score", "Text": "text", "UserId": "user_id", "CreationDate": "creation_date"}


def comment_sightings(parsed: DataFrame) -> DataFrame:
    """What each export says of each comment: ``(row_key, exported_at, seen)``.

    ``parsed`` holds decoded lines with ``file_id`` and ``exported_at``. Of several
    valid lines the one with the greatest file_id, then line_no, counts.
    """
    valid = parsed.where(F.col("reason").isNull())
    return valid.groupBy(F.col("Id").alias("row_key"), "exported_at").agg(
        F.max(F.struct("file_id", "line_no", *(F.col(a).alias(c) for a, c in VERSION_VALUES.items()))).alias("seen")
    )


def comment_versions(sightings: DataFrame) -> DataFrame:
    """The states of each comment over time, with ``valid_from`` and ``valid_to``.

    A version starts at each export that shows other values than the one before;
    its end is the start of the next, null for the latest. ``sightings`` may hold
    several rows for one comment and export, in any order.
    """
    once = sightings.groupBy("row_key", "exported_at").agg(F.max("seen").alias("seen"))
    values = F.struct(*(F.col(f"seen.{c}") for c in VERSION_VALUES.values()))
    by_time = Window.partitionBy("row_key").orderBy("exported_at")
    changes = once.withColumn("before", F.lag(values).over(by_time)).where(F.col("before").isNull() | (F.col("before") != values))
    return changes.select(
        "row_key", *(F.col(f"seen.{c}").alias(c) for c in VERSION_VALUES.values()),
        F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(by_time).alias("valid_to"),
    )


def comment_length_by_post(table: DataFrame) -> DataFrame:
    """Mean length of the comment texts per PostId, in code points; null texts do not count."""
    return table.where(_post().isNotNull()).groupBy(_post().alias("post_id")).agg(
        F.avg(F.length("commentInfo.Text")).alias("avg_length")
    )


def commenter_retention(table: DataFrame) -> DataFrame:
    """How many users who first commented in a month still comment in later ones.

    ``(cohort_month, months_since, users, cohort_users)``. Comments collapse to
    one row per user and month before anything else, so busy users cost no more
    than others. Comments without a user or a valid date are left out.
    """
    day = iso_date_or_null(F.substring("commentInfo.CreationDate", 1, 10))
    active = (
        _with_user(table).select(_user().alias("user"), F.trunc(day, "month").alias("month"))
        .where(F.col("month").isNotNull()).distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user")))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("users"))
    return counts.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort_month")))


def comment_score_by_user(table: DataFrame) -> DataFrame:
    """Comment count and mean integer Score per non-empty UserId."""
    score = F.col("commentInfo.Score")
    numeric = F.when(score.rlike(INTEGER_TEXT), score.try_cast("double"))
    return _with_user(table).groupBy(_user().alias("user_id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(numeric).alias("avg_score")
    )


def comment_word_length_unicode(table: DataFrame) -> DataFrame:
    """Unicode-tokenizer word statistics over the comment texts."""
    return unicode_word_length_stats(table.select(F.col("commentInfo.Text").alias("text")), "text")

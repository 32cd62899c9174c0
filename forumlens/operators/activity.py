"""Jobs that join the vote history with the comment table.

Both sides are aggregated to one row per id before the join, so the join
moves one row per post or user, never raw votes or comments, and a hot post
is a single row on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.parse import iso_millis_or_null, plain_id_or_null
from forumlens.operators.votes import DOWN, FAVORITE, UP


def post_engagement(votes: DataFrame, comments: DataFrame) -> DataFrame:
    """Votes, favourites and comments per integer post id (0 when missing).

    A comment's text PostId matches only in plain decimal form.
    """
    v = votes.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("votes"), F.count_if(F.col("vote_type_id") == FAVORITE).alias("favorites")
    )
    c = (
        comments.select(plain_id_or_null(F.col("postInfo.PostId")).alias("post_id"))
        .where(F.col("post_id").isNotNull())
        .groupBy("post_id").agg(F.count(F.lit(1)).alias("comments"))
    )
    return v.join(c, "post_id", "full").select(
        "post_id", *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in ("votes", "favorites", "comments")]
    )


def post_totals(current_votes: DataFrame, new_votes: DataFrame, comments: DataFrame) -> DataFrame:
    """Up votes, down votes, favourites, newly loaded votes and comments per post (0 when missing).

    ``current_votes`` holds one row per vote, those of ``new_votes`` included. A
    comment's text PostId matches only in plain decimal form. All three inputs are
    counted in one aggregation, so no join is needed.
    """
    kinds = {"up": UP, "down": DOWN, "favorites": FAVORITE}
    counted = (
        current_votes.select("post_id", *((F.col("vote_type_id") == t).cast("int").alias(c) for c, t in kinds.items()))
        .unionByName(new_votes.select("post_id", F.lit(1).alias("new_votes")), allowMissingColumns=True)
        .unionByName(
            comments.select(plain_id_or_null(F.col("postInfo.PostId")).alias("post_id"), F.lit(1).alias("comments")).where("post_id is not null"),
            allowMissingColumns=True,
        )
    )
    return counted.groupBy("post_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*kinds, "new_votes", "comments"))
    )


def user_activity(current_votes: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments written and favourites cast per integer user id (0 when missing).

    ``current_votes`` are deduplicated votes; a comment's text UserId matches
    only in plain decimal form, so ``007`` matches no user.
    """
    f = (
        current_votes.where((F.col("vote_type_id") == FAVORITE) & F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("favorites"))
    )
    c = (
        comments.select(plain_id_or_null(F.col("userInfo.UserId")).alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("comments"))
    )
    return f.join(c, "user_id", "full").select(
        "user_id", *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in ("comments", "favorites")]
    )


def post_score_at_comment(votes: DataFrame, comments: DataFrame) -> DataFrame:
    """The score each comment's post had when the comment was written.

    ``votes`` holds one current row per vote; up votes count 1, down votes -1,
    from their creation time on. Comments whose PostId is no plain integer or
    whose CreationDate is no valid time are left out. Sums over earlier days
    and sums within the day are kept apart, so that no task has to order all
    votes of a busy post.
    """
    written = comments.select(
        "row_key", plain_id_or_null(F.col("postInfo.PostId")).alias("post_id"),
        iso_millis_or_null(F.col("commentInfo.CreationDate")).alias("at"), F.lit(0).cast("bigint").alias("change"),
    ).where("post_id is not null and at is not null")
    change = F.when(F.col("vote_type_id") == UP, 1).otherwise(-1)
    cast = (
        votes.where(F.col("vote_type_id").isin(UP, DOWN))
        .groupBy("post_id", F.col("creation_time").alias("at")).agg(F.sum(change).alias("change"))
    )
    events = written.unionByName(cast, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("post_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("post_id", "day").agg(F.sum("change").alias("change")).select(
        "post_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")
    )
    until = Window.partitionBy("post_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scored = events.withColumn("today", F.sum("change").over(until)).where("row_key is not null")
    return scored.join(days, ["post_id", "day"]).select(
        "row_key", "post_id", F.col("at").alias("commented_at"), (F.col("before") + F.col("today")).alias("score")
    )

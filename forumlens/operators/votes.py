"""Vote analytics over the typed vote history.

The history is large and skewed (one post can hold a tenth of all rows), so
every job aggregates with partial aggregation before any shuffle, and joins
only after aggregating, when both sides are one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.operators.relational import count_by_key, distinct_count_sketch, sorted_lists, top_one
from forumlens.session import dealt_out

FAVORITE = 5
UP, DOWN = 2, 3
BOUNTY_START, BOUNTY_CLOSE = 8, 9

VOTE_COLUMNS = ["vote_id", "post_id", "vote_type_id", "user_id", "bounty_amount", "creation_time", "loaded_at"]


def votes_of_type(votes: DataFrame, vote_type: int) -> DataFrame:
    """Rows of one vote type (5 means favourite)."""
    return votes.where(F.col("vote_type_id") == vote_type)


def count_above(counts: DataFrame, more_than: int, col: str = "n") -> DataFrame:
    """Keep groups whose count is strictly above ``more_than``."""
    return counts.where(F.col(col) > more_than)


def dedupe_votes(votes: DataFrame) -> DataFrame:
    """One current row per vote_id: the greatest loaded_at, then the greatest
    vote_type_id, then the greatest post_id (a correction beats the original;
    exact re-deliveries collapse).

    Taking the greatest row sorts by vote_id. So votes are dealt out by it first,
    into more parts the more votes there are, and a task only ever sorts one part.
    """
    order = ["loaded_at", "vote_type_id", "post_id", "user_id", "bounty_amount", "creation_time"]
    best = dealt_out(votes.select(VOTE_COLUMNS), votes.count(), "vote_id").groupBy("vote_id").agg(F.max(F.struct(*order)).alias("v"))
    return best.select("vote_id", *[F.col(f"v.{c}").alias(c) for c in VOTE_COLUMNS[1:]])


def _collect_posts_of(rows: DataFrame, winner: DataFrame, n_col: str) -> DataFrame:
    # The winner is a single row (a top-1), so broadcasting it is bounded.
    chosen = rows.join(F.broadcast(winner.select("vote_type_id")), "vote_type_id", "left_semi")
    return sorted_lists(chosen, "vote_type_id", "post_id", "post_ids").select(
        "vote_type_id", F.col("n").alias(n_col), "post_ids"
    )


def rarest_vote_type(votes: DataFrame) -> DataFrame:
    """The vote type with the fewest rows (ties: lowest id), with the post id
    of each of its rows, sorted, repeats kept.

    Counting runs first over all types; only the winning type's rows are then
    collected, so no large type is ever gathered into a list.
    """
    counts = count_by_key(votes.select("vote_type_id"), "vote_type_id")
    winner = top_one(counts, [F.col("n").asc(), F.col("vote_type_id").asc()])
    return _collect_posts_of(votes.select("vote_type_id", "post_id"), winner, "n")


def rarest_vote_type_distinct_posts(votes: DataFrame) -> DataFrame:
    """The vote type touching the fewest distinct posts (ties: lowest id), with
    those posts sorted and without repeats."""
    pairs = votes.select("vote_type_id", "post_id").distinct()
    counts = count_by_key(pairs, "vote_type_id")
    winner = top_one(counts, [F.col("n").asc(), F.col("vote_type_id").asc()])
    return _collect_posts_of(pairs, winner, "n")


def favorite_posts(
    votes: DataFrame, vote_type: int = FAVORITE, more_than: int = 5, distinct: bool = False
) -> DataFrame:
    """Posts with more than ``more_than`` favourite rows, highest post id first.

    With ``distinct=True`` the threshold applies to distinct non-null users.
    """
    fav = votes_of_type(votes, vote_type)
    if distinct:
        counts = (
            fav.where(F.col("user_id").isNotNull())
            .groupBy("post_id")
            .agg(F.count_distinct("user_id").alias("n"))
        )
    else:
        counts = count_by_key(fav.select("post_id"), "post_id")
    return count_above(counts, more_than).select("post_id").orderBy(F.col("post_id").desc())


def votes_per_type(votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Rows per vote type with the type's name (null for unknown codes).

    The join runs after the aggregation, on one row per type.
    """
    counts = count_by_key(votes.select("vote_type_id"), "vote_type_id")
    return counts.join(vote_types.select("vote_type_id", "name"), "vote_type_id", "left").select(
        "vote_type_id", "name", "n"
    )


def post_vote_counts_by_type(votes: DataFrame) -> DataFrame:
    """Rows per (vote_type_id, post_id)."""
    return count_by_key(votes.select("vote_type_id", "post_id"), ["vote_type_id", "post_id"])


def daily_vote_counts(votes: DataFrame) -> DataFrame:
    """Rows per creation day (UTC wall-clock date) and vote type."""
    return (
        votes.groupBy(F.to_date("creation_time").alias("day"), "vote_type_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def vote_count_revisions(votes: DataFrame) -> DataFrame:
    """How each day's counts changed with every date on which votes were loaded.

    One row per ``day``, ``vote_type_id`` and load date ``as_of`` on which the
    count of current votes became another: the new ``n`` and its ``change``. A
    vote's row loaded last is its current one, so its state on a date is the best
    row of the last load date up to then, and only moves from one state to the
    next are counted. Ties go to the greatest type, post and creation time.
    """
    best = F.max(F.struct("loaded_at", "vote_type_id", "post_id", "creation_time"))
    states = votes.groupBy("vote_id", F.to_date("loaded_at").alias("as_of")).agg(best.alias("v")).select(
        "vote_id", "as_of", F.struct(F.to_date("v.creation_time").alias("day"), "v.vote_type_id").alias("now")
    )
    moves = states.withColumn("before", F.lag("now").over(Window.partitionBy("vote_id").orderBy("as_of")))
    signed = F.array(*(F.struct(F.col(c).alias("at"), F.lit(by).alias("by")) for c, by in (("now", 1), ("before", -1))))
    changes = (
        moves.where(~F.col("now").eqNullSafe(F.col("before")))
        .select("as_of", F.inline(signed)).where("at is not null")
        .groupBy("at.day", "at.vote_type_id", "as_of").agg(F.sum("by").alias("change")).where("change != 0")
    )
    until = Window.partitionBy("day", "vote_type_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("day", "vote_type_id", "as_of", F.sum("change").over(until).alias("n"), "change")


def late_votes(votes: DataFrame, max_lag_hours: int = 24) -> DataFrame:
    """Rows loaded more than ``max_lag_hours`` after they were cast, with the
    lag in whole seconds (rounded down)."""
    lag = F.expr("timestampdiff(SECOND, creation_time, loaded_at)")
    late = votes.where(
        F.col("loaded_at") > F.col("creation_time") + F.expr(f"INTERVAL {int(max_lag_hours)} HOURS")
    )
    return late.select(
        "vote_id", "post_id", "vote_type_id", "creation_time", "loaded_at",
        lag.cast("bigint").alias("lag_seconds"),
    )


def post_vote_score(current: DataFrame) -> DataFrame:
    """Up votes, down votes and their difference per post, over deduplicated votes."""
    ud = current.where(F.col("vote_type_id").isin(UP, DOWN))
    return (
        ud.groupBy("post_id")
        .agg(
            F.count_if(F.col("vote_type_id") == UP).alias("up"),
            F.count_if(F.col("vote_type_id") == DOWN).alias("down"),
        )
        .withColumn("score", F.col("up") - F.col("down"))
    )


def bounty_totals(current: DataFrame) -> DataFrame:
    """Bounty amounts started (type 8) and closed (type 9) per post; nulls ignored."""
    b = current.where(F.col("vote_type_id").isin(BOUNTY_START, BOUNTY_CLOSE))

    def total(t):
        return F.coalesce(
            F.sum(F.when(F.col("vote_type_id") == t, F.col("bounty_amount"))), F.lit(0)
        ).cast("bigint")

    return b.groupBy("post_id").agg(total(BOUNTY_START).alias("started"), total(BOUNTY_CLOSE).alias("closed"))


def user_favorite_counts(current: DataFrame) -> DataFrame:
    """Favourite votes and distinct favourited posts per identified user."""
    fav = votes_of_type(current, FAVORITE).where(F.col("user_id").isNotNull())
    return fav.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("favorites"), F.count_distinct("post_id").alias("posts")
    )


def approx_voters_per_post(votes: DataFrame) -> DataFrame:
    """Estimated distinct identified voters per post (HLL sketch per post)."""
    return (
        votes.where(F.col("user_id").isNotNull())
        .groupBy("post_id")
        .agg(distinct_count_sketch("user_id").alias("voters"))
    )


def heavy_hitter_posts(votes: DataFrame, share: float = 0.01) -> DataFrame:
    """Posts holding at least ``share`` of all vote rows, with their counts.

    Counts are exact (a partial aggregate per post); the total is an
    uncorrelated scalar subquery that Spark evaluates once and inlines, so no
    join and no driver round trip is needed.
    """
    total = votes.select(F.count(F.lit(1))).scalar()
    counts = count_by_key(votes.select("post_id"), "post_id")
    return counts.where(F.col("n") >= F.lit(share) * total)

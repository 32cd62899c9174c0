"""Posts that the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import stage


def _first(df: DataFrame, key: str, order: list, most: int) -> DataFrame:
    """The first ``most`` rows of every ``key``, numbered by ``rank``."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= most)


def related_posts(likes: DataFrame, most: int = 10) -> DataFrame:
    """``(post_id, rank, related_post_id, common_users, similarity)`` from ``likes (post_id, user_id)``.

    ``similarity`` is the share of common users among the users of either post.
    Ties go to more common users, then to the smaller post id. Repeated rows count
    once, rows with a null are ignored.

    Pairing all posts of a user would grow with the square of the busiest user's
    list. Two cases are enough. A post that shares a single user can be among the
    best only if it is one of that user's smallest posts, so those few are looked at.
    Posts that share more users also share one who is not the busiest user of
    either, so each post's busiest user is left out of the pairing.
    """
    likes = stage(likes.where("post_id is not null and user_id is not null").select("post_id", "user_id").distinct(), "related-likes")
    activity = likes.groupBy("user_id").agg(F.count("*").alias("posts"))
    posts = stage(
        likes.join(activity, "user_id").groupBy("post_id").agg(
            F.count("*").alias("users"), F.max(F.struct("posts", "user_id")).getField("user_id").alias("busiest")
        ),
        "related-posts",
    )
    sized = likes.join(posts, "post_id")
    others = stage(sized.where("user_id != busiest").select("post_id", "user_id"), "related-others")
    smallest = _first(sized.select("user_id", "users", "post_id"), "user_id", ["users", "post_id"], most + 1)

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.select("user_id", F.col("post_id").alias("other")), "user_id")

    near = pairs(likes, smallest).where("post_id != other").select(
        F.least("post_id", "other").alias("a"), F.greatest("post_id", "other").alias("b"), F.lit(0).alias("n")
    )
    shared = pairs(others, others).where("post_id < other").select("post_id", "other", F.lit(1))
    counted = near.union(shared).groupBy("a", "b").agg(F.sum("n").alias("n"))
    for end in ("a", "b"):
        counted = counted.join(posts.select(F.col("post_id").alias(end), F.col("users").alias(f"{end}_users"), F.col("busiest").alias(f"{end}_busiest")), end)
    # The pairing left out users who are the busiest of one post or of both.
    for end, other in (("a", "b"), ("b", "a")):
        held = others.select(F.col("post_id").alias(end), F.col("user_id").alias(f"{other}_busiest"), F.lit(1).alias(f"{end}_holds"))
        counted = counted.join(held, [end, f"{other}_busiest"], "left")
    common = F.expr("n + coalesce(a_holds, 0) + coalesce(b_holds, 0) + if(a_busiest = b_busiest, 1, 0)")
    scored = counted.withColumn("common_users", common).withColumn(
        "similarity", F.expr("cast(common_users as double) / (a_users + b_users - common_users)")
    )
    ways = [F.struct(F.col(x).alias("post_id"), F.col(y).alias("related_post_id")) for x, y in (("a", "b"), ("b", "a"))]
    ranked = _first(
        scored.select(F.inline(F.array(*ways)), "common_users", "similarity"), "post_id",
        [F.desc("similarity"), F.desc("common_users"), F.asc("related_post_id")], most,
    )
    return ranked.select("post_id", "rank", "related_post_id", "common_users", "similarity")

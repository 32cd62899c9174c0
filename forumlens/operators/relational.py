"""Generic grouping and ordering operators used by the domain jobs.

All aggregates here are algebraic or mergeable, so Spark runs them as a
partial aggregate before the shuffle and a final one after it: a hot key
costs one row per map task in the exchange, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_by_key(df: DataFrame, key: str, value: str, out: str = "avg_length") -> DataFrame:
    """Unrounded mean of ``value`` per ``key``."""
    return df.groupBy(key).agg(F.avg(value).alias(out))


def totals_by_key(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Partial ``(total, n)`` per key, the mergeable state of a mean."""
    return df.groupBy(*keys).agg(
        F.sum(value).cast("bigint").alias("total"), F.count(F.lit(1)).alias("n")
    )


def merge_mean_totals(df: DataFrame, key: str, total: str = "total", n: str = "n") -> DataFrame:
    """Add up partial ``(total, n)`` pairs and derive the exact mean.

    Merging is associative and commutative, so totals of separate batches can
    be combined in any grouping and order with the same result.
    """
    return (
        df.groupBy(key)
        .agg(F.sum(total).cast("bigint").alias("total"), F.sum(n).cast("bigint").alias("n"))
        .withColumn("avg_length", F.col("total") / F.col("n"))
    )


def count_by_key(df: DataFrame, keys: list[str] | str, out: str = "n") -> DataFrame:
    """Row count per key."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def top_one(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first row under ``order`` (a top-1, planned as TakeOrderedAndProject:
    each task keeps one candidate, so no full sort and no large shuffle)."""
    return df.orderBy(*order).limit(1)


def distinct_count_sketch(col: str | Column, lg_k: int = 14) -> Column:
    """Distinct-count estimate from a DataSketches HLL sketch.

    ``lg_k=14`` gives a relative standard error near 0.8%. Small groups stay in
    the sketch's exact list mode, and per-group buffers grow only with the
    group's cardinality, so millions of small groups stay cheap.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def sorted_lists(df: DataFrame, key: str, value: str | Column, out: str, buckets: int = 32) -> DataFrame:
    """``(key, out, n)``: each key's values as one ascending list (repeats kept)
    and their count.

    A key holding a large share of the rows is not sorted in one task: rows
    are dealt round-robin into ``buckets`` slices per key, each slice is
    collected (partially, map-side) and sorted in parallel, and the final step
    only concatenates the sorted runs, which the array sort merges in close to
    linear time. The list itself is one output row, as requested.
    """
    val = F.col(value) if isinstance(value, str) else value
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(buckets))
    parts = df.groupBy(F.col(key), salt.alias("_slice")).agg(
        F.sort_array(F.collect_list(val)).alias("_part"), F.count(F.lit(1)).alias("_n")
    )
    return parts.groupBy(key).agg(
        F.sort_array(F.flatten(F.collect_list("_part"))).alias(out), F.sum("_n").cast("bigint").alias("n")
    )

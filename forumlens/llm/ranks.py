"""Row numbers in a given order without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import stage


def number_rows(rows: DataFrame, order: list[str | Column], within: str | None = None, job: str = "numbered") -> DataFrame:
    """``rows`` with ``place``, counted from 0 in ``order``, for each value of ``within`` if given.

    The rows are dealt into ranges and sorted there; a row's place is its place
    in its range plus the rows of the ranges before. Only one count for each
    range and group is added up, so a group may hold any share of the rows. Null
    is a group of its own.
    """
    keys = [within] if within else []
    ranges = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # Spark numbers rows upwards from a multiple of 2 ** 33 in each task.
    dealt = stage(ranges.withColumn("_at", F.monotonically_increasing_id()), job).withColumn("_range", F.shiftright("_at", 33))
    counts = dealt.groupBy("_range", *keys).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        F.col("_range").alias("_r"), *(F.col(k).alias("_group") for k in keys), (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift")
    )
    same = F.col("_range") == F.col("_r")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("_group"))
    return dealt.join(starts, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"))

"""Reader for raw text files.

The line-format readers (votes CSV, comment XML, edge lists) take a
``(line_no, line)`` table, which ``read_line_table`` builds from text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.session import stage


def read_line_table(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(line_no, line)`` for the text file(s) at ``path``, numbered from 1.

    Numbers run through all files in the order of their paths, so "the latest line
    wins" also holds between files whose names sort by age. Large files are read in
    parallel splits: a line's number is its place in its split plus the lines of all
    splits before, and only one count per split is added up. A trailing CR is kept;
    Spark's text reader splits at LF, CR LF and CR.
    """
    split = ["file", "start"]
    lines = stage(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
            # Rises by one from line to line of a split.
            F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
        ),
        "raw-lines",
    )
    counts = lines.groupBy(*split).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select(*split, (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(shifts, split).select((F.col("at") + F.col("shift")).alias("line_no"), "line")

"""Readers for the two raw graph formats.

* Unweighted follower links: ``from to`` per line, separated by runs of
  space, tab or ``/``; ids are lower-cased text; ``#`` marks comments.
* Weighted road edges: ``edge_id from to weight`` separated by single spaces
  or tabs, so a doubled separator makes an empty field and shifts the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.parse import finite_double_or_null, int64_or_null

# Separator runs between node ids of the follower list: space, tab, LF or '/'.
EDGE_SEPARATORS = r"[ \t\n/]+"
# One separator between fields of a road edge line: a single space or tab.
ROAD_SEPARATOR = r"[ \t]"


def read_edges(lines: DataFrame) -> DataFrame:
    """Parse follower links into ``(line_no, src, dst)``.

    A line is kept when it has at least two tokens and neither of the first
    two contains ``#``; later tokens are ignored. A trailing CR stays part of
    the last token.
    """
    tokens = F.array_remove(F.split(F.lower(F.col("line")), EDGE_SEPARATORS), "")
    parsed = lines.select("line_no", tokens.alias("t"))
    src, dst = F.get(F.col("t"), 0), F.get(F.col("t"), 1)
    return parsed.where(
        (F.size("t") >= 2) & ~src.contains("#") & ~dst.contains("#")
    ).select("line_no", src.alias("src"), dst.alias("dst"))


def _road_fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ROAD_SEPARATOR, -1)
    return lines.select(
        "line_no",
        "line",
        (F.size(parts) >= 4).alias("enough"),
        F.get(parts, 0).alias("edge_id"),
        int64_or_null(F.get(parts, 1)).alias("src"),
        int64_or_null(F.get(parts, 2)).alias("dst"),
        finite_double_or_null(F.get(parts, 3)).alias("weight"),
    )


def _road_valid(f: DataFrame):
    return (
        F.col("enough") & F.col("src").isNotNull() & F.col("dst").isNotNull()
        & F.col("weight").isNotNull()
    )


def read_weighted_edges(lines: DataFrame) -> DataFrame:
    """Parse road edges into ``(line_no, edge_id, src, dst, weight)``.

    Kept lines have at least four fields, 64-bit integer ``from`` and ``to``,
    and a finite decimal weight; fields after the fourth are ignored.
    """
    f = _road_fields(lines)
    return f.where(_road_valid(f)).select("line_no", "edge_id", "src", "dst", "weight")


def quarantine_weighted_edges(lines: DataFrame) -> DataFrame:
    """Dropped non-blank road lines: ``(line_no, line)``."""
    f = _road_fields(lines)
    return f.where(~_road_valid(f) & ~F.col("line").rlike(r"^\s*$")).select("line_no", "line")

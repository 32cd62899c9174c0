"""Reader for raw CSV vote files (``Id,PostId,VoteTypeId,UserId,CreationTime``).

Lines arrive as a ``(line_no, line)`` table. Each line is validated field by
field with built-in expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.parse import (
    drop_one_trailing_cr,
    int32_or_null,
    int64_or_null,
    iso_millis_or_null,
)
from forumlens.session import dealt_out

VOTE_HEADER = "Id,PostId,VoteTypeId,UserId,CreationTime"

# The five leading fields, in file order, with their parsed types.
VOTE_LINE_SCHEMA = "vote_id bigint, post_id bigint, vote_type_id int, user_id bigint, creation_time timestamp_ntz"


def parse_vote_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse raw vote lines.

    Returns ``line_no, line, kind, vote_id, post_id, vote_type_id, user_id,
    creation_time, reason`` where ``kind`` is ``blank``, ``header``, ``valid`` or
    ``invalid``. A trailing CR is removed first; fields are split at every
    comma and fields after the fifth are ignored. ``reason`` names the first
    fault of an ``invalid`` line: ``short_line``, ``bad_id``, ``bad_post``,
    ``bad_type``, ``bad_user`` or ``bad_time``.
    """
    text = drop_one_trailing_cr(F.col("line"))
    parts = F.split(text, ",", -1)
    fields = [F.get(parts, i) for i in range(5)]
    vote_id, post_id = int64_or_null(fields[0]), int64_or_null(fields[1])
    vote_type_id = int32_or_null(fields[2])
    user_id = int64_or_null(fields[3])
    creation_time = iso_millis_or_null(fields[4])
    reason = (
        F.when(F.size(parts) < 5, "short_line")
        .when(vote_id.isNull(), "bad_id")
        .when(post_id.isNull(), "bad_post")
        .when(vote_type_id.isNull(), "bad_type")
        .when((fields[3] != "") & user_id.isNull(), "bad_user")
        .when(creation_time.isNull(), "bad_time")
    )
    kind = (
        F.when(F.trim(text, F.lit(" \t")) == "", "blank")
        .when(text == VOTE_HEADER, "header")
        .when(reason.isNull(), "valid")
        .otherwise("invalid")
    )
    return lines.select(
        "line_no",
        "line",
        kind.alias("kind"),
        vote_id.alias("vote_id"),
        post_id.alias("post_id"),
        vote_type_id.alias("vote_type_id"),
        user_id.alias("user_id"),
        creation_time.alias("creation_time"),
        reason.alias("reason"),
    )


def quarantine_vote_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines that fail validation: ``(line_no, line)``."""
    return parse_vote_lines(lines).where(F.col("kind") == "invalid").select("line_no", "line")


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """The same lines with their first fault: ``(line_no, line, reason)``."""
    return parse_vote_lines(lines).where(F.col("kind") == "invalid").select("line_no", "line", "reason")


def first_valid_votes(lines: DataFrame) -> DataFrame:
    """One row per valid vote Id, from its valid line with the smallest line_no.

    Votes are dealt out by Id before the smallest line is taken, which sorts them.
    There are more parts the more lines there are, and a task sorts one of them.
    """
    columns = ["vote_id", "line_no", "post_id", "vote_type_id", "user_id", "creation_time"]
    valid = parse_vote_lines(lines).where(F.col("kind") == "valid").select(columns)
    first = dealt_out(valid, lines.count(), "vote_id").groupBy("vote_id").agg(
        F.min(F.struct("line_no", "post_id", "vote_type_id", "user_id", "creation_time")).alias("v")
    )
    return first.select("vote_id", "v.post_id", "v.vote_type_id", "v.user_id", "v.creation_time")

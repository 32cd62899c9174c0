"""Reader for the XML comment export, one ``<row .../>`` element per line.

Each line is trimmed of spaces and tabs. Nearly all lines are one self-closing
``row`` tag; Spark's built-in ``from_xml`` decodes them against a fixed
six-attribute schema and reports what is not well-formed. Every other line is
put inside an outer element, checked the same way and then examined with XPath,
which tells exactly what the line holds. Either way a real XML parser decodes
the references (a literal tab or line break in an attribute becomes a space, as
XML prescribes, and surrounding spaces are kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMENT_ATTRIBUTES = ["Id", "PostId", "Score", "Text", "CreationDate", "UserId"]

XML_SCHEMA = ", ".join(f"_{a} string" for a in COMMENT_ATTRIBUTES) + ", _corrupt_record string"

XML_OPTIONS = {
    "attributePrefix": "_",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# A lone self-closing row tag without prefixed names. Attribute values cannot hold a raw '<'.
PLAIN_ROW = r"""^<row(?:\s+[A-Za-z_][\w.-]*\s*=\s*(?:"[^"<]*"|'[^'<]*'))*\s*/>\z"""
# from_xml matches attribute names without regard to case, XML does not.
OTHER_CASE = (
    rf"\s(?!(?:{'|'.join(COMMENT_ATTRIBUTES)})\s*=)(?i:{'|'.join(COMMENT_ATTRIBUTES)})\s*="
)

STORE_SCHEMA = (
    "row_key string, postInfo struct<PostId:string>, "
    "commentInfo struct<Score:string,Text:string,CreationDate:string>, userInfo struct<UserId:string>"
)


def parse_comment_lines(lines: DataFrame) -> DataFrame:
    """Validate and decode export lines.

    Returns the columns of ``lines``, ``reason`` and one string column per
    attribute. ``reason`` is null for a valid line, else ``blank``, ``malformed``,
    ``not_row`` or ``missing_id``. Missing attributes read as ``""``. Names count
    with their prefix, so ``x:Id`` is not ``Id``.
    """
    trimmed = F.regexp_replace(F.col("line"), r"^[ \t]+|[ \t]+$", "")
    plain = F.col("_t").rlike(PLAIN_ROW) & ~F.col("_t").rlike(OTHER_CASE)
    wrapped = F.when(~F.col("_plain") & (F.col("_t") != ""), F.concat(F.lit("<line>"), "_t", F.lit("</line>")))
    parsed = (
        lines.select("*", trimmed.alias("_t"))
        .withColumn("_plain", plain)
        .withColumn("_x", F.from_xml(F.when(F.col("_plain"), F.col("_t")), XML_SCHEMA, XML_OPTIONS))
        .withColumn("_w", wrapped)
        .withColumn("_broken", F.from_xml("_w", "row string, _corrupt_record string", XML_OPTIONS)["_corrupt_record"].isNotNull())
        # A line that closes the outer element itself is not one element either.
        .withColumn("_w", F.when(~F.col("_broken") & ~F.col("_t").contains("</line"), F.col("_w")))
    )
    row = "/line/*[name()='row']"

    def count(path: str):
        return F.coalesce(F.xpath_int("_w", F.lit(f"count({path})")), F.lit(0))

    values = {
        a: F.coalesce(F.when(F.col("_plain"), F.col(f"_x._{a}")).otherwise(F.xpath_string("_w", F.lit(f"{row}/@*[name()='{a}']"))), F.lit(""))
        for a in COMMENT_ATTRIBUTES
    }
    reason = (
        F.when(F.col("_t") == "", "blank")
        .when(F.col("_plain") & F.col("_x._corrupt_record").isNotNull(), "malformed")
        .when(~F.col("_plain") & ((count("/line/node()") != 1) | (count("/line/*") != 1)), "malformed")
        .when(~F.col("_plain") & (count(row) != 1), "not_row")
        .when(values["Id"] == "", "missing_id")
    )
    # A filter on the result would be pushed below plain columns and parse every
    # line again; it cannot pass a generator.
    decoded = F.struct(reason.alias("reason"), *[v.alias(a) for a, v in values.items()])
    return parsed.select(*lines.columns, F.inline_outer(F.array(decoded)))


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """The lines of ``parse_comment_lines`` that cannot be loaded, without attributes."""
    return parsed.where(F.col("reason").isNotNull()).drop(*COMMENT_ATTRIBUTES)


def quarantine_comment_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: ``(line_no, line, reason)``."""
    return invalid_lines(parse_comment_lines(lines.select("line_no", "line")))


def latest_parsed(parsed: DataFrame) -> DataFrame:
    """One decoded comment per valid Id (with its line_no), from its line with the greatest line_no.

    Comments are dealt out by Id before the greatest line is taken, which sorts
    them: a task then sorts one part of the Ids, not all of a large export file.
    """
    valid = parsed.where(F.col("reason").isNull()).select("Id", "line_no", *COMMENT_ATTRIBUTES[1:])
    best = valid.repartition("Id").groupBy("Id").agg(F.max(F.struct("line_no", *COMMENT_ATTRIBUTES[1:])).alias("c"))
    return best.select("Id", *[F.col(f"c.{a}").alias(a) for a in ["line_no", *COMMENT_ATTRIBUTES[1:]]])


def latest_comments(lines: DataFrame) -> DataFrame:
    """``latest_parsed`` for raw export lines."""
    return latest_parsed(parse_comment_lines(lines.select("line_no", "line")))


def nest_families(comments: DataFrame) -> DataFrame:
    """Reshape flat comments into the keyed layout: ``row_key`` plus one struct
    per column family."""
    return comments.select(
        F.col("Id").alias("row_key"),
        F.struct("PostId").alias("postInfo"),
        F.struct("Score", "Text", "CreationDate").alias("commentInfo"),
        F.struct("UserId").alias("userInfo"),
    )

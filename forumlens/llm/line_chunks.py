"""Removal of multi-line passages that occur earlier in the corpus.

Texts are cut into chunks of lines where a rolling hash over two line hashes
says so. The same lines are cut alike wherever they stand, so inserted lines
shift no later boundary and a long shared passage shows up as repeated chunks.
What a cut at its edge hides is found by comparing pairs of neighbouring lines,
which only the first copy of each repeated chunk has to take part in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.session import read_table, stage

_SPACE = " \t\n\x0b\f\r"

#: Size of the filter for repeated pieces; a fuller one only lets more unique pieces through.
_FILTER_BITS = 26

#: One boundary in 2 ** _CUT_BITS is a cut.
_CUT_BITS = 2

#: Between the lines of a chunk, and between chunks. No line holds a line break, so neither occurs by chance.
_LINE, _CHUNK = "\n ", "\n\n"


def _word(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - _FILTER_BITS + 6)


def _bit(hashed: Column) -> Column:
    low = F.shiftrightunsigned(hashed, 64 - _FILTER_BITS).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), low)


def _is_cut(line: Column, following: Column) -> Column:
    """Whether a chunk ends between two lines: their hashes, the first one rotated, are added without carry."""
    hashed = F.xxhash64(line)
    rolled = F.shiftleft(hashed, 1).bitwiseOR(F.shiftrightunsigned(hashed, 63)).bitwiseXOR(F.xxhash64(following))
    return F.shiftrightunsigned(rolled, 64 - _CUT_BITS) == 0


def _neighbours(lines: str, merge) -> Column:
    """``merge(line, next line)`` for every line; the last one has null after it."""
    return F.zip_with(lines, F.slice(lines, F.lit(2), F.size(lines)), merge)


def _pair(line: Column, following: Column) -> Column:
    return F.concat(line, F.lit("\n"), following)


def line_chunks(docs: DataFrame) -> DataFrame:
    """Content-defined chunks: ``doc_id, row_key, line, piece``; ``line`` is the first line's number from 0."""
    lines = docs.select("doc_id", "row_key", F.split("text", "\n").alias("lines"))
    ends = F.transform(_neighbours("lines", _is_cut_before_end), lambda cut, i: F.when(cut, i + 1))
    starts = F.concat(F.array(F.lit(0)), F.filter(ends, lambda at: at.isNotNull()))
    joined = _neighbours(
        "lines",
        lambda a, b: F.when(b.isNull(), a).otherwise(F.concat(a, F.when(_is_cut(a, b), F.lit(_CHUNK)).otherwise(F.lit(_LINE)))),
    )
    pieces = F.split(F.array_join(joined, ""), _CHUNK)
    return lines.select(
        "doc_id", "row_key", F.inline(F.zip_with(starts, pieces, lambda at, piece: F.struct(at.alias("line"), piece.alias("piece"))))
    )


def _is_cut_before_end(line: Column, following: Column) -> Column:
    return following.isNotNull() & _is_cut(line, following)


def _border_pairs(docs: DataFrame) -> DataFrame:
    """Pairs of neighbouring lines that lie in two chunks."""
    lines = docs.select("doc_id", "row_key", F.split("text", "\n").alias("lines"))
    pairs = _neighbours("lines", lambda a, b: F.when(_is_cut_before_end(a, b), _pair(a, b)))
    return lines.select("doc_id", "row_key", F.posexplode(pairs).alias("line", "piece")).where("piece is not null")


def _inner_pairs(chunks: DataFrame) -> DataFrame:
    """Pairs of neighbouring lines inside chunks."""
    lines = chunks.select("doc_id", "row_key", "line", F.split("piece", _LINE).alias("lines"))
    return lines.select("doc_id", "row_key", F.col("line").alias("start"), F.posexplode(_neighbours("lines", _pair)).alias("at", "piece")).where(
        "piece is not null"
    ).select("doc_id", "row_key", (F.col("start") + F.col("at")).alias("line"), "piece")


def _marked(pieces: DataFrame, job: str) -> DataFrame:
    """``pieces`` with ``again``, which is false only for those that occur once."""
    hashes = pieces.select(F.xxhash64("piece").alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    # A bit for every hash seen twice: at most 2 ** (_FILTER_BITS - 6) rows, however large the corpus is.
    seen = stage(hashes.groupBy(_word(F.col("hash")).alias("word")).agg(F.bit_or(_bit(F.col("hash"))).alias("bits")), f"{job}-filter")
    hashed = pieces.withColumn("hash", F.xxhash64("piece"))
    again = F.coalesce(F.col("bits").bitwiseAND(_bit(F.col("hash"))) != 0, F.lit(False))
    return hashed.join(F.broadcast(seen), _word(hashed["hash"]) == seen["word"], "left").select(*pieces.columns, again.alias("again"))


_PLACE = ["doc_id", "row_key", "line"]


def _firsts(pieces: DataFrame) -> DataFrame:
    """The first place of every distinct piece; equal means equal in all bytes."""
    return pieces.groupBy("piece").agg(F.min(F.struct(*_PLACE)).alias("first"))


def _later_copies(pieces: DataFrame, firsts: DataFrame) -> DataFrame:
    return pieces.join(firsts, "piece").where(F.struct(*_PLACE) > F.col("first"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``n_removed_lines``.

    Of the places where two or more lines occur in the same order, the one with
    the smallest ``doc_id`` and line stays. Where repeated passages overlap, the
    first copy of one may lose lines to the other, but every removed line has an
    earlier copy that stays. Hashes only select candidates; lines are the same
    when their bytes are. Blank lines alone are no passage. All rows and other
    columns stay as they are, but for an earlier ``n_removed_lines``; a text may
    become empty. Rows alike in ``doc_id`` and ``text`` count as one document,
    rows without ``doc_id`` come first, and null texts stay null.
    """
    keyed = docs.select(F.col("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    filled = F.btrim("piece", F.lit(_SPACE)) != ""
    chunks = _marked(line_chunks(keyed).where(F.contains("piece", F.lit(_LINE)) & filled), "line-chunks")
    repeated = stage(chunks.where("again").drop("again"), "line-chunks")
    firsts = stage(_firsts(repeated), "first-chunks")
    removed_chunks = _later_copies(repeated, firsts).select(
        "row_key", "doc_id", F.explode(F.sequence("line", F.col("line") + F.size(F.split("piece", _LINE)) - 1)).alias("line")
    )
    # Later copies of a chunk are settled, so only its first copy is compared pair by pair.
    open_chunks = chunks.where("not again").select(*_PLACE, "piece").unionByName(firsts.select("first.*", "piece"))
    pairs = _marked(_inner_pairs(open_chunks).unionByName(_border_pairs(keyed)).where(filled), "line-pairs")
    candidates = stage(pairs.where("again").drop("again"), "line-pairs")
    # In a run of one line the second pair overlaps the first, which stays whole.
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row_key") == F.col("first.row_key"))
    begin = F.when(same, F.greatest("line", F.col("first.line") + 2)).otherwise(F.col("line"))
    removed_pairs = _later_copies(candidates, _firsts(candidates)).select(
        "row_key", "doc_id", F.explode(F.sequence(begin, F.col("line") + 1)).alias("line")
    )
    removed = removed_chunks.union(removed_pairs).groupBy("row_key", "doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed"))
    # One byte per line, so that each line is looked up in one step.
    marks = F.zip_with(
        "removed",
        F.concat(F.array(F.lit(-1)), F.slice("removed", F.lit(1), F.size("removed") - 1)),
        lambda line, before: F.concat(F.repeat(F.lit("-"), line - before - 1), F.lit("x")),
    )
    removed = removed.select(
        "row_key", F.col("doc_id").alias("removed_id"), F.size("removed").cast("bigint").alias("n"), F.array_join(marks, "").cast("binary").alias("marks")
    )

    def stays(_: Column, i: Column) -> Column:
        return F.substring("marks", i + 1, F.lit(1)) != F.lit(b"x")

    # Input columns travel in one struct, so that their names meet none of those used here.
    rows = docs.drop("n_removed_lines").select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    joined = rows.join(removed, (F.col("key") == F.col("row_key")) & F.col("doc.doc_id").eqNullSafe(F.col("removed_id")), "left")
    text = F.when(F.col("marks").isNull(), F.col("doc.text")).otherwise(F.array_join(F.filter(F.split("doc.text", "\n"), stays), "\n"))
    return joined.select(F.col("doc").withField("text", text).alias("doc"), F.coalesce("n", F.lit(0)).alias("n_removed_lines")).select(
        "doc.*", "n_removed_lines"
    )


def deduplicated_lines(spark, data_dir: str) -> DataFrame:
    """``documents`` without passages of lines that an earlier document holds."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))

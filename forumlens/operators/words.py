"""Word statistics over a corpus of text lines.

Every job tokenizes inside the JVM (``split`` + ``explode``) and aggregates
with partial aggregation, so the exchange carries at most one row per letter
(or per letter and length, day, document) per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import ascii_words, tokenize_ascii, unicode_words
from forumlens.operators.relational import (
    distinct_count_sketch,
    mean_by_key,
    merge_mean_totals,
    totals_by_key,
)


def avg_word_length_ascii(lines: DataFrame, col: str = "value") -> DataFrame:
    """Mean word length per initial a-z, counting every occurrence.

    Lines are lower-cased with the full Unicode mapping, split with the ASCII
    tokenizer, and tokens starting with a to z are words.
    """
    return mean_by_key(ascii_words(lines, col), "letter", "length")


def avg_word_length_unicode(lines: DataFrame, col: str = "value") -> DataFrame:
    """Mean word length per lower-cased initial letter in any BMP script,
    using the case-keeping Unicode tokenizer."""
    return mean_by_key(unicode_words(lines, col), "letter", "length")


def word_length_histogram(lines: DataFrame, col: str = "value") -> DataFrame:
    """Number of a-z words of each length per initial letter."""
    return (
        ascii_words(lines, col)
        .groupBy("letter", "length")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_length_totals_by_day(
    lines: DataFrame, col: str = "value", time_col: str = "loaded_at"
) -> DataFrame:
    """Partial ``(total, n)`` word-length sums per load day and letter.

    These are the mergeable state of the mean: summing them over any set of
    days gives exact totals for those days.
    """
    days = lines.select(F.to_date(time_col).alias("load_day"), F.col(col))
    return totals_by_key(ascii_words(days, col, keep=["load_day"]), ["load_day", "letter"], "length")


def merge_word_length_totals(totals: DataFrame) -> DataFrame:
    """Combine partial per-day totals into overall ``(total, n, avg_length)`` per letter."""
    return merge_mean_totals(totals.select("letter", "total", "n"), "letter")


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each lower-cased ASCII-tokenizer token, whatever its first character."""
    return tokenize_ascii(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def search_index(lines: DataFrame, col: str = "value", doc: str = "doc_id") -> DataFrame:
    """For every word the documents that hold it: ``(word, doc, tf, df, weight)``.

    ``weight`` is ``tf * ln(N / df)`` with ``N`` the number of documents, those
    without words included. Counts per word and document come first; a word
    that most documents hold is one row of the joined frequencies.
    """
    tf = tokenize_ascii(lines, col, keep=[doc]).groupBy("word", doc).agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n = lines.select(F.count_distinct(doc)).scalar()
    return tf.join(df, "word").select("word", doc, "tf", "df", (F.col("tf") * F.ln(n / F.col("df"))).alias("weight"))


def doc_word_length(lines: DataFrame, col: str = "value", doc: str = "doc_id") -> DataFrame:
    """Word count and mean word length per document (a-z words only)."""
    return (
        ascii_words(lines, col, keep=[doc])
        .groupBy(doc)
        .agg(F.count(F.lit(1)).alias("words"), F.avg("length").alias("avg_length"))
    )


def approx_distinct_words_per_letter(lines: DataFrame, col: str = "value") -> DataFrame:
    """Estimated number of distinct a-z words per initial letter (HLL sketch)."""
    first = F.substring("word", 1, 1)
    return (
        tokenize_ascii(lines, col)
        .where(first.between("a", "z"))
        .groupBy(first.alias("letter"))
        .agg(distinct_count_sketch("word").alias("distinct_words"))
    )


def word_length_quantiles(lines: DataFrame, col: str = "value") -> DataFrame:
    """Median and 90th-percentile word length per initial letter.

    Lengths are small integers, so the exact quantiles come from the length
    histogram: the first length whose cumulative count reaches the rank. The
    window runs over the histogram (letters x distinct lengths), not the words.
    """
    hist = word_length_histogram(lines, col)
    by_letter = Window.partitionBy("letter")
    running = by_letter.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.select(
        "letter",
        "length",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(by_letter).alias("total"),
    )
    return ranked.groupBy("letter").agg(
        F.min(F.when(F.col("cum") >= F.col("total") * 0.5, F.col("length"))).cast("int").alias("median"),
        F.min(F.when(F.col("cum") >= F.col("total") * 0.9, F.col("length"))).cast("int").alias("p90"),
    )


def unicode_word_length_stats(texts: DataFrame, col: str) -> DataFrame:
    """Word count and mean length per initial letter with the Unicode tokenizer:
    ``(letter, n, avg_length)``."""
    return (
        unicode_words(texts.where(F.col(col).isNotNull()), col)
        .groupBy("letter")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("avg_length"))
    )

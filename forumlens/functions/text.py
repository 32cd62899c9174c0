"""Tokenizers and word expressions.

Two tokenizers exist because two word statistics are defined over the corpus:

* the ASCII tokenizer lower-cases the line first (full Unicode case mapping)
  and splits at a fixed set of separators that includes backslash;
* the Unicode tokenizer keeps case, treats vertical tab as a separator and
  backslash as part of a word.

Both are Java regular expressions evaluated inside the JVM by ``split``, so the
whole tokenize -> explode -> aggregate path stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator runs of the ASCII tokenizer: space * $ & # / tab LF CR FF " ' \ , . : ; ? ! [ ] ( ) { } < > ~ - _
ASCII_SEPARATORS = r"[ *$&#/\t\n\r\f\"'\\,.:;?!\[\](){}<>~\-_]+"

# Separator runs of the Unicode tokenizer: space tab LF VT FF CR * $ & # / " ' , . : ; ? ! [ ] ( ) { } < > ~ - _
UNICODE_SEPARATORS = r"[ \t\n\x0B\f\r*$&#/\"',.:;?!\[\](){}<>~\-_]+"

# A Unicode letter in the Basic Multilingual Plane, at the start of a token.
BMP_LETTER_START = r"^[\p{L}&&[\x{0}-\x{FFFF}]]"


def ascii_tokens(text: Column) -> Column:
    """Array of lower-cased tokens of ``text``; empty tokens removed."""
    return F.array_remove(F.split(F.lower(text), ASCII_SEPARATORS), "")


def unicode_tokens(text: Column) -> Column:
    """Array of case-kept tokens of ``text``; empty tokens removed."""
    return F.array_remove(F.split(text, UNICODE_SEPARATORS), "")


def tokenize_ascii(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per ASCII token of ``col``, as column ``word``."""
    return df.select(*(keep or []), F.explode(ascii_tokens(F.col(col))).alias("word"))


def tokenize_unicode(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per Unicode-tokenizer token of ``col``, as column ``word``."""
    return df.select(*(keep or []), F.explode(unicode_tokens(F.col(col))).alias("word"))


def word_initials_ascii(words: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep words whose first character is a to z: ``(letter, length)``.

    Lengths count code points, which is what Spark's ``length`` returns.
    """
    first = F.substring("word", 1, 1)
    return words.where(first.between("a", "z")).select(
        *(keep or []), first.alias("letter"), F.length("word").alias("length")
    )


def word_initials_unicode(words: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep words starting with a BMP letter: ``(letter, length)``.

    The letter is the first character of the lower-cased initial (``İ`` lowers
    to two characters, ``i`` and a combining dot); the length is that of the
    original word in code points.
    """
    return words.where(F.col("word").rlike(BMP_LETTER_START)).select(
        *(keep or []),
        F.substring(F.lower(F.substring("word", 1, 1)), 1, 1).alias("letter"),
        F.length("word").alias("length"),
    )


def ascii_words(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """Tokenize with the ASCII tokenizer and keep a-z words: ``(*keep, letter, length)``."""
    return word_initials_ascii(tokenize_ascii(df, col, keep), keep)


def unicode_words(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """Tokenize with the Unicode tokenizer and keep letter words: ``(*keep, letter, length)``."""
    return word_initials_unicode(tokenize_unicode(df, col, keep), keep)

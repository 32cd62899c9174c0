"""Word statistics jobs over ``corpus_lines`` (and the loaded comment texts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import words
from forumlens.session import read_table
from forumlens.sources.sinks import write_key_values


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def avg_word_length_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.avg_word_length_ascii(corpus(spark, data_dir).select("value"))


def avg_word_length_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.avg_word_length_unicode(corpus(spark, data_dir).select("value"))


def write_avg_word_length_ascii(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write ``letter<TAB>mean`` lines ordered by letter; fails if ``out_path`` exists."""
    write_key_values(avg_word_length_ascii(spark, data_dir), out_path, "letter", "avg_length")


def write_avg_word_length_unicode(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write ``letter<TAB>mean`` lines ordered by letter; fails if ``out_path`` exists."""
    write_key_values(avg_word_length_unicode(spark, data_dir), out_path, "letter", "avg_length")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_length_histogram(corpus(spark, data_dir).select("value"))


def word_length_totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_length_totals_by_day(corpus(spark, data_dir).select("value", "loaded_at"))


def merge_word_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.merge_word_length_totals(word_length_totals_by_day(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(corpus(spark, data_dir).select("value"))


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.search_index(corpus(spark, data_dir).select("doc_id", "value"))


def write_search_index(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the index ordered by word, so that a lookup of one word skips most files and row groups."""
    index = search_index(spark, data_dir).repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id")
    index.write.mode("error").parquet(out_path)


def doc_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.doc_word_length(corpus(spark, data_dir).select("doc_id", "value"))


def approx_distinct_words_per_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.approx_distinct_words_per_letter(corpus(spark, data_dir).select("value"))


def word_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_length_quantiles(corpus(spark, data_dir).select("value"))


# Equivalent SQL (DuckDB) for the ASCII-tokenizer statistics. DuckDB's lower()
# maps İ to a single i, so the SQL first spells it as i plus a combining dot,
# which is what the full Unicode mapping produces.
_ASCII_WORDS_SQL = r"""
  SELECT doc_id, loaded_at, word, substr(word, 1, 1) AS letter, length(word) AS length
  FROM (SELECT doc_id, loaded_at,
               unnest(string_split_regex(lower(replace(value, 'İ', 'i̇')),
                      '[ *$&#/\t\n\r\f"''\\,.:;?!\[\](){}<>~\-_]+')) AS word
        FROM corpus_lines)
  WHERE word <> '' AND substr(word, 1, 1) BETWEEN 'a' AND 'z'
"""

AVG_WORD_LENGTH_ASCII_SQL = f"""
WITH w AS ({_ASCII_WORDS_SQL})
SELECT letter, avg(length) AS avg_length FROM w GROUP BY letter
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
WITH w AS ({_ASCII_WORDS_SQL})
SELECT letter, CAST(length AS INTEGER) AS length, count(*) AS n FROM w GROUP BY letter, length
"""

WORD_LENGTH_TOTALS_BY_DAY_SQL = f"""
WITH w AS ({_ASCII_WORDS_SQL})
SELECT CAST(loaded_at AS DATE) AS load_day, letter, CAST(sum(length) AS BIGINT) AS total,
       count(*) AS n
FROM w GROUP BY 1, 2
"""

MERGE_WORD_LENGTH_TOTALS_SQL = f"""
WITH w AS ({_ASCII_WORDS_SQL})
SELECT letter, CAST(sum(length) AS BIGINT) AS total, count(*) AS n, avg(length) AS avg_length
FROM w GROUP BY letter
"""

DOC_WORD_LENGTH_SQL = f"""
WITH w AS ({_ASCII_WORDS_SQL})
SELECT doc_id, count(*) AS words, avg(length) AS avg_length FROM w GROUP BY doc_id
"""

# The Unicode tokenizer keeps case; a word starts with a BMP letter.
AVG_WORD_LENGTH_UNICODE_SQL = r"""
WITH t AS (
  SELECT unnest(string_split_regex(value,
           '[ \t\n\x0B\f\r*$&#/"'',.:;?!\[\](){}<>~\-_]+')) AS word
  FROM corpus_lines)
SELECT substr(lower(replace(substr(word, 1, 1), 'İ', 'i̇')), 1, 1) AS letter,
       avg(length(word)) AS avg_length
FROM t
WHERE regexp_matches(word, '^\pL') AND unicode(word) <= 65535
GROUP BY 1
"""

# Every token counts here, whatever its first character. The full Unicode
# mapping lowers a word-final capital sigma (after a letter, not before one)
# to final sigma; DuckDB's lower() does not, so the SQL spells that rule out.
WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split_regex(
             lower(regexp_replace(replace(value, 'İ', 'i̇'), '(\pL)Σ([^\pL]|$)', '\1ς\2', 'g')),
             '[ *$&#/\t\n\r\f"''\\,.:;?!\[\](){}<>~\-_]+')) AS word
      FROM corpus_lines)
WHERE word <> ''
GROUP BY word
"""

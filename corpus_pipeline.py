"""A training corpus from raw documents: filtered, deduplicated, mixed and tokenised.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage
before it wrote, and returns the rows that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.llm.line_chunks import remove_repeated_chunks
from forumlens.llm.near_duplicates import without_near_duplicates
from forumlens.llm.quality_rules import good_documents
from forumlens.llm.source_mixing import mix_sources
from forumlens.llm.tokens import default_tokenizer, encode_documents
from forumlens.session import read_table, stage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents by quality rules learned from ``labels``."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of lines that an earlier document holds out of the texts."""
    cleaned = remove_repeated_chunks(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.selectExpr(*(f"cast(length(text) as bigint) as {c}" if c == "n_chars" else c for c in docs.columns))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mix_sources(docs).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return encode_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokenised corpus made of ``documents``; each stage is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, data_dir)

"""Selection of documents that resemble a target collection.

Texts are bags of hashed features. A feature bucket that is more common in the
target than in the corpus adds to a document's weight, a rarer one takes away.
Weights plus seeded Gumbel noise give scores, and the documents with the highest
scores are a sample without replacement in proportion to the weights (importance
resampling, Xie et al., 2023).
"""

from __future__ import annotations

import hashlib
import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.ranks import number_rows
from forumlens.session import read_table, stage

#: Every ASCII byte but digits and letters separates words; A-Z become a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Cut points counted in one job while searching a threshold.
_CUTS = 16


def _features(text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and a checksum for each run of one to ``longest`` words."""
    words = (text or b"").translate(_FOLD).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    return len(words), np.fromiter(map(crc32, runs), np.uint32, len(runs))


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts of ``docs`` fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found = _features(text.as_py(), longest)[1] % buckets
                total += np.bincount(found, minlength=buckets) if len(found) > buckets else 0
                if len(found) <= buckets:
                    np.add.at(total, found, 1)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares in target and corpus, rounded down."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _scored(gains: np.ndarray, longest: int, seed: int):
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                n_words, found = _features(text.as_py(), longest)
                weight = int(gains[found % len(gains)].sum()) // len(found) if len(found) else 0
                drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
                rows.append((doc_id, n_words, len(found), weight, weight + noise))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_words", "n_features", "weight", "score"]
            )

    return run


def threshold(rows: DataFrame, column: str, wanted: int) -> int:
    """The largest value of the integer ``column`` that at least ``wanted`` of ``rows`` reach.

    The range of values is halved until one is left. A job counts the rows at or
    above several cut points, which settles four halvings.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        cuts = sorted({low - (low - high) * i // _CUTS for i in range(1, _CUTS)} - {low} | {high})
        counts = rows.agg(*(F.count_if(F.col(column) >= c) for c in cuts)).first()
        reached = sum(n >= wanted for n in counts)
        low, high = ([low, *cuts][reached], ([*cuts, high + 1][reached]) - 1)
    return low


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10000, seed: int = 2024
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank, n_words)`` for every row of ``docs (doc_id, text)``.

    ``target`` has a column ``text``. Of the documents with at least ``min_words``
    words, ``percent`` in 100 (rounded down) are drawn: those with the highest
    scores, ties to the smaller ``doc_id``, rows without ``doc_id`` last. ``rank``
    counts them from 1 and is null for all others. Texts that are null or have no
    word have weight 0. Repeated rows are documents of their own. An empty target
    is allowed. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = stage(
        docs.mapInArrow(_scored(gains, longest, seed), "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"),
        "importance-scores",
        # Larger for smaller ids; bitwise negation cannot overflow.
    ).withColumn("tie", F.coalesce(F.bitwise_not("doc_id"), F.lit(-(1 << 63))))
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    eligible = scored.where(F.col("n_words") >= min_words)
    wanted = percent * eligible.count() // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("bigint")).select(columns)
    score = threshold(eligible, "score", wanted)
    tied = eligible.where(F.col("score") == score)
    tie = threshold(tied, "tie", wanted - eligible.where(F.col("score") > score).count())
    drawn = (F.col("n_words") >= min_words) & (
        (F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") >= tie))
    )
    ranked = number_rows(scored.where(drawn), [F.desc("score"), F.desc("tie")], job="importance-ranks")
    # Rows that are alike in score and doc_id share the threshold; those beyond the wanted number are not drawn.
    ranked = ranked.withColumn("rank", F.when(F.col("place") < wanted, F.col("place") + 1))
    return ranked.select(columns).union(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")).select(columns))


def benchmark_like_documents(spark, data_dir: str) -> DataFrame:
    """A tenth of ``documents``, drawn by how much their words resemble those of ``benchmark``."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

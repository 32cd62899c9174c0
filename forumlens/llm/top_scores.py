"""Exact top-k inner products from an impact-ordered index.

Vectors are indexed in blocks. A block holds its components in segments of equal
quantised impact, which is the number of bits of the absolute value. Segments are
added to the scores from the highest impact down. Adding stops for a query once
the components still missing provably cannot bring more than a few other vectors
into its result; what remains possible is rescored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import read_table

#: Vectors per index block, and queries that meet a block at once.
BLOCK, QUERIES = 8192, 4096


class ImpactIndex:
    """Impact segments of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        bits = np.frexp(np.abs(vectors).astype(np.float64))[1]
        self.segments, rest = [], vectors.astype(np.float64)
        for impact in np.unique(bits[bits > 0])[::-1]:
            segment = np.where(bits == impact, rest, 0.0)
            rest = rest - segment
            # No score can change by more than this times the query's length once the segment is in.
            self.segments.append((segment, np.sqrt((rest**2).sum(axis=1))))

    def top(self, queries: np.ndarray, k: int):
        """Per query, the rows that may be among its ``k`` best, ties included, and their exact scores."""
        rows = len(self.vectors)
        possible = [np.arange(rows)] * len(queries)
        if rows > 4 * k:
            active = np.arange(len(queries))
            score = np.zeros((len(queries), rows))
            length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9)
            for segment, rest in self.segments:
                score += queries[active].astype(np.float64) @ segment.T
                missing = length[active, None] * rest
                bar = np.partition(score - missing, rows - k, axis=1)[:, rows - k]
                reach = score + missing >= bar[:, None] - 0.5
                for q, r in zip(active, reach, strict=True):
                    possible[q] = np.flatnonzero(r)
                more = reach.sum(axis=1) > max(4 * k, rows // 64)
                active, score = active[more], score[more]
                if not len(active):
                    break
        for query, members in zip(queries, possible, strict=True):
            yield members, self.vectors[members] @ query


def _matrix(rows: pa.Array) -> np.ndarray:
    """Integer vectors as a matrix; shorter ones are filled up with zeros."""
    sizes = np.diff(rows.offsets.to_numpy()) if len(rows) else np.zeros(0, np.int64)
    out = np.zeros((len(rows), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def _block_results(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * 3]
        if vectors.num_rows and queries.num_rows:
            ids, asked = (t.column("vec_id").to_numpy() for t in (vectors, queries))
            both = _matrix(pa.concat_tables([vectors.select(["v"]), queries.select(["v"])]).column("v").combine_chunks())
            index = ImpactIndex(both[: len(ids)])
            for at in range(0, len(asked), 256):
                some = asked[at : at + 256]
                for query_id, (rows, scores) in zip(some, index.top(both[len(ids) :][at : at + 256], k + 1), strict=True):
                    other = ids[rows] != query_id
                    rows, scores = rows[other], scores[other]
                    best = np.lexsort((ids[rows], -scores))[:k]
                    found.append([np.full(len(best), query_id), ids[rows[best]], scores[best]])
        return pa.table([np.concatenate([f[c] for f in found]) for c in range(3)], names=["query_id", "vec_id", "score"])

    return run


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``v``, an array of integers whose products
    fit in 64 bits; ``is_query`` marks the queries among them. Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``. Rows
    without an id or vector, or with a null component, take no part; equal rows
    count once. Every query meets every block of vectors, a block at a time.
    """
    vectors = vectors.where("vec_id is not null and v is not null and not exists(v, x -> x is null)").select("vec_id", "v").distinct()
    queries = vectors.where(is_query)
    n_vectors, n_queries = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK), (queries, QUERIES)))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_queries))
    indexed = vectors.withColumn("block", block).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
    asked = queries.withColumn("group", group).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_vectors - 1))))
    keys = [F.col("block").cast("bigint"), F.col("group").cast("bigint")]
    per_block = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_block_results(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return per_block.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products for one embedding in twenty."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.expr("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_scores(rows.where(finite).select("vec_id", whole.alias("v")), F.col("vec_id") % 20 == 0)

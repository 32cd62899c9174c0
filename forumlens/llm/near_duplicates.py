"""Near-duplicate documents by min-max hashing.

Each document becomes the set of its word shingles. Under every permutation of
the hash values both the smallest and the largest member are kept, which gives
two signature values for one evaluation. Documents that agree on a whole band
of signature values are compared on their full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.arrays import mix, shingle_hashes, word_hashes
from forumlens.llm.filters import may_repeat, repeated_values
from forumlens.operators.components import connected_components
from forumlens.session import read_table, stage

#: 26 bands of 6 values from 78 permutations. At similarity 0.85 five links in a
#: million share no band, at 0.8 three in ten thousand. Shorter bands would bring
#: together many documents that merely quote the same passage.
PERMUTATIONS, BAND = 78, 6
_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_BLOCK = 1 << 14


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Minima, then maxima, of the set under every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        values = _FACTORS[:, None] * shingles[None, at : at + _BLOCK]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of signature values."""
    bands = signature.reshape(-1, BAND)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def _signatures(shingle_words: int):
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shingles = np.unique(shingle_hashes(word_hashes(text.as_py()), shingle_words))
                bands = band_keys(min_max_signature(shingles)).view(np.int64) if len(shingles) else None
                rows.append((doc_id, len(shingles), hashlib.md5(shingles.tobytes()).digest(), bands))
            ids, sizes, digests, bands = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_digest", "bands"],
            )

    return run


def _shingle_sets(shingle_words: int, wanted):
    """The sets of documents whose hashed id is in the filter ``wanted``, which keeps all other texts from being shuffled."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(may_repeat(batch.column(2).to_numpy().view(np.uint64), wanted.value)))
            sets = [np.unique(shingle_hashes(word_hashes(t.as_py()), shingle_words)).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _confirmed(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return run


def _needed(sizes, percent: int):
    """How many shingles a similar set must share with one of ``sizes``."""
    return (sizes * percent + 99) // 100


def _shingle_counts(batches):
    for batch in batches:
        held = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(0)]
        hashes, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n)], ["hash", "n"])


def _shared_shingles(seen, percent: int):
    """Shingles that other sets hold too, and how many of the rarest of them must be looked at.

    Sets of which too much occurs nowhere else can have no similar set and give no row.
    """

    def run(batches):
        for batch in batches:
            ids, hashes, first = [], [], []
            for i, held in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shingles = np.frombuffer(held.as_buffer(), np.uint64)
                shared = shingles[may_repeat(shingles, seen.value)]
                look = len(shared) - _needed(len(shingles), percent) + 1
                if look > 0:
                    ids.append(np.full(len(shared), i, np.int64))
                    first.append(np.full(len(shared), look, np.int64))
                    hashes.append(shared.view(np.int64))
            columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (ids, first, hashes)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "look", "hash"])

    return run


def _rare_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """``(key, id, held)`` with a bucket per rare shingle, such that similar ``sets`` share a bucket.

    Ordered from rare to common, two similar sets must agree in one of the first
    shingles of each: what is left of either would be too little. So documents that
    merely quote the same well-known passage do not meet. ``held`` is how many
    shingles of the set occur in others.
    """
    counts = sets.select("shingles").mapInArrow(_shingle_counts, "hash bigint, n bigint")
    repeated = stage(counts.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1"), "near-duplicate-shingles")
    shared = sets.select("id", "shingles").mapInArrow(
        _shared_shingles(repeated_values(repeated), percent), "id bigint, look bigint, hash bigint"
    )
    ordered = shared.join(repeated, "hash").groupBy("id", "look").agg(F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("s"))
    first = F.slice("s", F.lit(1), F.col("look").cast("int"))
    return ordered.select("id", F.size("s").cast("bigint").alias("held"), F.explode(first).alias("s")).select(F.col("s.hash").alias("key"), "id", "held")


def _labelled(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """``buckets`` with the component of each member, without buckets that lie in one component."""
    labels = connected_components(links, "near-duplicate-labels").select(F.col("node").alias("id"), F.col("component").alias("label"))
    return _mixed(buckets.drop("label").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")))


def _mixed(members: DataFrame) -> DataFrame:
    """The buckets whose members lie in several components."""
    mixed = members.groupBy("key").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo != hi").select("key")
    return stage(members.join(mixed, "key", "left_semi").select("key", "id", "n", "held", "score", "label"), "near-duplicate-buckets")


def _compare(buckets: DataFrame, pivots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the pivots of each bucket and its members in other components."""
    pairs = (
        buckets.join(pivots, "key")
        .where("id != pivot and label != plabel")
        # No more can be shared than what either holds in common with any other set.
        .where(F.expr(f"{100 + percent} * least(held, pheld) >= {percent} * (n + pn)"))
        .select(F.least("id", "pivot").alias("u"), F.greatest("id", "pivot").alias("v"))
        .distinct()
    )
    return (
        pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u")
        .join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v")
        .select("u", "v", "a", "b")
        .mapInArrow(_confirmed(percent), "u bigint, v bigint")
    )


def _pivots(members: DataFrame, slots: int) -> DataFrame:
    """For each bucket and slot the member that shares most buckets with others."""
    slot = F.pmod(F.xxhash64("id", F.lit(slots)), F.lit(slots)).alias("slot")
    best = members.groupBy("key", slot).agg(F.max(F.struct("score", F.negative("id").alias("id"), "n", "held", "label")).alias("p"))
    return best.select(
        "key", F.negative("p.id").alias("pivot"), F.col("p.n").alias("pn"), F.col("p.held").alias("pheld"), F.col("p.label").alias("plabel")
    )


def _links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the representatives in ``buckets (key, id, n, held, score, label)`` into components.

    First every member of a bucket is compared with one pivot, which settles groups
    of copies. Members of buckets that still hold several components are dealt anew
    by their rare shingles. There, members outside a bucket's largest component are
    pivots in turn, 64 times as many each round, until they are in one component
    or have met all others: a link between two components has an end outside the
    largest. So no pair that could connect two components is left out.
    """
    links = stage(_compare(buckets, _pivots(buckets, 1), sets, percent), "near-duplicate-links")
    unsettled = _labelled(buckets, links)
    facts = stage(unsettled.select("id", "n", "score").distinct(), "near-duplicate-unsettled")
    if facts.isEmpty():
        return links
    rare = stage(_rare_buckets(sets.join(facts, "id", "left_semi"), percent), "near-duplicate-rare")
    buckets, slots = _labelled(rare.join(facts, "id"), links), 1
    while not buckets.isEmpty():
        sizes = buckets.groupBy("key", "label").agg(F.count("*").alias("size"))
        largest = sizes.groupBy("key").agg(F.max(F.struct("size", "label")).alias("top")).select("key", F.col("top.label").alias("main"))
        pivots = stage(_pivots(buckets.join(largest, "key").where("label != main"), slots), "near-duplicate-pivots")
        found = stage(_compare(buckets, pivots, sets, percent), "near-duplicate-links")
        # A pivot has met every member and can go.
        left = buckets.join(pivots.select("key", F.col("pivot").alias("id")), ["key", "id"], "left_anti")
        slots *= 64
        if found.isEmpty():
            buckets = _mixed(left)
        else:
            links = links.union(found)
            buckets = _labelled(left, links)
    return links


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs (doc_id, text)``.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``percent`` / 100; ``component_id`` is the smallest ``doc_id``
    reachable over links, and ``kept`` marks that document. Texts that are null
    or have no word have an empty set and no link. Rows that share a ``doc_id``
    are one document. Rows without a ``doc_id`` get no component and are kept.
    Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stage(
        docs.mapInArrow(
            _signatures(shingle_words), "doc_id bigint, n_shingles bigint, set_digest binary, bands array<bigint>"
        ),
        "near-duplicate-signatures",
    )
    known = signed.where("doc_id is not null and n_shingles > 0")
    # Equal sets are one representative from here on.
    distinct = known.groupBy("set_digest").agg(F.min("doc_id").alias("id"))
    distinct = stage(distinct, "near-duplicate-classes")
    representatives = known.withColumnRenamed("doc_id", "id").join(
        distinct, ["set_digest", "id"], "left_semi"
    ).select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("key")).distinct()
    shared = representatives.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = representatives.join(shared, "key").persist(StorageLevel.DISK_ONLY)
    scores = members.groupBy("id").agg(F.sum("size").alias("score"))
    buckets = stage(
        members.join(scores, "id").select("key", "id", "n", F.col("n").alias("held"), "score", F.col("id").alias("label")), "near-duplicate-buckets"
    )
    members.unpersist()
    ids = stage(buckets.select("id").distinct(), "near-duplicate-ids")
    wanted = repeated_values(ids.select(F.xxhash64("id").alias("hash"), F.lit(2).alias("n")))
    sets = stage(
        docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id"))
        .mapInArrow(_shingle_sets(shingle_words, wanted), "id bigint, shingles binary")
        .join(ids, "id", "left_semi"),
        "near-duplicate-sets",
    )
    links = _links(buckets, sets, percent)
    same = known.select("doc_id", "set_digest").join(distinct, "set_digest").select(
        F.col("doc_id").alias("u"), F.col("id").alias("v")
    )
    labels = connected_components(links.union(same.where("u != v")), "near-duplicate-components")
    return signed.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near duplicates."""
    classes = near_duplicate_components(docs, shingle_words, percent)
    return docs.join(stage(classes.where("not kept").select("doc_id"), "near-duplicate-copies"), "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``: three-word shingles, similarity 0.85."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)

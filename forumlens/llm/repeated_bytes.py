"""Removal of byte strings that occur more than once in the corpus.

A string of ``length`` bytes is repeated when it starts at two places. Both
places choose the same anchor inside it, the half-length substring with the
smallest hash, so only text around anchors that occur again has to be compared.
Digests tell where all of it is the same; one copy of every other text is ordered with suffix arrays, one per group of anchors: suffixes
smaller than their successor are sorted directly, all others are induced from
them by scans over buckets. Neighbours with a long enough common prefix are
repeated strings. An anchor with very many surroundings, such as a licence line,
would not fit one suffix array; its strings are counted one by one instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.arrays import ragged_index, span_hashes, utf8
from forumlens.llm.filters import may_repeat, repeated_values
from forumlens.session import read_table, stage

#: Bytes of a text worked on at once, and of contexts in one suffix array.
_PORTION, _CHUNK = 1 << 21, 1 << 20
#: Contexts of one anchor that a suffix array takes at most.
_CROWD = 4096
#: Bits by which a start is shifted to be mixed with the hash of its text.
_SPOT = 37


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of the bytes ``text``, ordered by ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix is smaller than the next one if its first byte is, or the next one is and the bytes are equal.
    rises = np.zeros(n, bool)
    change = np.flatnonzero(text[:-1] != text[1:])
    rises[change] = text[change] < text[change + 1]
    following = np.searchsorted(change, np.arange(n))
    rises = np.append(rises[change], False)[following]
    raw = text.tobytes()
    direct = np.array(sorted(np.flatnonzero(rises).tolist(), key=lambda i: raw[i : i + depth]), np.int64)
    # In each bucket of equal first bytes the induced suffixes come first: they are followed by a smaller byte.
    sizes = np.bincount(text, minlength=256)
    heads = np.cumsum(sizes) - sizes
    falls = np.bincount(text[~rises], minlength=256)
    out = np.empty(n, np.int64)
    out[ragged_index(heads + falls, sizes - falls)] = direct
    filled = heads.copy()

    def place(starts: np.ndarray) -> None:
        """Append suffixes, in the order given, to the buckets of their first bytes."""
        first = text[starts]
        order = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        out[ragged_index(filled, counts)] = starts[order]
        filled[:] += counts

    place(np.array([n - 1]))
    for byte in np.flatnonzero(sizes):
        at, end = heads[byte], heads[byte] + sizes[byte]
        while at < end:
            # Runs of one byte add to their own bucket while it is scanned.
            upto = filled[byte] if at < filled[byte] else end
            before = out[at:upto] - 1
            before = before[before >= 0]
            place(before[~rises[before]])
            at = upto
    return out


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """Length, up to ``most``, of the prefix that each suffix shares with the one before it in the list."""
    padded = np.append(text, np.zeros(most, np.uint8))
    shared = np.zeros(len(suffixes), np.int64)
    active = np.arange(1, len(suffixes))
    for k in range(most):
        active = active[padded[suffixes[active] + k] == padded[suffixes[active - 1] + k]]
        if not len(active):
            break
        shared[active] += 1
    return shared


def _anchors(data: np.ndarray, length: int):
    """Contexts of the anchors in ``data``: anchor hash, first start and number of starts.

    Every start of a string of ``length`` bytes belongs to one anchor.
    """
    size = length // 2
    reach = length - size + 1
    for offset in range(0, max(0, len(data) - length + 1), _PORTION):
        part = data[offset : offset + _PORTION + length - 1]
        at = np.arange(len(part) - size + 1)
        hashes = span_hashes(part, at, at + size)
        # The lower bits hold the position, so that of equal hashes the first counts.
        key = (hashes & ~np.uint64((1 << 23) - 1)) | at.astype(np.uint64)
        padded = np.full(-(-len(key) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(key)] = key
        blocks = padded.reshape(-1, reach)
        forward = np.minimum.accumulate(blocks, axis=1).ravel()
        backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(part) - length + 1
        smallest = np.minimum(backward[:starts], forward[reach - 1 : reach - 1 + starts])
        chosen = (smallest & np.uint64((1 << 23) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        yield hashes[chosen[first]], offset + first, np.diff(np.append(first, starts))


def _anchor_hashes(length: int):
    def run(batches):
        for batch in batches:
            found = [h for text in batch.column(0) for h, _, _ in _anchors(utf8(text.as_py()), length)]
            hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])

    return run


def _digest(context: bytes) -> int:
    return int.from_bytes(hashlib.md5(context).digest()[:8], "little", signed=True)


def _surroundings(length: int, seen):
    """Where anchors that may occur again stand, with a digest of what surrounds them."""

    def run(batches):
        for batch in batches:
            columns = [[np.zeros(0, np.int64)] for _ in range(5)]
            for place, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = utf8(text.as_py())
                raw = data.tobytes()
                for hashes, first, count in _anchors(data, length):
                    again = np.flatnonzero(may_repeat(hashes, seen.value))
                    starts, sizes = first[again], count[again] + length - 1
                    digests = [_digest(raw[s : s + n]) for s, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                    found = hashes[again].view(np.int64), np.array(digests, np.int64), np.full(len(again), place), starts, sizes
                    for column, values in zip(columns, found, strict=True):
                        column.append(values)
            types = [pa.int64()] * 3 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)).cast(t) for c, t in zip(columns, types, strict=True)], ["anchor", "digest", "place", "start", "size"]
            )

    return run


def _contexts(length: int, wanted):
    """The text around the anchors whose ``_spot`` is ``wanted``."""

    def run(batches):
        for batch in batches:
            rows = []
            for place, text in zip(batch.column(0).to_numpy().view(np.uint64), batch.column(1), strict=True):
                data = utf8(text.as_py())
                raw = data.tobytes()
                for hashes, first, count in _anchors(data, length):
                    chosen = np.flatnonzero(may_repeat(place ^ (first.astype(np.uint64) << np.uint64(_SPOT)), wanted.value))
                    for h, s, n in zip(hashes[chosen].view(np.int64).tolist(), first[chosen].tolist(), count[chosen].tolist(), strict=True):
                        context = raw[s : s + n + length - 1]
                        rows.append((h, _digest(context), context))
                    if len(rows) > 20_000:
                        yield _context_rows(rows)
                        rows = []
            yield _context_rows(rows)

    return run


def _spot():
    """Tells the starts in all texts apart by the upper bits, which the filter reads."""
    return F.col("place").bitwiseXOR(F.shiftleft(F.col("start").cast("bigint"), _SPOT))


def _context_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "digest", "context"])


def _repeated_starts(contexts: list[bytes], places: np.ndarray, length: int) -> list[np.ndarray]:
    """Per context, the offsets at which a string of ``length`` bytes starts that has another place.

    ``places`` tells at how many places each context stands.
    """
    text = np.frombuffer(b"\0".join(contexts), np.uint8)
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    begins = np.cumsum(sizes + 1) - sizes - 1
    counts = sizes - length + 1
    owner = np.full(len(text) + 1, -1)
    owner[ragged_index(begins, counts)] = np.repeat(np.arange(len(contexts)), counts)
    order = suffix_array(text, length)
    order = order[owner[order] >= 0]
    run = np.cumsum(common_prefixes(text, order, length) < length) - 1
    repeated = order[np.bincount(run, places[owner[order]])[run] > 1]
    repeated.sort()
    return np.split(repeated, np.searchsorted(repeated, begins[1:])) if len(contexts) else []


def _verdicts(length: int):
    def decide(rows: list[tuple]):
        found = _repeated_starts([r[2] for r in rows], np.array([r[3] for r in rows]), length)
        out = [[], [], [], []]
        position = 0
        for (anchor, digest, context, _), starts in zip(rows, found, strict=True):
            starts = starts - position
            position += len(context) + 1
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > 1)
                for column, value in zip(out, (anchor, digest, starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + length).tolist()), strict=True):
                    column.append(value)
        types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], ["anchor", "digest", "first", "last"])

    def run(batches):
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Equal strings have equal anchors: a suffix array may end between two anchors.
                if held > _CHUNK and row[0] != rows[-1][0]:
                    yield decide(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[2])
        if rows:
            yield decide(rows)

    return run


def _counted_strings(distinct: DataFrame, length: int) -> DataFrame:
    """What ``_verdicts`` finds, with one row for every string, so that no task holds all contexts of an anchor."""
    strings = distinct.select(
        "anchor", "digest", "places", "context", F.explode(F.sequence(F.lit(0), F.octet_length("context") - length)).alias("start")
    ).select("anchor", "digest", "places", "start", F.unhex(F.md5(F.substring("context", F.col("start") + 1, F.lit(length)))).alias("string"))
    repeated = strings.groupBy("string").agg(F.sum("places").alias("n")).where("n > 1").select("string")
    starts = strings.join(repeated, "string", "left_semi").groupBy("anchor", "digest").agg(
        F.sort_array(F.collect_list("start")).alias("starts")
    )
    # Runs of starts are one span each.
    return starts.select(
        "anchor",
        "digest",
        F.array_except("starts", F.transform("starts", lambda x: x + 1)).alias("first"),
        F.transform(F.array_except("starts", F.transform("starts", lambda x: x - 1)), lambda x: x + length).alias("last"),
    )


def _without_spans(batches):
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, first, last in zip(*batch.columns[1:], strict=True):
            data = utf8(text.as_py())
            depth = np.zeros(len(data) + 1, np.int64)
            if first.is_valid:
                np.add.at(depth, first.values.to_numpy(), 1)
                np.add.at(depth, last.values.to_numpy(), -1)
            gone = np.cumsum(depth)[:-1] > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0)
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(docs: DataFrame, length: int = 200, crowd: int = _CROWD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs (doc_id, text)``.

    Every byte of a text's UTF-8 form that lies in a string of ``length`` bytes
    which also starts elsewhere, in the same text or another, is taken out of
    ``kept``; ``n_spans`` counts the gaps. All places lose such a string, the
    first included. A null text is an empty one. Two rows alike in ``doc_id`` and
    ``text`` are two texts, so both lose all they can. Other columns are ignored. ``crowd`` bounds
    the memory of a task and does not change the result: anchors with
    more surroundings are not compared in a suffix array.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    placed = docs.withColumn("place", F.xxhash64("doc_id", "text"))
    texts = placed.select("place", "text").where(F.octet_length("text") >= length)
    seen = repeated_values(texts.select("text").mapInArrow(_anchor_hashes(length), "hash bigint, n bigint"))
    found = stage(
        texts.mapInArrow(_surroundings(length, seen), "anchor bigint, digest bigint, place bigint, start int, size int"), "repeated-anchors"
    )
    groups = found.groupBy("anchor", "digest").agg(
        F.count("*").alias("places"), F.max("size").alias("size"), F.min("place").alias("place"), F.min_by("start", "place").alias("start")
    )
    groups = stage(groups, "anchor-surroundings")
    groups = stage(groups.join(groups.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor").where("kinds > 1 or places > 1"), "anchor-surroundings")
    # Where an anchor always has the same surroundings, all of them are repeated. Only others are compared,
    # and for that one copy of each text is enough.
    alike = groups.where("kinds = 1").select("anchor", "digest", F.array(F.lit(0)).alias("first"), F.array("size").alias("last"))
    unlike = groups.where("kinds > 1")
    wanted = repeated_values(unlike.select(_spot().alias("hash"), F.lit(2).alias("n")))
    copies = texts.mapInArrow(_contexts(length, wanted), "anchor bigint, digest bigint, context binary")
    distinct = stage(
        unlike.select("anchor", "digest", "places", "kinds").join(copies, ["anchor", "digest"]).groupBy("anchor", "digest").agg(
            F.min("context").alias("context"), F.max("places").alias("places"), F.max("kinds").alias("kinds")
        ),
        "repeated-contexts",
    )
    compared = distinct.where(F.col("kinds") <= crowd).repartition("anchor").sortWithinPartitions("anchor").select("anchor", "digest", "context", "places").mapInArrow(
        _verdicts(length), "anchor bigint, digest bigint, first array<int>, last array<int>"
    )
    verdicts = alike.union(compared).union(_counted_strings(distinct.where(F.col("kinds") > crowd), length))
    spans = (
        found.select("anchor", "digest", "place", "start")
        .join(verdicts, ["anchor", "digest"])
        .select("place", "start", F.inline(F.arrays_zip("first", "last")))
        .select("place", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
        # Nothing is saved by gathering the few spans of a text that one task holds before they are shuffled.
        .repartition("place")
        .groupBy("place")
        .agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    )
    return placed.join(spans, "place", "left").select("doc_id", "text", "first", "last").mapInArrow(
        _without_spans, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def unrepeated_documents(spark, data_dir: str) -> DataFrame:
    """What is left of ``documents`` without strings of 200 bytes that occur twice."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

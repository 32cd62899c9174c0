"""Merkle manifest of a document table, with a proof for every row.

Every source has a tree over its documents, and one more tree joins the roots of
the sources. Documents are proved in blocks of neighbours (an octopus multiproof):
a block asks once for the nodes that it cannot derive from its own leaves, derives
all other nodes on the way to the root, and then writes out the proof of each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.ranks import number_rows
from forumlens.session import read_table, stage

FAN_OUT = 16
#: Levels that one block of leaves or nodes spans.
_LEVELS = 3
_BLOCK = FAN_OUT**_LEVELS
#: The tree over the roots of the sources; the trees of the sources count from 0.
_TOP = -1

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NODES = "tree bigint, level int, idx bigint, hash string, size bigint"
_PROVED = (
    "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _runs(nodes: list[str]) -> Iterator[list[str]]:
    return (nodes[i : i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT))


def _up(n: int) -> int:
    """How many runs ``n`` nodes make."""
    return -(-n // FAN_OUT)


def missing_nodes(first: int, last: int, size: int) -> Iterator[tuple[int, int]]:
    """``(level, index)`` of the fewest nodes that complete the proofs of leaves ``first`` to ``last - 1`` of ``size``."""
    level = 0
    while size > 1:
        first_run, last_run = first // FAN_OUT, _up(last)
        yield from ((level, i) for i in range(first_run * FAN_OUT, first))
        yield from ((level, i) for i in range(last, min(size, last_run * FAN_OUT)))
        first, last, size, level = first_run, last_run, _up(size), level + 1


class Path:
    """All nodes between the leaves ``first``, ``first + 1``, ... and the root of their tree."""

    def __init__(self, leaves: list[str], first: int, size: int, fetched: dict[tuple[int, int], str]):
        self.levels: list[tuple[int, list[str]]] = []
        while size > 1:
            last, level = first + len(leaves), len(self.levels)
            start = first // FAN_OUT * FAN_OUT
            end = min(size, _up(last) * FAN_OUT)
            whole = [fetched[level, i] for i in range(start, first)] + leaves + [fetched[level, i] for i in range(last, end)]
            self.levels.append((start, whole))
            leaves, first, size = [_digest(*run) for run in _runs(whole)], start // FAN_OUT, _up(size)
        self.root = leaves[0]

    def siblings(self, at: int, levels: slice = slice(None)) -> list[tuple[str, str]]:
        """For each of ``levels``, what stands left and right of node ``at`` of the lowest, or its ancestor, in their run."""
        out = []
        for start, nodes in self.levels[levels]:
            run = (at - start) // FAN_OUT * FAN_OUT
            out.append(("".join(nodes[run : at - start]), "".join(nodes[at - start + 1 : run + FAN_OUT])))
            at //= FAN_OUT
        return out


def fold(leaf: str, siblings: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its proof."""
    for left, right in siblings:
        leaf = _digest(left, leaf, right)
    return leaf


def _parents(batches):
    """The nodes above blocks of neighbours, up to three levels; a node without neighbours stands for itself."""
    for batch in batches:
        made = []
        for b in batch.to_pylist():
            level, first, size, nodes = b["level"], b["block"] * _BLOCK, b["size"], b["nodes"]
            if size == 1:
                made.append((b["tree"], level, 0, nodes[0], 1))
            for _ in range(_LEVELS):
                if size == 1:
                    break
                nodes, level, first, size = [_digest(*run) for run in _runs(nodes)], level + 1, first // FAN_OUT, _up(size)
                made += ((b["tree"], level, first + i, h, size) for i, h in enumerate(nodes))
        columns = zip(*made, strict=True) if made else [[]] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["tree", "level", "idx", "hash", "size"]
        )


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` of one level gathered in blocks of neighbours."""
    gathered = nodes.groupBy("tree", "level", "size", F.floor(F.col("idx") / _BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("idx", "hash"))).alias("n")
    )
    return gathered.select("tree", "level", "size", "block", F.col("n.hash").alias("nodes"))


def _nodes_above(blocks: DataFrame) -> DataFrame:
    """All nodes above the leaves in ``blocks``; where ``size`` is 1 they are roots."""
    found = None
    while True:
        made = stage(blocks.mapInArrow(_parents, _NODES), "manifest-nodes")
        found = made if found is None else found.union(made)
        unfinished = made.where(f"size > 1 and level % {_LEVELS} = 0")
        if unfinished.isEmpty():
            return found
        blocks = _blocks(unfinished)


def _requests(n_trees: int):
    """The nodes that each block of leaves lacks, in its own tree and in the one above."""

    def run(batches):
        for batch in batches:
            rows = []
            for tree, size, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first = block * _BLOCK
                rows += ((tree, block, tree, *n) for n in missing_nodes(first, min(size, first + _BLOCK), size))
                rows += ((tree, block, _TOP, *n) for n in missing_nodes(tree, tree + 1, n_trees))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["of_tree", "of_block", "tree", "level", "idx"]
            )

    return run


def _proved(n_trees: int, root: str):
    def run(batches):
        for batch in batches:
            for b in batch.to_pylist():
                own = {(n["level"], n["idx"]): n["hash"] for n in b["fetched"] or [] if n["tree"] != _TOP}
                top = {(n["level"], n["idx"]): n["hash"] for n in b["fetched"] or [] if n["tree"] == _TOP}
                leaves, first = b["leaves"], b["block"] * _BLOCK
                path = Path([x["hash"] for x in leaves], first, b["size"], own)
                above = Path([path.root], b["tree"], n_trees, top).siblings(b["tree"])
                proofs, folded, shared = [], [], []
                for k, leaf in enumerate(leaves):
                    at = first + k
                    # What lies above a run is the same for all its leaves.
                    if k % FAN_OUT == 0:
                        shared = path.siblings(at // FAN_OUT, slice(1, None)) + above
                    siblings = path.siblings(at, slice(1)) + shared
                    proofs.append(_digest(*(s for pair in siblings for s in pair)))
                    folded.append(fold(leaf["found"] or leaf["hash"], siblings))
                n = len(leaves)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["doc_id"] for x in leaves], pa.int64()), pa.array([x["hash"] for x in leaves]),
                     pa.array([path.root] * n), pa.array([root] * n), pa.array(proofs), pa.array(folded),
                     pa.array([f == root for f in folded])],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
                )

    return run


def _leaf(columns: dict[str, Column]) -> Column:
    """A digest of values that no other values share: each comes with its length, null as ``-``."""
    texts = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def prove_documents(docs: DataFrame, found_text: Column | None = None) -> DataFrame:
    """A proof for every row of ``docs (doc_id, source, lang, n_chars, text)`` that it belongs to the table.

    The trees are built over the rows as they are. ``found_text`` gives the texts
    met later, which are checked against them; without it they are unchanged.
    Returns ``doc_id``, its ``leaf``, the ``subroot`` of its source, the ``root``,
    ``proof_sha256`` (a digest of the siblings from leaf to root), ``folded_root``
    (what the text found and the proof amount to) and ``verified``, whether that is
    the root. Within a source rows are ordered by ``doc_id`` and, where that is
    repeated, by leaf; null comes first. An empty table has no root and gives no
    rows. Other columns are ignored.
    """
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    leaf = _leaf(fields)
    changed = F.lit(False) if found_text is None else ~found_text.eqNullSafe(F.col("text"))
    found = F.when(changed, _leaf(fields | {"text": F.lit(None) if found_text is None else found_text}))
    hashed = stage(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", leaf.alias("hash"), found.alias("found")), "manifest-leaves")

    sources = hashed.groupBy("source").agg(F.count("*").alias("size"))
    trees = stage(number_rows(sources, ["source"], job="manifest-sources").select(F.col("source").alias("of"), F.col("place").alias("tree"), "size"), "manifest-trees")
    n_trees = trees.count()
    placed = number_rows(hashed, ["doc_id", "hash"], within="source", job="manifest-order")
    leaves = placed.join(trees, placed["source"].eqNullSafe(trees["of"])).groupBy(
        "tree", "size", F.floor(F.col("place") / _BLOCK).alias("block")
    ).agg(F.sort_array(F.collect_list(F.struct("place", "doc_id", "hash", "found"))).alias("leaves"))
    leaves = stage(leaves, "manifest-blocks")

    nodes = _nodes_above(leaves.select("tree", F.lit(0).alias("level"), "size", "block", F.col("leaves.hash").alias("nodes")))
    subroots = nodes.where("size = 1").select(
        F.lit(_TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("idx"), "hash", F.lit(n_trees).cast("bigint").alias("size")
    )
    top = _nodes_above(_blocks(subroots))
    root = top.where("size = 1").select("hash").first()

    requests = leaves.select("tree", "size", "block").mapInArrow(
        _requests(n_trees), "of_tree bigint, of_block bigint, tree bigint, level int, idx bigint"
    )
    fetched = requests.join(nodes.union(subroots).union(top), ["tree", "level", "idx"]).groupBy(
        F.col("of_tree").alias("tree"), F.col("of_block").alias("block")
    ).agg(F.collect_list(F.struct("tree", "level", "idx", "hash")).alias("fetched"))
    return leaves.join(fetched, ["tree", "block"], "left").select("tree", "size", "block", "leaves", "fetched").mapInArrow(
        _proved(n_trees, root["hash"] if root else ""), _PROVED
    )


def verified_documents(spark, data_dir: str) -> DataFrame:
    """Proofs for ``documents`` after every fifth text, by checksum of its id, lost its capitals."""
    lowered = F.translate("text", _UPPER, _UPPER.lower())
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return prove_documents(read_table(spark, data_dir, "documents"), F.when(hit, lowered).otherwise(F.col("text")))

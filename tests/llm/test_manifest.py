"""Merkle proofs against trees built leaf by leaf, on rows made up here."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from forumlens.llm.manifest import Path, fold, missing_nodes, prove_documents

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, size int, hash string, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(r):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2], r[3], r[4], r[1])))


def root_and_proofs(leaves):
    """The root, and for each leaf its siblings as (left, right) texts per level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            proofs[k].append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        at, nodes = [i // 16 for i in at], [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


@pytest.mark.parametrize("size", [1, 2, 16, 17, 257, 4100])
def test_paths_need_only_the_missing_nodes(size):
    leaves = [digest(str(i)) for i in range(size)]
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    root, proofs = root_and_proofs(leaves)
    for first, last in {(0, size), (size // 2, size // 2 + 1), (size // 3, size)}:
        fetched = {(level, i): levels[level][i] for level, i in missing_nodes(first, last, size)}
        path = Path(leaves[first:last], first, size, fetched)
        assert path.root == root
        for at in {first, (first + last) // 2, last - 1} - {last}:
            assert path.siblings(at) == proofs[at] and fold(leaves[at], proofs[at]) == root


def test_equals_trees_built_leaf_by_leaf(spark):
    rows = [(i, f"Text {i}", "big", "en", i, 0, "h", "t") for i in range(5000)]
    rows += [(10000 + i, "é漢" * i, f"s{i % 20}", None, None, 0, "h", "t") for i in range(60)]
    rows += [(20000, None, None, "de", 3, 0, "h", "t"), (20001, "", None, "de", 3, 0, "h", "t"), (20002, "Z" * 300000, "lone", "", 0, 0, "h", "t")]
    sources = {}
    for r in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(r[2], []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: root_and_proofs([leaf(r) for r in sources[s]]) for s in names}
    root, above = root_and_proofs([trees[s][0] for s in names])

    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in prove_documents(df, found).collect()}
    assert len(got) == len(rows)
    for s, top in zip(names, above, strict=True):
        for r, proof in zip(sources[s], trees[s][1], strict=True):
            siblings = proof + top
            text = r[1].lower() if r[1] is not None and r[0] % 3 == 0 else r[1]
            folded = fold(leaf((r[0], text, *r[2:])), siblings)
            assert tuple(got[r[0]]) == (
                r[0], leaf(r), trees[s][0], root, digest(*(x for pair in siblings for x in pair)), folded, folded == root
            )


def test_one_row_repeated_rows_and_empty_table(spark):
    row = (None, "a", None, None, None, 0, "", "")
    only = prove_documents(spark.createDataFrame([row], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root == leaf(row) and only.verified and only.proof_sha256 == digest()
    assert [r.verified for r in prove_documents(spark.createDataFrame([row] * 40, SCHEMA)).collect()] == [True] * 40
    assert prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0

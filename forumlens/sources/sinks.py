"""Text sinks for job results.

Ordered outputs are written after a global ``orderBy``: Spark range-partitions
the rows, so the part files, read in name order, hold the lines in order, and
no single task has to hold the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_key_values(
    df: DataFrame, path: str, key: str, value: str, mode: str = "error"
) -> None:
    """Write ``key<TAB>value`` lines ordered by ``key``.

    With the default ``mode="error"`` the write fails if ``path`` exists, so an
    earlier result is never overwritten by accident.
    """
    (
        df.orderBy(key)
        .select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
        .write.mode(mode)
        .text(path)
    )


def adjacency_lines(df: DataFrame, node: str = "node", neighbors: str = "neighbors") -> DataFrame:
    """``node<TAB><TAB>a,b,c,`` per row: every neighbour followed by a comma."""
    return df.select(
        F.concat(
            F.col(node).cast("string"),
            F.lit("\t\t"),
            F.array_join(F.col(neighbors).cast("array<string>"), ","),
            F.lit(","),
        ).alias("value")
    )


def write_adjacency(
    df: DataFrame, path: str, num_files: int = 3, mode: str = "error"
) -> None:
    """Write adjacency lists as text, hash-partitioned by node into
    ``num_files`` files, each sorted by node."""
    (
        adjacency_lines(df.repartition(num_files, "node").sortWithinPartitions("node"))
        .write.mode(mode)
        .text(path)
    )


def write_distances(
    df: DataFrame, result_dir: str, source, prefix: str = "result-"
) -> str:
    """Write ``source node dist`` lines ordered by node to
    ``<result_dir>/<prefix><source>``.

    An earlier result is superseded, not deleted: if that folder exists, the
    lines go to ``<prefix><source>.v2``, ``.v3`` and so on, and the returned
    path (the highest version) is the current result.
    """
    from forumlens.sources.tables import exists

    base = f"{result_dir.rstrip('/')}/{prefix}{source}"
    path, version = base, 1
    while exists(df.sparkSession, path):
        version += 1
        path = f"{base}.v{version}"
    (
        df.orderBy("node")
        .select(F.concat_ws(" ", F.col("source").cast("string"), F.col("node").cast("string"),
                            F.col("dist").cast("string")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
    return path

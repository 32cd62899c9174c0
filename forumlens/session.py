"""Session helpers shared by the iterative and streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows of a few numbers each that a task may sort at once.
SORTED_ROWS = 250_000


def dealt_out(df: DataFrame, rows: int, key: str) -> DataFrame:
    """``df`` partitioned by ``key``; with more than SORTED_ROWS ``rows``, parts grow in number instead of in size."""
    parts = rows // SORTED_ROWS + 1
    return df.repartition(parts, key) if parts > 1 else df.repartition(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs write each round there, and streaming jobs keep their state
    and result tables there, so that a lost executor or a restarted job finds
    them again. The setting belongs to the cluster; it is read, never invented.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    path = jdir.get() if jdir.isDefined() else spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running iterative or streaming jobs"
        )
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root.

    Pass the same ``run_id`` again to resume a stopped run.
    """
    return f"{checkpoint_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the checkpoint root and return it reread.

    The copy cuts the lineage and is shared by everything that uses the result,
    so neither a lost executor nor a second reader computes it again.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read the input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

"""Keyed tables on plain Parquet folders.

A table is a folder of numbered versions, ``<table>/v=00000001`` and so on.
A new version is written in full next to the old one, and it counts as
published once Spark has committed it (its ``_SUCCESS`` marker exists), so a
reader never sees a half-written table and a failed write leaves the previous
version in place. An append-only table is a folder of committed batches,
``<table>/batch=<id>``; writing a batch whose folder is already committed does
nothing, which makes a retried append idempotent.

Nothing is ever overwritten or deleted: if a folder about to be written
already exists (say, the remains of a write that crashed in an earlier run),
the new write goes to a fresh sibling ``<name>.retry-<random>`` and readers pick
whichever variant is committed.

File-system calls go through Hadoop's FileSystem API, so the same code works
on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="
BATCH_PREFIX = "batch="
# What a retried write adds to the name of its folder.
_RETRY = re.compile(r"\.retry-[0-9a-f]{12}$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of committed sub-folders starting with ``prefix``, one per logical
    name (the part before any ``.retry-<random>`` suffix), sorted."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = {}
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.setdefault(_RETRY.sub("", name), name)
    return [names[k] for k in sorted(names)]


def number_of(name: str, prefix: str) -> int:
    """The number in a ``<prefix><digits>[.retry-<random>]`` folder name."""
    return int(_RETRY.sub("", name)[len(prefix):])


def committed_variant(spark: SparkSession, path: str) -> str | None:
    """``path`` or a ``path.retry-<random>`` sibling holding a completed write, if any."""
    fs, jpath, jvm = _fs(spark, path)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS")):
        return path.rstrip("/")
    parent, name = path.rstrip("/").rsplit("/", 1)
    for child in committed_children(spark, parent, name):
        if _RETRY.sub("", child) == name:
            return f"{parent}/{child}"
    return None


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (or a retry sibling of it) holds a completed Spark write."""
    return committed_variant(spark, path) is not None


def write_new(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, or at a fresh sibling if ``path``
    already exists; never replaces anything. Returns the path written."""
    target = path if not exists(df.sparkSession, path) else f"{path}.retry-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest published version of ``table``, or None."""
    versions = committed_children(spark, table, VERSION_PREFIX)
    return f"{table.rstrip('/')}/{versions[-1]}" if versions else None


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The newest published version of ``table``; None when it has none yet."""
    path = latest_version(spark, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def write_version(df: DataFrame, table: str, key: str) -> str:
    """Publish ``df`` as the next version of ``table``, range-partitioned and
    sorted by ``key`` so the files hold the table in key order."""
    spark = df.sparkSession
    versions = committed_children(spark, table, VERSION_PREFIX)
    number = number_of(versions[-1], VERSION_PREFIX) + 1 if versions else 1
    path = f"{table.rstrip('/')}/{VERSION_PREFIX}{number:08d}"
    return write_new(df.repartitionByRange(key).sortWithinPartitions(key), path)


def upsert(new: DataFrame, old: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``new`` plus the rows of ``old`` whose key ``new`` lacks.

    Matching keys are replaced; nothing is deleted.
    """
    if old is None:
        return new
    return old.join(new.select(key), key, "left_anti").unionByName(new)


def append_batch(df: DataFrame, table: str, batch_id: str) -> bool:
    """Write ``df`` as batch ``batch_id`` of an append-only table.

    Returns False (and writes nothing) if that batch is already committed.
    """
    spark = df.sparkSession
    path = f"{table.rstrip('/')}/{BATCH_PREFIX}{batch_id}"
    if is_committed(spark, path):
        return False
    write_new(df, path)
    return True


def content_id(df: DataFrame) -> str:
    """A name for the rows of ``df``, the same whatever their order."""
    total = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
    rows, value = df.agg(F.count("*"), F.coalesce(total, F.lit(0))).first()
    return f"{rows}_{value}"


def read_batch(spark: SparkSession, table: str, batch_id: str) -> DataFrame:
    """One committed batch of an append-only table."""
    return spark.read.parquet(committed_variant(spark, f"{table.rstrip('/')}/{BATCH_PREFIX}{batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: str | StructType) -> DataFrame:
    """All committed batches of an append-only table (empty if none)."""
    batches = committed_children(spark, table, BATCH_PREFIX)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table.rstrip('/')}/{b}" for b in batches])


def version_path(table: str, number: int) -> str:
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{number:08d}"


def read_version_at_most(spark: SparkSession, table: str, number: int, schema: str) -> DataFrame | None:
    """The newest published version of ``table`` numbered ``number`` or lower."""
    versions = [v for v in committed_children(spark, table, VERSION_PREFIX) if number_of(v, VERSION_PREFIX) <= number]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{versions[-1]}")


def write_version_at(df: DataFrame, table: str, number: int, key: str) -> bool:
    """Publish ``df`` as version ``number`` of ``table`` unless that version is
    already committed (a replayed micro-batch writes nothing twice)."""
    path = version_path(table, number)
    if is_committed(df.sparkSession, path):
        return False
    write_new(df.repartitionByRange(key).sortWithinPartitions(key), path)
    return True

"""Mixing sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson draw says, whose mean is the
target repetition rate of its source. The draws come from hashes, so a rerun or
a recomputed partition gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.session import read_table, stage

#: Larger means are drawn as sums of draws with means up to this.
_LARGEST_MEAN = 32.0


def _uniform(*of: Column) -> Column:
    """A number in (0, 1) from the hash of its arguments."""
    return (F.shiftrightunsigned(F.xxhash64(*of), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... until they reach 1 in double precision."""
    steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int"))
    start = F.exp(-mean)
    return F.aggregate(
        steps,
        F.struct(start.alias("p"), F.array(start).alias("cdf")),
        lambda a, k: F.struct(
            (a["p"] * mean / k).alias("p"),
            F.concat(a["cdf"], F.array(F.element_at(a["cdf"], -1) + a["p"] * mean / k)).alias("cdf"),
        ),
        lambda a: a["cdf"],
    )


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, exponent: float, size: float) -> DataFrame:
    """``source, rate`` that bring each source's share of the text to its weight."""
    masses = stage(
        docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("mass")), "mixing-sources"
    )
    if weights is None:
        weighted = masses.withColumn("weight", F.pow("mass", F.lit(exponent)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()) or [(None, 0.0)], "name string, weight double")
        weighted = masses.join(given, masses["source"].eqNullSafe(given["name"]), "left").drop("name").fillna(0.0, ["weight"])
    total, weight = weighted.agg(F.sum("mass"), F.sum(F.expr("if(mass > 0, weight, 0)"))).first()
    rate = F.when(F.col("mass") > 0, F.lit(size * (total or 0.0) / (weight or 1.0)) * F.col("weight") / F.col("mass"))
    return weighted.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, size: float = 1.0, seed: int = 17
) -> DataFrame:
    """A shuffled mixture of ``docs (doc_id, text, source, ...)`` with a ``copy`` number from 1.

    ``weights`` gives each source's share of the mixture's characters; sources
    it leaves out get none. Without it, shares follow each source's size to the
    power ``exponent``, which lifts small sources. ``size`` is the mixture's
    expected size relative to the input. A null source is a source of its own,
    and sources without any text are left out. Rows alike in ``doc_id`` and
    ``text`` are repeated alike. Other columns stay, but for an earlier ``copy``.
    """
    rates = repetition_rates(docs, weights, exponent, size)
    parts = F.greatest(F.ceil(F.col("rate") / _LARGEST_MEAN), F.lit(1)).cast("int")
    # The rates are as many as the sources: Spark broadcasts the file they are in if it is small.
    tables = stage(
        rates.where("rate > 0").withColumn("parts", parts).withColumn("cdf", _distribution(F.col("rate") / F.col("parts"))),
        "mixing-rates",
    ).drop("rate")
    # Input columns travel in one struct, so that their names meet none of those used here.
    rows = docs.drop("copy").select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("hash"))
    drawn = rows.join(tables, F.col("doc.source").eqNullSafe(F.col("source")))
    draws = F.transform(F.sequence(F.lit(1), F.col("parts")), lambda j: _uniform(F.col("hash"), F.lit(seed), j))
    count = F.aggregate(
        draws, F.lit(0), lambda n, u: n + F.aggregate("cdf", F.lit(0), lambda k, c: k + (c < u).cast("int"))
    )
    copies = drawn.withColumn("n", count).where("n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    order = F.xxhash64("hash", F.lit(seed), "copy")
    return copies.withColumn("at", order).repartition("at").sortWithinPartitions("at").select("doc.*", "copy")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """``documents`` as a mixture in which small sources weigh more."""
    return mix_sources(read_table(spark, data_dir, "documents"))

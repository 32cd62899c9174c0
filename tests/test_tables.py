import os

from pyspark.sql import functions as F
from forumlens.plans import votes as vote_plans
from forumlens.plans import streams
from forumlens.functions import parse
from forumlens.sources import tables


def test_versions_upsert_and_leftovers(spark, scratch):
    table = f"{scratch}/t"
    v1 = spark.createDataFrame([("b", 1), ("a", 2)], "k string, v int")
    tables.write_version(v1, table, "k")
    # A folder left behind by a crashed write (no _SUCCESS) is kept and skipped.
    os.makedirs(f"{table}/v=00000002")
    with open(f"{table}/v=00000002/part-leftover", "w") as f:
        f.write("partial")
    merged = tables.upsert(spark.createDataFrame([("a", 9), ("c", 3)], "k string, v int"),
                           tables.read_table(spark, table), "k")
    path = tables.write_version(merged, table, "k")
    assert path.startswith(f"{table}/v=00000002.")
    assert os.path.exists(f"{table}/v=00000002/part-leftover")
    got = [tuple(r) for r in tables.read_table(spark, table).collect()]
    assert got == [("a", 9), ("b", 1), ("c", 3)]


def test_append_batch_is_idempotent(spark, scratch):
    table = f"{scratch}/log"
    df = spark.createDataFrame([(1,)], "x int")
    assert tables.append_batch(df, table, "b1") is True
    assert tables.append_batch(df, table, "b1") is False
    assert tables.read_batches(spark, table, "x int").count() == 1


def test_batch_names_with_dots_are_kept_apart(spark, scratch):
    for day in ("2024", "2024.01.05", "2024.01.06"):
        assert tables.append_batch(spark.range(3), f"{scratch}/t", day)
        assert not tables.append_batch(spark.range(3), f"{scratch}/t", day)
    assert tables.read_batches(spark, f"{scratch}/t", "id bigint").count() == 9


def test_content_names_a_batch_whatever_the_order(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "line_no bigint, line string")
    assert tables.content_id(a) == tables.content_id(a.orderBy("line_no", ascending=False))
    assert tables.content_id(a) != tables.content_id(a.where("line_no = 1"))


def test_streams_read_tables_stored_as_folders(spark, scratch, data_root):
    votes = spark.read.parquet(f"{data_root}/sf0.001/votes.parquet")
    votes.repartition(3).write.parquet(f"{scratch}/data/votes.parquet")
    got = streams.favorite_posts_stream(spark, f"{scratch}/data")
    posts = vote_plans.favorite_posts(spark, f"{scratch}/data").collect()
    assert posts and {r[0] for r in got.collect()} == {r[0] for r in posts}


def test_a_final_line_break_makes_a_number_invalid(spark):
    rows = spark.createDataFrame([("3\n",), ("3\r",), ("3",)], "x string").select(
        parse.int32_or_null(F.col("x")), parse.finite_double_or_null(F.col("x")), parse.plain_id_or_null(F.col("x"))
    )
    assert [tuple(r) for r in rows.collect()] == [(None,) * 3, (None,) * 3, (3, 3.0, 3)]

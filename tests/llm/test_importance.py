"""Importance resampling against a plain-Python version, on rows made up here."""

import hashlib
import math
import random
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from forumlens.llm.importance import resample, threshold
from forumlens.llm.ranks import number_rows

SCHEMA = "doc_id bigint, text string, score bigint, bucket string, rank int"


def made_up(seed, n, words="alpha Beta GAMMA delta1 élan 漢字 x".split()):
    rng = random.Random(seed)
    return rng.choice(["", "--", "\n"]) + "".join(rng.choice(words) + rng.choice([" ", "-", "_\t"]) for _ in range(n))


def plain_version(docs, target, percent, longest, buckets=10000):
    def features(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        return len(w), [crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    counts = [[0] * buckets, [0] * buckets]
    for side, texts in enumerate(([t for _, t in docs], target)):
        for text in texts:
            for b in features(text)[1]:
                counts[side][b] += 1
    corpus, wanted = (sum(c) + buckets for c in counts)
    out = []
    for doc_id, text in docs:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((counts[1][b] + 1) * corpus / ((counts[0][b] + 1) * wanted))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    long_enough = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for k, r in enumerate(long_enough[: percent * len(long_enough) // 100]):
        r[4] = k + 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_plain_version(spark, longest):
    docs = [(i, made_up(i, i % 60)) for i in range(150)] + [(500, None), (501, "x " * 5000), (502, "?!")]
    target = [made_up(1000 + i, 30, ["gamma", "x", "new"]) for i in range(5)] + [None, ""]
    df = spark.createDataFrame([(i, t, 7, "b", 3) for i, t in docs], SCHEMA).repartition(5)
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest)
    assert sorted(map(tuple, got.collect())) == plain_version(docs, target, 30, longest)


def test_ties_repeated_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    text = "word " * 30
    # The first four rows are alike; only as many as wanted are drawn.
    df = spark.createDataFrame([(5, text, 0, "", 0)] * 4 + [(None, text, 0, "", 0)] * 2 + [(None, None, 0, "", 0)], SCHEMA)
    got = resample(df, none, percent=50).collect()
    assert len(got) == 7 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert resample(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_threshold(spark):
    values = [-(1 << 63), -5, -5, 0, 3, 3, 3, 9, (1 << 63) - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    for wanted in range(1, len(values) + 1):
        assert threshold(rows, "v", wanted) == sorted(values, reverse=True)[wanted - 1]


def test_numbers_within_groups(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "b", "b"]), rng.randrange(10**6)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(7)
    got = number_rows(df, [F.desc("v")], within="g").collect()
    assert len(got) == len(rows)
    for g in (None, "a", "b"):
        mine = sorted((r for r in got if r.g == g), key=lambda r: r.place)
        assert [r.place for r in mine] == list(range(len(mine)))
        assert [r.v for r in mine] == sorted((v for h, v in rows if h == g), reverse=True)

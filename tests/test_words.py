import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forumlens.operators import words
from forumlens.plans import words as word_jobs
from forumlens.sources.sinks import write_key_values
from tests import brute

# Hand-written sample lines covering the tokenizer edge cases.
SAMPLE = ["Apple ant, BEE-bear", "don't 9lives a1", "cat\\dog Élan", "", "x+y @home"]


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def _means(pairs):
    acc = defaultdict(lambda: [0, 0])
    for letter, length in pairs:
        acc[letter][0] += length
        acc[letter][1] += 1
    return {k: s / n for k, (s, n) in acc.items()}


def test_ascii_sample(spark):
    got = {r.letter: r.avg_length for r in words.avg_word_length_ascii(_lines(spark, SAMPLE)).collect()}
    assert got == pytest.approx({"a": 10 / 3, "b": 3.5, "c": 3.0, "d": 3.0, "t": 1.0, "x": 3.0})


def test_unicode_sample(spark):
    got = {r.letter: r.avg_length for r in words.avg_word_length_unicode(_lines(spark, SAMPLE)).collect()}
    assert got == pytest.approx({"a": 10 / 3, "b": 3.5, "c": 7.0, "d": 3.0, "t": 1.0, "x": 3.0, "é": 4.0})


def test_dotted_capital_i_and_astral_letters(spark):
    # İ lowers to i + combining dot (two code points); a word over U+FFFF is skipped by the Unicode job.
    texts = ["İstanbul 𝐀bc", "ΟΔΟΣ"]
    a = {r.letter: r.avg_length for r in words.avg_word_length_ascii(_lines(spark, texts)).collect()}
    assert a == {"i": 9.0}
    u = {r.letter: r.avg_length for r in words.avg_word_length_unicode(_lines(spark, texts)).collect()}
    assert u == {"i": 8.0, "ο": 4.0}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_word_jobs_match_brute_force(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    rows = word_jobs.corpus(spark, data_dir).select("doc_id", "value").collect()
    ascii_pairs = [p for r in rows for p in brute.ascii_words(r.value)]
    uni_pairs = [p for r in rows for p in brute.unicode_words(r.value)]

    got = {r.letter: r.avg_length for r in word_jobs.avg_word_length_ascii(spark, data_dir).collect()}
    assert got == pytest.approx(_means(ascii_pairs))
    got = {r.letter: r.avg_length for r in word_jobs.avg_word_length_unicode(spark, data_dir).collect()}
    assert got == pytest.approx(_means(uni_pairs))

    merged = {r.letter: (r.total, r.n) for r in word_jobs.merge_word_length_totals(spark, data_dir).collect()}
    exp = defaultdict(lambda: [0, 0])
    for letter, length in ascii_pairs:
        exp[letter][0] += length
        exp[letter][1] += 1
    assert merged == {k: tuple(v) for k, v in exp.items()}

    hist = {(r.letter, r.length): r.n for r in word_jobs.word_length_histogram(spark, data_dir).collect()}
    exp_hist = defaultdict(int)
    for p in ascii_pairs:
        exp_hist[p] += 1
    assert hist == dict(exp_hist)

    # Quantiles: the returned value's rank range must cover the target rank within 1%.
    for r in word_jobs.word_length_quantiles(spark, data_dir).collect():
        lengths = sorted(length for letter, length in ascii_pairs if letter == r.letter)
        n = len(lengths)
        for value, q in ((r.median, 0.5), (r.p90, 0.9)):
            lo = lengths.index(value) + 1
            hi = n - lengths[::-1].index(value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n

    approx = {r.letter: r.distinct_words for r in word_jobs.approx_distinct_words_per_letter(spark, data_dir).collect()}
    exact = defaultdict(set)
    for r in rows:
        for tok in brute.ASCII_SPLIT.split(r.value.lower()):
            if tok and "a" <= tok[0] <= "z":
                exact[tok[0]].add(tok)
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - len(v)) <= 0.05 * len(v)


def test_totals_merge_in_any_grouping(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    totals = word_jobs.word_length_totals_by_day(spark, data_dir)
    days = sorted(r.load_day for r in totals.select("load_day").distinct().collect())
    half = days[len(days) // 2]
    first = words.merge_word_length_totals(totals.where(F.col("load_day") < half))
    second = words.merge_word_length_totals(totals.where(F.col("load_day") >= half))
    regrouped = words.merge_word_length_totals(first.unionByName(second).drop("avg_length"))
    direct = word_jobs.avg_word_length_ascii(spark, data_dir)
    a = {r.letter: r.avg_length for r in regrouped.collect()}
    b = {r.letter: r.avg_length for r in direct.collect()}
    assert a == pytest.approx(b)


def test_key_value_output_order_and_no_overwrite(spark, scratch):
    df = words.avg_word_length_ascii(_lines(spark, SAMPLE))
    path = f"{scratch}/out"
    write_key_values(df, path, "letter", "avg_length")
    text = [r.value for r in spark.read.text(path).collect()]
    assert text == sorted(text)
    assert text[0] == "a\t3.3333333333333335"
    with pytest.raises(Exception):
        write_key_values(df, path, "letter", "avg_length")


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_word_counts_match_python_lower(spark, data_root, sf):
    # Python's str.lower applies the full mapping too (İ -> i + dot, word-final Σ -> ς).
    from collections import Counter

    data_dir = f"{data_root}/{sf}"
    rows = word_jobs.corpus(spark, data_dir).select("value").collect()
    exp = Counter(t for r in rows for t in brute.ASCII_SPLIT.split(r.value.lower()) if t)
    got = {r.word: r.n for r in word_jobs.word_counts(spark, data_dir).collect()}
    assert got == dict(exp)


def test_search_index(spark):
    rows = [(1, "The cat, the dog"), (1, "a cat"), (2, "the end"), (3, " ,")]
    index = words.search_index(spark.createDataFrame(rows, "doc_id bigint, value string"))
    got = {(r.word, r.doc_id): (r.tf, r.df, round(r.weight, 9)) for r in index.collect()}
    assert got["the", 1] == (2, 2, round(2 * math.log(3 / 2), 9))
    assert got["cat", 1] == (2, 1, round(2 * math.log(3), 9))
    assert len(got) == 6

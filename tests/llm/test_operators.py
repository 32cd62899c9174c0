"""Corpus operators against brute-force versions, on small rows made up here."""

import itertools
import random
import re
from collections import Counter
from glob import glob

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlens.llm.line_chunks import remove_repeated_chunks
from forumlens.llm.near_duplicates import near_duplicate_components
from forumlens.llm.quality_rules import judge_quality
from forumlens.llm.repeated_bytes import remove_repeated_bytes, suffix_array
from forumlens.llm.source_mixing import mix_sources
from forumlens.llm.tokens import decode_documents, default_tokenizer, encode_documents
from forumlens.llm.tool_calls import link_tool_calls
from forumlens.llm.top_scores import top_scores
from forumlens.llm.toxicity import score_toxicity, train_network
from forumlens.session import checkpoint_root

WORDS = ["".join(p) for p in itertools.product("bdkmst", "aeiou", "lnr", "ae")]
# A column with a name that the operators use themselves, and one they do not know.
SCHEMA = "doc_id bigint, text string, source string, score double, place string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))


def odd_texts():
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    passage = prose(2, 70)
    return [None, "", " \n\t", "one two", base, base, near, prose(3, 40) + " " + passage, prose(4, 50) + " " + passage,
            "a b c d e f g h " * 30, "é漢🙂 don't  x\n\n<|endoftext|> 'll", prose(5, 3000), "#" * 50]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a" if i % 3 else None, None, "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_statistics(spark, docs, empty):
    labels = spark.createDataFrame([(9, 0), (4, 1), (5, None)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    for i, text in enumerate(odd_texts()):
        w = words_of(text)
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        repeated = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert got[i].base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
    assert got[4].kept and not got[9].kept
    assert judge_quality(empty, labels).count() == 0


def test_quality_rules_find_a_threshold(spark):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(w + "**" for w in prose(i, 60).split()), "", None, "") for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, quality int")
    got = judge_quality(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert all(r.kept == bool(r.doc_id % 2) for r in got)


def test_tokens_equal_the_library_and_decode_to_the_text(docs, empty):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for frequent in (1 << 18, 5):
        encoded = encode_documents(docs, default_tokenizer(), frequent)
        for r in decode_documents(encoded, default_tokenizer()).collect():
            text = odd_texts()[r.doc_id] or ""
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.text == text and r.n_tokens == len(ids)
    assert encode_documents(empty, default_tokenizer()).count() == 0


def test_texts_are_not_shuffled_to_encode_them(docs):
    plan = encode_documents(docs, default_tokenizer(), 5)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_words_with_equal_hashes_keep_their_own_tokens(spark):
    # Made-up words: a Thue-Morse word and its mirror have the same polynomial hash modulo 2^64.
    word = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    texts = [word, word.translate({97: "b", 98: "a"})] * 2
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoded = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1), default_tokenizer())
    for r in encoded.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids


def test_suffix_array():
    rng = random.Random(7)
    for _ in range(200):
        text = bytes(rng.choice(b"aab\0c") for _ in range(rng.randint(1, 50)))
        assert suffix_array(np.frombuffer(text, np.uint8), 60).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_bytes(docs, empty):
    texts = [(t or "").encode() for t in odd_texts()]
    seen = {}
    for i, t in enumerate(texts):
        for k in range(len(t) - 199):
            seen.setdefault(t[k : k + 200], []).append((i, k))
    gone = [set() for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, k in places:
                gone[i].update(range(k, k + 200))
    for r in remove_repeated_bytes(docs).collect():
        kept = bytes(b for k, b in enumerate(texts[r.doc_id]) if k not in gone[r.doc_id])
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(texts[r.doc_id]), len(gone[r.doc_id]), kept)
    assert remove_repeated_bytes(empty).count() == 0


def test_repeated_bytes_around_crowded_anchors(spark):
    # A line shorter than a repeated string stands in other surroundings each time; some of these are repeated too.
    line = prose(50, 30)[:150]
    texts = [prose(100 + i % 25, 60) + line + prose(200 + i % 20, 60) for i in range(40)] + [line * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counts = Counter(t[k : k + 200] for t in texts for k in range(len(t) - 199))
    for r in remove_repeated_bytes(docs, crowd=3).collect():
        t = texts[r.doc_id]
        gone = {j for k in range(len(t) - 199) if counts[t[k : k + 200]] > 1 for j in range(k, k + 200)}
        assert bytes(r.kept).decode() == "".join(c for j, c in enumerate(t) if j not in gone)


def test_repeated_bytes_keep_one_copy_of_texts_to_compare(spark):
    shared = prose(7, 200)
    texts = [shared] * 30 + [prose(8 + i, 40) + shared[:400] + prose(90 + i, 40) for i in range(3)]
    staged = f"{checkpoint_root(spark).removeprefix('file:')}/repeated-contexts/*"
    before = set(glob(staged))
    rows = remove_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert all(r.n_removed == r.n_bytes for r in rows if r.doc_id < 30)
    assert all(400 <= r.n_removed < 410 for r in rows if r.doc_id >= 30)
    # The copies have some ten anchors each; only texts around the ends of the shared part differ.
    assert sum(spark.read.parquet(path).count() for path in set(glob(staged)) - before) < 30


def test_near_duplicates(docs, empty):
    sets = {}
    for i, t in enumerate(odd_texts()):
        w = words_of(t)
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_components(docs, 3, 85).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert near_duplicate_components(empty).count() == 0


def test_repeated_line_chunks_lose_all_but_the_first_copy(spark, docs, empty):
    got = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    texts = odd_texts()
    assert set(got) == set(range(len(texts))) and got[4].text == texts[4] and got[0].text is None
    assert got[5].n_removed_lines > 0
    for i, r in got.items():
        if not r.n_removed_lines:
            assert r.text == texts[i]
    assert remove_repeated_chunks(empty).count() == 0


def test_short_repeated_passages_of_lines_are_removed(spark):
    own = iter(f"own line {i}" for i in range(10_000))
    rows, expected = [], {}
    for k in range(40):
        passage = [f"passage {k} line {j}" for j in range(2 + k % 4)]
        for copy in range(2):
            before, after = ([next(own) for _ in range(1 + (k + 3 * copy) % 5)] for _ in range(2))
            # A single repeated line stays.
            after.append("common")
            rows.append((2 * k + copy, "\n".join([*before, *passage, *after])))
            expected[2 * k + copy] = "\n".join([*before, *([] if copy else passage), *after])
    rows += [(1000, "x\nx\nx\nx"), (1001, "y\nx\nx\nz")]
    expected |= {1000: "x\nx", 1001: "y\nz"}
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in got} == expected
    before = dict(rows)
    assert all(r.n_removed_lines == before[r.doc_id].count("\n") - r.text.count("\n") for r in got)


def test_mixture_reaches_its_weights(spark, empty):
    rows = [(i, "x" * 10, "big" if i % 10 else "small", None, "") for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.5})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 500 and abs(counts["small"] - 10_000) < 500
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(map(tuple, mix_sources(docs, {"big": 0.5, "small": 0.5}).collect()), key=repr)
    assert mix_sources(empty).count() == 0


def test_top_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-30, 30, (400, 8))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [None] * 8), (7, vectors[7].tolist())]
    got = top_scores(spark.createDataFrame(rows, "vec_id bigint, v array<bigint>"), F.col("vec_id") % 20 == 0, 5)
    expected = set()
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == expected


def test_toxicity_on_held_out_texts(spark, docs):
    # Invented words stand for toxic ones; "zork" is a stem with changing endings.
    def text(i):
        w = prose(i, 80).split()
        return " ".join(w[:40] + (["zork" + w[0], "grubnik", "zork" + w[1]] if i % 2 else []) + w[40:])

    network = train_network([text(i) for i in range(300)], np.arange(300) % 2)
    rows = spark.createDataFrame([(i, text(i)) for i in range(1000, 1200)], "doc_id bigint, text string")
    right = [(r.score >= 0.7) == bool(r.doc_id % 2) for r in score_toxicity(rows, network).collect()]
    assert np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, network).collect())


def test_tool_calls(spark):
    # Made-up calls: a chain given backwards, a cycle, a broken argument and a result without a call.
    calls = [(1, "c", "b", "add", '{"b": 1, "a": 2}'), (1, "b", "a", "add", '{"a": "x"}'), (1, "a", None, "add", "{"),
             (2, "p", "q", "add", '{"a": 1}'), (2, "q", "p", "none", "{}"), (None, "z", None, "add", "{}")]
    results = [(1, "c", "3"), (1, "c", "3"), (3, "a", "lost")]
    schema = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv_id bigint, call_id string, parent_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id bigint, call_id string, result string"), schema,
    ).collect()
    assert {(r.conv_id, r.call_id): (r.depth, r.n_results, r.error) for r in got} == {
        (1, "a"): (0, 0, "arguments: not JSON"), (1, "b"): (1, 0, "arguments.a: not of type integer"), (1, "c"): (2, 2, None),
        (2, "p"): (None, 0, None), (2, "q"): (None, 0, "unknown tool"), (3, "a"): (None, 1, "no call"),
    }
    assert [r.record for r in got if r.call_id == "c"] == ['{"arguments":{"a":2,"b":1},"id":"c","name":"add","result":"3"}']

"""Near duplicates among quotes, edits and chains of edits, against all pairs; texts are made up here."""

import itertools
import random

from forumlens.llm.near_duplicates import near_duplicate_components, without_near_duplicates

WORDS = ["".join(p) for p in itertools.product("bdkmst", "aeiou", "lnr", "ae")]


def made_up_texts():
    rng = random.Random(21)

    def words(n):
        return [rng.choice(WORDS) for _ in range(n)]

    quote, texts = words(90), []
    # Many documents quote one long passage and are otherwise unlike each other; some have edited copies.
    for k in range(60):
        own = words(rng.randrange(10, 60))
        texts.append(own + quote)
        if k % 6 == 0:
            texts += [own[:-2] + ["edit"] + quote[: 88 - j] for j in range(3)]
    # A chain: each text changes more words of the one before, so the ends are unlike.
    chain = words(150)
    for _ in range(12):
        texts.append(list(chain))
        at = rng.randrange(140)
        chain[at : at + 3] = words(3)
    rng.shuffle(texts)
    return [" ".join(t) for t in texts]


def components(texts, size, percent):
    sets = [{tuple(t.split()[k : k + size]) for k in range(len(t.split()) - size + 1)} for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return label


def test_equals_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    for size, percent in ((3, 85), (5, 80)):
        want = components(texts, size, percent)
        assert 2 < len(set(want)) < len(texts)
        got = {r.doc_id: r.component_id for r in near_duplicate_components(docs, size, percent).collect()}
        assert got == dict(enumerate(want))
    kept = {r.doc_id for r in without_near_duplicates(docs).collect()}
    assert kept == set(want)

"""Licence scan against a plain-Python search for phrases, on texts made up here."""

import random
import re

from forumlens.llm.licenses import NOTICES, PHRASES, find_licenses

SCHEMA = "doc_id bigint, text string, label string, row int, hash string"


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def places(text):
    words = words_of(text)
    return [(i, label) for label, phrase in PHRASES.items() for i in range(len(words))
            if words[i : i + len(words_of(phrase))] == words_of(phrase)]


def scan(spark, texts):
    return {r.doc_id: r for r in find_licenses(spark.createDataFrame([(i, t, "l", 1, "h") for i, t in enumerate(texts)], SCHEMA)).collect()}


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)
    pieces = ["under the", "MIT", "license", "Apache", "License,", "version 2", "cc", "BY", "nc", "CC-BY-NC", "é", "by", "2.0", "cc by"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", " -- ", "cc by", "cc by nc", "CC BY-NC " * 3000, "İunder the mit license", "under the \N{KELVIN SIGN}mit license"]
    got = scan(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found, r = places(text), got[i]
        starts = [p for p, _ in found]
        assert (r.n_words, r.n_base) == (len(words_of(text)), len(found))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert bool(r.labels) == (r.score > 0)


def test_notices_with_changes(spark):
    notices = [text for _, text in NOTICES]
    got = scan(spark, ["Some text. " + text + ", and more." for text in notices])
    assert [got[i].labels for i in range(len(notices))] == [label for label, _ in NOTICES]
    # A word is added to, and one left out of, the long notice of the first entry.
    mit = notices[0].replace("free of charge", "entirely free of charge").replace("associated documentation", "documentation")
    half = " ".join(notices[0].split()[:12])
    scattered = " filler words between ".join(" ".join(notices[0].split()[i : i + 3]) for i in range(0, 30, 3))
    got = scan(spark, [mit, half, scattered])
    assert (got[0].labels, got[1].labels, got[2].labels) == ("mit", "", "") and 0.7 < got[0].score < 1


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "cc by nc", "", 0, "")] * 3 + [(None, "cc by nc", "", 0, "")], SCHEMA)
    assert [r.n_base for r in find_licenses(df).collect()] == [1] * 4
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0

"""Licence notices in texts, found by votes for diagonals.

Every run of three words is looked up among those of known notices. A match at
word ``i`` of the text and word ``j`` of the notice votes for diagonal ``i - j``:
an unchanged notice puts all its votes on one diagonal, and a word that was added
or left out moves the rest to a neighbouring one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.session import read_table

#: Phrases that name a licence by themselves when their words stand side by side.
PHRASES = {"mit": "under the MIT license", "apache-2": "Apache License, Version 2", "cc-by-nc": "CC BY-NC"}

#: Sentences of well-known licences and notices; a text may change or drop a few words.
#: Those that differ in one word from each other are short, so that this word decides.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
            " following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("lgpl-3", "Lesser General Public License, version 3"),
    ("agpl-3", "Affero General Public License, version 3"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Diagonals at most so far apart belong to one copy of a notice.
_SHIFT = 3


def _words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of anything beyond ASCII, with A-Z in lower case."""
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: Column) -> Column:
    """The three words from every place; the last two places lack some."""
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"), F.slice(words, F.lit(3), F.size(words)).alias("c"))


def _known_runs(spark: SparkSession) -> DataFrame:
    """Runs of three words of all phrases and notices: ``hash, run, notice, label, exact, at, runs``."""
    texts = [(label, text, True) for label, text in PHRASES.items()] + [(label, text, False) for label, text in NOTICES]
    rows = F.array(*(
        F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(exact).alias("exact"))
        for i, (label, text, exact) in enumerate(texts)
    ))
    split = spark.range(1).select(F.inline(rows)).withColumn("words", _words(F.col("text")))
    return (
        split.select("notice", "label", "exact", (F.size("words") - 2).alias("runs"), F.posexplode(_runs(F.col("words"))).alias("at", "run"))
        .where("at < runs")
        .withColumn("hash", F.xxhash64("run"))
    )


def find_licenses(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """Licences named or quoted in every row of ``docs (doc_id, text)``.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for
    the places where the words of a phrase stand side by side; ``labels``, which
    adds the notices of which at least ``share`` of the word runs occur close
    together; and ``score``, the largest such share in the text (0 if no licence
    was found). Labels are sorted and joined by commas. A null text counts as an
    empty one, and repeated rows stay rows of their own. Other columns are ignored.
    """
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words"))
    places = words.select(
        "row", "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.posexplode_outer(_runs(F.col("words"))).alias("at", "run"),
    ).withColumn("hash", F.xxhash64("run"))
    # A few hundred rows, however large the corpus is.
    known = F.broadcast(_known_runs(docs.sparkSession).select(
        "hash", F.col("run").alias("known_run"), "notice", "label", "exact", "runs", F.col("at").alias("notice_at")
    ))
    # The first place of a text stays even without a match, so that every text has a row.
    votes = places.join(known, "hash", "left").where("notice is not null or at is null or at = 0").withColumn(
        "notice", F.when(F.col("run") == F.col("known_run"), F.col("notice"))
    )
    text = ["row", "doc_id", "n_words"]
    diagonals = votes.groupBy(*text, "notice", "label", "exact", "runs", (F.col("at") - F.col("notice_at")).alias("diagonal")).agg(
        F.collect_set("notice_at").alias("seen"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    # Phrases must match on one diagonal, notices may go on on the next one.
    by_notice = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_notice) > _SHIFT), F.lit(True))
    copies = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(by_notice))
        .groupBy(*text, "notice", "label", "exact", "runs", "copy")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("n"),
            F.min("first").alias("first"), F.max("last").alias("last"), F.min("diagonal").cast("bigint").alias("start"),
        )
        # Runs that lie scattered over more than the notice's length are no copy of it.
        .withColumn("share", F.col("n") / F.greatest("runs", F.col("last") - F.col("first") + 1))
    )
    found = F.col("notice").isNotNull() & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(share))
    phrase = found & F.col("exact")

    def joined(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return copies.groupBy(*text).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        joined(phrase).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licences named or quoted in ``documents``."""
    return find_licenses(read_table(spark, data_dir, "documents"))

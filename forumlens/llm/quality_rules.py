"""Quality rules learned as a decision list and applied as conditional expressions.

A rule is a conjunction of thresholds on text statistics. Rules are found one
after another: each grows by the condition that gains most on the labelled
documents that no earlier rule covers, is pruned on held-back labels, and then
takes its documents out. Only counts per statistic and threshold reach the
driver, never documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.session import read_table, stage

_SPACE = " \t\n\x0b\f\r"
_SPLIT = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Statistics that rules may test, each a share between documents of any length.
FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
}
#: Thresholds tried per statistic.
BINS = 24


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or, with ``above`` false, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _count(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text holds."""
    left = text
    for c in characters:
        left = F.replace(left, F.lit(c), F.lit(""))
    return (F.length(text) - F.length(left)).cast("bigint")


def _repeated_words() -> Column:
    """Words inside the windows of ``_windows`` whose hash occurs more than once."""
    # Sorting puts equal windows side by side; each word counts once, however many windows cover it.
    size = F.size("_sorted")
    neighbours = F.zip_with(
        F.slice("_sorted", F.lit(1), size - 1),
        F.slice("_sorted", F.lit(2), size - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(neighbours, lambda p: p.isNotNull()))))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
    )["n"]
    return F.when(size > 1, covered).otherwise(F.lit(0).cast("bigint"))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and counts over the whole text of every row of ``docs (doc_id, text)``.

    Words are runs of anything but space and U+0009 to U+000D. A null text
    counts as an empty one. ``row_key`` is a hash of both columns. Other columns
    are ignored.
    """
    spaces = F.lit(_SPACE)
    split = (
        docs.select("doc_id", row_key(), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("_trimmed", F.btrim("text", spaces))
        .withColumn("_words", F.when(F.col("_trimmed") != "", F.split("_trimmed", _SPLIT)).otherwise(F.array().cast("array<string>")))
        .withColumn("_lines", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, spaces) != ""))
    )
    counted = split.select(
        "doc_id",
        "row_key",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        _count(F.col("text"), "!?").alias("n_marks"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("bigint").alias("n_capitals"),
        F.size(F.array_distinct("_words")).cast("bigint").alias("n_distinct_words"),
        F.when(
            F.size("_words") >= WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("_words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))),
        ).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return (
        counted.withColumn("_sorted", F.when(repeats, ordered).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
        .withColumn("n_repeat_words", _repeated_words())
        .drop("_windows", "_sorted")
    )


def _features(statistics: DataFrame) -> DataFrame:
    """The statistics with a column per feature; an empty text has zeros."""
    return statistics.select("*", *(F.coalesce(F.try_divide(a, b).cast("double"), F.lit(0.0)).alias(n) for n, (a, b) in FEATURES.items()))


def _entropy_gain(p: int, n: int, p0: int, n0: int) -> float:
    """How much a condition that leaves ``p`` bad and ``n`` good rows purifies ``p0`` and ``n0``."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def _tallies(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[str, list[tuple[int, int]]]:
    """Bad and good rows per statistic and bin, from one small aggregate."""
    cells = rows.select("n", "bad", F.explode(F.array(*(
        F.struct(F.lit(f).alias("feature"), F.col(f"b_{f}").alias("bin")) for f in thresholds
    ))).alias("c"))
    out = {f: [(0, 0)] * (len(t) + 1) for f, t in thresholds.items()}
    for r in cells.groupBy("c.feature", "c.bin").agg(F.sum(F.expr("n * bad")).alias("p"), F.sum(F.expr("n * (1 - bad)")).alias("q")).collect():
        out[r["feature"]][r["bin"]] = (r["p"], r["q"])
    return out


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    best, gain = None, 0.0
    for feature, bins in _tallies(rows, thresholds).items():
        p0, n0 = (sum(x) for x in zip(*bins, strict=True))
        p = n = 0
        for threshold, (dp, dn) in zip(thresholds[feature], bins, strict=False):
            p, n = p + dp, n + dn
            for above, a, b in ((False, p, n), (True, p0 - p, n0 - n)):
                if (g := _entropy_gain(a, b, p0, n0)) > gain:
                    best, gain = (Condition(feature, above, threshold), a, b), g
    return best


def _holds(rule: Rule, thresholds: dict[str, list[float]]) -> Column:
    """The rule as a test of binned statistics."""
    test = F.lit(True)
    for c in rule:
        at = F.col(f"b_{c.feature}")
        k = thresholds[c.feature].index(c.threshold)
        test = test & ((at > k) if c.above else (at <= k))
    return test


def _pruned(rule: Rule, held_back: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Rule, float, int]:
    """The shortest start of ``rule`` that is worth most on held-back rows, its precision there and its bad rows."""
    starts = [rule[: k + 1] for k in range(len(rule))]
    sums = held_back.agg(*(
        F.coalesce(F.sum(F.when(_holds(s, thresholds), F.expr(f"n * {w}"))), F.lit(0)) for s in starts for w in ("bad", "(1 - bad)")
    )).first()
    scored = [(starts[k], sums[2 * k], sums[2 * k + 1]) for k in range(len(starts))]
    start, p, n = max(scored, key=lambda s: ((s[1] - s[2]) / max(1, s[1] + s[2]), s[1], -len(s[0])))
    return start, p / max(1, p + n), p


def learn_rules(labelled: DataFrame, precision: float = 0.9, max_conditions: int = 4) -> list[Rule]:
    """Ordered rules that recognise the rows with ``bad`` = 1 of ``labelled``.

    ``labelled`` has ``doc_id``, the statistics and ``bad``. A rule is accepted
    while at least ``precision`` of what it covers among held-back rows (a third,
    by hash) is bad. Without labelled bad rows there are no rules.
    """
    features = _features(labelled).where("bad is not null")
    cuts = features.agg(*(F.percentile_approx(f, [k / BINS for k in range(1, BINS)], 10000).alias(f) for f in FEATURES)).first()
    thresholds = {f: sorted(set(cuts[f] or [])) for f in FEATURES}
    thresholds = {f: t for f, t in thresholds.items() if t}
    if not thresholds:
        return []
    binned = features.select(
        F.col("bad").cast("bigint").alias("bad"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back"),
        *(sum((F.col(f) > t).cast("int") for t in bounds).alias(f"b_{f}") for f, bounds in thresholds.items()),
    )
    rows = stage(binned.groupBy(*binned.columns).agg(F.count("*").alias("n")), "quality-bins")
    rules: list[Rule] = []
    while True:
        growing, rule = rows.where("not held_back"), ()
        while len(rule) < max_conditions and (found := _best_condition(growing.where(_holds(rule, thresholds)), thresholds)):
            rule += (found[0],)
            if not found[2]:
                break
        if not rule:
            return rules
        rule, share, covered = _pruned(rule, rows.where("held_back"), thresholds)
        if share < precision or not covered:
            return rules
        rules.append(rule)
        rows = rows.where(~_holds(rule, thresholds))


def verdict(rules: list[Rule]) -> Column:
    """False for rows that a rule covers: an ordered ``CASE WHEN`` over the statistics."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        out = out.when(test, False)
    return out.otherwise(True)


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    statistics = stage(text_statistics(docs), "quality-statistics")
    marks = labels.where("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    rules = learn_rules(statistics.join(marks, "doc_id"))
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return _features(statistics).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs (doc_id, text)``.

    ``labels (doc_id, quality)`` marks some documents as good (1) or bad (0);
    null labels are ignored. ``base_failed`` is true for texts under 20 words
    or with over 30 in 100 words in repeated eight-word windows; ``kept`` is
    false for those and for what the learned rules reject.
    """
    return _judged(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    rejected = stage(_judged(docs, labels).where("not kept").select("row_key"), "quality-rejected")
    return docs.join(rejected, F.xxhash64(docs["doc_id"], docs["text"]) == rejected["row_key"], "left_anti")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality verdicts for ``documents``, learned from ``labels``."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

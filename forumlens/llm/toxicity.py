"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word's input is the sum of a vector for
the word and scaled vectors for its character 4-grams, so that unseen
compounds of known stems are recognised. A document scores as high as its most
toxic window; overlapping windows cover the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.arrays import _LOWER, mix, ragged_index, span_hashes, utf8, word_spans
from forumlens.session import read_table

WINDOW, STRIDE = 32, 24
INPUT, HIDDEN = 16, 8
_GRAMS = 1 << 17
#: Words in fewer training documents have no vector of their own.
_SUPPORT = 5
#: Labelled documents of each class that the network is fitted on, at most.
TRAINING_DOCUMENTS = 1200
#: Toxic texts needed to calibrate on texts of their own.
_CALIBRATION = 25
_STEP, _BATCH = 0.02, 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def _sum_by(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the rows of each."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(rows[order], first)


class Windows:
    """Texts as overlapping windows of numbered distinct words; number 0 is padding."""

    def __init__(self, texts: list[str | None]):
        data = [_LOWER[utf8(t)] for t in texts]
        # A blank between the texts keeps their words apart.
        flat = np.concatenate([np.append(d, np.uint8(32)) for d in data]) if data else np.zeros(0, np.uint8)
        start, end = word_spans(flat)
        hashes, first, number = np.unique(span_hashes(flat, start, end), return_index=True, return_inverse=True)
        self.words = hashes
        self.grams, self.gram_counts = self._grams(flat, start[first], end[first])
        bounds = np.cumsum([0, *(len(d) + 1 for d in data)])
        sizes = np.diff(np.searchsorted(start, bounds))
        per_text = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
        self.text = np.repeat(np.arange(len(texts)), per_text)
        offset = (np.arange(len(self.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
        place = offset[:, None] + np.arange(WINDOW)
        inside = place < sizes[self.text][:, None]
        before = np.repeat(np.cumsum(sizes) - sizes, per_text)[:, None]
        numbers = np.append(number + 1, 0)
        self.index = np.where(inside, numbers[np.where(inside, place + before, -1)], 0)

    @staticmethod
    def _grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashed 4-grams of the marked words, and how many each has."""
        size = end - start
        padded = np.full(int(size.sum()) + 3 * len(size) + 3, ord(" "), np.uint64)
        padded[ragged_index(np.cumsum(size + 3) - size - 2, size)] = data[ragged_index(start, size)]
        counts = size + 0
        at = ragged_index(np.cumsum(size + 3) - size - 3, counts)
        key = padded[at]
        for k in range(1, 4):
            key = key * np.uint64(256) + padded[at + k]
        return (mix(key) % np.uint64(_GRAMS)).astype(np.int64), counts


    def subset(self, rows: np.ndarray) -> Windows:
        """Only the given windows, with the words in them."""
        out = object.__new__(Windows)
        used, at = np.unique(np.append(self.index[rows].ravel(), 0), return_inverse=True)
        out.index, used = at[:-1].reshape(len(rows), WINDOW), used[1:] - 1
        out.text, out.words, out.gram_counts = self.text[rows], self.words[used], self.gram_counts[used]
        out.grams = self.grams[ragged_index((np.cumsum(self.gram_counts) - self.gram_counts)[used], out.gram_counts)]
        return out


class ToxicityNetwork:
    def __init__(self, known: np.ndarray, seed: int = 5):
        """``known``: sorted hashes of the words that get a vector."""
        draw = np.random.default_rng(seed)

        def weights(*shape, scale=None):
            return (draw.standard_normal(shape) * (scale or shape[0] ** -0.5)).astype(np.float32)

        self.known = known
        self.p = {"words": np.zeros((len(known) + 1, INPUT), np.float32), "grams": weights(_GRAMS, INPUT, scale=0.05)}
        for side in "fb":
            self.p |= {f"in_{side}": weights(INPUT, 3 * HIDDEN), f"bias_{side}": np.zeros(3 * HIDDEN, np.float32), f"state_{side}": weights(HIDDEN, 3 * HIDDEN)}
        self.p |= {"attend": weights(2 * HIDDEN, HIDDEN), "focus": weights(HIDDEN), "out": weights(2 * HIDDEN), "shift": np.zeros(1, np.float32)}
        self.moments = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.p |= {"slope": 1.0, "offset": 0.0}

    def _rows(self, w: Windows) -> np.ndarray:
        """Where each word's own vector is; the last row, for all other words, stays zero."""
        at = np.searchsorted(self.known, w.words)
        found = np.append(self.known, np.uint64(0))[at] == w.words
        return np.where(found & (at < len(self.known)), at, len(self.known))

    def _inputs(self, w: Windows) -> np.ndarray:
        """A vector per distinct word, after a zero vector for padding."""
        x = np.zeros((len(w.words) + 1, INPUT), np.float32)
        if len(w.words):
            sums = np.add.reduceat(self.p["grams"][w.grams], np.cumsum(w.gram_counts) - w.gram_counts)
            x[1:] = self.p["words"][self._rows(w)] + sums / np.sqrt(w.gram_counts)[:, None]
        return x

    def _run(self, projected: np.ndarray, index: np.ndarray, side: str, kept: list | None) -> np.ndarray:
        """States of one direction, in time order of the text."""
        state = self.p[f"state_{side}"]
        h = np.zeros((len(index), HIDDEN), np.float32)
        out = np.empty((WINDOW, len(index), HIDDEN), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            x, u = projected[index[:, t]], h @ state
            gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = 2 * _sigmoid(2 * (x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])) - 1
            if kept is not None:
                kept.append((t, h, z, r, n, u[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            out[t] = h
        return out

    def _pool(self, states: np.ndarray, index: np.ndarray):
        """Attention over the words of each window."""
        hidden = np.tanh(states @ self.p["attend"])
        weight = hidden @ self.p["focus"]
        weight = np.where(index.T > 0, weight, -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        return hidden, weight, pooled, pooled @ self.p["out"] + self.p["shift"]

    def window_scores(self, w: Windows) -> np.ndarray:
        """Log-odds that each window is toxic."""
        x = self._inputs(w)
        sides = [self._run(x @ self.p[f"in_{s}"] + self.p[f"bias_{s}"], w.index, s, None) for s in "fb"]
        return self._pool(np.concatenate(sides, axis=2), w.index)[3]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a text without words has one empty window."""
        return _sigmoid(self.p["slope"] * self._highest(Windows(texts)) + self.p["offset"])

    def _highest(self, w: Windows) -> np.ndarray:
        """Per text, the highest log-odds of its windows."""
        out = np.full(w.text[-1] + 1 if len(w.text) else 0, -np.inf)
        for rows in np.array_split(np.arange(len(w.text)), 1 + len(w.text) // 4096):
            np.maximum.at(out, w.text[rows], self.window_scores(w if len(rows) == len(w.text) else w.subset(rows)))
        return out

    def calibrate(self, w: Windows, toxic: np.ndarray) -> None:
        """Turn the highest log-odds into a probability by logistic regression.

        The maximum over many windows is high for long texts that are harmless,
        too; the regression on whole documents makes up for that.
        """
        highest = self._highest(w)
        centre, spread = highest.mean(), highest.std() + 1e-6
        x = np.stack([(highest - centre) / spread, np.ones(len(toxic))], axis=1)
        # The small penalty keeps the weights finite where the classes are apart.
        weights, penalty = np.zeros(2), np.diag([0.02, 0.0002])
        for _ in range(30):
            p = _sigmoid(x @ weights)
            gradient = x.T @ (p - toxic) + penalty @ weights
            weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
        slope = max(weights[0], 1e-3) / spread
        self.p["slope"], self.p["offset"] = slope, weights[1] - slope * centre

    def _learn(self, w: Windows, target: np.ndarray, step: float) -> None:
        """One step of gradient descent."""
        g, index, x_of = {}, w.index, self._inputs(w)
        kept = {s: [] for s in "fb"}
        states = np.concatenate([self._run(x_of @ self.p[f"in_{s}"] + self.p[f"bias_{s}"], index, s, kept[s]) for s in "fb"], axis=2)
        hidden, weight, pooled, logit = self._pool(states, index)
        d = ((_sigmoid(logit) - target) / len(target)).astype(np.float32)
        g["out"], g["shift"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * self.p["out"]
        d_states = weight[:, :, None] * d_pooled
        d_weight = (states * d_pooled).sum(axis=2)
        d_focus = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["focus"] = np.einsum("tbh,tb->h", hidden, d_focus)
        d_hidden = d_focus[:, :, None] * self.p["focus"] * (1 - hidden**2)
        g["attend"] = np.einsum("tbi,tbh->ih", states, d_hidden)
        d_states += d_hidden @ self.p["attend"].T
        read = x_of[index.T.ravel()]
        d_read = np.zeros_like(read)
        for k, side in enumerate("fb"):
            state = self.p[f"state_{side}"]
            g[f"state_{side}"] = np.zeros_like(state)
            d_input = np.empty((WINDOW, len(index), 3 * HIDDEN), np.float32)
            back = np.zeros((len(index), HIDDEN), np.float32)
            for t, h, z, r, n, u in reversed(kept[side]):
                back = back + d_states[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                d_n = back * (1 - z) * (1 - n**2)
                d_z = back * (h - n) * z * (1 - z)
                d_r = d_n * u * r * (1 - r)
                through = np.concatenate([d_z, d_r, d_n * r], axis=1)
                d_input[t] = np.concatenate([d_z, d_r, d_n], axis=1)
                g[f"state_{side}"] += h.T @ through
                back = back * z + through @ state.T
            d_input = d_input.reshape(-1, 3 * HIDDEN)
            g[f"in_{side}"], g[f"bias_{side}"] = read.T @ d_input, d_input.sum(axis=0)
            d_read += d_input @ self.p[f"in_{side}"].T
        d_x = np.zeros_like(x_of)
        distinct, total = _sum_by(index.T.ravel(), d_read)
        d_x[distinct] = total
        for name, gradient in g.items():
            self.moments[name] = 0.95 * self.moments[name] + 0.05 * gradient**2
            self.p[name] -= step * gradient / (np.sqrt(self.moments[name]) + 1e-6)
        share = d_x[1:] / np.sqrt(w.gram_counts)[:, None]
        for name, rows, gradient in (
            ("words", self._rows(w), d_x[1:]),
            ("grams", w.grams, np.repeat(share, w.gram_counts, axis=0)),
        ):
            distinct, total = _sum_by(rows, gradient)
            self.moments[name][distinct] += total**2
            self.p[name][distinct] -= 5 * step * total / (np.sqrt(self.moments[name][distinct]) + 1e-6)
        self.p["words"][-1] = 0

    def fit(self, w: Windows, toxic: np.ndarray, rounds: int = 5, per_round: int = 8192, seed: int = 3) -> ToxicityNetwork:
        """Learn from the windows of documents and the documents' labels.

        A toxic text need not be toxic everywhere. Its windows count as toxic
        if they score higher than all but one in a thousand windows of other
        texts; its highest one always does. The first scores come from
        character 4-grams that are commoner in toxic documents, later ones from
        the network. Half of the other windows are those that look most toxic.
        """
        draw = np.random.default_rng(seed)
        label = toxic[w.text].astype(bool)
        good = np.flatnonzero(~label)
        if not len(good) or not label.any():
            return self
        for k in range(rounds):
            if k:
                score = np.concatenate([self.window_scores(w.subset(rows)) for rows in np.array_split(np.arange(len(w.text)), 1 + len(w.text) // 2048)])
            else:
                score = _telling_windows(w, toxic)
            best = np.full(len(toxic), -np.inf)
            np.maximum.at(best, w.text, score)
            bad = np.flatnonzero(label & ((score > np.quantile(score[good], 0.999)) | (score == best[w.text])))
            hard = good[np.argsort(-score[good], kind="stable")[: max(64, len(good) // 50)]]
            quarter = per_round // 4
            rows = np.concatenate([draw.choice(good, quarter), draw.choice(hard, quarter), draw.choice(bad, 2 * quarter)])
            target = label[rows].astype(np.float32)
            for batch in np.array_split(draw.permutation(len(rows)), per_round // _BATCH):
                self._learn(w.subset(rows[batch]), target[batch], _STEP * 0.6**k)
        return self


def _document_words(w: Windows) -> np.ndarray:
    """Every pair of a document and a distinct word in it."""
    pairs = np.unique(w.text[:, None] * (len(w.words) + 1) + w.index)
    doc, word = pairs // (len(w.words) + 1), pairs % (len(w.words) + 1)
    return np.stack([doc, word - 1])[:, word > 0]


def supported_words(w: Windows, least: int = _SUPPORT) -> np.ndarray:
    """Sorted hashes of the words that at least ``least`` documents hold."""
    return w.words[np.bincount(_document_words(w)[1], minlength=len(w.words)) >= least]


def _telling_windows(w: Windows, toxic: np.ndarray) -> np.ndarray:
    """Per window, how much its most telling 4-gram is commoner in toxic documents, in standard errors."""
    doc, word = _document_words(w)
    sizes = w.gram_counts[word]
    gram = w.grams[ragged_index((np.cumsum(w.gram_counts) - w.gram_counts)[word], sizes)]
    pairs = np.unique(np.repeat(doc, sizes) * _GRAMS + gram)
    is_toxic = toxic[pairs // _GRAMS].astype(bool)
    with_toxic, without = (np.bincount(pairs[m] % _GRAMS, minlength=_GRAMS) for m in (is_toxic, ~is_toxic))
    a, b = max(1, toxic.sum()), max(1, len(toxic) - toxic.sum())
    share = (with_toxic + without + 1) / (a + b + 2)
    telling = (with_toxic / a - without / b) / np.sqrt(share * (1 - share) * (1 / a + 1 / b))
    per_word = np.append(0, np.maximum.reduceat(telling[w.grams], np.cumsum(w.gram_counts) - w.gram_counts))
    return per_word[w.index].max(axis=1)


def train_network(texts: list[str | None], toxic: np.ndarray) -> ToxicityNetwork:
    """A network fitted on three texts in four and calibrated on the others.

    With fewer than ``_CALIBRATION`` toxic texts among the others, all texts
    serve both purposes.
    """
    apart = np.random.default_rng(1).random(len(texts)) < 0.25
    if min(toxic[apart].sum(), (1 - toxic[apart]).sum()) < _CALIBRATION:
        apart[:] = False
    w = Windows([t for t, a in zip(texts, apart, strict=True) if not a])
    network = ToxicityNetwork(supported_words(w)).fit(w, toxic[~apart])
    if apart.any():
        network.calibrate(Windows([t for t, a in zip(texts, apart, strict=True) if a]), toxic[apart])
    elif 0 < toxic.sum() < len(toxic):
        network.calibrate(w, toxic)
    return network


def training_texts(docs: DataFrame, labels: DataFrame, usable: Column, most: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``most`` toxic and ``most`` other documents, chosen by hash."""
    marked = labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(11))
    chosen = [marked.where(F.col("toxic") == k).orderBy(order).limit(most) for k in (0, 1)]
    # At most 2 * most ids, whatever the size of the corpus.
    picked = F.broadcast(chosen[0].union(chosen[1]))
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return [r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64)


def score_toxicity(docs: DataFrame, network: ToxicityNetwork, portion: int = 64) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs (doc_id, text)``.

    All windows of the whole text are scored. Null and empty texts get the
    score of a window without words. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((network.known, network.p))

    def run(batches):
        own = ToxicityNetwork.__new__(ToxicityNetwork)
        own.known, own.p = shared.value
        for batch in batches:
            scores = [np.zeros(0, np.float32)]
            for at in range(0, batch.num_rows, portion):
                scores.append(own.scores(batch.column(1).slice(at, portion).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores).astype(np.float64))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")


def held_out() -> Column:
    """A third of the documents, by checksum of their id, never trains a model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Scores for ``documents`` from a network fitted on ``labels`` that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    texts, toxic = training_texts(docs, read_table(spark, data_dir, "labels"), ~held_out())
    network = train_network(texts, toxic)
    return score_toxicity(docs, network).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

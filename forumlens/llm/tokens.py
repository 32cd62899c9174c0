"""Byte-level BPE over a table of frequent words, and decoding over a table of pieces.

BPE never merges across words, so the frequent words of the corpus are encoded
once and looked up where the text is read. The others, which by construction
are rare, are encoded where they stand. Texts are never shuffled.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlens.llm.arrays import ragged_index, span_hashes
from forumlens.session import read_table, stage

#: Words looked up in place: the most frequent ones, at most this many.
FREQUENT_WORDS = 1 << 20
#: Entries a task gathers before it merges them; it passes them on once half as many distinct words remain.
HELD_WORDS = 800_000
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def character_classes(tokenizer: Tokenizer) -> bytes:
    """One class per code point: white space, letter, number or other.

    Code points that this Python's Unicode tables lack are put to the tokenizer.
    """
    classes = np.full(0x110000, _OTHER, np.uint8)
    unknown = []
    for code in range(0x40000):
        category = unicodedata.category(chr(code))
        if category[0] in "LN":
            classes[code] = _LETTER if category[0] == "L" else _NUMBER
        elif category == "Cn":
            unknown.append(code)
    classes[_WHITE_SPACE] = _SPACE
    for letter, kind in (("a", _LETTER), ("1", _NUMBER)):
        probe = "".join(f"{letter}{chr(c)}\n" for c in unknown)
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(probe):
            if end - start == 2:
                classes[ord(probe[start + 1])] = kind
    return classes.tobytes()


def _codes(letters: str) -> np.ndarray:
    return np.array([ord(c) for c in letters], np.uint32)


class WordSplitter:
    """Splits text into the words that byte-level BPE encodes one by one."""

    def __init__(self, classes: bytes, special: list[str]):
        self.classes = np.frombuffer(classes, np.uint8)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _starts(self, code: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which characters start a word; ``first`` has the places where a text begins."""
        kind = self.classes[code]
        start = np.ones(len(code), bool)
        np.not_equal(kind[1:], kind[:-1], out=start[1:])
        # The last white space before other text stands alone, or joins that text if it is a blank.
        begins = np.zeros(len(code) + 3, bool)
        begins[first] = True
        after = np.flatnonzero(start[1:] & (kind[:-1] == _SPACE) & ~begins[1 : len(code)]) + 1
        start[after - 1] = True
        start[after] = code[after - 1] != 32
        start[first] = True
        # An apostrophe takes a following s, t, m, d, re, ve or ll with it.
        at = np.flatnonzero((code == 39) & start)
        if len(at):
            padded = np.append(code, np.zeros(2, code.dtype))
            one, two = padded[at + 1], padded[at + 2]
            short = np.isin(one, _codes("stmd")) & ~begins[at + 1]
            long = np.zeros(len(at), bool)
            for a, b in ("re", "ve", "ll"):
                long |= (one == ord(a)) & (two == ord(b))
            long &= ~begins[at + 1] & ~begins[at + 2]
            end = np.append(start, [True, True, True])
            end[at[short | long] + 1] = False
            end[at[long] + 2] = False
            end[at[short] + 2] = True
            end[at[long] + 3] = True
            start = end[: len(code)]
        return start

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' bytes, where each word starts and ends in them, and the number of words per text."""
        parts, owner, whole = [], [], []
        for k, text in enumerate(texts):
            found = self.special.split(text) if self.special else [text]
            for j, part in enumerate(found):
                if part:
                    parts.append(part)
                    owner.append(k)
                    whole.append(j % 2 == 1)
        joined = "".join(parts)
        data = np.frombuffer(joined.encode(), np.uint8)
        code = data if len(data) == len(joined) else np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        first = np.cumsum(sizes) - sizes
        start = self._starts(code, first)
        for k in np.flatnonzero(whole):
            start[first[k] + 1 : first[k] + sizes[k]] = False
        at = np.flatnonzero(start)
        per_text = np.zeros(len(texts), np.int64)
        np.add.at(per_text, np.asarray(owner, np.int64), np.diff(np.append(np.searchsorted(at, first), len(at))))
        if code is not data:
            width = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
            at = (np.cumsum(width) - width)[at]
        return data, at, np.append(at[1:], len(data)), per_text


def _portions(texts: pa.Array, size: int = 200_000):
    """The texts in lists of about ``size`` characters."""
    some, held = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        held += len(some[-1])
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def _slices(batches, column: int, size: int = 1 << 22):
    """The batches in slices that hold about ``size`` bytes of one column, so that a task's output stays small."""
    for batch in batches:
        held = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), batch.num_rows]
        for start, end in pairwise(cuts):
            if end > start:
                yield batch.slice(start, end - start)


def _word_counts(found: list[tuple]) -> tuple:
    """Hashes, counts and words of several portions, each distinct word once."""
    hashes, counts = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    words = pa.concat_arrays([f[2] for f in found])
    distinct, first, at = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64), words.take(pa.array(first))


def _word_rows(found: tuple, rows: int = 50_000):
    """The words that were met more than once; a lookup would not pay for the others."""
    again = found[1] > 1
    hashes, counts, words = found[0][again], found[1][again], found[2].filter(pa.array(again))
    batch = pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), words, pa.array(counts)], ["hash", "word", "n"])
    for at in range(0, len(hashes), rows):
        yield batch.slice(at, rows)


def _repeated_words(splitter):
    def run(batches):
        found, held = [], 0
        for batch in batches:
            for texts in _portions(batch.column(0)):
                data, start, end, _ = splitter.value.split(texts)
                hashes, first, times = np.unique(span_hashes(data, start, end), return_index=True, return_counts=True)
                size = (end - start)[first]
                offsets = np.append(0, np.cumsum(size)).astype(np.int32)
                words = data[ragged_index(start[first], size)]
                found.append((hashes, times, pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(words)])))
                held += len(hashes)
                if held > HELD_WORDS:
                    merged = _word_counts(found)
                    found, held = [merged], len(merged[0])
                    if held > HELD_WORDS // 2:
                        yield from _word_rows(merged)
                        found, held = [], 0
        if found:
            yield from _word_rows(_word_counts(found))

    return run


def _encoded(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers."""
    out = []
    for at in range(0, len(words), 1000):
        encoded = tokenizer.encode_batch_fast(words[at : at + 1000], add_special_tokens=False)
        out += [np.array(e.ids, "<u4").tobytes() for e in encoded]
    return out


def _encode_words(definition):
    def run(batches):
        tokenizer = _load(definition.value)
        for batch in batches:
            ids = _encoded(tokenizer, [w.as_py().decode() for w in batch.column(1)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], ["hash", "word", "ids"])

    return run


@lru_cache(maxsize=1)
def _load(tokenizer: str) -> Tokenizer:
    """A tokenizer from its definition, without truncation and padding; a worker keeps it for its next task."""
    out = Tokenizer.from_str(tokenizer)
    out.no_truncation()
    out.no_padding()
    return out


def _flat(binaries: list[bytes], kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of ``binaries`` in a row, and where each entry starts and the last one ends."""
    sizes = np.fromiter(map(len, binaries), np.int64, len(binaries)) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(binaries), kind), np.append(0, np.cumsum(sizes))


class FrequentWords:
    """Words with their ids, found by hash and compared letter by letter."""

    def __init__(self, hashes: np.ndarray, words: list[bytes], ids: list[bytes]):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.letters, self.letters_at = _flat([words[k] for k in order], np.uint8)
        self.ids, self.ids_at = _flat([ids[k] for k in order], "<u4")

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each word ``data[start:end]``, or -1."""
        if not len(self.hashes):
            return np.full(len(start), -1)
        hashes, size = span_hashes(data, start, end), end - start
        number = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = (self.hashes[number] == hashes) & (self.letters_at[number + 1] - self.letters_at[number] == size)
        at = np.flatnonzero(same)
        unlike = data[ragged_index(start[at], size[at])] != self.letters[ragged_index(self.letters_at[number[at]], size[at])]
        same[np.repeat(at, size[at])[unlike]] = False
        return np.where(same, number, -1)


def _token_ids(splitter, frequent, definition):
    def run(batches):
        tokenizer, table = _load(definition.value), frequent.value
        for batch in _slices(batches, 1):
            out = []
            for texts in _portions(batch.column(1)):
                data, start, end, sizes = splitter.value.split(texts)
                number = table.find(data, start, end)
                known = number >= 0
                letters = data.tobytes()
                rare = [letters[a:b].decode() for a, b in zip(start[~known].tolist(), end[~known].tolist(), strict=True)]
                own, own_at = _flat(_encoded(tokenizer, rare), "<u4")
                length = np.empty(len(number), np.int64)
                length[known] = table.ids_at[number[known] + 1] - table.ids_at[number[known]]
                length[~known] = np.diff(own_at)
                ids = np.empty(int(length.sum()), "<u4")
                looked_up = np.repeat(known, length)
                ids[looked_up] = table.ids[ragged_index(table.ids_at[number[known]], length[known])]
                ids[~looked_up] = own
                ends = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(sizes))]
                out += [ids[a:b].tobytes() for a, b in pairwise(ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["doc_id", "token_ids"])

    return run


def _frequent_words(words: DataFrame, most: int, definition) -> FrequentWords:
    """The ``most`` most frequent of ``words (hash, word, n)`` at most, encoded."""
    above, total = None, 0
    for row in words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most + 1).collect():
        total += row["words"]
        if total > most:
            break
        above = row["n"]
    chosen = words.where(F.col("n") >= above if above is not None else F.lit(False)).select("hash", "word")
    table = chosen.mapInArrow(_encode_words(definition), "hash bigint, word binary, ids binary").toArrow()
    return FrequentWords(table.column(0).to_numpy().view(np.uint64), table.column(1).to_pylist(), table.column(2).to_pylist())


def encode_documents(docs: DataFrame, tokenizer_file: str, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` for every row of ``docs (doc_id, text)``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, just
    as the tokenizers library gives them for the whole text without adding
    special tokens; special tokens spelled out in a text become their ids. A
    null text is encoded as an empty one. Rows may repeat and ``doc_id`` may be
    null. Other columns are ignored. ``tokenizer_file`` is read where the job
    is started.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = _load(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    send = spark.sparkContext.broadcast
    splitter = send(WordSplitter(character_classes(tokenizer), special))
    definition = send(definition)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    words = stage(
        docs.select("text")
        .mapInArrow(_repeated_words(splitter), "hash bigint, word binary, n bigint")
        .groupBy("hash", "word")
        .agg(F.sum("n").alias("n")),
        "token-words",
    )
    frequent = send(_frequent_words(words, frequent_words, definition))
    return docs.mapInArrow(_token_ids(splitter, frequent, definition), "doc_id bigint, token_ids binary").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids"
    )


def pieces(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each token id stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    added = {k: t.content.encode() for k, t in tokenizer.get_added_tokens_decoder().items()}
    plain = {i: bytes(byte_of[c] for c in p) for p, i in tokenizer.get_vocab(with_added_tokens=False).items() if i not in added}
    known = plain | added
    return [known.get(i, b"") for i in range(max(known) + 1)]


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``, each id of ``token_ids`` joined with its piece.

    The table of pieces is as large as the vocabulary and held by every task.
    Ids outside the vocabulary stand for nothing.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        table = pieces(_load(f.read()))
    lengths = np.fromiter(map(len, table), np.int64, len(table))
    lookup = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(table), np.uint8), np.cumsum(lengths) - lengths, lengths))
    columns = encoded.columns

    def run(batches):
        data, starts, sizes = lookup.value
        for batch in _slices(batches, columns.index("token_ids")):
            texts = []
            for ids in batch.column(columns.index("token_ids")):
                ids = np.frombuffer(ids.as_py() or b"", "<u4")
                ids = ids[ids < len(sizes)]
                texts.append(data[ragged_index(starts[ids], sizes[ids])].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "text"])

    return encoded.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, text string")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for ``documents``."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    return decode_documents(encoded, default_tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )

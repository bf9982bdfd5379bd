"""Benchmark passages in training text, found by SimHash windows.

Each run of as many words as a benchmark item has, rounded down to one of a
few sizes, gets a 64-bit SimHash, in the items (at both ends) and at every
word of a document.  Items above ``LONGEST`` words are covered by several such windows:
changes in one stretch then leave others whole.  A multi-index of four 16-bit
blocks finds every item fingerprint within eleven bits of a window's: of eleven
differing bits the least affected block has two at most, and the item is
listed there under all values that near.

The similarity of the word shingles then decides.  A shingle counts the less,
the more different items hold it, so a phrase that many questions begin
with proves little.  Items are the stated query set and go to every task, in blocks
of a fixed number of items; documents are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from itertools import batched, chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blobtide.llm.words import Words, find_words, text_slices, window_codes

RADIUS = 11
BLOCKS = 4
ITEMS_AT_ONCE = 20_000
LONGEST = 64
#: Sizes of windows: all up to sixteen words, then about a seventh more each time.
SIZES = np.array([*range(1, 17), 18, 21, 24, 28, 32, 37, 43, 49, 56, LONGEST])
_ONES = np.uint64(0x0101010101010101)
#: Byte k of entry b is bit k of b, so sums of entries count set bits side by side.
_SPREAD = np.array([sum((b >> k & 1) << 8 * k for k in range(8)) for b in range(256)], dtype=np.uint64)
#: All ways to change at most two of sixteen bits.
_NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(16), n)])


def window_places(n_words: int) -> tuple[int, list[int]]:
    """Size of an item's windows, and the words at which they begin."""
    size = int(SIZES[np.searchsorted(SIZES, n_words, "right") - 1])
    return size, sorted({*range(0, n_words - size + 1, size), n_words - size})


def bit_counts(codes: np.ndarray) -> np.ndarray:
    """Running counts of each of 64 hash bits over words: eight lanes of eight one-byte counters.

    The counters overflow into each other, but the difference of two entries
    up to 255 words apart is exact.
    """
    sums = np.zeros((8, len(codes) + 1), dtype=np.uint64)
    for lane in range(8):
        np.cumsum(_SPREAD[(codes >> np.uint64(8 * lane)) & np.uint64(255)], out=sums[lane, 1:])
    return sums


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each run of ``size`` words: the bits that more than half of its words have.

    Bit k of lane i of the hashes becomes bit i of byte k.
    """
    out = np.zeros(sums.shape[1] - size, dtype=np.uint64)
    carry = _ONES * np.uint64(127 - size // 2)
    for lane in range(8):
        many = sums[lane, size:] - sums[lane, :-size]
        many += carry
        many >>= np.uint64(7 - lane)
        many &= _ONES << np.uint64(lane)
        out |= many
    return out


class FingerprintIndex:
    """Finds all fingerprints within ``RADIUS`` bits of given ones."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.blocks = []
        for block in range(BLOCKS):
            own = (prints >> np.uint64(16 * block)).astype(np.int64) & 0xFFFF
            value = (own[:, None] ^ _NEAR[None, :]).ravel()
            order = np.argsort(value, kind="stable")
            starts = np.searchsorted(value[order], np.arange(65537))
            self.blocks.append((starts, order // len(_NEAR)))

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``prints``, position in the index)."""
        found = []
        for block, (starts, listed) in enumerate(self.blocks):
            value = (prints >> np.uint64(16 * block)).astype(np.int64) & 0xFFFF
            begin, length = starts[value], starts[value + 1] - starts[value]
            some = np.flatnonzero(length)
            begin, length = begin[some], length[some]
            at = np.repeat(some, length)
            step = np.arange(len(at)) - np.repeat(np.cumsum(length) - length, length)
            item = listed[np.repeat(begin, length) + step]
            near = np.bitwise_count(prints[at] ^ self.prints[item]) <= RADIUS
            found.append(at[near] * len(self.prints) + item[near])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.prints), pairs % len(self.prints)


def _shingles(codes: np.ndarray, size: int) -> set[int]:
    n = len(codes)
    words = Words(np.arange(n), np.arange(n), np.zeros(n, int), codes, np.array([0, n]))
    return set(window_codes(words, min(size, n))[1].tolist())


class Passages:
    """Benchmark items ready to be found in slices of text."""

    def __init__(self, texts: list[str], size: int, threshold: float):
        self.texts, self.size, self.threshold = texts, size, threshold
        self.ready = False

    def __getstate__(self) -> dict:
        return {"texts": self.texts, "size": self.size, "threshold": self.threshold, "ready": False}

    def prepare(self) -> None:
        self.items: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(self.texts)
        for part in text_slices(pa.array(self.texts, pa.string())):
            words = find_words(part, lower=True)
            for r in range(part.rows):
                self.items[part.first + r] = words.code[words.at[r] : words.at[r + 1]].copy()
        self.lengths = np.array([len(codes) for codes in self.items])
        shingles = [_shingles(codes, self.size) if len(codes) else set() for codes in self.items]
        # An item that is listed several times counts once.
        different = {codes.tobytes(): held for codes, held in zip(self.items, shingles, strict=True)}
        holders = Counter(chain.from_iterable(different.values()))
        self.weights = [{code: 1 / holders[code] for code in held} for held in shingles]
        self.totals = [sum(weights.values()) for weights in self.weights]
        by_size: dict[int, list[tuple[int, int, np.uint64]]] = {}
        for i, codes in enumerate(self.items):
            if len(codes):
                size, places = window_places(len(codes))
                prints = fingerprints(bit_counts(codes), size)
                by_size.setdefault(size, []).extend((i, place, prints[place]) for place in places)
        self.indexes = []
        for size, parts in sorted(by_size.items()):
            items, places, prints = map(np.array, zip(*parts, strict=True))
            self.indexes.append((size, items, places, FingerprintIndex(prints)))
        self.ready = True

    def similarity(self, here: set[int], item: int) -> float:
        """Weighted Jaccard similarity; shingles that the item lacks have the mean weight of its own."""
        weights, total = self.weights[item], self.totals[item]
        own = here & weights.keys()
        foreign = (len(here) - len(own)) * total / len(weights)
        return sum(map(weights.__getitem__, own)) / (total + foreign)

    def find(self, words: Words) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and first word by (row, item), where it reaches the threshold."""
        if not self.ready:
            self.prepare()
        best: dict[tuple[int, int], tuple[float, int]] = {}
        sums = bit_counts(words.code)
        begins, shingles = window_codes(words, self.size)
        for size, items, places, index in self.indexes:
            if len(words.code) < size:
                break
            inside = np.flatnonzero(words.row[: len(words.row) - size + 1] == words.row[size - 1 :])
            at, which = index.search(fingerprints(sums, size)[inside])
            begin = np.maximum(inside[at] - places[which], words.at[words.row[inside[at]]])
            # Windows of one copy mostly agree on where it begins.
            pairs = np.unique(begin * len(self.items) + items[which])
            starts, found = pairs // len(self.items), pairs % len(self.items)
            ends = np.minimum(starts + self.lengths[found], words.at[words.row[starts] + 1])
            spans = np.searchsorted(begins, [starts, ends - self.size + 1])
            for start, end, item, a, b in zip(*(x.tolist() for x in (starts, ends, found, *spans)), strict=True):
                row = int(words.row[start])
                whole = end - start >= self.size
                here = set(shingles[a:b].tolist()) if whole else _shingles(words.code[start:end], self.size)
                score = self.similarity(here, item)
                if score >= self.threshold and score > best.get((row, item), (0.0, 0))[0]:
                    best[row, item] = (score, start - int(words.at[row]))
        return best


def _found(text: str, items: list[Row], size: int, threshold: float) -> Column:
    names = [None if row[0] is None else str(row[0]) for row in items]
    passages = Passages([row[1] for row in items], size, threshold)
    entry = pa.struct([("item", pa.string()), ("similarity", pa.float64()), ("first_word", pa.int64())])

    @F.arrow_udf("array<struct<item: string, similarity: double, first_word: long>>")
    def run(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for part in text_slices(texts):
            found = passages.find(find_words(part, lower=True))
            for (row, item), (score, first) in sorted(found.items()):
                out[part.first + row].append({"item": names[item], "similarity": score, "first_word": first})
        return pa.array(out, pa.list_(entry))

    return run(text)


def passages_found(
    items: DataFrame,
    item_column: str = "item_id",
    item_text: str = "text",
    text_column: str = "text",
    size: int = 5,
    threshold: float = 0.75,
) -> Column:
    """The benchmark items that a text holds: (item, similarity, first_word), with ids as strings.

    A text holds an item if some run of as many words reaches ``threshold``
    on their weighted five-word shingles; A-Z count as a-z.  Of changed copies at
    the threshold the fingerprints miss a few in a hundred; unchanged ones are always found.  An item with fewer words
    than a shingle is one shingle.  Items and texts that are null or have no
    words match nothing.  Repeated items are each reported.
    """
    stated = items.select(F.col(item_column), F.col(item_text)).where(F.col(item_text).isNotNull()).toLocalIterator()
    blocks = [_found(text_column, list(block), size, threshold) for block in batched(stated, ITEMS_AT_ONCE)]
    nothing = F.array().cast("array<struct<item: string, similarity: double, first_word: long>>")
    return F.concat(nothing, *blocks)


def contaminations(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """One row per document and benchmark item that it holds: both ids, similarity and first word.

    Repeated documents give repeated rows; a null id is kept.
    """
    found = docs.select(F.col(id_column), F.explode(passages_found(items, item_column)).alias("found"))
    kind = items.schema[item_column].dataType
    return found.select(
        id_column, F.col("found.item").cast(kind).alias(item_column), "found.similarity", "found.first_word"
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    return docs.where(F.size(passages_found(items)) == 0)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``benchmark`` in ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return contaminations(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))

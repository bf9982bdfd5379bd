"""Words of whole texts, found and hashed on Arrow string buffers.

A word is a run of characters other than space and the control characters
tab to carriage return.  All functions take whole texts: a batch is cut into
slices between rows, never inside one, so memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17

_RANDOM = np.random.default_rng(20240501)
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer slice comes."""

    up = _powers(_BASE, 1024)
    down = _powers(pow(_BASE, -1, 2**64), 1024)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            cls.up = _powers(_BASE, 2 * n)
            cls.down = _powers(pow(_BASE, -1, 2**64), 2 * n)
        return cls.up, cls.down


@dataclass
class Slice:
    """Texts of some neighbouring rows: their bytes, one after the other, and where each begins."""

    first: int
    raw: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Start and end byte of each word, its row in the slice and its hash; ``at[r]:at[r + 1]`` are row r's words."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray
    at: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``limit`` bytes, at least one row each; nulls count as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Slice(first, raw[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first])
        first = end


def span_codes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes wherever they stand."""
    up, down = _Powers.of(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(part: Slice, lower: bool = False) -> Words:
    """All words of a slice; with ``lower``, A-Z count as a-z."""
    raw = _LOWER[part.raw] if lower else part.raw
    n = len(raw)
    edge = np.zeros(n + 1, dtype=bool)
    edge[part.bounds] = True
    inside = ~_SPACE[raw]
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & (edge[:-1] | ~before))
    end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    at = np.searchsorted(start, part.bounds)
    row = np.repeat(np.arange(part.rows), np.diff(at))
    return Words(start, end, row, span_codes(raw, start, end), at)


def window_codes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of each run of ``size`` words within a row, and a hash of the run."""
    n = len(words.code)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.row[: n - size + 1] == words.row[size - 1 :])
    code = np.full(n - size + 1, size, dtype=np.uint64)
    for i in range(size):
        code = code * np.uint64(_BASE) + words.code[i : n - size + 1 + i]
    return first, mix(code[first])


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each row, sorted within it, and where each row's begin.

    A row with fewer words has its whole sequence as the only member; a row without words has none.
    """
    first, code = window_codes(words, size)
    row = words.row[first]
    count = np.diff(words.at)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = count[short].astype(np.uint64)
        for i in range(size - 1):
            here = words.at[short] + i
            more = i < count[short]
            step = whole * np.uint64(_BASE) + words.code[np.where(more, here, 0)]
            whole = np.where(more, step, whole)
        code = np.concatenate([code, mix(whole)])
        row = np.concatenate([row, short])
    order = np.lexsort((code, row))
    code, row = code[order], row[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return code[new], np.searchsorted(row[new], np.arange(len(words.at)))

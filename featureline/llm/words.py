"""Words of text columns as NumPy arrays.

A whole slice of an Arrow text column is split and hashed at once, straight
from its UTF-8 bytes: no Python object is made per document or word. Words are
runs of bytes other than space and \\x09-\\x0D; A-Z count as a-z if asked.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """Words of consecutive texts. ``starts`` and ``ends`` are byte positions in
    ``data``; the words of text i are ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def release_memory() -> None:
    """Gives freed memory back to the system, at the end of a task that took much. Python
    workers live on between stages and would else keep it from the ones that follow."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, text offsets) of runs of rows of about ``limit``
    bytes, at least one row each. Null texts count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes."""
    powers, inverses = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _CODES)[data] * powers[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def split_words(data: np.ndarray, text_offsets: np.ndarray, lower: bool = False, punctuation: bool = True) -> Words:
    """Words of each text with their hashes. Without ``punctuation``, everything in
    ASCII but letters and digits separates words."""
    word = ~(_SPACE if punctuation else _PUNCTUATION)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[text_offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = ~word[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~word[1:]
    starts = np.flatnonzero(word & (before | edge[:-1]))
    ends = np.flatnonzero(word & (after | edge[1:])) + 1
    return Words(data, text_offsets, starts, ends, span_hashes(data, starts, ends, lower),
                 np.searchsorted(starts, text_offsets))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of n words of each text, in order, with the offsets of
    the texts. A text of fewer words, but not none, gives its whole sequence."""
    h, offsets = words.hashes, words.offsets
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    sizes = np.diff(offsets)
    padded = np.concatenate([h, np.zeros(n, np.uint64)])
    grams = np.zeros(len(h), np.uint64)
    for k in range(n):
        grams += padded[k:k + len(h)] * factors[k]
    place = np.arange(len(h)) - np.repeat(offsets[:-1], sizes)
    keep = place <= np.repeat(np.maximum(sizes - n, 0), sizes)
    for i in np.flatnonzero((sizes > 0) & (sizes < n)):
        own = h[offsets[i]:offsets[i + 1]]
        grams[offsets[i]] = (own * factors[:len(own)]).sum(dtype=np.uint64)
    counts = np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0)
    return mix(grams[keep]), np.concatenate([[0], np.cumsum(counts)])


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, with the offsets of the texts."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][offsets[:-1] < len(values)]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text without any."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]

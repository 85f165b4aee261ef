"""Words and word hashes of whole Arrow batches, without a Python loop over words.

A word is a longest run of characters other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  All of these are single
bytes in UTF-8 and never part of a longer character, so the work is done on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Texts are hashed in stretches of about this many bytes, which bounds the scratch arrays.
STRETCH = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}


def _powers(kind: str, base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i in 0..n-1, kept for the next call."""
    have = _POWERS.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, STRETCH + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[kind] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (splitmix64's finisher)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n+1 offsets of its rows (a null is empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end (exclusive), and for each row its first word.

    The third array has n+1 entries: row i has the words ``first[i]`` to ``first[i + 1]``.
    """
    inside = ~_IS_SPACE[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + STRETCH, "right")))
        low, high = int(starts[at]), int(ends[stop - 1])
        part = data[low:high]
        part = (_LOWER[part] if lower else part).astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _powers("up", _BASE, len(part)), out=sums[1:])
        begin, end = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = (sums[end] - sums[begin]) * _powers("down", _INVERSE, len(part) + 1)[begin]
        at = stop
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k:k + n]
    return mix(out)


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut a string array into runs of rows of about ``most_bytes`` bytes (at least one row each)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield texts.slice(at, stop - at)
        at = stop

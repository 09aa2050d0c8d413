"""Words of UTF-8 texts as 64-bit codes, computed on whole byte arrays with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Codes depend on the word's bytes alone, so they agree between tasks,
runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that any few of them can serve as a hash."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 ... base ** (n - 1)`` modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def as_bytes(value) -> np.ndarray:
    """The bytes of an Arrow string or binary scalar, without a copy; null gives none."""
    buffer = value.as_buffer()
    return np.empty(0, dtype=np.uint8) if buffer is None else np.frombuffer(buffer, dtype=np.uint8)


def blocks(data: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """Consecutive pieces of a text of about ``size`` bytes that cut no word."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and not _IS_BREAK[data[end]]:
            ahead = np.flatnonzero(_IS_BREAK[data[end : end + size]])
            end += int(ahead[0]) if len(ahead) else size
        yield data[start:end]
        start = end


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every word."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _IS_BREAK[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[0::2], edges[1::2]


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_codes`` gets the code of any stretch of the text."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_codes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Codes of the stretches ``starts[i]:ends[i]``; equal bytes have equal codes."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def word_codes(data: np.ndarray) -> np.ndarray:
    """The code of every word of a text in order, with A-Z taken as a-z."""
    found = [np.empty(0, dtype=np.uint64)]
    for block in blocks(data):
        starts, ends = word_bounds(block)
        found.append(span_codes(prefix_codes(_LOWER[block]), starts, ends))
    return np.concatenate(found)


def shingle_codes(words: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` words; a shorter text is one run of all its words."""
    if not len(words):
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    total = np.zeros(last, dtype=np.uint64)
    for i in range(width):
        total = (total + words[i : i + last]) * np.uint64(_BASE)
    return mix(total)

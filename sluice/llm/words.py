"""Vectorised word and shingle hashing over Arrow text columns.

A word is a run of characters other than the ASCII white space
``\\x20\\x09-\\x0D``.  All work happens on the UTF-8 bytes of a slice of
documents at once: word hashes come from differences of one running polynomial
sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Odd multipliers have an inverse modulo 2**64, which lets a running sum be
# shifted back to the start of any word.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SHINGLE_BASE = 0xD1342543DE82EF95

SLICE_BYTES = 1 << 20


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.random.Generator(np.random.PCG64(20240101)).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


EXACT_CODES, LOWER_CODES = _byte_codes(False), _byte_codes(True)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64 for i below ``size``."""
    steps = np.full((2, size), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = np.uint64(BASE), np.uint64(INVERSE)
    return np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def release_memory() -> None:
    """Hand freed Arrow memory back to the system: workers live on for many tasks, and share a machine."""
    pa.default_memory_pool().release_unused()


@dataclass
class TextSlice:
    """Some consecutive documents: their bytes, and where each one starts in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``slice_bytes``; NULL counts as empty text.

    A document is never cut, so one longer than ``slice_bytes`` forms a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, bounds, body = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    release_memory()


@dataclass
class Words:
    """The words of a slice: byte spans, and the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        """The document each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def find_words(part: TextSlice) -> Words:
    solid = ~SPACE[part.data]
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = part.offsets[1:-1]
    inner = edges[(edges > 0) & (edges < len(solid))]
    begins[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, part.offsets))


def running_hashes(part: TextSlice, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sums and shifts such that ``(sums[b] - sums[a]) * shifts[a]`` depends only on the bytes from a to b.

    With ``lower``, A-Z count as a-z.
    """
    size = max(SLICE_BYTES, 1 << int(len(part.data)).bit_length()) + 1
    up, down = _powers(size)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum((LOWER_CODES if lower else EXACT_CODES)[part.data] * up[:len(part.data)], out=sums[1:])
    return sums, down


def word_hashes(part: TextSlice, words: Words, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word."""
    sums, shifts = running_hashes(part, lower)
    return mix((sums[words.ends] - sums[words.starts]) * shifts[words.starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by its first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += hashes[i:i + count] * np.uint64(pow(SHINGLE_BASE, i, 2**64))
    return mix(total)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to each end (exclusive), the same wherever they stand."""
    up, down = _powers(max(SLICE_BYTES, 1 << int(len(hashes)).bit_length()) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """First words of the runs of ``width`` words that stay within one document."""
    counts = np.diff(bounds)
    inside = np.ones(int(bounds[-1]), bool)
    for back in range(1, width):
        rows = counts >= back
        inside[bounds[1:][rows] - back] = False
    return np.flatnonzero(inside)


def shingle_sets(part: TextSlice, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each document, sorted, and where each document's begin.

    A document with fewer words has its whole word sequence as its only
    shingle; one without words has none.
    """
    words = find_words(part)
    hashes, counts = word_hashes(part, words), words.counts()
    documents = words.documents()
    starts = window_starts(words.bounds, width)
    values, owners = window_hashes(hashes, width), documents[starts]
    values = values[starts] if len(values) else values
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = []
        for row in short:
            own = hashes[words.bounds[row]:words.bounds[row + 1]]
            whole.append(window_hashes(own, len(own))[0] + np.uint64(len(own)))
        values, owners = np.concatenate([values, mix(np.array(whole, np.uint64))]), np.concatenate([owners, short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    if len(values):
        fresh = np.ones(len(values), bool)
        fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        values, owners = values[fresh], owners[fresh]
    return values, np.searchsorted(owners, np.arange(len(part) + 1))

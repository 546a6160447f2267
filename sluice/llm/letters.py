"""Runs of letters in text slices: A-Z, a-z and the letters from À to ÿ."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sluice.llm.words import TextSlice, Words, find_words

# UTF-8 writes every character from À (U+00C0) to ÿ (U+00FF) as this byte and one more,
# and no other character uses it.
LEAD = 0xC3

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[ord("a"):ord("z") + 1] = ASCII_LETTER[ord("A"):ord("Z") + 1] = True


def letter_mask(data: np.ndarray) -> np.ndarray:
    """Bytes that belong to letters."""
    mask = ASCII_LETTER[data] | (data == LEAD)
    mask[1:] |= data[:-1] == LEAD
    return mask


def letter_runs(part: TextSlice) -> tuple[np.ndarray, Words]:
    """The slice with A-Z in lower case and blanks for all that isn't a letter, and the maximal runs left in it."""
    lowered = np.where(letter_mask(part.data), LOWER[part.data], np.uint8(0x20))
    return lowered, find_words(TextSlice(part.first, lowered, part.offsets))


def character_counts(data: np.ndarray, runs: Words) -> np.ndarray:
    """Code points of each run."""
    leads = np.concatenate([[0], np.cumsum(data == LEAD)])
    return runs.ends - runs.starts - (leads[runs.ends] - leads[runs.starts])


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.LargeStringArray:
    """The strings between the given ascending, separate byte positions."""
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    kept = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))

"""Text columns as numpy arrays, for work inside Python tasks.

Texts are read straight from Arrow's buffers as UTF-8 bytes; no Python string is
made.  White space, ASCII letters and digits are single bytes, so words can be
told apart without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000  # texts looked at together; a longer one is taken alone

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240601)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of bounded size with the bytes of their ``text`` column and
    the offset at which each text starts (one more at the end).  Null is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(column):
            end = max(int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1, first + 1)
            yield (batch.slice(first, end - first), data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
            first = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every word; a word ends with its text."""
    letter = ~SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = letter[edges]
    starts = np.flatnonzero(begins)
    counts = np.add.reduceat(letter, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    return starts, counts


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from its bytes and their places."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    return mixed(np.add.reduceat(_BYTE[data[np.repeat(starts, lengths) + place]] * powers[place], first))


def per_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the first item of every text, one more at the end, for items in order."""
    return np.searchsorted(starts, offsets)

"""Vectorised word work on the UTF-8 bytes of Arrow string columns.

Words are runs of anything but ASCII white space (space and tab to carriage
return). Everything here runs inside Spark tasks on one Arrow batch at a time
and goes through it in slices of about a megabyte, so memory follows the slice
or the longest single text, never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 256

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_random = np.random.RandomState(20240607)
_BYTE = _random.randint(1, 2**62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[SPACE] = 0
# For whole lines: white space counts, the newline that ends a line does not.
LINE_BYTE = np.where(SPACE, _random.randint(1, 2**62, 256).astype(np.uint64), _BYTE)
LINE_BYTE[0x0A] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, rows: int = SLICE_ROWS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, row offsets into bytes) for runs of up
    to `rows` rows and about SLICE_BYTES; a longer text forms its own run.
    Null texts are empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, first + rows, max(first + 1, last))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word index of every row
    (with the total appended). Words never span rows."""
    inside = np.zeros(len(text) + 1, dtype=bool)
    np.logical_not(SPACE[text], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def run_hashes(text: np.ndarray, starts: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """A 64-bit hash of every run of bytes from one start to the next, the last
    one to the end of `text`. It is a polynomial over one random number per byte
    value; bytes whose value is 0 (white space, unless told otherwise) do not
    count at a run's end, so `starts` of words give hashes of the words."""
    out = np.empty(len(starts), dtype=np.uint64)
    bounds = np.append(starts, len(text))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE_BYTES, side="right")) - 1)
        j = min(j, len(starts))
        own = bounds[i:j + 1] - bounds[i]
        lengths = np.diff(own)
        place = np.arange(own[-1]) - np.repeat(own[:-1], lengths)
        powers = np.full(max(1, int(lengths.max())), _STEP)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        terms = values[text[bounds[i]:bounds[j]]]
        terms *= powers[place]
        out[i:j] = np.add.reduceat(terms, own[:-1]) if own[-1] else 0
        i = j
    return mix(out)


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words inside each row, and the first
    shingle index of every row (with the total appended). A row of fewer words
    has its whole sequence as one shingle; a row without words has none."""
    counts = np.diff(first_word)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    row = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(first[-1]) - first[row] + first_word[row]
    left = first_word[row + 1] - at
    total = np.zeros(len(at), dtype=np.uint64)
    factor = np.uint64(1)
    padded = np.append(words, np.zeros(width, dtype=np.uint64))
    with np.errstate(over="ignore"):
        for k in range(width):
            total += np.where(left > k, padded[at + k], np.uint64(k + 1)) * factor
            factor = factor * _STEP
    return mix(total), first

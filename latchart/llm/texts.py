"""Vectorised word hashing over Arrow text columns, shared by the corpus operators.

Words are maximal runs of bytes other than space and the ASCII controls tab to
carriage return.  In UTF-8 these separators never occur inside a character, so
the text buffer of an Arrow batch is tokenised as raw bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at once, few enough for the processor's cache; one longer document is handled alone.
SLICE_BYTES = 1 << 18

_ROOT = 0x9E3779B97F4A7C15 | 5
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class TextSlice:
    """Consecutive documents: their bytes, and where each begins and ends in them."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of a slice: byte bounds, 64-bit hashes, and the first word of each document."""

    start: np.ndarray
    end: np.ndarray
    hashed: np.ndarray
    bounds: np.ndarray


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The documents of `texts` in order, about `most` bytes at a time; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    yield from cut_texts(np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets, most)


def cut_texts(data: np.ndarray, offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The documents that lie between successive `offsets` of `data`, about `most` bytes at a time."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@cache
def _symbol_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = pow(_ROOT, -1, 2**64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, np.uint64(x))]) for x in (_ROOT, inverse))


def mixed(values: np.ndarray) -> np.ndarray:
    """`values` scrambled one to one, so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end); equal bytes give equal hashes."""
    size = 1 << max(18, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_symbol_values(lower)[data] * power[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def ranges_inside(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of marked bytes start and end; a run also ends where its document does."""
    inside = np.r_[inside, False]
    begins, ends = inside.copy(), np.zeros(len(inside), bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & inside[cuts - 1] & inside[cuts]]
    begins[cuts] = ends[cuts] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def word_ranges(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a slice start and end."""
    return ranges_inside((part.data != 32) & ((part.data - np.uint8(9)) > 4), part.bounds)


def letter_ranges(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of the letters A to Z, a to z and U+00C0 to U+00FF start and end."""
    # In UTF-8 these letters beyond ASCII are the byte C3 and one more.
    wide = part.data == 0xC3
    inside = ((part.data | np.uint8(32)) - np.uint8(97) < 26) | wide
    inside[1:] |= wide[:-1]
    return ranges_inside(inside, part.bounds)


def slice_words(part: TextSlice, lower: bool = False) -> Words:
    """The words of a slice; `lower` makes the hashes ignore the case of A to Z."""
    start, end = word_ranges(part)
    return Words(start, end, range_hashes(part.data, start, end, lower), np.searchsorted(start, part.bounds))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` words; entry i covers words i to i + size - 1."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        total = total * _STEP + words[i : i + len(total)]
    return mixed(total)

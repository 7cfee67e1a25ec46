"""Words and shingles of many texts at once, as numpy arrays over UTF-8 bytes.

Spark hands tasks their rows as Arrow batches.  The helpers here work on the
text buffer of a batch directly, so no Python string is made per word.  Words
and shingles are named by 64-bit hashes that are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Bytes that end a word; both tables apply after A-Z became a-z.
WHITE_SPACE = _bytes((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = _bytes((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_BASE = U64(0xD6E8FEB86659FD93)
_PLACE = mix(np.arange(1001, 1065, dtype=U64) * U64(0x9E3779B97F4A7C15)) | U64(1)


class Chunk(NamedTuple):
    """Rows ``start`` to ``stop`` of a batch: their bytes and where each text begins."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(column: pa.Array, limit: int = 1 << 20) -> Iterator[Chunk]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else None
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Chunk(row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


class Words(NamedTuple):
    """Words of a chunk: byte spans, hashes, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def find_words(chunk: Chunk, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words in order; none crosses from one text into the next.  A-Z count as a-z."""
    low = LOWER[chunk.data]
    inside = ~separators[low]
    edge = np.zeros(len(low) + 1, dtype=bool)
    edge[chunk.offsets] = True
    begins = inside & edge[:-1]
    begins[1:] |= inside[1:] & ~inside[:-1]
    finishes = inside & edge[1:]
    finishes[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(starts, ends, _hashes(low[inside], ends - starts), np.searchsorted(starts, chunk.offsets))


def _hashes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash for each run of ``letters``; the runs follow each other."""
    if not len(lengths):
        return np.zeros(0, U64)
    begin = np.cumsum(lengths) - lengths
    power = np.full(int(lengths.max()), _BASE, U64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    values = _BYTE[letters]
    values *= power[np.arange(len(letters)) - np.repeat(begin, lengths)]
    return mix(np.add.reduceat(values, begin) + lengths.astype(U64))


def word_hash(word: str) -> int:
    """The hash that ``find_words`` gives this word."""
    data = LOWER[np.frombuffer(word.encode(), np.uint8)]
    return int(_hashes(data, np.array([len(data)]))[0])


def windows(words: Words, size: int, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text.

    Returns the hashes, the index of each run's first word, and the index of
    each text's first run.  With ``whole_short``, a text of fewer words (but not
    none) gives one run of all its words.
    """
    h, first = words.hashes, words.first
    n = np.diff(first)
    many = np.maximum(n - size + 1, 0)
    if whole_short:
        many = np.maximum(many, n > 0)
    total = np.cumsum(many)
    begin = np.r_[0, total]
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], many)
    padded = np.r_[h, np.zeros(size, U64)]
    out = np.zeros(len(at), U64)
    for k in range(size):
        out += padded[at + k] * _PLACE[k]
    if whole_short:
        for text in np.flatnonzero((n > 0) & (n < size)):
            own = h[first[text] : first[text + 1]]
            out[begin[text]] = (own * _PLACE[: len(own)]).sum(dtype=U64)
    return mix(out), at, begin


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit column that Spark holds."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))

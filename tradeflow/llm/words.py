"""Hashed words and word shingles of many texts at once.

Arrow keeps the texts of a batch as one run of UTF-8 bytes.  The functions
here work on that run with numpy, so no Python object is made per word.  A
word's hash is a polynomial over its bytes, mixed to 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ORDER = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_values(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A 64-bit value for each byte, 0 for separators.  With ``fold_case``
    A-Z take the values of a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    values = mix((codes + np.uint64(1)) * np.uint64(_BASE)) | np.uint64(1)
    values[np.frombuffer(separators, dtype=np.uint8)] = 0
    return values


# Words between white space, and words of letters and digits only.
SPACED = byte_values(b" \t\n\r\x0b\x0c")
PLAIN_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
PLAIN = byte_values(PLAIN_SEPARATORS)

_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a batch of texts into runs of about ``most`` bytes: first row,
    row after the last, bytes, and where each text begins (with the end).
    A null counts as an empty text; a text is never cut."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    ends = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + most, side="right")) - 1)
        yield low, high, data[ends[low]:ends[high]], ends[low:high + 1] - ends[low]
        low = high


def word_hashes(data: np.ndarray, bounds: np.ndarray, values: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first byte of every word of the texts that begin at
    ``bounds``, in order."""
    coded = values[data]
    inside = coded != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    first[begins] = inside[begins]
    start = np.flatnonzero(first)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), start
    sums = np.add.reduceat(coded * _power(_BASE, len(data)), start)
    hashes = mix(sums * _power(_BASE_INVERSE, len(data))[start])
    return hashes, np.searchsorted(bounds, start, side="right") - 1, start


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int = 5
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words.  A text with fewer words
    gives one shingle of all its words."""
    n = len(words)
    if not n:
        return words, rows
    total = np.zeros(n, np.uint64)
    full = np.zeros(n, bool)
    for i in range(size):
        left = max(0, n - i)
        same = np.zeros(n, bool)
        same[:left] = rows[i:] == rows[:left]
        part = np.zeros(n, np.uint64)
        part[:left] = words[i:] * (_ORDER[i % len(_ORDER)] + np.uint64(2 * (i // len(_ORDER))))
        total += np.where(same, part, np.uint64(0))
        full = same
    opening = np.ones(n, bool)
    opening[1:] = rows[1:] != rows[:-1]
    short = opening & ~full
    keep = full | short
    return mix(total[keep]), rows[keep]


def row_slices(rows: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` rows begins in ``rows`` (sorted), with the end."""
    return np.searchsorted(rows, np.arange(count + 1))

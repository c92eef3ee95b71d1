"""Vectorised word splitting and hashing of Arrow string columns.

The Python side of the text operators works on whole record batches: a batch's
UTF-8 bytes are split into words and every word gets a 64-bit hash, with numpy
over the byte buffer and no Python loop over words.  A-Z count as a-z.  Texts
are cut into pieces of about ``PIECE_BYTES`` at separators, so memory stays
bounded however long a text is; the result does not depend on the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
#: Rows of a batch are handled in groups of about this many bytes of text.
GROUP_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CASED = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES = _CASED[_LOWER]
_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 2**64)

#: Bytes that separate words: ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that separate words made of letters, digits and non-ASCII characters.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_RADIX, 2 * PIECE_BYTES), _powers(_INVERSE, 2 * PIECE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finalizer of MurmurHash3)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Words(NamedTuple):
    """Words of a group of rows, in order: hash, byte range in ``data``, and each row's word range."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # len(rows) = number of texts + 1; words of text i are rows[i]:rows[i + 1]
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row offsets into them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def row_groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a column holding about ``size`` bytes of text each (a longer text stands alone)."""
    _, at = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, last
        first = last


def split_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, cased: bool = False) -> Words:
    """Split every text of a column into words and hash them; ``cased`` tells A-Z from a-z."""
    values = _CASED if cased else _VALUES
    data, at = text_bytes(column)
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < at[1:]]
    first[edges] = inside[edges]  # a text's first byte begins a word of its own
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        low = starts[word]
        stop = max(word + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
        high = ends[stop - 1]
        if high - low > 2 * PIECE_BYTES:
            hashes[word] = _long_hash(data[low:high], values)
        else:
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum(values[data[low:high]] * _UP[: high - low], out=total[1:])
            s, e = starts[word:stop] - low, ends[word:stop] - low
            hashes[word:stop] = (total[e] - total[s]) * _DOWN[s]
        word = stop
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, at), data)


def _long_hash(word: np.ndarray, values: np.ndarray) -> np.uint64:
    """The hash of one word longer than a piece, summed piece by piece."""
    total, scale = 0, 1
    for k in range(0, len(word), PIECE_BYTES):
        part = word[k : k + PIECE_BYTES]
        total += int((values[part] * _UP[: len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * int(_UP[PIECE_BYTES]) % 2**64
    return np.uint64(total % 2**64)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each; a shorter text gives its whole sequence."""
    n = np.diff(words.rows)
    counts = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    text = np.repeat(np.arange(len(n)), counts)
    begin = np.repeat(words.rows[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(text))
    length = np.minimum(n, size)[text]
    out = length.astype(np.uint64)
    for k in range(size):
        inside = k < length
        h = words.hashes[np.where(inside, begin + k, 0)] if len(words.hashes) else words.hashes
        out = np.where(inside, mix(out * np.uint64(_RADIX) + h), out)
    return out, text


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of ``size`` consecutive words.

    The polynomial of a run is put together from those of shorter runs, whose
    lengths double, so a run of 50 words takes eight vector steps.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, width, run = np.zeros(n, np.uint64), 0, 1, hashes
    while True:
        scale = np.uint64(pow(_RADIX, width, 2**64))
        if size & width:
            total = total * scale + run[done : done + n]
            done += width
        if done == size:
            return mix(total)
        run = run[:-width] * scale + run[width:]
        width *= 2

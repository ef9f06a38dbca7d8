"""Words of many texts at once, as numpy arrays over an Arrow column.

Python tasks of this package read texts in Arrow batches. ``text_slices`` cuts a
batch into runs of rows of bounded size, and ``Words`` finds every word of such a
run with a few array operations: where it starts and ends, which row it belongs to,
and a 64-bit hash of its bytes. Word windows are hashed from the word hashes.

Both alphabets work on UTF-8 bytes, since every byte of a character outside ASCII is
itself outside ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

#: Everything but white space (space and the control characters 9 to 13).
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits, and every character outside ASCII.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums of them don't cancel."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; runs up to the usual slice size are kept."""
    if n > 2 * SLICE_BYTES:
        return _powers(base, n)
    if base not in _tables:
        _tables[base] = _powers(base, 2 * SLICE_BYTES)
    return _tables[base][:n]


def text_slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


class Words:
    """The words of each text of an Arrow string column; a null text has none.

    ``start`` and ``end`` are byte positions in ``data``, ``row`` is the row of each
    word and ``first[r]:first[r + 1]`` are the words of row r.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray = NON_SPACE, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        if lower:
            self.data = _LOWER[self.data]
        mask = alphabet[self.data]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < len(mask))]
        begins, ends = mask.copy(), mask.copy()
        begins[1:] &= ~mask[:-1]
        ends[:-1] &= ~mask[1:]
        begins[edge], ends[edge - 1] = mask[edge], mask[edge - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.count)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self):
            return np.zeros(0, dtype=np.uint64)
        n = len(self.data)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers(_BASE, n), out=total[1:])
        return mix((total[self.end] - total[self.start]) * powers(_BASE_INVERSE, n)[self.start])

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return self.first[self.row + 1] - np.arange(len(self))


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``length`` word hashes; runs past the end of the array are left out."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    factor = 0xD6E8FEB86659FD93 + 2 * seed
    for k in range(length):
        out += words[k:k + n] * np.uint64(factor)
        factor = factor * 0xA24BAED4963EE407 % (1 << 64)
    return mix(out)

"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers with numpy.

Two texts have the same word where the lower-cased (A-Z only) bytes are the
same. A word's hash is a polynomial over random 64-bit values of its bytes, so
the running sum over a column gives the hash of every word in a few array
operations. Two different words agree with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed in one array operation; longer words make longer pieces.
PIECE = 1 << 19
BASE = 0x9E3779B97F4A7C15 & ~7 | 5
WRAP = (1 << 64) - 1


def _classes(is_word) -> np.ndarray:
    return np.array([bool(is_word(b)) for b in range(256)])


#: Runs of anything but white space.
SPACED = _classes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Runs of ASCII letters and digits and of all characters beyond ASCII.
PLAIN = _classes(lambda b: b >= 0x80 or chr(b).isalnum())

_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_values[ord("A"):ord("Z") + 1] = _values[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least n of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, PIECE + 1), base & WRAP, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of n texts: text i has words first[i] to first[i + 1]."""

    hash: np.ndarray
    first: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def bounded(batches: Iterator[pa.RecordBatch], limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)
        pa.default_memory_pool().release_unused()  # else a task leaves its buffers to the process for good


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n + 1 offsets of its texts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(column: pa.Array, kind: np.ndarray) -> Words:
    data, offsets = text_bytes(column)
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    inside = kind[data]
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[:-1][offsets[:-1] < n]] = False  # no word spans two texts
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(_hashes(data, start, end), np.searchsorted(start, offsets))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out, a = np.empty(len(start), np.uint64), 0
    inverse = pow(BASE, -1, 1 << 64)
    while a < len(start):
        low = start[a]
        b = max(a + 1, int(np.searchsorted(end, low + PIECE, "right")))
        length = int(end[b - 1] - low)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(_values[data[low:low + length]] * _power(BASE, length)[:length], out=sums[1:])
        s, e = start[a:b] - low, end[a:b] - low
        out[a:b] = mix((sums[e] - sums[s]) * _power(inverse, length)[s])
        a = b
    return out


def hash_word(word: str) -> int:
    """The hash ``split_words`` gives to this one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(_hashes(data, np.array([0]), np.array([len(data)]))[0])


def shingles(words: Words, size: int, text: int) -> np.ndarray:
    """The sorted distinct runs of ``size`` words of one text, as hashes.

    A text with fewer words is one run; a text without words has none."""
    w = words.hash[words.first[text]:words.first[text + 1]]
    width = min(size, len(w))
    if not width:
        return w
    total = np.full(len(w) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + w[k:len(w) - width + k + 1]
    return np.unique(mix(total))

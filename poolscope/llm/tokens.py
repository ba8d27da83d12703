"""Token ids of text columns from a byte-level BPE tokenizer, each distinct piece encoded once.

A byte-level BPE tokenizer first splits a text into pieces (a word with the
blank before it, a number, marks, white space) and encodes each on its own.
Here numpy finds the same pieces for a whole column, and the tokenizer encodes
only those a task has not met before.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from poolscope.llm.words import BASE, _power, mix, text_bytes

SLICE = 1 << 20  # bytes split together
TOGETHER = 4096  # pieces the tokenizer encodes in one call
KEPT = 1_500_000  # pieces whose ids a process remembers
OTHER, LETTER, NUMBER, SPACE = range(4)
ENDINGS = {"s": 2, "t": 2, "m": 2, "d": 2, "re": 3, "ve": 3, "ll": 3}  # pieces that begin with an apostrophe


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Class and hash value of every code point; the tokenizer library says which are letters."""
    kind = np.zeros(0x110000, np.int8)
    text = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x40000))))  # no letters, numbers or blanks lie beyond
    for value, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run, _ in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            kind[ord(run[0]):ord(run[-1]) + 1] = value
    kind[0xD800:0xE000] = OTHER
    return kind, mix(np.arange(1, 0x110001, dtype=np.uint64))


def _starts(point: np.ndarray, kind: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character; edge marks the first character of each text."""
    blank = point == 0x20
    space = kind == SPACE
    starts = edge.copy()
    starts[1:] |= ~space[1:] & (kind[1:] != kind[:-1]) & ~blank[:-1]
    starts[1:] |= space[1:] & ~space[:-1]
    # The last of several blanks goes with the word that follows.
    starts[:-1] |= space[:-1] & ~space[1:] & ~edge[1:]
    padded = np.concatenate((point, np.zeros(3, point.dtype)))
    cut = np.concatenate((edge, np.ones(3, bool)))
    at = np.flatnonzero((point == 0x27) & starts)
    for letters, size in ENDINGS.items():
        fits = at[np.logical_and.reduce([(padded[at + k] == ord(c)) & ~cut[at + k]
                                         for k, c in enumerate(letters, 1)])] if len(at) else at
        starts[fits + 1] = False
        after = fits + size
        starts[after[after < len(starts)]] = True
    return starts


@dataclass
class Pieces:
    """Pieces of a slice of texts: where each starts and ends, its hash, and the first piece of every text."""

    text: str
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


class Splitter:
    """Finds the pieces that a byte-level BPE tokenizer, given as its JSON text, encodes one by one."""

    def __init__(self, definition: str) -> None:
        steps = json.loads(definition)
        split = steps.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or steps.get("normalizer"):
            raise ValueError("a byte-level tokenizer without normalizer and prefix blank is needed")
        added = steps.get("added_tokens") or []
        if any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip")) \
                or any(regex.search(r"\s", t["content"]) for t in added):
            raise ValueError("added tokens must be plain strings without white space")
        longest_first = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")

    def slices(self, column: pa.Array) -> Iterator[tuple[Pieces, np.ndarray, np.ndarray]]:
        """Pieces slice by slice, with the texts that start in the slice and those that start after it."""
        data, offsets = text_bytes(column)
        for low, high in _cuts(data, offsets):
            inside = (offsets >= low) & (offsets < high)
            yield self.split(data[low:high], offsets[inside] - low), inside, offsets >= high

    def split(self, data: np.ndarray, edges: np.ndarray) -> Pieces:
        """Pieces of UTF-8 bytes in which texts start at ``edges``. An added token in a text is one piece."""
        text = data.tobytes().decode()
        point = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds, values = _characters()
        lead = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # characters before each byte
        edge = np.zeros(len(point) + 1, bool)
        edge[lead[edges]] = edge[0] = True
        added = self._added(text, np.flatnonzero(edge[:-1])) if self.added.search(text) else []
        edge[[at for span in added for at in span]] = True
        starts = _starts(point, kinds[point], edge[:-1])
        for a, b in added:
            starts[a + 1:b] = False
        start = np.flatnonzero(starts)
        end = np.append(start[1:], len(point))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[point] * _power(BASE, len(point))[:len(point)])))
        hashes = (sums[end] - sums[start]) * _power(pow(BASE, -1, 1 << 64), len(point))[start]
        return Pieces(text, start, end, hashes, np.searchsorted(start, lead[edges]))

    def hashes(self, pieces: list[str]) -> np.ndarray:
        """Hashes of strings that are one piece each."""
        return np.concatenate([found.hash for found, _, _ in self.slices(pa.array(pieces))])

    def _added(self, text: str, edges: np.ndarray) -> list[tuple[int, int]]:
        """Spans of added tokens, none of which reaches over two texts."""
        bounds = [*edges.tolist(), len(text)]
        return [m.span() for a, b in zip(bounds, bounds[1:]) for m in self.added.finditer(text, a, b)]


def encode_pieces(tokenizer: Tokenizer, pieces: Pieces, which: np.ndarray) -> Iterator[list[int]]:
    """Ids of some of the pieces, through the merges of the tokenizer, a few thousand at a time."""
    for low in range(0, len(which), TOGETHER):
        spans = zip(pieces.start[which[low:low + TOGETHER]].tolist(), pieces.end[which[low:low + TOGETHER]].tolist())
        encoded = tokenizer.encode_batch_fast([pieces.text[a:b] for a, b in spans], add_special_tokens=False)
        yield from (tokens.ids for tokens in encoded)


class Encoder(Splitter):
    """Encodes columns just as the tokenizer does without adding tokens at the ends of a text."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        """Known pieces: their hashes in order, and where the ids of each lie in one array."""
        self.hashes, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after each other, and the n + 1 offsets of the texts; null is empty."""
        ids, total, ends = [np.zeros(0, np.uint32)], 0, np.zeros(len(column) + 1, np.int64)
        for pieces, inside, after in self.slices(column):
            own, sizes = self._ids(pieces)
            before = np.concatenate(([0], np.cumsum(sizes)))
            ends[inside] = total + before[pieces.first]
            total += int(before[-1])
            ends[after] = total
            ids.append(own)
        return np.concatenate(ids), ends

    def _ids(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces after each other, and how many each has."""
        distinct, where, which = np.unique(pieces.hash, return_index=True, return_inverse=True)
        slots = self._slots(distinct, pieces, where)
        sizes = self.size[slots][which]
        at = np.repeat(self.begin[slots][which] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.ids[at], sizes

    def _slots(self, distinct: np.ndarray, pieces: Pieces, where: np.ndarray) -> np.ndarray:
        """Places of distinct sorted hashes among the known ones; pieces not met before are encoded."""
        if len(self.hashes) + len(distinct) > KEPT:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct if len(self.hashes) else np.ones(len(at), bool)
        new |= at == len(self.hashes)
        if new.any():
            lists = list(encode_pieces(self.tokenizer, pieces, where[new]))
            size = np.fromiter(map(len, lists), np.int32, len(lists))
            used = self.used + int(size.sum())
            if used > len(self.ids):
                self.ids = np.concatenate((self.ids, np.zeros(max(used - len(self.ids), len(self.ids)), np.uint32)))
            self.ids[self.used:used] = np.fromiter(chain.from_iterable(lists), np.uint32, used - self.used)
            begin = self.used + np.cumsum(size) - size
            self.hashes, self.begin, self.size = (np.insert(old, at[new], add) for old, add in (
                (self.hashes, distinct[new]), (self.begin, begin), (self.size, size)))
            self.used = used
            at = at + np.cumsum(new) - new  # each new piece moves the later ones by one place
        return at


@cache
def encoder(definition: str) -> Encoder:
    """One encoder per process, so that later tasks know the pieces of earlier ones."""
    return Encoder(definition)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of about SLICE bytes that end with a text or before a blank between two ASCII letters."""
    low = 0
    while low < len(data):
        high = min(low + SLICE, len(data))
        while high < len(data):
            near = data[high - 1:high + 4098]
            letter = ((near | 0x20) >= 0x61) & ((near | 0x20) <= 0x7A)
            gaps = np.flatnonzero((near[1:-1] == 0x20) & letter[:-2] & letter[2:])
            after = int(offsets[np.searchsorted(offsets, high)])
            cut = min(high + int(gaps[0]) if len(gaps) else len(data), after)
            high = cut if len(gaps) or after <= high + 4096 else min(high + 4096, len(data))
            if len(gaps) or high == after:
                break
        yield low, high
        low = high

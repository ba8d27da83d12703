"""Documents packed into token sequences of one length, by minimum bin slack.

A window takes the longest piece still waiting and then the set of waiting
lengths that comes closest to its capacity. Which totals can be reached is a
bit set; shifting it by a length adds that length, and walking back over the
shifts gives how many pieces of each length to take. Only the multiset of
lengths matters for this, never the number of documents.

Each task packs its own documents while it reads them, so ids never move. What
does not fill a window waits for the next batch. A window that no set fills is
filled by cutting a waiting piece, and a task's last tokens go into sequences
of 1024, 512, 256, ... tokens. So no sequence needs padding.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from poolscope.llm.tokens import encoder

PIECE = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
         "sequence_id bigint, offset bigint, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of the tokenized ``docs`` (doc_id, text), placed in sequences.

    ``tokenizer`` is the path of a byte-level BPE definition, read on the
    driver. A document is its ids and ``end_id``; a null or empty text is that
    id alone. One row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens, sequence_id, offset in the sequence, and ids as
    little-endian 32-bit numbers. A sequence holds ``capacity`` ids, or a power
    of two for the last ids of a task. Every row of ``docs`` is packed, also
    where rows repeat."""
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pack, sent=sent, capacity=capacity, end_id=end_id), PIECE)


class Pool:
    """Pieces waiting for a window, by length. A piece is (document, start, ids, tokens of the document)."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.tokens = capacity, 0
        self.waiting: dict[int, deque] = {}
        self.lengths: list[int] = []

    def add(self, piece: tuple) -> None:
        n = len(piece[2])
        if n not in self.waiting:
            self.waiting[n] = deque()
            insort(self.lengths, n)
        self.waiting[n].append(piece)
        self.tokens += n

    def take(self, n: int) -> tuple:
        pieces = self.waiting[n]
        piece = pieces.popleft()
        if not pieces:
            del self.waiting[n]
            self.lengths.pop(bisect_left(self.lengths, n))
        self.tokens -= n
        return piece

    def closest(self, room: int) -> list[int]:
        """The waiting lengths whose sum comes closest to ``room`` without passing it."""
        reached, mask, steps = 1, (2 << room) - 1, []
        for n in reversed(self.lengths[:bisect_right(self.lengths, room)]):
            left, lot = min(len(self.waiting[n]), room // n), 1
            while left and not reached >> room:
                lot = min(lot, left)
                steps.append((n, lot, reached))
                reached |= reached << n * lot & mask
                left, lot = left - lot, lot * 2
            if reached >> room:
                break
        total, taken = reached.bit_length() - 1, []
        for n, lot, before in reversed(steps):
            if not before >> total & 1:
                taken += [n] * lot
                total -= n * lot
        return taken

    def window(self, size: int) -> list[tuple]:
        """Pieces that fill a window of ``size`` exactly; at least as many tokens must be waiting."""
        found, room = [], size
        if self.lengths[0] <= size:
            longest = self.lengths[bisect_right(self.lengths, size) - 1]
            found, room = [self.take(longest)], size - longest
            for n in self.closest(room):
                found.append(self.take(n))
                room -= n
        if room:
            doc, start, ids, total = self.take(self.lengths[-1])
            found.append((doc, start, ids[:room], total))
            self.add((doc, start + room, ids[room:], total))
        return found


def _pack(batches: Iterator[pa.RecordBatch], sent, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    tokens, pool = encoder(sent.value), Pool(capacity)
    sequence = TaskContext.get().partitionId() << 36
    rows: list[tuple] = []

    def place(pieces: list[tuple]) -> None:
        nonlocal sequence
        offset = 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, len(ids), total, sequence, offset, ids.tobytes()))
            offset += len(ids)
        sequence += 1

    def written() -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
        for at in range(0, len(rows), 5000):
            columns = zip(*rows[at:at + 5000])
            yield pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64())
                                   for n, c in zip(names, columns)], list(names))
        rows.clear()

    for batch in batches:
        docs = batch["doc_id"].to_pylist()
        for low in range(0, batch.num_rows, 1000):
            ids, ends = tokens.encode(batch["text"].slice(low, 1000))
            for k, doc in enumerate(docs[low:low + 1000]):
                own = np.append(ids[ends[k]:ends[k + 1]], np.uint32(end_id))
                whole = len(own) - len(own) % capacity
                for start in range(0, whole, capacity):
                    place([(doc, start, own[start:start + capacity], len(own))])
                if whole < len(own):
                    pool.add((doc, whole, own[whole:], len(own)))
            while pool.tokens >= capacity:
                place(pool.window(capacity))
            yield from written()
    while pool.tokens:
        place(pool.window(1 << pool.tokens.bit_length() - 1))
    yield from written()

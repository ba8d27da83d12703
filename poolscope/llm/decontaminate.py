"""Verbatim benchmark passages in documents, found with suffix arrays over the documents.

Documents stay where they are: every Arrow batch is one shard. Its words are
sorted into a suffix array, and a binary search looks up every window of every
benchmark item in it. Equal neighbours in the array are all places of a window,
and windows that follow each other in item and document join into the longest
verbatim match. Nothing is shuffled; the benchmark is sent to the tasks in
blocks of at most ``BLOCK_CHARS`` characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.llm.words import PLAIN, bounded, split_words

WINDOW = 13  # words of a window; a shorter item is one window
BLOCK_CHARS = 32_000_000  # benchmark text sent to the tasks at once
SHARD = 1 << 20  # words sorted together
LOOKUPS = 1 << 15  # windows searched together

MATCHES = "array<struct<item_id:string,item_start:bigint,doc_start:bigint,length:bigint>>"
RESULT = f"n_words bigint, n_hit bigint, matches {MATCHES}"


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with its columns and n_words, n_hit, matches; one row per row.

    Words are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased. n_hit counts the document's words inside any occurrence of a
    window. matches holds the longest verbatim matches: item_id, first word in
    the item, first word in the document, number of words. A null or empty
    text has no words, and such an item no windows. An item without an id
    counts for n_hit and has a null item_id. Columns of ``docs`` that have one
    of the new names are replaced."""
    wanted = ("n_words", "n_hit", "matches")
    docs = docs.select(*[c for c in docs.columns if c.lower() not in wanted])
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    found = docs.withColumns({"n_words": F.lit(0).cast("bigint"), "n_hit": F.lit(0).cast("bigint"),
                              "matches": F.array().cast(MATCHES)})
    schema = found.schema
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        words = split_words(rows["text"].combine_chunks(), PLAIN)
        query = (rows["item_id"].to_pylist(), words.hash, words.first)
        sent = docs.sparkSession.sparkContext.broadcast(query)
        found = found.mapInArrow(partial(_search, sent=sent), schema)
    return found


def is_contaminated(percent: int = 5) -> Column:
    """At least ``percent`` in a hundred of the document's words are hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, without the added columns."""
    return find_benchmark_text(docs, benchmark).where(~is_contaminated()).drop("n_words", "n_hit", "matches")


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, first word within all items, and length of every window."""
    size = np.diff(first)
    count = np.where(size >= WINDOW, size - WINDOW + 1, np.minimum(size, 1))
    item = np.repeat(np.arange(len(size)), count)
    within = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    return item, first[item] + within, np.minimum(size, WINDOW)[item]


def _search(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    names, tokens, first = sent.value
    item, at, length = _windows(first)
    spread = np.arange(WINDOW)
    padded = np.concatenate((tokens, np.zeros(WINDOW, np.uint64)))
    for batch in bounded(batches):
        words = split_words(batch["text"], PLAIN)
        # Texts follow each other, with a zero between them that no item holds.
        size, text = words.count(), np.repeat(np.arange(batch.num_rows), words.count())
        stream = np.zeros(len(words.hash) + batch.num_rows + WINDOW, np.uint64)
        stream[np.arange(len(text)) + text] = words.hash
        begin = words.first[:-1] + np.arange(batch.num_rows)
        windows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(at):
            for low in range(0, len(stream), SHARD):
                shard = stream[low:low + SHARD + WINDOW - 1]
                order = _suffix_array(shard)
                for k in range(0, len(at), LOOKUPS):
                    want = padded[at[k:k + LOOKUPS, None] + spread]
                    a, b = _range(shard, order, want, length[k:k + LOOKUPS])
                    count = b - a
                    which = np.repeat(np.arange(len(a)), count)
                    place = order[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + a[which]]
                    own = place < SHARD  # the overlap belongs to the next shard
                    windows.append(which[own] + k)
                    places.append(place[own] + low)
        window, place = np.concatenate(windows), np.concatenate(places)
        doc = np.searchsorted(begin, place, "right") - 1
        cover = np.zeros(len(stream) + 1, np.int64)
        np.add.at(cover, place, 1)
        np.add.at(cover, place + length[window], -1)
        hit = np.concatenate(([0], np.cumsum(np.cumsum(cover) > 0)))
        hits = hit[begin + size] - hit[begin]
        matches = [[] for _ in range(batch.num_rows)]
        for d, *match in _longest(doc, item[window], at[window] - first[item[window]],
                                  place - begin[doc], length[window]):
            matches[d].append(dict(zip(("item_id", "item_start", "doc_start", "length"),
                                       (names[match[0]], *match[1:]))))
        before = batch["matches"].to_pylist()
        new = {"n_words": pa.array(size, pa.int64()),
               "n_hit": pa.array(_joined_hits(before, hits, matches)),
               "matches": pa.array([a + b for a, b in zip(before, matches)], batch.schema.field("matches").type)}
        yield pa.record_batch([new.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)


def _joined_hits(before: list[list[dict]], hits: np.ndarray, matches: list[list[dict]]) -> np.ndarray:
    """Words hit by this block of the benchmark or by an earlier one."""
    out = hits.astype(np.int64)
    for k, old in enumerate(before):
        if old:
            out[k] = len(set().union(*(range(m["doc_start"], m["doc_start"] + m["length"])
                                       for m in old + matches[k])))
    return out


def _longest(doc, item, item_start, doc_start, length) -> Iterator[tuple[int, ...]]:
    """Join windows that follow each other in both item and document."""
    if not len(doc):
        return
    order = np.lexsort((doc_start, doc_start - item_start, item, doc))
    doc, item, item_start, doc_start, length = (x[order] for x in (doc, item, item_start, doc_start, length))
    same = (np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(item_start) == 1) & (np.diff(doc_start) == 1)
    head = np.flatnonzero(np.concatenate(([True], ~same)))
    tail = np.concatenate((head[1:], [len(doc)])) - 1
    total = doc_start[tail] + length[tail] - doc_start[head]
    yield from zip(*(x.tolist() for x in (doc[head], item[head], item_start[head], doc_start[head], total)))


def _suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Positions ordered by the WINDOW words that start there.

    Ranks of 1, 3 and 9 words are put together to those of the next length, so
    each step sorts one number per position."""
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    bits = int(len(tokens) + 1).bit_length()

    def later(rank: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate((rank[by:], np.zeros(min(by, len(rank)), np.int64)))[:len(rank)]

    for step in (1, 3):
        key = (rank << 2 * bits) | (later(rank, step) << bits) | later(rank, 2 * step)
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(len(tokens), np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
    return np.argsort((rank << bits) | later(rank, WINDOW - 9))


def _range(tokens: np.ndarray, order: np.ndarray, want: np.ndarray,
           length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the part of the suffix array whose first words are its own."""
    padded = np.concatenate((tokens, np.zeros(WINDOW, np.uint64)))
    spread, used = np.arange(WINDOW), np.arange(WINDOW) < length[:, None]
    row, ends = np.arange(len(want)), []
    for beyond in (False, True):
        low, high = np.zeros(len(want), np.int64), np.full(len(want), len(order))
        while (low < high).any():
            mid = (low + high) // 2
            have = padded[order[np.minimum(mid, len(order) - 1)][:, None] + spread]
            differ = (have != want) & used
            at = differ.argmax(1)
            below = np.where(differ[row, at], have[row, at] < want[row, at], beyond)
            going = low < high
            low, high = np.where(going & below, mid + 1, low), np.where(going & ~below, mid, high)
        ends.append(low)
    return ends[0], ends[1]

"""The highest-scoring documents for each query text, by the words they share.

Documents are searched in shards, each small enough for one task. Per query word
a shard has a posting list, the documents with the word and what it adds to
their score, and a table of the largest such impact over every run of 2**k postings. So
the largest impact in any interval of documents takes two look-ups, and the sum
over the words of a query bounds the score of every document in the interval.

The search opens the interval with the highest bound first. It scores the
document with the largest single impact there and splits the interval at it. It
ends when no bound reaches the documents already found, which a task keeps from
shard to shard. Short intervals are scored document by document.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator
from functools import partial, reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.llm.words import PLAIN, Words, bounded, split_words

SHARD = 1 << 22  # bytes of text searched together, or one longer text
QUERIES = 1 << 22  # bytes of query text per pass over the documents
SHORT = 512  # documents in an interval scored one by one
PLACE = 20  # bits for the place of a document in its shard


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each item of ``queries`` (item_id, text).

    Words are runs of ASCII letters, digits and all characters beyond ASCII, A-Z
    lower-cased. With N documents that have words, L words in all of them and n in one, a
    word in df documents weighs w = floor(1000 ln((2N + 2) / (2df + 1))), and one that
    occurs tf times adds w * (10**9 tf div (1000 tf + 8m)), where m = 10 + 90 n N div L.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0 only;
    equal scores are ranked by doc_id. Rows of ``queries`` with the same item_id are one
    item. Rows of ``docs`` without doc_id are left out, and each other row is a document,
    also where rows repeat. Null and empty texts have no words, and other columns change
    nothing. Queries are held in memory in blocks, each of which takes two passes over the documents."""
    spark, item = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    blocks = math.ceil((queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERIES)
    found = [spark.createDataFrame([], f"item_id {item}, rank int, doc_id bigint, score bigint")]
    for k in range(blocks):
        block = queries.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
        ids, terms, items = _query_words(block.toArrow())
        sent = spark.sparkContext.broadcast((terms, items, *_weights(docs, terms)))
        best = docs.mapInArrow(partial(_search, sent=sent, top=top), "item int, doc_id bigint, score bigint")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {item}")  # those of this block
        found.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)


def _query_words(block: pa.Table) -> tuple[list, np.ndarray, list[np.ndarray]]:
    """Distinct item ids, the hashes of all distinct words, and where each item's words are among those."""
    words = split_words(block["text"].combine_chunks(), PLAIN)
    terms, which = np.unique(words.hash, return_inverse=True)
    items: dict = {}
    for item, a, b in zip(block["item_id"].to_pylist(), words.first, words.first[1:]):
        items.setdefault(item, []).append(which[a:b])
    return list(items), terms, [np.unique(np.concatenate(parts)) for parts in items.values()]


def _known(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of all words that are query words: which one, and the text it stands in."""
    at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    known = terms[at] == words.hash
    return at[known], np.repeat(np.arange(len(words.first) - 1), words.count())[known]


def _weights(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Weight of each query word, number of documents with words, and number of words in all documents."""
    if not len(terms):
        return terms.astype(np.int64), 0, 0
    sent = docs.sparkSession.sparkContext.broadcast(terms)
    counted = docs.mapInArrow(partial(_count, sent=sent), "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    df = dict(map(tuple, counted.collect()))  # one row per query word and two more
    n = df.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * df.get(k, 0) + 1))) for k in range(len(terms))]
    return np.array(weights, np.int64), n, df.get(-2, 0)


def _count(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    """Documents with each query word; documents with words under -1, and their words under -2."""
    terms = sent.value
    df, n_docs, n_words = np.zeros(len(terms), np.int64), 0, 0
    for batch in bounded(batches):
        words = split_words(batch["text"], PLAIN)
        term, doc = _known(words, terms)
        df += np.bincount(np.unique(doc * len(terms) + term) % len(terms), minlength=len(terms))
        n_docs += int(np.count_nonzero(words.count()))
        n_words += len(words.hash)
    found = np.flatnonzero(df)
    yield pa.record_batch([pa.array(np.append(found, [-1, -2]), pa.int32()), pa.array(np.append(df[found], [n_docs, n_words]))],
                          ["term", "n"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows in tables of about SHARD bytes of text, each sorted by doc_id."""
    waiting, size = [], 0
    for batch in bounded(batches, SHARD):
        if waiting and (size + batch.nbytes > SHARD or sum(map(len, waiting)) + len(batch) > 1 << PLACE):
            yield pa.Table.from_batches(waiting).sort_by("doc_id")
            waiting, size = [], 0
        waiting.append(batch)
        size += batch.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting).sort_by("doc_id")


def _search(batches: Iterator[pa.RecordBatch], sent, top: int) -> Iterator[pa.RecordBatch]:
    terms, items, weights, n_docs, n_words = sent.value
    best: list[list[tuple]] = [[] for _ in items]  # (-score, doc_id), the best first
    for rows in _shards(batches) if n_words else ():
        shard = Shard(rows, terms, weights, n_docs, n_words)
        for words, found in zip(items, best):
            shard.search(words, found, top)
    rows = [(k, doc, -less) for k, found in enumerate(best) for less, doc in found]
    columns = zip(*rows) if rows else ([], [], [])
    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))],
                          ["item", "doc_id", "score"])


class Shard:
    """Posting lists of the query words in some documents, with their tables of largest impacts."""

    def __init__(self, rows: pa.Table, terms: np.ndarray, weights: np.ndarray, n_docs: int, n_words: int) -> None:
        self.docs = rows["doc_id"].to_numpy()
        self.size = len(self.docs)
        words = split_words(rows["text"].combine_chunks(), PLAIN)
        term, doc = _known(words, terms)
        self.posting, tf = np.unique(term * self.size + doc, return_counts=True)
        term, self.doc = np.divmod(self.posting, self.size)
        m = 10 + 90 * words.count() * n_docs // n_words
        self.impact = weights[term] * (10**9 * tf // (1000 * tf + 8 * m[self.doc]))
        self.first = np.searchsorted(self.posting, np.arange(len(terms) + 1) * self.size)
        # Level k holds, for every posting, the largest impact among it and the next 2**k - 1, and its document.
        levels = [self.impact << PLACE | self.doc]
        for k in range(int(np.diff(self.first).max()).bit_length() - 1):
            levels.append(np.maximum(levels[k][:-1 << k], levels[k][1 << k:]))
        self.largest = np.concatenate(levels)
        self.level = np.cumsum([0, *map(len, levels[:-1])])
        self.log = np.array([0, *(n.bit_length() - 1 for n in range(1, (1 << len(levels)) + 1))])

    def search(self, words: np.ndarray, best: list[tuple], top: int) -> None:
        """Merge the ``top`` documents for a query into those found before."""
        heap: list[tuple] = []

        def add(low: int, high: int, a: np.ndarray, b: np.ndarray) -> None:
            """Put an interval of documents on the heap, with its postings a to b of each word."""
            if not (b > a).any():
                return
            x, y = a[b > a], b[b > a]
            k = self.log[y - x]
            largest = np.maximum(self.largest[self.level[k] + x], self.largest[self.level[k] + y - (1 << k)])
            bound = int((largest >> PLACE).sum())
            if bound and (len(best) < top or (-bound, self.docs[low]) < best[-1]):
                heappush(heap, (-bound, low, high, int(largest.max()) & (1 << PLACE) - 1, a, b))

        def found(place: int, score: int) -> None:
            if score:
                insort(best, (-score, int(self.docs[place])))
                del best[top:]

        add(0, self.size, self.first[words], self.first[words + 1])
        while heap:
            less, low, high, split, a, b = heappop(heap)
            if len(best) == top and (less, self.docs[low]) >= best[-1]:
                if less > best[-1][0]:
                    break
            elif high - low <= SHORT:
                n = b - a
                at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
                scores = np.bincount(self.doc[at] - low, self.impact[at])  # below 2**53, so exact
                for k in np.flatnonzero(scores >= (-best[-1][0] if len(best) == top else 1)).tolist():
                    found(low + k, int(scores[k]))
            else:
                wanted = words * self.size + split
                at = np.searchsorted(self.posting, wanted)
                has = np.append(self.posting, -1)[at] == wanted
                found(split, int(self.impact[at[has]].sum()))
                add(low, split, a, at)
                add(split + 1, high, at + has, b)

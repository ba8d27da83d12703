"""Token counts of whole texts, without building the tokens.

Most pieces of a text (a word with the blank before it, a number, marks) are
themselves strings of the vocabulary. Before any text is read, every vocabulary
string is encoded alone: where that gives one token, a piece with that string
counts as one token wherever it stands, as pieces are encoded independently.
Only the other pieces go through the merges of the tokenizer, and a task
remembers how many tokens that left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from poolscope.llm.tokens import Pieces, Splitter, encode_pieces
from poolscope.llm.words import bounded

KEPT = 1_000_000  # pieces whose token counts a task remembers
COUNT = "doc_id bigint, n_bytes bigint, n_tokens bigint"


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that, encoded alone, are one token. There are no more than the vocabulary has."""
    tokenizer, plain = Tokenizer.from_str(definition), decoders.ByteLevel()
    strings = [plain.decode([written]) for written in tokenizer.get_vocab()]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return sorted({s for s, e in zip(strings, encoded) if len(e.ids) == 1})


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """How many tokens each text of ``docs`` (doc_id, text) has.

    ``tokenizer`` is the path of a byte-level BPE definition, read where the
    query is built. One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens,
    and over_limit, whether there are more than ``limit`` tokens. Nothing is
    added or cut off, and the string of an added token inside a text is that
    token. A null or empty text has no tokens; other columns change nothing."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    whole = Splitter(definition).hashes(whole_tokens(definition)).tobytes()
    sent = docs.sparkSession.sparkContext.broadcast((definition, whole))
    counted = docs.select("doc_id", "text").mapInArrow(partial(_count, sent=sent), COUNT)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


class Counter(Splitter):
    """Counts tokens of text columns; ``whole`` holds the hashes of all pieces that are one token."""

    def __init__(self, definition: str, whole: bytes) -> None:
        super().__init__(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = np.unique(np.frombuffer(whole, np.uint64))
        self._forget()

    def _forget(self) -> None:
        """Known pieces, by hash, and their tokens: at first those that are one token."""
        self.known, self.size = self.whole, np.ones(len(self.whole), np.int32)

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text; null has none."""
        total, ends = 0, np.zeros(len(column) + 1, np.int64)
        for pieces, inside, after in self.slices(column):
            before = np.concatenate(([0], np.cumsum(self._sizes(pieces))))
            ends[inside] = total + before[pieces.first]
            total += int(before[-1])
            ends[after] = total
        return np.diff(ends)

    def _sizes(self, pieces: Pieces) -> np.ndarray:
        """Tokens of each piece: one, or as many as merging leaves."""
        distinct, where, which = np.unique(pieces.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KEPT:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        merged = encode_pieces(self.tokenizer, pieces, where[new])
        self.known = np.insert(self.known, at[new], distinct[new])
        self.size = np.insert(self.size, at[new], [len(ids) for ids in merged])
        return self.size[np.searchsorted(self.known, distinct)][which]


@cache
def _counter(definition: str, whole: bytes) -> Counter:
    """One counter per process, so that later tasks know the pieces of earlier ones."""
    return Counter(definition, whole)


def _count(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    counter = _counter(*sent.value)
    for batch in bounded(batches):
        n_bytes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
        yield pa.record_batch([batch["doc_id"].cast(pa.int64()), n_bytes, pa.array(counter.count(batch["text"]))],
                              ["doc_id", "n_bytes", "n_tokens"])

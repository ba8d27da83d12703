"""Scores of text under two models learned from a corpus: words alone, and context-tree weighting.

The byte model predicts each byte from the 0 to ``DEPTH`` bytes before it, as eight
binary choices. In every context each choice, given the bits before it, has the
Krichevsky-Trofimov estimate (n + 1/2) / (total + 1) of what followed there;
context-tree weighting mixes the estimates of all depths by how well each depth
explains the corpus. The contexts are a table that grows with the corpus. They
are weighed from the longest up: subtrees below ``NEAR`` bytes in groups, the few
shorter contexts together. Texts are scored in chunks, whose distinct contexts
meet the subtrees they belong to. A context that the corpus does not hold leaves
the prediction to the longest one that it does.

The word model needs the count of every distinct word of the corpus. Counts of
the most frequent words, at most ``COMMON``, go to every task; the rest stay a
table with which the remaining words of the documents are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.words import SPACED, bounded, split_words, text_bytes
from poolscope.session import run_folder

DEPTH = 5  # preceding bytes in the longest context
NEAR = 2  # preceding bytes in the contexts that every task knows
COMMON = 1_000_000  # most word counts sent to every task
SLICE = 1 << 19  # bytes counted or scored together
CHUNK = 1 << 23  # bytes of the texts whose contexts are looked up together
SUBTREE = 1 << 17  # counts in a group of subtrees, about
WORD, CONTEXT, TEXT = range(3)  # kinds of counted items
DOCUMENT, WANTED = range(2)  # kinds of rows made from the texts

_lower = np.arange(256, dtype=np.int64)
_lower[ord("A"):ord("Z") + 1] += 32


def score_corpus(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), scored by models of ``training`` (text).

    Tokens are runs of anything but white space, A-Z lower-cased, and one end
    per text. Columns: doc_id, n_tokens, n_known (tokens found in training),
    train_tokens, base_score (sum of log10((c + 0.1) / (N + 0.1 * (V + 1)))),
    score (log10-probability of the text's bytes under the context tree) and
    bits_per_byte. A null text is empty: its only token is the end. Without
    training rows every token is unknown and N is 0."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-model")
    training.select("text").mapInArrow(_count, "kind int, item bigint, n bigint") \
        .groupBy("kind", "item").agg(F.sum("n").alias("n")).write.partitionBy("kind").parquet(f"{folder}/counts")
    counts = spark.read.schema("item bigint, n bigint, kind int").parquet(f"{folder}/counts")
    words = counts.where(F.col("kind") == WORD)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    texts = counts.where(F.col("kind") == TEXT).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    total, scale = total + texts, total + texts + 0.1 * (distinct + (texts > 0) + 1)

    least = _common_from(words)
    common = words.where(F.col("n") >= least).select("item", "n").toArrow()
    contexts = counts.where(F.col("kind") == CONTEXT).select("item", "n")
    parts = contexts.count() // SUBTREE + 64
    contexts.withColumn("part", _part(F.col("item"), parts).cast("int")).groupBy("part") \
        .applyInArrow(_subtrees, "part int, items binary, counts binary, near array<bigint>, below array<double>") \
        .write.parquet(f"{folder}/subtrees")
    subtrees = spark.read.parquet(f"{folder}/subtrees")
    follows = contexts.groupBy(_shorter(F.col("item"), NEAR).alias("item")).agg(F.sum("n").alias("n")).toArrow()
    below = (subtrees.select(F.explode(F.arrays_zip("near", "below")).alias("x"))
             .groupBy("x.near").agg(F.sum("x.below").alias("below")).toArrow())
    near = spark.sparkContext.broadcast(near_contexts(follows, below))

    sent = spark.sparkContext.broadcast((_Counts(common), texts, scale))
    document = ("row bigint, doc_id bigint, n_tokens bigint, n_known bigint, n_bytes bigint, base_score double, "
                "rare array<bigint>")
    schema = f"kind int, chunk bigint, part int, items binary, text string, {document}"
    docs.select("doc_id", "text").mapInArrow(partial(_look_up, sent=sent, parts=parts), schema) \
        .write.partitionBy("kind").option("compression", "zstd").parquet(f"{folder}/texts")
    made = spark.read.schema(schema).parquet(f"{folder}/texts")
    documents = made.where(F.col("kind") == DOCUMENT).drop("kind", "part", "items")
    logs = (subtrees.select("part", "items", "counts").groupBy("part")
            .cogroup(made.where(F.col("kind") == WANTED).select("part", "chunk", "items").groupBy("part"))
            .applyInArrow(partial(_predict, near=near), "chunk bigint, part int, logs binary"))
    scored = (documents.select("chunk", "row", "text").groupBy("chunk")
              .cogroup(logs.groupBy("chunk"))
              .applyInArrow(partial(_score, parts=parts), "row bigint, score double"))
    unknown = float(np.log10(0.1 / scale))
    rare = (documents.select("row", F.explode("rare").alias("item"))
            .join(words.where(F.col("n") < least).select("item", "n"), "item")
            .groupBy("row").agg(F.count(F.lit(1)).alias("known"),
                                F.sum(F.log10((F.col("n") + 0.1) / F.lit(scale)) - F.lit(unknown)).alias("gain")))
    return documents.drop("text", "chunk").join(scored, "row").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.size("rare") * F.lit(unknown) + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        "score", (-F.col("score") / F.lit(float(np.log10(2))) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def _common_from(words: DataFrame) -> int:
    """The least count with which at most COMMON words are at least as frequent."""
    sizes = words.groupBy(F.floor(F.log2("n") * 8).alias("eighth")).count().collect()
    seen, least = 0, 1 << 62
    for eighth, n in sorted(map(tuple, sizes), reverse=True):
        seen += n
        if seen > COMMON:
            break
        least = int(np.ceil(2 ** (eighth / 8) - 1e-9))
    return least


class _Counts:
    """Word counts by hash, found through the hash's leading bits."""

    def __init__(self, table: pa.Table) -> None:
        keys, counts = table["item"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(keys)
        self.keys, self.counts = np.append(keys[order], np.uint64(0)), np.append(counts[order], 0)
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        slots = (keys[order] >> self.shift).astype(np.int64)
        size = np.bincount(slots, minlength=1 << (64 - int(self.shift)))
        self.begin, self.most = (np.cumsum(size) - size).astype(np.int32), int(size.max(initial=0))

    def of(self, words: np.ndarray) -> np.ndarray:
        """The count of each word, 0 where it is not held."""
        at = self.begin[(words >> self.shift).astype(np.int64)]
        out, open_ = np.zeros(len(words), np.int64), np.arange(len(words))
        for _ in range(self.most):
            here = self.keys[at] == words[open_]
            out[open_[here]] = self.counts[at[here]]
            at = np.minimum(at + 1, len(self.keys) - 1)
            go = ~here & (self.keys[at] <= words[open_])
            open_, at = open_[go], at[go]
        return out


def _shorter(item, depth: int):
    """The item (context, byte) with only the nearest ``depth`` bytes of its context; column or array."""
    if isinstance(item, np.ndarray):
        return (item >> 8 * (DEPTH - depth + 1) << 8) | (item & 255)
    return F.shiftleft(F.shiftright(item, 8 * (DEPTH - depth + 1)), 8).bitwiseOR(item.bitwiseAND(F.lit(255)))


def _part(item, parts: int):
    """The group of subtrees that an item belongs to, by the nearest NEAR + 1 bytes; column or array."""
    top = item >> 8 * (DEPTH - NEAR) if isinstance(item, np.ndarray) else F.shiftright(item, 8 * (DEPTH - NEAR))
    spread = top * 2654435761
    return (spread >> 16 if isinstance(item, np.ndarray) else F.shiftright(spread, 16)) % parts


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each slice of a column's bytes, where it begins and the item of every byte: the
    bytes before it, the nearest in the highest place, and the byte itself."""
    for low in range(0, len(data), SLICE):
        from_ = max(0, low - DEPTH)
        part, lead = _lower[data[from_:low + SLICE]], low - from_
        padded = np.concatenate((np.zeros(DEPTH, np.int64), part))
        items = part[lead:].copy()
        edge = offsets[(offsets >= low - DEPTH) & (offsets < low + SLICE)] - low
        for k in range(1, DEPTH + 1):
            back = padded[DEPTH + lead - k:len(padded) - k].copy()
            for j in range(k):  # nothing before a text's first byte is part of its context
                at = edge + j
                back[at[(at >= 0) & (at < len(back))]] = 0
            items |= back << 8 * (DEPTH + 1 - k)
        yield low, items


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = 0

    def rows(kind: int, items: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.full(len(items), kind, np.int32)), pa.array(items.view(np.int64)),
                                pa.array(counts.astype(np.int64))], ["kind", "item", "n"])

    for batch in bounded(batches):
        texts += batch.num_rows
        yield rows(WORD, *np.unique(split_words(batch["text"], SPACED).hash, return_counts=True))
        found = [np.unique(items, return_counts=True) for _, items in _pieces(*text_bytes(batch["text"]))]
        if found:
            items, at = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
            yield rows(CONTEXT, items, np.bincount(at, np.concatenate([n for _, n in found])))
    yield rows(TEXT, np.zeros(1, np.int64), np.array([texts]))


def _once(items: np.ndarray) -> np.ndarray:
    """The distinct items in order; sorting is much faster here than np.unique, which hashes."""
    items = np.sort(items)
    return items[np.diff(items, prepend=-1) != 0]


def _distinct(data: np.ndarray, offsets: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted items of some texts, their order by part, and where each part begins in it."""
    found = [_once(items) for _, items in _pieces(data, offsets)]
    items = _once(np.concatenate([np.zeros(0, np.int64), *found]))
    part = _part(items, parts)
    order = np.argsort(part, kind="stable")
    return items, order, np.searchsorted(part[order], np.arange(parts + 1))


def _look_up(batches: Iterator[pa.RecordBatch], sent, parts: int) -> Iterator[pa.RecordBatch]:
    """Every text with its word scores, and the items of each chunk of texts by part."""
    counts, texts, scale = sent.value
    row = TaskContext.get().partitionId() << 40
    fields = {"kind": pa.int32(), "chunk": pa.int64(), "part": pa.int32(), "items": pa.binary(), "text": pa.string(),
              "row": pa.int64(), "doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(),
              "n_bytes": pa.int64(), "base_score": pa.float64(), "rare": pa.list_(pa.int64())}

    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.record_batch([pa.array(columns[c], kind) if c in columns else pa.nulls(n, kind)
                                for c, kind in fields.items()], list(fields))

    for batch in bounded(batches, CHUNK):
        n = batch.num_rows
        if not n:
            continue
        words = split_words(batch["text"], SPACED)
        text = np.repeat(np.arange(n), words.count())
        found = counts.of(words.hash)
        known = found > 0
        base = np.bincount(text[known], np.log10((found[known] + 0.1) / scale), n) + np.log10((texts + 0.1) / scale)
        first = np.concatenate(([0], np.cumsum(np.bincount(text[~known], minlength=n)))).astype(np.int32)
        data, offsets = text_bytes(batch["text"])
        yield rows(n, kind=np.full(n, DOCUMENT), chunk=np.full(n, row), text=batch["text"].cast(pa.string()),
                   row=np.arange(row, row + n), doc_id=batch["doc_id"].cast(pa.int64()), n_tokens=words.count() + 1,
                   n_known=np.bincount(text[known], minlength=n) + (texts > 0), n_bytes=np.diff(offsets),
                   base_score=base, rare=pa.ListArray.from_arrays(pa.array(first),
                                                                  pa.array(words.hash[~known].view(np.int64))))
        items, order, begin = _distinct(data, offsets, parts)
        held = np.flatnonzero(np.diff(begin))
        yield rows(len(held), kind=np.full(len(held), WANTED), chunk=np.full(len(held), row), part=held,
                   items=[items[order[begin[k]:begin[k + 1]]].tobytes() for k in held])
        row += n


def _subtrees(rows: pa.Table) -> pa.Table:
    """The counts of a part in order, and for each context of NEAR bytes the weighted
    log-probability of what followed the longer ones."""
    items, counts = rows["item"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(items)
    items, counts = items[order], counts[order]
    level, weighted = _weigh(items, counts)[0]
    near, at = np.unique(level.contexts >> 8, return_inverse=True)
    return pa.table({"part": pa.array([rows["part"][0].as_py()], pa.int32()), "items": [items.tobytes()],
                     "counts": [counts.tobytes()], "near": [near], "below": [np.bincount(at, weighted)]})


@dataclass
class _Level:
    """The contexts of one length: what followed them, how often up to each item, where each
    context begins, and how likely longer ones add nothing."""

    items: np.ndarray
    sums: np.ndarray
    contexts: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def _weigh(items: np.ndarray, counts: np.ndarray) -> list[tuple[_Level, np.ndarray]]:
    """The levels from NEAR + 1 to DEPTH bytes, each with its contexts' weighted log-probabilities."""
    out: list[tuple[_Level, np.ndarray]] = []
    for depth in range(DEPTH, NEAR, -1):
        if out:
            items, at = np.unique((items >> 16 << 8) | (items & 255), return_inverse=True)
            counts = np.bincount(at, counts)
        contexts, first = np.unique(items >> 8, return_index=True)
        own = _block(items, counts)
        if out:
            below = np.bincount(np.searchsorted(contexts, out[0][0].contexts >> 8), out[0][1])
            stop, weighted = _stop(own, below), np.logaddexp(own, below) + np.log(0.5)
        else:
            stop, weighted = np.ones(len(own)), own
        sums = np.concatenate(([0], np.cumsum(counts)))
        out.insert(0, (_Level(items, sums, contexts, np.append(first, len(items)), stop), weighted))
    return out


def near_contexts(follows: pa.Table, below: pa.Table) -> tuple[np.ndarray, ...]:
    """Predictions from contexts of up to NEAR bytes: the row of each such context, and by row
    the mixed chances of all bytes, the weight left to longer contexts and the longest one's own chances."""
    items, n = follows["item"].to_numpy(), follows["n"].to_numpy().astype(np.float64)
    held, at = np.unique(items >> 8, return_inverse=True)
    two = np.bincount(at * 256 + (items & 255), n, len(held) * 256).reshape(-1, 256)
    one = np.bincount((items >> 16) * 256 + (items & 255), n, 1 << 16).reshape(256, 256)
    none = one.sum(0, keepdims=True)
    deeper = np.zeros(len(held))
    deeper[np.searchsorted(held, below["near"].to_numpy())] = below["below"].to_numpy()

    chance, blocks = zip(*map(_estimates, (none, one, two)))
    own = blocks[2]
    stop_two, weighted = _stop(own, deeper), np.logaddexp(own, deeper) + np.log(0.5)
    deeper = np.bincount(held >> 8, weighted, 256)
    own = blocks[1]
    seen = one.sum(1) > 0
    stop_one, weighted = _stop(own, deeper), (np.logaddexp(own, deeper) + np.log(0.5)) * seen
    stop_none = _stop(blocks[0], weighted.sum(keepdims=True))

    rest_one = (1 - stop_none) * (1 - stop_one)
    mixed_one = stop_none * chance[0] + ((1 - stop_none) * stop_one)[:, None] * chance[1]
    mixed_two = mixed_one[held >> 8] + (rest_one[held >> 8] * stop_two)[:, None] * chance[2]
    # A context of two bytes that is not held is predicted by its nearer byte, or by none.
    alone = np.where(seen[:, None], mixed_one + rest_one[:, None] * chance[1], chance[0])
    row = np.repeat(np.arange(256), 256) + len(held)
    row[held] = np.arange(len(held))
    return (row, np.concatenate((mixed_two, alone)).astype(np.float32),
            np.concatenate((rest_one[held >> 8] * (1 - stop_two), np.zeros(256))),
            np.concatenate((chance[2], alone)).astype(np.float32))


def chances(items: np.ndarray, near: tuple[np.ndarray, ...], levels: list[_Level]) -> np.ndarray:
    """The chance of each item's byte after its context."""
    row, mixed, rest, own = near
    at, byte = row[items >> 8 * (DEPTH - NEAR + 1)], items & 255
    out, rest, last = mixed[at, byte].astype(np.float64), rest[at], own[at, byte].astype(np.float64)
    for depth, level in enumerate(levels, NEAR + 1):
        wanted = _shorter(items, depth)
        at = np.minimum(np.searchsorted(level.contexts, wanted >> 8), len(level.contexts) - 1)
        held = level.contexts[at] == wanted >> 8
        out += np.where(held, 0, rest * last)
        rest = np.where(held, rest, 0)
        last = np.where(held, _estimate(level, wanted, at), last)
        out += rest * level.stop[at] * last
        rest = rest * (1 - level.stop[at])
    return out + rest * last


def _predict(subtrees: pa.Table, wanted: pa.Table, near) -> pa.Table:
    """log10-probabilities of the items that each chunk wants from one part, in their order."""
    levels = []
    if len(subtrees) and len(wanted):
        levels = [x for x, _ in _weigh(np.frombuffer(subtrees["items"][0].as_py(), np.int64),
                                       np.frombuffer(subtrees["counts"][0].as_py(), np.int64))]
    logs = [np.log10(chances(np.frombuffer(x.as_py(), np.int64), near.value, levels)).astype(np.float32).tobytes()
            for x in wanted["items"]]
    return pa.table({"chunk": wanted["chunk"], "part": wanted["part"], "logs": pa.array(logs, pa.binary())})


def _score(texts: pa.Table, logs: pa.Table, parts: int) -> pa.Table:
    """The log10-probability of each text of a chunk."""
    texts, logs = texts.sort_by("row"), logs.sort_by("part")
    data, offsets = text_bytes(texts["text"].combine_chunks())
    items, order, _ = _distinct(data, offsets, parts)
    log, score = np.zeros(len(items)), np.zeros(len(texts))
    log[order] = np.frombuffer(b"".join(logs["logs"].to_pylist()), np.float32)
    for low, part in _pieces(data, offsets):
        own, at = np.unique(part, return_inverse=True)
        begin = np.unique(np.clip(offsets, low, low + len(part))) - low
        begin = begin[begin < len(part)]
        sums = np.add.reduceat(log[np.searchsorted(items, own)][at], begin)
        np.add.at(score, np.searchsorted(offsets, begin + low, "right") - 1, sums)
    return pa.table({"row": texts["row"], "score": score})


def _estimate(level: _Level, items: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The chance that the context at ``at`` alone gives to each item's byte, bit by bit."""
    low, high, out = level.first[at], level.first[at + 1], np.ones(len(items))
    total = level.sums[high] - level.sums[low]
    for bit in range(7, -1, -1):
        one = items >> bit & 1 == 1
        middle = np.searchsorted(level.items, (items >> bit | 1) << bit)  # where this bit turns from 0 to 1
        low, high = np.where(one, middle, low), np.where(one, high, middle)
        n = level.sums[high] - level.sums[low]
        out *= (n + 0.5) / (total + 1)
        total = n
    return out


def _estimates(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of 256 counts: the chances of all bytes, and the log-probability of what was counted."""
    chance, block = np.ones(counts.shape), np.zeros(len(counts))
    for bit in range(8):
        total = counts.reshape(len(counts), counts.shape[1] // 2, 2).sum(2)
        chance *= np.repeat((counts + 0.5) / (np.repeat(total, 2, 1) + 1), 1 << bit, 1)
        block += (_log_gamma(counts + 0.5) - _log_gamma(np.float64(0.5))).sum(1) - _log_gamma(total + 1).sum(1)
        counts = total
    return chance, block


def _block(items: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-probability that each context's estimates gave to all that followed it; ``items`` are in order."""
    keys, n, out = items, counts.astype(np.float64), 0.0
    for bit in range(9):  # bits of the byte that are left out
        gain = _log_gamma(n + 0.5) - _log_gamma(np.float64(0.5)) if bit < 8 else 0.0
        if bit:
            gain = gain - _log_gamma(n + 1)
        out = out + np.add.reduceat(gain, np.flatnonzero(np.diff(keys >> (8 - bit), prepend=-1)))
        first = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
        keys, n = keys[first] >> 1, np.add.reduceat(n, first)
    return out


def _stop(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """How likely the corpus makes it that longer contexts add nothing."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700)))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, five steps up where it is exact enough."""
    z = x + 5
    return ((z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3)
            + 1 / (1260 * z ** 5) - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4)))

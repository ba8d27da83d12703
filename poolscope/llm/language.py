"""Language of mixed text: word scores from byte trigrams, smoothed by a Viterbi pass.

Training counts the byte trigrams of every labelled text per language, and the
writing systems each language uses. A word then gets one score per language:
the log-likelihood of its trigrams. Its script leaves only the languages
written in it. A Viterbi pass with a penalty for each change of language labels
the spans of a text, and the language with the most letters names the text.
All counts are sums over the whole table; the model has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.words import bounded, text_bytes

BUCKETS = 1 << 16  # hashed trigrams counted per language
SWITCH = 12.0  # log-likelihood that a change of language costs
SCRIPT_SHARE = 0.01  # a language uses a script that holds this share of its letters
SLICE = 1 << 20  # bytes scored together
GROUP = 1 << 20  # bytes labelled together
UNKNOWN = "und"
SPAN = "array<struct<lang:string,first_word:bigint,n_words:bigint>>"

#: Scripts by the first byte of a character: Latin, Greek, Cyrillic, Armenian, Hebrew,
#: Arabic, Indic and neighbours, Georgian and others, kana, Han, Hangul.
SCRIPTS = [(0x41, 0x5A), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD5), (0xD6, 0xD7),
           (0xD8, 0xDF), (0xE0, 0xE0), (0xE1, 0xE1), (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED)]
_script = np.full(256, -1, np.int8)
for _k, (_a, _b) in enumerate(SCRIPTS):
    _script[_a:_b + 1] = _k
_script[0x61:0x7B] = _script[0xC3:0xCD] = 0
# White space, digits and ASCII marks separate words; A-Z is lower-cased.
_byte = np.array([b | 0x20 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                  for b in range(256)], np.uint32)


@dataclass
class Model:
    """languages, their log-probability per trigram bucket, and their scripts as bits."""

    languages: list[str]
    logs: np.ndarray
    scripts: np.ndarray


def fit_languages(labelled: DataFrame) -> Model:
    """A model of the rows (text, lang) with both present; no such row gives a model without languages."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = (rows.mapInArrow(_count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    table = counts.toArrow()
    names, lang = np.unique(np.array(table["lang"].to_pylist(), object).astype(str), return_inverse=True)
    tally = np.zeros((len(names), BUCKETS + len(SCRIPTS)))
    tally[lang, table["bucket"].to_numpy()] = table["n"].to_numpy()
    grams, scripts = tally[:, :BUCKETS] + 0.5, tally[:, BUCKETS:]
    used = scripts >= np.maximum(1, SCRIPT_SHARE * scripts.sum(1, keepdims=True))
    return Model(names.tolist(), np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32).copy(),
                 used.T.copy())


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred, score, known_share and spans; columns of those names are replaced.

    lang_pred is a language of the model, or 'und' where the text is null or
    holds no letter. score is the share of the text's letters, by bytes, in
    spans of that language; known_share is that of all languages together. Symbols such
    as emoji, bullets and dashes are no letters. spans lists runs of words with one language. Text
    in a script that no language uses gets the likeliest language and score 0."""
    docs = docs.select(*[c for c in docs.columns if c.lower() not in ("lang_pred", "score", "known_share", "spans")])
    new = docs.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double"),
                            "known_share": F.lit(None).cast("double"), "spans": F.lit(None).cast(SPAN)})
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_identify, sent=sent), new.schema)


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes of a column at word ends, about SLICE bytes each."""
    low = 0
    while low < len(data):
        high = min(low + SLICE, len(data))
        while high < len(data):
            gaps = np.flatnonzero(_byte[data[high:high + 4096]] == 0x20)
            high = min(high + (int(gaps[0]) if len(gaps) else 4096), len(data))
            if len(gaps):
                break
        yield low, high
        low = high


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that ends at each byte, blanks around the piece."""
    b = np.concatenate((np.full(2, 0x20, np.uint32), _byte[data]))
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams and letters by script of each language, summed over the partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in bounded(batches):
        data, offsets = text_bytes(batch["text"])
        names, lang = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
        where = np.repeat(lang.astype(np.int16), np.diff(offsets))
        for low, high in _slices(data, offsets):
            part, of = data[low:high], where[low:high].astype(np.int64)
            width = BUCKETS + len(SCRIPTS)
            tally = np.bincount(of * width + _grams(part), minlength=len(names) * width)
            kind = _script[part]
            tally += np.bincount((of * width + BUCKETS + kind)[kind >= 0], minlength=len(names) * width)
            for name, row in zip(names.tolist(), tally.reshape(len(names), width)):
                totals[name] = totals.get(name, 0) + row
    for name, row in totals.items():
        at = np.flatnonzero(row)
        yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()),
                               pa.array(row[at], pa.int64())], ["lang", "bucket", "n"])


def _symbols(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to symbols and marks beyond ASCII: dashes, bullets, box drawing, emoji."""
    after = np.append(data[1:], np.uint8(0))
    first = ((data == 0xC2) & ~np.isin(after, (0xAA, 0xB5, 0xBA)) | (data == 0xE2) & (after < 0xB0)
             | (data == 0xF0) & (after == 0x9F) | (data == 0xEF) & ((after == 0xB8) | (after == 0xBF)))
    start = np.where(data & 0xC0 != 0x80, np.arange(len(data)), 0)
    return first[np.maximum.accumulate(start)]


def _word_scores(data: np.ndarray, offsets: np.ndarray, model: Model) -> tuple[np.ndarray, ...]:
    """Start, letter bytes, usable languages and score per language of each word."""
    parts = []
    for low, high in _slices(data, offsets):
        part = data[low:high]
        letter = _byte[part] != 0x20
        before = np.concatenate(([False], letter[:-1]))
        edge = offsets[(offsets >= low) & (offsets < high)] - low
        before[edge] = False
        start = np.flatnonzero(letter & ~before)
        if not len(start):
            continue
        score = np.add.reduceat(model.logs[_grams(part)], start, axis=0)
        size = np.add.reduceat((letter & ~_symbols(part)).astype(np.int64), start)
        kind = _script[part]
        main = np.maximum.reduceat(kind, start)  # of a word in several scripts, the one beyond Latin
        allowed = np.where(main[:, None] >= 0, model.scripts[main], False)
        parts.append((start + low, size, allowed, score))
    if not parts:
        n = len(model.languages)
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, n), bool), np.zeros((0, n), np.float32)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _viterbi(score: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best language of every word; all texts of the batch advance together."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    active = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
    begin = first[:-1][order]
    best = np.zeros((len(size), score.shape[1]), np.float32)
    stay = np.ones(score.shape, bool)  # whether a word's language continues that of the word before
    top = np.zeros(len(score), np.int16)  # else the best language of the word before
    for t, n in enumerate(active):
        now = best[:n]
        at = begin[:n] + t
        if t:
            lead = now.argmax(1)
            change = now[np.arange(n), lead][:, None] - SWITCH
            stay[at], top[at] = now >= change, lead
            now = np.maximum(now, change)
        best[:n] = now + score[at]
    lang = np.zeros(len(score), np.int16)
    state = best.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        lang[at] = state[:n]
        if t:
            state[:n] = np.where(stay[at, state[:n]], state[:n], top[at])
    return lang


def _groups(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of similar length together, about GROUP bytes at a time: the Viterbi pass takes as
    many steps as the longest text of a group has words."""
    size = np.diff(text_bytes(column)[1])
    order = np.argsort(-size, kind="stable")
    group = np.cumsum(size[order]) // GROUP
    yield from np.split(order, np.flatnonzero(np.diff(group)) + 1)


def _identify(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    model = sent.value
    for batch in bounded(batches):
        n = batch.num_rows
        pred, share, spans = np.full(n, UNKNOWN, object), np.zeros(n), np.empty(n, object)
        known = np.zeros(n)
        for rows in _groups(batch["text"]):
            pred[rows], share[rows], known[rows], spans[rows] = _label(batch["text"].take(pa.array(rows)), model)
        new = {"lang_pred": pa.array(pred, pa.string()), "score": pa.array(share, pa.float64()),
               "known_share": pa.array(known, pa.float64())}
        columns = {c: batch[c] for c in batch.schema.names}
        columns |= new | {"spans": pa.array(spans.tolist(), pa.list_(pa.struct(
            [("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])))}
        yield pa.record_batch(list(columns.values()), list(columns))


def _label(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Language, its share, the share of all languages and the spans of each text."""
    names, n_lang, n = model.languages, len(model.languages), len(column)
    pred, share, spans = np.full(n, UNKNOWN, object), np.zeros(n), np.empty(n, object)
    spans[:] = [[] for _ in range(n)]
    data, offsets = text_bytes(column)
    if not n_lang or not len(data):
        return pred, share, share, spans
    start, size, allowed, score = _word_scores(data, offsets, model)
    first = np.searchsorted(start, offsets)
    known = allowed.any(1)
    score[known[:, None] & ~allowed] -= 1e4
    lang = _viterbi(score, first)
    text = np.repeat(np.arange(n), np.diff(first))
    letters = np.bincount(text * n_lang + lang, size, n * n_lang).reshape(-1, n_lang)
    sure = np.bincount(text * n_lang + lang, size * known, n * n_lang).reshape(-1, n_lang)
    top = letters.argmax(1)
    share = sure[np.arange(n), top] / np.maximum(letters.sum(1), 1)
    any_share = sure.sum(1) / np.maximum(letters.sum(1), 1)
    head = np.flatnonzero(np.diff(text * n_lang + lang, prepend=-1))
    for a, b in zip(head.tolist(), [*head[1:].tolist(), len(text)]):
        spans[text[a]].append({"lang": names[lang[a]], "first_word": a - int(first[text[a]]), "n_words": b - a})
    plain = np.concatenate(([0], np.cumsum(((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A))))
    plain = plain[offsets[1:]] > plain[offsets[:-1]]
    for k in range(n):
        # Without an ASCII letter, only the characters tell letters from marks.
        if plain[k] or any(map(str.isalpha, column[k].as_py() or "")):
            pred[k] = names[top[k]]
        else:
            share[k], any_share[k], spans[k] = 0, 0, []
    return pred, share, any_share, spans

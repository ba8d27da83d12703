"""Spelling variants: words of a corpus one edit apart, each with its usual form.

Two bigrams of a word that do not overlap, its pivots, cannot both be spoilt by
one edit. So one of them also stands in the other word, at the same place or
one further, and everything on one side of it is the same in both words.
Pivots are chosen among the rarest bigrams of a word, its prefix, which must be
long enough that two of them are apart. Of two near words, the one whose prefix
ends first in order of rarity then has a pivot in the prefix of the other. That
pairs each word with few others, and every pair is checked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.session import run_folder

LETTERS = "A-Za-zÀ-ÿ"  # so there are at most 90 * 90 bigrams
LOWER = bytes(k + 32 if chr(k) in ascii_uppercase else k for k in range(256))
DISTINCT = 200_000  # words a task counts before it hands them on


def count_words(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """Runs of Latin letters in all texts of ``docs`` (text), A-Z lower-cased, with how often each occurs (n)."""
    pattern = f"[{LETTERS}]{{{least_length},}}"
    parts = docs.select("text").mapInArrow(partial(_count, pattern=pattern), "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """Words of ``docs`` (text) with the more frequent words they are probably variants of.

    Words are runs of Latin letters of at least ``least_length`` (4 or more)
    that occur ``least_count`` times or more. One row per word: form, the most frequent
    word one inserted, deleted or replaced letter away if it occurs ``factor``
    times as often (ties: the first in code-point order), else null; root, where forms
    lead in the end, or the word itself; n; n_near, words one edit away; form_n.
    Null and empty texts have no words, and other columns change nothing."""
    if least_length < 4:
        raise ValueError("words need four letters to have two bigrams apart")
    if factor < 2:
        raise ValueError("a form must be more frequent than its variant")
    spark = docs.sparkSession
    out = run_folder(spark, "spelling")
    count_words(docs, least_length).where(F.col("n") >= least_count).write.parquet(f"{out}/words")
    words = spark.read.parquet(f"{out}/words")

    near_pairs(words).write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")

    def end(word: str, other: str) -> Column:
        least_first = F.struct((-F.col(other)["n"]).alias("less"), F.col(other)["word"].alias("form"))
        return F.struct(F.col(word)["word"].alias("word"), least_first.alias("near"))

    ends = F.explode(F.array(end("a", "b"), end("b", "a")))
    near = (pairs.select(ends.alias("end")).select("end.*").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near")))
    form_n = -F.col("near.less")
    usual = form_n >= factor * F.col("n")
    words.join(near.hint("merge"), "word", "left").select(
        "word", F.when(usual, F.col("near.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, form_n).alias("form_n")).write.parquet(f"{out}/forms")
    forms = spark.read.parquet(f"{out}/forms")
    roots = _roots(forms.where(F.col("form").isNotNull()).select("word", "form"))
    return forms.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct ``words`` (word, n) that are one edit apart, each pair once."""
    letters = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(letters, lambda k: F.substring("word", k, 2))).alias("gram"))
    counted = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()  # at most 8,100 rows
    rarity = {r["gram"]: (k, r["n"]) for k, r in enumerate(sorted(counted, key=lambda r: (r["n"], r["gram"])))}
    sent = words.sparkSession.sparkContext.broadcast(rarity)
    keyed = words.mapInArrow(partial(_keys, sent=sent),
                             "word string, n bigint, last int, pivots array<string>, prefix array<string>")

    def side(keys: str, name: str) -> DataFrame:
        return keyed.select(F.struct("word", "n").alias(name), F.col("last").alias(f"{name}_last"),
                            F.explode(keys).alias("key")).withColumn("key", F.xxhash64("key"))

    # Words are small beside their keys, and Spark would take the keys for as small and broadcast them.
    found = (side("pivots", "a").join(side("prefix", "b").hint("merge"), "key")
             .where((F.col("a_last") <= F.col("b_last")) & (F.levenshtein("a.word", "b.word", 1) == 1)))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where the links (word, form) lead in the end. A form is always more frequent, so they end."""
    done, roots = False, forms.select("word", F.col("form").alias("root"))
    while not done:
        step = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
        moved = roots.join(step.hint("merge"), "root", "left").checkpoint()
        done = moved.where(F.col("next").isNotNull()).isEmpty()
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
    return roots


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all else as it is."""
    return text.encode().translate(LOWER).decode()


def _count(batches: Iterator[pa.RecordBatch], pattern: str) -> Iterator[pa.RecordBatch]:
    runs, counts = re.compile(pattern), Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(m[0] for m in runs.finditer(lower_ascii(text.as_py() or "")))
            if len(counts) >= DISTINCT:
                yield counted()
                counts.clear()
    yield counted()


def prefix_and_pivots(word: str, rarity: dict[str, tuple[int, int]]) -> tuple[list[int], tuple[int, int], int]:
    """Places of a word's rarest bigrams, of its two pivots among them, and the rank at which the prefix ends.

    Of all pairs of bigrams in the prefix that do not overlap, the pivots occur in the fewest words."""
    ranks = [rarity[word[k:k + 2]] for k in range(len(word) - 1)]
    last = sorted(ranks)[2][0]
    prefix = [k for k, (rank, _) in enumerate(ranks) if rank <= last]  # every place of the last bigram counts
    best, pair, cheapest, behind = None, (0, 0), None, 0
    for k in prefix:
        while prefix[behind] <= k - 2:  # the cheapest bigram that ends before this one
            if cheapest is None or ranks[prefix[behind]][1] < ranks[cheapest][1]:
                cheapest = prefix[behind]
            behind += 1
        if cheapest is not None and (best is None or ranks[cheapest][1] + ranks[k][1] < best):
            best, pair = ranks[cheapest][1] + ranks[k][1], (cheapest, k)
    return prefix, pair, last


def _agreeing(word: str, k: int, length: int) -> Iterator[str]:
    """Keys under which a word of ``length`` letters is found if it has the bigram at ``k`` of ``word`` and is one edit away.

    Up to the bigram, or from it on, both words are the same. Where that is less than half of
    the other word, the edit lies in its first or in its second half, and the half without it counts too."""
    n, half = len(word), length // 2 + 1
    if k + 2 >= half:
        yield "<" + word[:k + 2]
    else:
        yield f"{k}<{word[:half]}"
        yield f"{word[:k + 2]}-{word[n - length + half:]}"
    if n - k >= half:
        yield ">" + word[k:]
    else:
        yield f"{n - k}>{word[-half:]}"
        yield f"{word[:length - half]}+{word[k:]}"


def _keys(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    """Keys that near words share: one's from its pivots, the other's from its prefix."""
    for batch in batches:
        pivots, prefixes, lasts = [], [], []
        for word in batch["word"].to_pylist():
            prefix, pair, last = prefix_and_pivots(word, sent.value)
            n = len(word)
            pivots.append(list({key for k in pair for m in (n - 1, n, n + 1) for key in _agreeing(word, k, m)}))
            prefixes.append([key for k in prefix for key in _agreeing(word, k, n)])
            lasts.append(last)
        yield pa.record_batch([batch["word"], batch["n"], pa.array(lasts, pa.int32()), pa.array(pivots, pa.list_(pa.string())),
                               pa.array(prefixes, pa.list_(pa.string()))], ["word", "n", "last", "pivots", "prefix"])

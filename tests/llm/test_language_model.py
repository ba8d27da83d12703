"""The context tree against one worked out node by node. All texts are made up for the tests."""

import random
from collections import Counter, defaultdict
from math import exp, lgamma, log, log10

import pytest

from poolscope.llm.language_model import DEPTH, score_corpus


def choices(byte):
    """The eight bits of a byte, each with the bits before it."""
    return [((8 - k, byte >> k + 1), byte >> k & 1) for k in range(7, -1, -1)]


def brute_force(learned: list[str], text: str) -> float:
    """log10-probability of ``text`` after weighing every context that ``learned`` holds."""
    seen = defaultdict(Counter)
    for one in learned:
        data = one.lower().encode()
        for k, byte in enumerate(data):
            before = bytes(DEPTH) + data[:k]
            for depth in range(DEPTH + 1):
                seen[before[len(before) - depth:]].update(choices(byte))
    longer = defaultdict(set)
    for context in seen:
        if context:
            longer[context[1:]].add(context)

    def own(context):
        found = 0.0
        for node in {node for node, _ in seen[context]}:
            a, b = seen[context][node, 0], seen[context][node, 1]
            found += lgamma(a + 0.5) + lgamma(b + 0.5) - 2 * lgamma(0.5) - lgamma(a + b + 1)
        return found

    weighted, stop = {}, {}
    for context in sorted(seen, key=len, reverse=True):
        if len(context) == DEPTH:
            weighted[context], stop[context] = own(context), 1.0
            continue
        here, below = own(context), sum(weighted[c] for c in longer[context])
        top = max(here, below)
        weighted[context] = top + log(0.5 * (exp(here - top) + exp(below - top)))
        stop[context] = 1 / (1 + exp(min(700, below - here)))

    def chance(context, byte):
        out = 1.0
        for node, bit in choices(byte):
            a, b = seen[context][node, bit], seen[context][node, 1 - bit]
            out *= (a + 0.5) / (a + b + 1)
        return out

    total, data = 0.0, text.lower().encode()
    for k, byte in enumerate(data):
        before, out, rest = bytes(DEPTH) + data[:k], 0.0, 1.0
        for depth in range(DEPTH + 1):
            context = before[len(before) - depth:]
            ends = depth == DEPTH or before[len(before) - depth - 1:] not in seen
            part = rest if ends else rest * stop[context]
            out += part * chance(context, byte)
            rest -= part
            if ends:
                break
        total += log10(out)
    return total


def test_scores_match_a_tree_worked_out_node_by_node(spark):
    rng = random.Random(4)
    learned = ["".join(rng.choices(["ab", "ba", "Abc", " ", "é", "да"], k=40)) for _ in range(6)]
    texts = [learned[0], "abcab éда", "zzz", "ab", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = score_corpus(docs, spark.createDataFrame([(t,) for t in learned], "text string")).collect()
    for row in rows:
        assert row["score"] == pytest.approx(brute_force(learned, texts[row["doc_id"]] or ""), rel=1e-4, abs=1e-4)

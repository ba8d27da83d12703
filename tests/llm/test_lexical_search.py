"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from poolscope.llm.lexical_search import rank_documents


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scores(texts: dict, query: list[str]) -> dict:
    words = {k: Counter(terms(t)) for k, t in texts.items() if terms(t)}
    n, total = len(words), sum(map(Counter.total, words.values()))
    found = Counter()
    for term in set(query):
        w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in words.values()) + 1)))
        for k, c in words.items():
            if term in c:
                found[k] += w * (10**9 * c[term] // (1000 * c[term] + 8 * (10 + 90 * c.total() * n // total)))
    return found


@pytest.mark.parametrize("shard", [300, 1 << 22])
def test_search_matches_scoring_all(spark, monkeypatch, shard):
    monkeypatch.setattr("poolscope.llm.lexical_search.SHARD", shard)
    monkeypatch.setattr("poolscope.llm.lexical_search.SHORT", 2)
    monkeypatch.setattr("poolscope.llm.lexical_search.QUERIES", 400)  # several passes
    rng = random.Random(1)
    vocabulary = [f"w{k}é" for k in range(60)] + ["The", "the", "A-b_c", "x@y"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [texts[5]] * 30 + [None, "", "—! ", "w3é " * 3000]
    ids = rng.sample(range(10**6), len(texts))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in zip(ids, texts)],
                                 "doc_id bigint, text string, item_id string, score int").repartition(3)  # clashing names
    queries = [(1, texts[5]), (2, "w59é w0é the THE"), (3, "unseen"), (4, None), (5, ""), (6, "w1é"), (6, "w2é"), (None, "w4é")]
    rows = rank_documents(docs, spark.createDataFrame(queries, "item_id int, text string"), top=10).collect()
    for item in {q for q, _ in queries}:
        every = scores(dict(zip(ids, texts)), [w for q, t in queries if q == item for w in terms(t)])
        want = sorted(((-s, k) for k, s in every.items() if s))[:10]
        got = sorted((r["rank"], r["doc_id"], r["score"]) for r in rows if r["item_id"] == item)
        assert got == [(k, doc, -less) for k, (less, doc) in enumerate(want, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (1, "a b")], "doc_id bigint, text string")
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert rank_documents(docs.where("false"), queries).collect() == []
    assert rank_documents(docs, queries.where("false")).collect() == []
    assert [r["doc_id"] for r in rank_documents(docs, queries).collect()] == [1, 1]

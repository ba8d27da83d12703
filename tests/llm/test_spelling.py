"""Spelling variants against a comparison of all pairs of words. All texts are made up for the tests."""

import random
from collections import Counter

import pytest
import regex

from poolscope.llm.spelling import near_pairs, spelling_variants

ALPHABET = "abnñéÿ"


def near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def made_up(seed: int, n: int, length: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices(ALPHABET, k=rng.randint(length, length + 3))) for _ in range(n)]
    for word in list(words):
        k = rng.randrange(len(word))
        words += [word[:k] + word[k + 1:], word[:k] + rng.choice(ALPHABET) + word[k + 1:], word[:k] + rng.choice(ALPHABET) + word[k:]]
    return words


@pytest.mark.parametrize("length", [4, 7])
def test_near_pairs_match_all_pairs(spark, length):
    words = sorted({w for w in [*made_up(length, 300, length), "banana" * 3, "banana" * 3 + "n"] if len(w) >= length})
    found = near_pairs(spark.createDataFrame([(w, 1) for w in words], "word string, n bigint"))
    pairs = [(r["a"]["word"], r["b"]["word"]) for r in found.collect()]
    want = {(a, b) for k, b in enumerate(words) for a in words[:k] if near(a, b)}
    assert len(pairs) == len(set(pairs)) and set(pairs) == want


def test_keys_are_not_broadcast(spark, tmp_path):
    """A word has dozens of keys, so they outgrow one process long before the words do."""
    words = spark.createDataFrame([(w, 1) for w in made_up(1, 20, 7)], "word string, n bigint")
    words.write.parquet(f"{tmp_path}/words")  # Spark knows the size of a file
    plan = near_pairs(spark.read.parquet(f"{tmp_path}/words"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_variants(spark):
    rng = random.Random(3)
    words = made_up(5, 40, 7)
    texts = [" ".join(rng.choices(words, [10 ** (k % 4) for k in range(len(words))], k=300)).title() for _ in range(30)]
    texts.append("separate " * 200 + "seperate " * 20 + "seperatt " * 2)
    texts += [None, "", "!", "Ñandúes" * 2000, "colour-colour_colours"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")  # clashing names
    lower = [regex.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = {w: n for w, n in Counter(w for t in lower for w in regex.findall("[a-zÀ-ÿ]+", t)).items()
              if len(w) >= 7 and n >= 2}
    rows = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert rows.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        around = [w for w in counts if near(w, word)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        r = rows[word]
        assert (r["n"], r["n_near"], r["form"], r["form_n"]) == (n, len(around), forms[word], counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert rows[word]["root"] == root
    assert any(forms[f] for f in forms.values() if f)
    assert spelling_variants(docs.where("false")).collect() == []

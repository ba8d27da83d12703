"""Token ids and counts against the tokenizer library. All texts are made up for the tests."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from poolscope.llm import tokens
from poolscope.llm.token_counts import count_tokens, whole_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MARKS = ["'s", "'", " ", "  ", "\n", "é", "12", "中", "!", "　", "don't", "<|endoftext|>", "<|endof", "text|>", "the",
         " quick", "\U00031350", "࢏", "zxqv", "\t", "🎉", "�", "\x00"]


def made_up(n: int) -> list[str | None]:
    texts = ["".join(random.Random(k).choices(MARKS, k=k % 40)) for k in range(n)]
    return [None, "", "a <|endoftext|> b", "<|endof", "text|>", "x" * 5000, " " * 3000, *texts]


@pytest.mark.parametrize("size", [40, 1 << 20])
def test_ids_are_those_of_the_library(monkeypatch, size):
    monkeypatch.setattr(tokens, "SLICE", size)  # slices end inside texts and between the parts of a special string
    texts = [*made_up(400), "one two <|endoftext|> three four " * 20]
    with open(PATH, encoding="utf-8") as file:
        ids, ends = tokens.Encoder(file.read()).encode(pa.array(texts))
    library = Tokenizer.from_file(PATH)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [
        library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_counts(spark):
    texts = made_up(300)
    docs = spark.createDataFrame([(k, t, "x", 5) for k, t in enumerate(texts)],
                                 "doc_id bigint, text string, n_tokens string, n_bytes int")  # clashing names
    library = Tokenizer.from_file(PATH)
    found = {r["doc_id"]: r for r in count_tokens(docs, PATH, limit=9).collect()}
    assert len(found) == len(texts)
    for k, t in enumerate(texts):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (found[k]["n_tokens"], found[k]["n_bytes"], found[k]["over_limit"]) == (n, len((t or "").encode()), n > 9)
    assert count_tokens(docs.where("false"), PATH).collect() == []
    repeated = docs.where("doc_id = 2")
    assert count_tokens(repeated.union(repeated), PATH).count() == 2


def test_whole_tokens_are_one_token():
    with open(PATH, encoding="utf-8") as file:
        whole = set(whole_tokens(file.read()))
    assert {" the", "the", "!"} <= whole and "zxqv" not in whole and len(whole) > 40_000

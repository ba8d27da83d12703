"""The queries over a folder of tables against plain versions worked out row by row.

All texts and chat turns here are made up for the tests."""

import hashlib
import random
import re
import zlib

import pytest

from poolscope.llm import licenses, queries

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = [a + b for a in "bcdfgklmnp" for b in ("a", "e", "i", "o", "un", "arm")]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def words_of(written):
    return PLAIN_WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in written or ""))


def digest(written):
    return hashlib.sha256(written.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with benchmark passages, licence phrases and odd rows, and the benchmark itself."""
    root, rng = tmp_path_factory.mktemp("tables"), random.Random(3)
    items = [(k, text(k, n)) for k, n in enumerate((40, 13, 12, 3, 1, 30, 30))] + [(7, None), (8, "—"), (9, text(0, 40))]
    texts = [None, "", " — ", "CC BY", "ALL rights; reserved all Rights reserved", items[3][1].upper()]
    for k in range(60):
        parts = [text(100 + k, rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            own = (rng.choice(items[:7])[1]).split()
            at = rng.randrange(len(own))
            parts += [" ".join(own[at // 2:]), rng.choice(["general public\nlicense", "all rights reserved", "é.İ", "cc-by"])]
        texts.append(" ".join(parts))
    rows = [(k, t, ("en", None)[k % 2], "s", None) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root), dict(enumerate(texts)), dict(items)


def test_benchmark_overlap(spark, folder):
    root, texts, items = folder
    windows = {}
    for item, written in items.items():
        own = words_of(written)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(str(item))
    rows = queries.benchmark_overlap(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own, hit, found = words_of(texts[r["doc_id"]]), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        assert tuple(r)[1:] == (len(own), len(hit), len(found), digest(",".join(sorted(found))),
                                len(hit) > 0 and 20 * len(hit) >= len(own))
    assert any(r["n_items"] > 2 for r in rows)


def test_license_notices(spark, folder):
    root, texts, _ = folder
    rows = queries.license_notices(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words_of(texts[r["doc_id"]])
        places = {(i, label) for label, phrase in licenses.PHRASES.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()}
        starts, base = [i for i, _ in places], {label for _, label in places}
        assert tuple(r)[1:6] == (len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)))
        assert base <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_document_languages_hold_out_by_id(spark, folder):
    root, texts, _ = folder
    rows = queries.document_languages(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        letters = any(c.isalpha() for c in texts[r["doc_id"]] or "")
        assert r["lang_pred"] == ("en" if letters else "und") and 0 <= r["score"] <= 1


def test_chat_texts(spark):
    hostile = ["</turn>", "\\", "\\\\l", "<turn:user>\n", "é\U0001F600", "\n", "### Assistant:", "", None]
    rng, rows = random.Random(9), []
    for conv in range(40):
        for turn in range(rng.randrange(1, 7)):
            said = rng.choice(hostile) if turn % 3 else "".join(x or "" for x in rng.choices(hostile, k=4))
            rows.append((conv, turn, ("user", "assistant")[turn % 2], said))
    expected = {}
    for conv, _, role, said in rows:
        turns, loss = expected.get(conv, ((), ""))
        expected[conv] = (*turns, (role, said or "")), loss + ((said or "") if role == "assistant" else "")
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = queries.chat_texts(table).collect()
    assert len(got) == len(expected)
    for r in got:
        turns, loss = expected[r["conv_id"]]
        assert tuple(r)[1:5] == (len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), digest(loss))


def test_every_way_to_name_a_licence(spark):
    named = {
        "This program is free software; you can redistribute it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "gpl,gpl-2.0",
        "licensed under the GNU General Public License, version 3": "gpl,gpl-3.0", "GNU Affero General Public License v3.0": "agpl-3.0,gpl",
        "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1": "gpl,lgpl-2.1",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0", "// SPDX-License-Identifier: BSD-3-Clause": "bsd,bsd-3-clause",
        "under the Eclipse Public License v. 2.0": "epl-2.0", "Mozilla Public License, version 1.1": "mpl-1.1",
        "a Creative Commons Attribution 4.0 International License": "cc-by-4.0", "CC BY 4.0": "cc-by,cc-by-4.0",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa", "GNU General Public License": "gpl", "the public license 3": "",
        "used to endorse or promote products derived from this software": "bsd-3-clause", "version 2 of the general plan": ""}
    rows = spark.createDataFrame(list(enumerate(named)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(rows).collect()}
    assert [got[k] for k in range(len(named))] == list(named.values())

"""Licence notices in text, found with a positional index of rare licence words.

The templates are short passages that identify a licence. Each word of a
template has an inverse document frequency over the templates; the index holds
the rarest words of each with their positions. A text's words are looked up in
the index, postings that agree on where the template would begin are counted,
and a candidate stands only if its mandatory key phrase is there word by word.
Everything runs inside the scan: texts are neither shuffled nor kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poolscope.llm.words import PLAIN, bounded, hash_word, split_words

#: Phrases that are always reported: label and words.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Label, passage of the licence or its notice, and the key phrase that must stand in it.
NOTICES = [
    ("artistic-2.0", "artistic license 2 0", "artistic license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("bsd-2-clause", "bsd 2 clause license", "bsd 2 clause"),
    ("bsd-3-clause", "bsd 3 clause license", "bsd 3 clause"),
    ("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to "
     "endorse or promote products derived from this software without specific prior written permission",
     "used to endorse or promote products derived from this software"),
    ("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial license",
     "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license",
     "creative commons attribution sharealike"),
    ("cc0", "creative commons cc0 1 0 universal", "cc0 1 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
     "fee is hereby granted", "distribute this software for any purpose with or without fee"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files the software", "free of charge to any person obtaining a copy"),
    ("mit", "released under the mit license", "mit license"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1", "sil open font license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original "
     "software", "origin of this software must not be misrepresented"),
]

#: Licences with versions: label, name, words of the notice before and after name and version, versions.
VERSIONED = [
    ("agpl", "gnu affero general public license", "you can redistribute it and or modify it under the terms of the", "",
     ["3.0"]),
    ("apache", "apache license", "licensed under the", "the license you may not use this file except in compliance "
     "with the license", ["2.0"]),
    ("cc-by", "cc by", "licensed under", "", ["3.0", "4.0"]),
    ("cc-by", "creative commons attribution", "this work is licensed under a", "international license", ["3.0", "4.0"]),
    ("epl", "eclipse public license", "this program and the accompanying materials are made available under the terms "
     "of the", "", ["1.0", "2.0"]),
    ("gpl", "gnu general public license", "you can redistribute it and or modify it under the terms of the", "",
     ["2.0", "3.0"]),
    ("lgpl", "gnu lesser general public license", "you can redistribute it and or modify it under the terms of the", "",
     ["2.1", "3.0"]),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the", "if a copy of the mpl was "
     "not distributed with this file you can obtain one at", ["1.1", "2.0"]),
]

#: How a notice writes the version after the licence's name.
VERSION_FORMS = ["{}", "v {}", "v{}", "version {}", "as published by the free software foundation version {}",
                 "as published by the free software foundation either version {}"]


def _versioned() -> Iterator[tuple[str, str, str]]:
    """VERSIONED as notices. "Version 3" stands for 3.0; a bare number is a version only with its second part."""
    for label, name, before, after, versions in VERSIONED:
        for version, form in product(versions, VERSION_FORMS):
            number = version.replace(".", " ")
            key = form.format(number if form == "{}" else number.removesuffix(" 0"))
            yield f"{label}-{version}", f"{before} {name} {form.format(number)} {after}", f"{name} {key}"


def _templates() -> list[tuple[str, str, str]]:
    """All notices, and for every label the one-line identifier that source files carry."""
    notices = [*NOTICES, *_versioned()]
    marks = [(label, "spdx license identifier " + re.sub("[-.]", " ", label)) for label in sorted({n[0] for n in notices})]
    return notices + [(label, mark, mark) for label, mark in marks]


RARE = 4  # indexed words of a template
RESULT = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
          "base_labels string, labels string, score double")


class _Index:
    def __init__(self) -> None:
        texts = [(label, words, words, True) for label, words in PHRASES.items()]
        texts += [(*notice, False) for notice in _templates()]
        self.labels = [t[0] for t in texts]
        self.base = np.array([t[3] for t in texts])
        split = [t[1].split() for t in texts]
        documents = Counter(w for words in split for w in set(words))
        idf = {w: math.log(len(texts) / n) for w, n in documents.items()}
        self.words = [np.array([hash_word(w) for w in words], np.uint64) for words in split]
        self.keys, self.votes, postings = [], [], defaultdict(list)
        for k, (words, text) in enumerate(zip(split, texts)):
            key = text[2].split()
            at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            self.keys.append((at, len(key)))
            # The rarest words of the key phrase: where it stands, all of them are found.
            rare = sorted(range(at, at + len(key)), key=lambda i: (-idf[words[i]], i))[:RARE]
            self.votes.append(len(rare))
            for i in rare:
                postings[hash_word(words[i])].append((k, i))
        self.hashes = np.array(sorted(postings), np.uint64)
        lists = [postings[int(h)] for h in self.hashes]
        self.counts = np.array([len(x) for x in lists])
        self.begin = np.cumsum(self.counts) - self.counts
        self.template, self.offset = np.array([p for x in lists for p in x]).T

    def places(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Candidate templates and where they begin, their key phrase not yet verified."""
        slot = np.minimum(np.searchsorted(self.hashes, stream), len(self.hashes) - 1)
        at = np.flatnonzero(self.hashes[slot] == stream)
        count = self.counts[slot[at]]
        which = np.repeat(np.arange(len(at)), count)
        post = self.begin[slot[at]][which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        span = len(stream) + 256
        found, votes = np.unique(self.template[post] * span + at[which] - self.offset[post] + 128,
                                 return_counts=True)
        template, start = found // span, found % span - 128
        full = votes >= np.array(self.votes)[template]
        return template[full], start[full]


_index = cache(_Index)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), the licence notices of its whole text.

    n_base counts the places of PHRASES, first_word and last_word are the
    smallest and largest word at which one begins (from 0, null if none).
    base_labels and labels are distinct, sorted and comma-joined; labels also
    holds those of NOTICES and VERSIONED. score is the largest share of a template's words
    that stand in their places, 0 without a label. A null text is empty."""
    return docs.select("doc_id", "text").mapInArrow(_scan, RESULT)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = _index()
    for batch in bounded(batches):
        words, n = split_words(batch["text"], PLAIN), batch.num_rows
        # Zeros between the texts keep phrases from spanning two of them.
        text = np.repeat(np.arange(n), words.count())
        stream = np.zeros(len(words.hash) + n, np.uint64)
        stream[np.arange(len(text)) + text] = words.hash
        begin = words.first[:-1] + np.arange(n)
        found: list[list[tuple[int, int, float]]] = [[] for _ in range(n)]
        for template, start in zip(*(x.tolist() for x in index.places(stream))):
            want, (at, size) = index.words[template], index.keys[template]
            if start + at < 0 or not np.array_equal(stream[start + at:start + at + size], want[at:at + size]):
                continue
            doc = int(np.searchsorted(begin, start + at, "right")) - 1
            low, high = max(start, int(begin[doc])), start + len(want)
            have = stream[low:min(high, int(begin[doc] + words.first[doc + 1] - words.first[doc]))]
            cover = float((have == want[low - start:low - start + len(have)]).sum()) / len(want)
            found[doc].append((template, start - int(begin[doc]), cover))
        rows = [_row(x, index) for x in found]
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in
                   enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()))]
        yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(words.count(), pa.int64()), *columns],
                              ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                               "labels", "score"])


def _row(found: list[tuple[int, int, float]], index: _Index) -> tuple:
    base = [(t, start) for t, start, _ in found if index.base[t]]
    starts = [start for _, start in base]
    return (len(base), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({index.labels[t] for t, _ in base})),
            ",".join(sorted({index.labels[t] for t, _, _ in found})),
            max((cover for _, _, cover in found), default=0.0))

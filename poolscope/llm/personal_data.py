"""Personal data in text, found by anchors and expanded by small parsers.

One Aho-Corasick pass over a text reports its anchors: at-signs, digits, plus
signs, ``://`` and words that announce an identifier. At each anchor a parser
expands to the left and right as far as the kind's characters go, and then
validates: octets, check digits, digit counts. A parser never returns to text
that an earlier span of its kind has used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.llm.words import bounded

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "key")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

#: Words that announce an identifier when a mark and a value with a digit follow.
CUES = ("password", "passwd", "pwd", "passphrase", "passport", "account", "iban", "ssn", "token", "secret", "bearer",
        "api_key", "api-key", "api key", "apikey", "apiKey", "access_key", "accessKey", "private_key")
#: Those after which a number may follow without a mark.
NUMBERED = ("passport", "account", "iban", "ssn")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {x[:2]: int(x[2:]) for x in """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28
CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26
IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24
PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
YE30""".split()}

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:\"'<>]+:[^\s/?#@\"'<>]+(?=@)")
#: What may stand between a cue and its value, and the value: up to the closing quote, or to the next blank.
VALUE = re.compile(r"""(?:[ _-]?(?:no|number|id|key))?(?:["']?[ ]?(?::=|=>|[:=#])[ ]?|[ ]is[ :]{1,2})"""
                   r"""(?:"([^"\s]{6,})"|'([^'\s]{6,})'|["']?([^\s"'<>,;(){}\[\]]{6,}))""", re.I)
BEARER = re.compile(r"[ ]([A-Za-z0-9._~+/-]{16,}=*)")
#: Strings with which keys of well-known services begin, and the rest of them.
KEYS = {"AKIA": "[A-Z0-9]{16}", "ASIA": "[A-Z0-9]{16}", "github_pat_": "[A-Za-z0-9_]{22,}",
        **{f"gh{x}_": "[A-Za-z0-9]{36,}" for x in "pousr"}}
KEY = re.compile("|".join(f"{start}{rest}(?![A-Za-z0-9])" for start, rest in KEYS.items()))
BLOCK = re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*"
                   r"(?:(?:\s+[A-Za-z0-9+/=]+)?\s*-----END [A-Z ]{0,30}PRIVATE KEY-----)?")

NUMBER = re.compile(r"(?:[ _-]?(?i:no\.?|number|id))?(?: is)? (?![0-9]{4}-[0-9]{2}-[0-9]{2}\b)"
                    r"([A-Z]{0,3}[0-9][0-9-]{4,}[0-9])\b")
IBAN = re.compile(r"(?:[ _-]?(?:no\.?|number|id))?[\"']?(?: is)?[ ]?[:=#]?[ ]?[\"']?([A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]){11,30})",
                  re.I)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (exclusive) in code points of the whole text.

    Spans are ordered by start, then by KINDS; those of different kinds may
    overlap. Base kinds follow the patterns above, leftmost first; a match that
    fails its check is dropped as a whole. ``login`` is the user and password
    of an address, ``account`` a value that a cue word announces, ``key`` an access
    key or private key by its shape. A null text is empty and has no spans. A column named spans is replaced."""
    return _apply(docs, redact=False)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of the text replaced by ``<kind>``; a null text stays null.

    Overlapping spans become one, named after the first."""
    return _apply(docs, redact=True)


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _apply(docs: DataFrame, redact: bool) -> DataFrame:
    if not redact:
        docs = docs.select(*[c for c in docs.columns if c.lower() != "spans"])
    schema = docs.schema if redact else docs.withColumn("spans", F.array().cast(SPANS)).schema
    return docs.mapInArrow(partial(_scan, redact=redact), schema)


def _scan(batches: Iterator[pa.RecordBatch], redact: bool) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in bounded(batches):
        texts = batch["text"].to_pylist()
        found = [spans_of(t) if t else [] for t in texts]
        columns = {c: batch[c] for c in batch.schema.names}
        if redact:
            columns["text"] = pa.array([_redacted(t, s) if s else t for t, s in zip(texts, found)],
                                       batch.schema.field("text").type)
        else:
            columns["spans"] = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in found], kind)
        yield pa.record_batch(list(columns.values()), list(columns))


def _redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    for word, what in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        found.add_word(word, what)
    for cue in CUES:
        for spelled in (cue, cue[0].upper() + cue[1:], cue.upper()):
            found.add_word(spelled, "number" if cue in NUMBERED else "bearer" if cue == "bearer" else "cue")
    for start in KEYS:
        found.add_word(start, ("key", len(start)))
    found.add_word("-----BEGIN ", "block")
    found.make_automaton()
    return found


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text, in order."""
    spans, used = [], dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        used[kind] = end
        if valid:
            spans.append((kind, start, end))

    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at >= used["card"]:
                if match := CARD.match(text, at):
                    add("card", at, match.end(), _is_card(match[0]))
                else:
                    used["card"] = at + 1
            if at >= used["ip"]:
                if match := ADDRESS.match(text, at):
                    add("ip", at, match.end(), all(_octet(x) for x in match[0].split(".")))
                else:  # nor does an address begin later in this run of digits
                    used["ip"] = DIGITS.match(text, at).end()
        elif anchor == "at":
            start = at
            while start > used["email"] and text[start - 1] in NAME:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                add("email", start, match.end())
        elif anchor == "plus":
            if at >= used["phone"] and (match := PHONE.match(text, at)):
                add("phone", at, match.end(), 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15)
        elif anchor == "scheme":
            if at >= used["login"] and (match := LOGIN.match(text, at + 1)):
                add("login", at + 1, match.end())
        elif anchor == "block":
            if match := BLOCK.match(text, at - 10):
                add("key", match.start(), match.end())
        elif isinstance(anchor, tuple):
            start = at + 1 - anchor[1]
            if not text[start - 1:start].isalnum() and (match := KEY.match(text, start)):
                add("key", start, match.end())
        elif at < used["account"]:
            continue
        elif anchor == "number" and (match := IBAN.match(text, at + 1)) and (size := _iban_size(match[1])):
            add("account", match.start(1), match.start(1) + size)
        elif match := (VALUE.match(text, at + 1) or anchor == "number" and NUMBER.match(text, at + 1)
                       or anchor == "bearer" and BEARER.match(text, at + 1)):
            value = match[match.lastindex].rstrip(".:?")  # marks that end a sentence
            if len(value) >= 6 and any("0" <= c <= "9" for c in value):
                add("account", match.start(match.lastindex), match.start(match.lastindex) + len(value))
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return spans


def _octet(digits: str) -> bool:
    return len(digits := digits.lstrip("0")) <= 3 and int(digits or 0) <= 255


def _iban_size(text: str) -> int:
    """How much of the text is an IBAN of its country's length with right check digits; 0 if none is."""
    places = [k for k, c in enumerate(text) if c != " "]
    length = IBAN_LENGTHS.get(text[:2].upper(), 0)
    if not length or len(places) < length or len(places) > length and places[length] == places[length - 1] + 1:
        return 0
    code = "".join(text[k] for k in places[:length])
    return places[length - 1] + 1 if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else 0


def _is_card(text: str) -> bool:
    """12 to 19 digits with a right Luhn check digit."""
    digits = [ord(c) - 48 for c in text if c not in " -"]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [x * 2 - 9 * (x > 4) for x in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0

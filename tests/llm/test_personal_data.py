"""Spans of personal data against regular expressions. All data, keys and passwords are made up for the tests."""

import random
import re

import pytest

from poolscope.llm.personal_data import BASE_KINDS, spans_of

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        x = int(c) * (1 + k % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def expected(text: str) -> list[tuple[str, int, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    checks = {"email": (EMAIL, lambda m: True),
              "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
              "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
              "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    found = [(kind, *m.span()) for kind, (pattern, valid) in checks.items() for m in re.finditer(pattern, text) if valid(m)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def test_base_spans_match_regular_expressions():
    parts = ["a.b", "@", "x-y", ".", "..", "10.0.0.1", "256", "+1 (555) 010-9999", "+", " ", "-", "4111 1111 1111 1111",
             "4111111111111111", "7", "é", "password: ", "://", "\n", "(", "0000"]
    for seed in range(20_000):
        text = "".join(random.Random(seed).choices(parts, k=seed % 12))
        assert [s for s in spans_of(text) if s[0] in BASE_KINDS] == expected(text), text


@pytest.mark.parametrize("before, value, after", [
    ('{"apiKey": "', "k3y-0f_an.app+", '"}'), ("api-key=", "abcdef123456", " "), ("pwd=", "hunter2!", " next"),
    ("Authorization: Bearer ", "abc123.def456-ghi789", "\n"), ("the password is ", "hunter2!x", ". Then"),
    ("PASSWORD: '", "p4ss<wd>,1", "'"), ("id ", "AKIA" + "A1B2" * 4, ", then"), ("", "ghp_" + "a1B2" * 9, ""),
    ("", "-----BEGIN RSA PRIVATE KEY-----\n" + "Ab1+" * 16 + "\nAb==\n-----END RSA PRIVATE KEY-----", "\nafter"),
    ("x ", "-----BEGIN PRIVATE KEY-----\n" + "Ab1+" * 16, "\ncut off here")])
def test_secrets_are_found_whole(before, value, after):
    found = [s for s in spans_of(before + value + after) if s[0] in ("account", "key")]
    assert found == [(found[0][0], len(before), len(before + value))]


@pytest.mark.parametrize("text", [
    "The password is not written here.", "He was the bearer of bad news in 2024.", "a token of thanks: flowers",
    "account of the year 2024-01-31", "secret is that nobody knew", "AKIAshort and ghp_short", "-----BEGIN CERTIFICATE-----"])
def test_clean_text_stays(text):
    assert spans_of(text) == []

"""Main text of pages in layouts that imitate boilerplate. All pages are made up for the tests."""

import itertools
import random

import pytest

from poolscope.llm.main_text import extract_main_text, main_text, separate

SENTENCE = "This paragraph number {} tells a little more about the subject of the page than the one before it did."
PARAGRAPHS = [SENTENCE.format(k) for k in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
MENU = "<nav><ul>" + "".join(f"<li><a href=x>Item {k}</a></li>" for k in range(5)) + "</ul></nav>"
ITEMS = ["flour", "two eggs", "milk", "salt", "some sugar", "butter", "a lemon", "oil"]
LIST = "<ul>" + "".join(f"<li>{x}</li>" for x in ITEMS) + "</ul>"
SIDEBAR = '<div class="sidebar"><h3>Most read</h3><p>Buy our new book about the subject today</p></div>'


@pytest.mark.parametrize("html, want", [
    (f"<form>{MENU}{BODY}</form>", PARAGRAPHS),
    (f"{MENU}<form action=x>{BODY}</form><footer>About us</footer>", PARAGRAPHS),
    (f'<div class="site has-sidebar">{MENU}{BODY}{SIDEBAR}</div>', PARAGRAPHS),
    (f'{MENU}<div class="site has-sidebar"><article>{BODY}</article>{SIDEBAR}</div>', PARAGRAPHS),
    (f"{MENU}<div>{BODY}{LIST}{BODY}</div><footer>About us</footer>", PARAGRAPHS + ITEMS + PARAGRAPHS),
    (f"{MENU}<article><header><h1>The title</h1></header>{BODY}</article>", ["The title", *PARAGRAPHS]),
    (f'{MENU}<article><h1 class="post-header">The title</h1>{BODY}</article>', ["The title", *PARAGRAPHS]),
    (f'<article>{BODY}</article><div class="comments">{"<p>A reader says a lot here too</p>" * 40}</div>', PARAGRAPHS),
    (f'<div class="newsletter"><form><p>Sign up now</p><input></form></div><main>{BODY}</main>{SIDEBAR}', PARAGRAPHS)])
def test_articles_stay_whole(html, want):
    assert main_text(f"<html><body>{html}</body></html>").split("\n") == want


def test_cut_is_the_cheapest():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 8)
        costs = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        edges = [(k, rng.randrange(k), rng.randint(1, 5)) for k in range(1, n) for _ in range(2)]

        def cost(sides):
            return sum(c[side] for c, side in zip(costs, sides)) + sum(w for a, b, w in edges if sides[a] != sides[b])

        assert cost(separate(costs, edges)) == min(map(cost, itertools.product((False, True), repeat=n)))


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "x"), (2, "u", f"<p>{SENTENCE}", "x")],
                                  "page_id bigint, url string, html string, text string")
    rows = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect())
    assert rows == [(1, "", 0), (2, "", 0), (2, SENTENCE, len(SENTENCE))]
    assert extract_main_text(pages.where("false")).collect() == []

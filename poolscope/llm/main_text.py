"""Main text of web pages, separated from boilerplate by a minimum cut.

A page becomes its text blocks in page order. Each block is a node with two
terminal capacities, the costs of calling it boilerplate or content, from its
tags, the class names around it, its links and its length. Edges between
neighbours, and between blocks of the same section, cost something to cut. A
maximum flow finds the cheapest separation, so a block without clear signs goes
with its surroundings.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is no text, and tags; quoted values may hold ">".
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|textarea|title|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)", re.I)

BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select
summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset("article aside body div footer form header main nav section".split())
#: Elements that hold boilerplate, and those that hold the article.
BOILERPLATE = frozenset("aside button dialog footer form header menu nav select head".split())
ARTICLE = frozenset("article main".split())
#: Words in class names, ids and roles that mark boilerplate.
HINTS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer header login menu nav navbar navigation newsletter notice pagination popup promo related replies
reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())

#: Beginnings of class names that tell a state of the page, such as has-sidebar.
STATES = ("has-", "with-", "no-", "is-", "hide-", "show-")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

STRONG = 12.0  # an element or name that marks boilerplate
WRAPPER = 0.9  # of the page's text: an element that holds more is no boilerplate, whatever its name
FORM = 0.5  # the same for forms, which often enclose an article
SECTION = 40  # words without links from which on short blocks of a section belong to a text
INSIDE = 6.0  # inside an article
NEXT, NEAR = 0.5, 0.5  # cutting neighbours, and blocks of one section


@dataclass(slots=True)
class Element:
    name: str
    section: int
    marks: tuple[int, ...]  # the elements around it, and itself, that mark boilerplate
    article: bool


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``, from the whole html.

    text holds the blocks of the article in page order, one per line, character
    references decoded and white space within a block turned into one blank.
    It is empty where a page has no main text or a null html."""
    rows = pages.select("page_id", "url", "html").withColumnRenamed("html", "text")
    return rows.mapInArrow(_extract, rows.schema).withColumn("n_chars", F.length("text").cast("bigint"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(x or "") for x in batch["text"].to_pylist()], batch.schema.field("text").type)
        yield pa.record_batch([batch["page_id"], batch["url"], texts], batch.schema.names)


def main_text(html: str) -> str:
    texts, costs, edges = _blocks(html)
    return "\n".join(t for t, content in zip(texts, separate(costs, edges)) if content)


def _blocks(html: str) -> tuple[list[str], list[tuple[float, float]], list[tuple[int, int, float]]]:
    """Text blocks, (cost as boilerplate, cost as content) of each, and weighted edges."""
    texts, edges, signs = [], [], []
    held, limits = [], []  # characters in each marking element, and the share it may hold
    last_of: dict[int, int] = {}  # the latest block of each section
    stack = [Element("", 0, (), False)]
    parts: list[str] = []
    linked = n_sections = 0

    def close_block() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            top, k = stack[-1], len(texts)
            texts.append(text)
            words = text.count(" ") + 1
            link_share = min(1.0, linked / len(text))
            signs.append((top, words, link_share))
            for mark in top.marks:
                held[mark] += len(text)
            if k:
                edges.append((k - 1, k, NEXT))
            if (before := last_of.get(top.section)) is not None:
                edges.append((before, k, NEAR))
            last_of[top.section] = k
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(unescape(text) if "&" in text else text)
            if links:
                linked += len(text)

    at = links = 0
    for tag in TAG.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name == "a":
            links = not tag["close"]
        if name not in BLOCKS and name != "head":
            continue
        close_block()
        if tag["close"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == name:
                    del stack[k:]
                    break
                if stack[k].name in SECTIONS and name not in SECTIONS:
                    break  # an end tag without a start in this section
            continue
        links = 0
        if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1].name in (name, "p"):
            stack.pop()
        if name in VOID:
            continue
        top, rest = stack[-1], tag["rest"] or ""
        if name in SECTIONS:
            n_sections += 1
        marks = top.marks
        if name not in ("html", "body") and _marked(name, rest, top.article):
            marks = (*marks, len(held))
            held.append(0)
            limits.append(FORM if name == "form" else WRAPPER)
        stack.append(Element(name, n_sections if name in SECTIONS else top.section, marks, top.article or name in ARTICLE))
    add(html[at:])
    close_block()
    return texts, _costs(signs, [n <= limit * sum(map(len, texts)) for n, limit in zip(held, limits)]), edges


def _marked(name: str, rest: str, in_article: bool) -> bool:
    """Whether an element's name or attributes mark boilerplate. The header of an article holds its title."""
    if name in BOILERPLATE and not (name == "header" and in_article):
        return True
    words = {word for found in NAMES.findall(rest) for one in "".join(found).lower().split()
             if not one.startswith(STATES) for word in re.split(r"[^a-z]+", one)}
    if name in HEADINGS or name == "header":
        words.discard("header")
    return not HINTS.isdisjoint(words) or bool(HIDDEN.search(rest))


def _costs(signs: list[tuple[Element, int, float]], valid: list[bool]) -> list[tuple[float, float]]:
    """Cost of calling each block boilerplate, and content, from its element, words and share of links."""
    marked = [any(valid[mark] for mark in top.marks) for top, _, _ in signs]
    plain: dict[int, float] = {}
    for (top, words, links), out in zip(signs, marked):
        plain[top.section] = plain.get(top.section, 0) + words * (1 - links) * (not out)
    return [(INSIDE * top.article + min(3.0, words / 10) + 0.5 * (top.name in ("p", "pre", "h1")),
             STRONG * out + 4 * links + (plain[top.section] < SECTION)) for (top, words, links), out in zip(signs, marked)]


def separate(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node lies on the content side of the cheapest cut.

    Equal terminal capacities cancel, so a node keeps only what one side has
    more. Flow then runs from nodes that lean to content to those that lean to
    boilerplate, along shortest free paths (Dinic's algorithm)."""
    n = len(costs)
    lean = [a - b for a, b in costs]
    free: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        free[a][b] = free[b][a] = free[a].get(b, 0.0) + weight
    while True:
        # Distance of every node from those with flow left to send.
        far = {k: 0 for k in range(n) if lean[k] > 1e-9}
        queue, ends = deque(far), False
        while queue:
            a = queue.popleft()
            for b, room in free[a].items():
                if room > 1e-9 and b not in far:
                    far[b] = far[a] + 1
                    ends = ends or lean[b] < -1e-9
                    queue.append(b)
        if not ends:
            return [k in far for k in range(n)]
        left = [iter(free[k]) for k in range(n)]
        for source in [k for k, d in far.items() if not d]:
            path = [source]
            while path:
                a = path[-1]
                if lean[a] < -1e-9:
                    flow = min(lean[source], -lean[a], *(free[x][y] for x, y in zip(path, path[1:])))
                    for x, y in zip(path, path[1:]):
                        free[x][y] -= flow
                        free[y][x] += flow
                    lean[source] -= flow
                    lean[a] += flow
                    if lean[source] <= 1e-9:
                        break
                    path, left[source] = [source], iter(free[source])
                    continue
                step = next((b for b in left[a] if free[a][b] > 1e-9 and far.get(b) == far[a] + 1), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)

"""Extracts the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. Each block has a cost for either label, from
its surrounding elements, its links and its length. Neighbouring blocks, and
blocks of one parent element, have a cost for different labels. The labelling of
least total cost is the minimum cut of a graph with these capacities.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Callable
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.words import read_table

_markup = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)/?>|<[/!?a-z][^<>]*+>", re.I | re.S)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_hidden = re.compile(r"""(?:[^"']|"[^"]*"|'[^']*')*?\s(?:hidden(?=[\s=/]|\Z)|style\s*=\s*["'][^"']*display\s*:\s*none|aria-hidden\s*=\s*["']?true)""", re.I).match

#: Elements that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark meta link q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an element of the same kind closes, up to the element that holds them.
SIBLINGS = {"p": "", "li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr", "th": "tr", "option": "select"}
BOILERPLATE = frozenset("nav footer aside form button dialog menu head".split())
CONTENT = frozenset("article main".split())
#: Words in class, id and role that tell where an element stands on the page, and those that tell what boilerplate it holds.
PLACES = "banner breadcrumb breadcrumbs footer header masthead menu modal nav navbar navigation pagination sidebar toolbar widget"
EXTRAS = r"ads? advert\w* comments? consent cookies? disqus gdpr newsletter notice popup promo\w* related replies share sharing social sponsor\w* subscribe"


def _named(words: str) -> Callable[[str], re.Match | None]:
    """Finds such words in names; names such as has-sidebar or comments-open tell what else the page has."""
    return re.compile(rf"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:{'|'.join(words.split())})(?:$|[\s_-](?!open|closed))", re.I).search


_place, _extra, _good_name = _named(PLACES), _named(EXTRAS), _named("article content entry main post story")

#: Leanings of each block in elements with such names: a place may wrap the whole page, but not inside content.
PLACED, NO_CONTENT = -2.0, -8.0
#: Costs of different labels for blocks next to each other, and of one parent.
NEAR, SAME_PARENT = 0.6, 0.8


def blocks_of(page: str, placed: float = PLACED) -> list[tuple[str, float, int]]:
    """Text, leaning (above 0: content) and parent of each block, in page order.

    With `placed` at 0, names that tell the place of an element do not count outside content.
    """
    out, text, linked, letters = [], [], 0, 0
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    elements, at, links = 0, 0, 0

    def close() -> None:
        nonlocal linked, letters
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            leaning = stack[-1][1]
            if leaning in (0.0, placed):
                leaning += (0.5 if letters > 120 else -0.2) + 0.5 * (joined[-1] in ".!?") - 2.0 * (linked > letters / 2)
            out.append((joined, leaning, stack[-1][2]))
        text.clear()
        linked = letters = 0

    for m in _markup.finditer(page):
        piece = page[at : m.start()]
        if piece:
            text.append(piece)
            letters += len(piece)
            linked += len(piece) if links else 0
        at = m.end()
        name = (m[3] or "").lower()
        if m[1] or not name:
            continue
        if name == "a":
            links = 0 if m[2] else 1
        if name in INLINE:
            continue
        close()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if name in VOID:
            continue
        if name in SIBLINGS:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
                if stack[i][0] in SIBLINGS[name] or name == "p" and stack[i][0] in ("div", "article", "section", "td", "li", "body"):
                    break
        elements += 1
        leaning = stack[-1][1]
        names = " ".join(a or b or c for a, b, c in _names.findall(m[4])) if m[4] else ""
        if leaning > NO_CONTENT:  # nothing inside boilerplate is content
            place, extra, good = (find(names) if names and name not in ("html", "body") else None for find in (_place, _extra, _good_name))
            if name in BOILERPLATE or name == "header" and leaning <= 0 or m[4] and _hidden(m[4]):
                leaning = NO_CONTENT
            elif name in CONTENT and (good or not (place or extra)):
                leaning = 4.0
            elif extra or place and leaning > 0:
                leaning = NO_CONTENT
            elif place:
                leaning = placed
            elif good:
                leaning = max(leaning, 1.5)
        stack.append((name, leaning, elements if name not in SIBLINGS and name[0] != "h" else stack[-1][2]))
    text.append(page[at:])
    letters += len(page) - at
    close()
    return out


def minimum_cut(leanings: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source: capacities from it are positive leanings, to the sink negative ones."""
    n = len(leanings)
    free: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, leaning in enumerate(leanings):
        a, b = (n, i) if leaning > 0 else (i, n + 1)
        free[a][b], free[b][a] = abs(leaning), 0.0
    for (a, b), cost in edges.items():
        free[a][b] = free[a].get(b, 0.0) + cost
        free[b][a] = free[b].get(a, 0.0) + cost
    while True:
        # Flows along all shortest paths at once, until no path is left.
        depth, queue = {n: 0}, deque([n])
        while queue:
            a = queue.popleft()
            for b, capacity in free[a].items():
                if capacity > 1e-9 and b not in depth:
                    depth[b] = depth[a] + 1
                    queue.append(b)
        if n + 1 not in depth:
            return [i in depth for i in range(n)]
        ahead, path = [[*others] for others in free], [n]
        while path:
            a = path[-1]
            if a == n + 1:
                steps = [*pairwise(path)]
                flow = min(free[a][b] for a, b in steps)
                for a, b in steps:
                    free[a][b] -= flow
                    free[b][a] += flow
                del path[next(i for i, (a, b) in enumerate(steps, 1) if free[a][b] <= 1e-9) :]
            elif not ahead[a]:
                path.pop()
                if path:
                    ahead[path[-1]].pop()
            elif free[a][b := ahead[a][-1]] > 1e-9 and depth.get(b) == depth[a] + 1:
                path.append(b)
            else:
                ahead[a].pop()


def kept_text(blocks: list[tuple[str, float, int]]) -> str:
    """The blocks that the minimum cut labels content, joined by one space."""
    nodes: list[list] = []  # neighbours of one parent that lean the same way are one node
    for i, (_, leaning, parent) in enumerate(blocks):
        if nodes and nodes[-1][1] == parent and (nodes[-1][0] > 0) == (leaning > 0):
            nodes[-1][0] += leaning
            nodes[-1][2].append(i)
        else:
            nodes.append([leaning, parent, [i]])
    edges = {(i, i + 1): NEAR for i in range(len(nodes) - 1)}
    latest: dict[int, int] = {}
    for i, (_, parent, _) in enumerate(nodes):
        if parent in latest:
            pair = (latest[parent], i)
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        latest[parent] = i
    keep = minimum_cut([leaning for leaning, _, _ in nodes], edges)
    return " ".join(blocks[i][0] for node, kept in zip(nodes, keep, strict=True) if kept for i in node[2])


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by one space; empty for null, empty and text-free pages.

    Where nothing is left, but an element named after a place, such as sidebar-layout, holds a
    paragraph as long as those of articles, the name is that of the whole page and does not count.
    """
    text = kept_text(blocks_of(page or ""))
    if text or not page:
        return text
    blocks = blocks_of(page, 0.0)
    return kept_text(blocks) if any(leaning > 0.5 for _, leaning, _ in blocks) else ""


def extracted(page: Column) -> Column:
    """The main text of each page; never null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_table(spark, base, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))

"""Main text of web pages by a minimum cut between content and boilerplate.

A page is split into blocks of text. A classifier judges every block by what can be measured on it
alone (length, share of links, end of sentence, kind of element); its log-odds become the capacity
of the block's edge to the content terminal or to the boilerplate terminal. Elements that are
marked as an article, a menu, an advert and so on are nodes with capacities of their own. Edges tie
each block to its element, each element to the one around it, and neighbouring blocks to each other.
The maximum flow finds the cheapest labelling of the whole page: a doubtful block goes with what
stands around it, a list of links inside an article is cut out, a single link is not.

The classifier is fitted on the blocks of elements whose own tag leaves no doubt.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import in_slices, schema_with, without

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)>?",
                  re.DOTALL)
_LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SENTENCE_END = re.compile(r"[.!?:;…。][\"'”’»)\]]*\Z")

# Elements whose text is never shown as part of the page.
UNSHOWN = frozenset("script style noscript template textarea title select svg iframe object".split())
# Elements that stand inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT_TAGS = frozenset({"article", "main"})
OTHER_TAGS = frozenset("nav aside footer form button menu dialog header".split())
# Words of class, id and role attributes.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disqus footer gdpr header login menu modal nav navbar navigation newsletter notice notices notification "
    "pagination popup promo promoted recommended related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget "
    "anuncio commentaire commentaires comentario comentarios kommentar kommentare publicidad publicité werbung".split())
# First words of names that tell what an element is about or has, not what it is.
ABOUT = frozenset("category tag topic section type format has with no without is".split())

# Capacities for each block that an edge holds together: an element's own mark and whatever stands in
# boilerplate, a block or element and the one around it, neighbours.
MARKED, AROUND, BESIDE = 10.0, 2.0, 0.6
LEAST, MOST = -2.25, 3.0


@dataclass
class Element:
    """An element that holds blocks: the one around it, its mark (1, 0, -1) and what it stands in."""

    parent: int
    mark: int
    within: int
    blocks: int = 0


@dataclass
class Block:
    """One block of text with its element (-1: the page itself) and what is measured on it."""

    text: str
    element: int
    measures: tuple[int, int, int, int, int]


def _mark(tag: str, attributes: str, within: int) -> int:
    """Whether an element is marked as content (1), as boilerplate (-1) or not at all."""
    if within < 0:
        return 0
    good = bad = False
    for m in _LABELS.finditer(attributes) if "=" in attributes else ():
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = _WORD.findall(name)
            if words and words[0] not in ABOUT:
                other = OTHER_WORDS.intersection(words)
                bad = bad or bool(other - {"header"} if within > 0 else other)
                good = good or not CONTENT_WORDS.isdisjoint(words)
    if bad or tag in OTHER_TAGS and not (tag == "header" and within > 0):
        return -1
    return int(tag in CONTENT_TAGS or good)


def _measures(text: str, linked: int, tag: str) -> tuple[int, int, int, int, int]:
    return (min(len(text).bit_length(), 12), round(10 * min(linked / len(text), 1.0)), int(bool(_SENTENCE_END.search(text))),
            int(tag == "li"), int(tag in HEADINGS))


def blocks_of(page: str) -> tuple[list[Block], list[Element]]:
    """The blocks of text of a page, in page order, and the elements that hold them."""
    found: list[Block] = []
    elements: list[Element] = []
    stack: list[tuple[str, int]] = [("", -1)]
    parts, linked, at = [], 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            holder = next((tag for tag, _ in reversed(stack) if tag not in INLINE), "")
            found.append(Block(text, stack[-1][1], _measures(text, linked, holder)))
        parts.clear()
        linked = 0

    while True:
        match = _TAG.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text:
            shown = html.unescape(text)
            parts.append(shown)
            if any(tag == "a" for tag, _ in stack[-3:]):
                linked += len(shown.strip())
        if not match:
            break
        at = match.end()
        if match[2] is None:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
        if tag in UNSHOWN and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth and not (tag in INLINE and any(t not in INLINE for t, _ in stack[depth + 1:])):
                del stack[depth:]
        elif tag not in VOID and not match[3].endswith("/"):
            if tag not in INLINE:
                while stack[-1][0] in INLINE or stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                    stack.pop()
            around = stack[-1][1]
            if tag not in INLINE and tag not in ("html", "body", "head"):
                within = elements[around].within if around >= 0 else 0
                mark = _mark(tag, match[3], within)
                if mark or tag not in ("p", "li") and tag not in HEADINGS:
                    elements.append(Element(around, mark, mark or within))
                    around = len(elements) - 1
            stack.append((tag, around))
    close()
    for block in found:
        if block.element >= 0:
            elements[block.element].blocks += 1
    for element in reversed(elements):
        if element.parent >= 0:
            elements[element.parent].blocks += element.blocks
    return found, elements


@dataclass(frozen=True)
class BlockModel:
    """Log-odds of content by a block's measures: constant, length in doublings, share of links, sentence
    end, list item, heading. The values given here hold until a model is fitted, and where examples are few."""

    weights: tuple[float, ...] = (-0.5, 0.3, -4.0, 0.5, -0.5, 0.5)

    def evidence(self, measures: tuple[int, ...]) -> float:
        constant, length, links, *kinds = self.weights
        odds = constant + length * measures[0] + links * measures[1] / 10 + sum(w * m for w, m in zip(kinds, measures[2:]))
        return min(max(odds, LEAST), MOST)


def content_side(evidence: list[float], joined: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes the minimum cut leaves with the content terminal.

    Positive evidence is the capacity from the content terminal, negative that to the boilerplate
    terminal. Each round sets every node's distance from spare supply and sends flow along growing
    distances until nothing more gets through; arcs found useless are not looked at again in that round.
    What supply still reaches in the end is content.
    """
    supply = [max(e, 0.0) for e in evidence]
    demand = [max(-e, 0.0) for e in evidence]
    arcs: list[list[int]] = [[] for _ in evidence]
    to, room, tiny = [], [], 1e-9
    for a, b, weight in joined:
        arcs[a].append(len(to))
        arcs[b].append(len(to) + 1)
        to += [b, a]
        room += [weight, weight]
    while True:
        distance = [-1] * len(evidence)
        reached, wanted = [k for k, s in enumerate(supply) if s > tiny], False
        for node in reached:
            distance[node] = 0
        sources = list(reached)
        for node in reached:
            wanted = wanted or demand[node] > tiny
            for arc in arcs[node]:
                if room[arc] > tiny and distance[to[arc]] < 0:
                    distance[to[arc]] = distance[node] + 1
                    reached.append(to[arc])
        if not wanted:
            return [d >= 0 for d in distance]
        following = [0] * len(evidence)
        for source in sources:
            node, path = source, []
            while supply[source] > tiny:
                if demand[node] > tiny:
                    flow = min(supply[source], demand[node], *[room[arc] for arc in path])
                    supply[source] -= flow
                    demand[node] -= flow
                    for arc in path:
                        room[arc] -= flow
                        room[arc ^ 1] += flow
                    node, path = source, []
                elif following[node] < len(arcs[node]):
                    arc = arcs[node][following[node]]
                    if room[arc] > tiny and distance[to[arc]] == distance[node] + 1:
                        path.append(arc)
                        node = to[arc]
                    else:
                        following[node] += 1
                elif path:
                    node = to[path.pop() ^ 1]
                    following[node] += 1
                else:
                    break


def page_graph(found: list[Block], elements: list[Element], model: BlockModel) -> tuple[list[float], list[tuple[int, int, float]]]:
    """Evidence and edges of a page's blocks, followed by its elements."""
    n = len(found)
    evidence = [model.evidence(b.measures) for b in found] + [MARKED * e.mark * e.blocks for e in elements]
    joined = [(k - 1, k, BESIDE if found[k - 1].element == found[k].element else BESIDE / 2) for k in range(1, n)]
    hold = [MARKED if e.within < 0 else AROUND for e in elements]
    joined += [(k, n + b.element, hold[b.element]) for k, b in enumerate(found) if b.element >= 0]
    joined += [(n + k, n + e.parent, hold[e.parent] * e.blocks) for k, e in enumerate(elements) if e.parent >= 0 and e.blocks]
    return evidence, joined


def main_text(page: str | None, model: BlockModel = BlockModel()) -> str:
    """The article of one page: its blocks in page order, one a line; empty if there is none."""
    found, elements = blocks_of(page or "")
    content = content_side(*page_graph(found, elements, model))
    return "\n".join(b.text for b, kept in zip(found, content) if kept)


def fit_blocks(pages: DataFrame, html_col: str = "html", sample_pages: int = 5000) -> BlockModel:
    """The block classifier fitted on about ``sample_pages`` pages at most, chosen by the hash of their text.

    Blocks inside marked articles are examples of content, those inside menus, footers and the like of
    boilerplate. Spark counts equal measures, of which there are a few thousand at most; the driver fits
    a logistic regression to the counts. It starts from the default weights and stays near them where
    examples are few, so an empty table gives the default model.
    """
    share = min(1.0, sample_pages / max(pages.count(), 1))
    chosen = pages.select(html_col).where(F.pmod(F.xxhash64(html_col), F.lit(1_000_000)) < share * 1_000_000)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for page in batch.column(0):
                found, elements = blocks_of(page.as_py() or "")
                rows += [(*b.measures, elements[b.element].within) for b in found if b.element >= 0]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in (zip(*rows) if rows else [[]] * 6)],
                                             names=["length", "links", "stop", "item", "heading", "within"])

    kinds = chosen.mapInArrow(measured, "length int, links int, stop int, item int, heading int, within int") \
        .where("within <> 0").groupBy("length", "links", "stop", "item", "heading", "within").count()
    rows = np.array([tuple(r) for r in kinds.collect()], float).reshape(-1, 7)
    x = np.column_stack([np.ones(len(rows)), rows[:, 0], rows[:, 1] / 10, rows[:, 2:5]])
    y, count = (rows[:, 5] > 0).astype(float), rows[:, 6]
    start = np.array(BlockModel().weights)
    # Both classes weigh the same, and all examples together no more than a thousand.
    for label in (0.0, 1.0):
        total = count[y == label].sum()
        count[y == label] *= min(1.0, 500 / max(total, 1))
    weights, penalty = start.copy(), 10.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + penalty * np.eye(6),
                               x.T @ (count * (p - y)) + penalty * (weights - start))
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return BlockModel(tuple(weights.tolist()))


def with_main_text(pages: DataFrame, html_col: str = "html", model: BlockModel = BlockModel()) -> DataFrame:
    """``pages`` with the main text of each whole page as the string column ``text``.

    Null and empty pages, and pages without an article, give an empty text. Character references are
    decoded and white space inside a block becomes one blank. Repeated rows are treated alike. An input
    column named ``text`` is replaced.
    """
    pages = without(pages, ["text"])
    at = pages.columns.index(html_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = pa.array([main_text(p.as_py(), model) for p in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return pages.mapInArrow(add, schema_with(pages, "text string"))

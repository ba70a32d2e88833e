"""The main text of web pages, by a minimum cut between content and boilerplate."""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that don't end a block of text.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements whose content is no text of the page.
SILENT = ("script", "style", "noscript", "template", "title", "textarea", "iframe", "object", "svg", "select", "button")
#: Those whose content is never markup, so that it reaches to the page's end if they aren't closed.
RAW = ("script", "style", "textarea", "title")
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role by which pages name parts that are not the article.
NAMED = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|
masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|
sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""", re.I | re.X)
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)""",
                 re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAMES = ("class", "id", "role", "aria-label")
#: Names that say what an element has or lacks, not what it is.
HAVING = re.compile(r"(?:has|have|with|without|no|not|hide|show)[_-]", re.I)
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

SENTENCE_ENDS = ".!?\"'»”…:"
#: Flags of what isn't the article.
UNWANTED = {"boilerplate element", "boilerplate name", "form", "hidden"}

#: What the classifier looks at in a block.
FEATURES = ("base", "article", "main", "boilerplate element", "boilerplate name", "form", "hidden", "linked share",
            "long", "sentence", "heading")
#: Prior log-odds of content for each feature, from which training starts and to which it is held.
PRIOR = np.array([-1.0, 5.0, 2.5, -9.0, -9.0, -9.0, -9.0, -2.5, 1.5, 0.7, 0.3])
#: What it costs to part neighbouring blocks, and blocks of the same parent element.
ADJACENT, SIBLINGS = 0.4, 0.4
#: Capacities up to this are rounding errors.
EMPTY = 1e-9


#: The share of a page's prose that the part taken for its article holds.
MOST = 0.8
#: Elements that set parts of a page apart from each other.
PARTS = ("div", "section", "table", "form", "fieldset")


@dataclass
class Element:
    tag: str
    number: int
    flags: frozenset
    parent: Element | None = None
    #: Flags read from names and forms, which may be wrong about an element that wraps the page.
    loose: frozenset = frozenset()
    size: int = 0
    article: int = 0


@dataclass
class Block:
    """Text between two block-level tags, and the element that holds it."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _flags(tag: str, outer: frozenset) -> frozenset:
    found = set(outer)
    if tag in ("article", "main"):
        found.add(tag)
    if tag in ("nav", "aside", "footer", "menu", "dialog") or tag == "header" and "article" not in outer:
        found.add("boilerplate element")
    return frozenset(found)


def _loose_flags(tag: str, attributes: str) -> frozenset:
    found = {"form"} if tag in ("form", "fieldset") else set()
    if attributes:
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        names = [name for a in NAMES for name in given.get(a, "").split() if not HAVING.match(name)]
        if tag not in ("html", "body", "article", "main") and any(map(NAMED.search, names)):
            found.add("boilerplate name")
        if (given.get("hidden", "until-found").lower() != "until-found"
                or given.get("aria-hidden", "").lower() == "true" or NOT_SHOWN.search(given.get("style", ""))):
            found.add("hidden")
    return frozenset(found)


def _pass_on(elements: list[Element], blocks: list[Block]) -> None:
    """Give every element the loose flags of those around it, but for wrappers of most of the page's text.

    A wrapper outside of which an article stands isn't one: long comments are still comments.
    """
    for b in blocks:
        b.element.size += len(b.text)
        b.element.article += len(b.text) if b.element.flags & {"article", "main"} else 0
    for e in reversed(elements[1:]):
        e.parent.size += e.size
        e.parent.article += e.article
    top = elements[0]
    for e in elements[1:]:
        wraps = 2 * e.size > top.size and e.article == top.article and not e.parent.flags & {"article", "main"}
        e.loose = e.parent.loose if wraps else e.parent.loose | e.loose
    for e in elements:
        e.flags |= e.loose


def _find_article(elements: list[Element], blocks: list[Block]) -> None:
    """Flag the part that holds most of the prose of a page which marks no article.

    Prose is text outside of links in blocks that end like sentences. If only the page as a whole holds
    most of it, the flag goes to what lies in no part of its own.
    """
    if any(b.element.flags & {"article", "main"} for b in blocks):
        return
    prose = [0] * len(elements)
    for b in blocks:
        if b.text[-1] in SENTENCE_ENDS and not b.element.flags & UNWANTED:
            prose[b.element.number] += max(0, len(b.text) - b.linked)
    for e in reversed(elements[1:]):
        prose[e.parent.number] += prose[e.number]
    if not prose[0]:
        return
    # Elements come in page order, so the last one with most of the prose is the innermost.
    found = [e for e in elements if prose[e.number] >= MOST * prose[0]][-1]
    while found.parent and found.tag not in (*PARTS, "body"):
        found = found.parent
    whole = found.tag not in PARTS
    inside = {found.number}
    for e in elements[found.number + 1:]:
        if e.parent.number in inside and not (whole and e.tag in PARTS):
            inside.add(e.number)
    for number in inside:
        elements[number].flags |= {"main"}


def _ends(page: str, start: int, tag: str) -> dict[int, int]:
    """Where elements end, by the end of their opening tags; those without a closing tag are missing."""
    opened, ends = [], {}
    same = re.compile(rf"""<(/?){re.escape(tag)}(?=[\s/>]|\Z)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)""", re.I)
    for m in same.finditer(page, start):
        if m[1]:
            if opened:
                ends[opened.pop()] = m.end()
        elif not m[2].rstrip().endswith("/"):
            opened.append(m.end())
    return ends


def page_blocks(page: str | None) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space made single."""
    page, at, number = page or "", 0, 0
    top = element = Element("", 0, frozenset())
    elements = [top]
    block, blocks, links, ends = Block(top), [], 0, {}

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            block.linked += len(text) if links else 0

    for m in TAG.finditer(page):
        if m.start() < at:
            continue
        add(page[at:m.start()])
        at, closing, tag = m.end(), m[1], (m[2] or "").lower()
        if not tag:
            continue
        if tag in SILENT and not closing:
            # Markup inside these elements is not markup of the page.
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            else:
                if tag not in ends:
                    ends[tag] = _ends(page, m.start(), tag)
                at = ends[tag].get(at, at)
            add(" ")
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                add(" ")
            continue
        blocks.append(block)
        if closing:
            found = element
            while found.parent and found.tag != tag:
                found = found.parent
            element = found.parent or element
        elif tag not in VOID:
            if element.tag == "p" or element.tag == tag and tag in ("li", "option", "tr", "td", "dt", "dd"):
                element = element.parent or element
            number += 1
            element = Element(tag, number, _flags(tag, element.flags), element, _loose_flags(tag, m[3]))
            elements.append(element)
        block = Block(element)
    add(page[at:])
    for b in [*blocks, block]:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    blocks = [b for b in [*blocks, block] if b.text]
    _pass_on(elements, blocks)
    _find_article(elements, blocks)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row of ``FEATURES`` for each block."""
    rows = []
    for b in blocks:
        flags = b.element.flags
        rows.append([1, *(f in flags for f in FEATURES[1:7]), min(1.0, b.linked / len(b.text)),
                     min(1.0, len(b.text) / 200), b.text[-1] in SENTENCE_ENDS, b.element.tag in ("h1", "h2", "h3", "h4")])
    return np.array(rows, float).reshape(-1, len(FEATURES))


def fit_blocks(pages: DataFrame, sample: int = 500, pull: float = 20.0) -> np.ndarray:
    """Weights of the block classifier, a logistic regression on up to ``sample`` pages chosen by hash.

    Pages whose markup says what is article and what is navigation, footer or aside label their own
    blocks. ``pull`` holds the weights to ``PRIOR``, so that features these pages lack keep theirs.
    """
    marked, digest = pages.select("html").where(F.col("html").contains("<article")), F.xxhash64("html")
    hashes = [r[0] for r in marked.select(digest.alias("h")).distinct().orderBy("h").limit(sample).collect()]
    chosen = marked.where(digest.isin(hashes)).groupBy(digest.alias("h")).agg(F.min("html")).orderBy("h").drop("h")
    rows, labels = [np.zeros((0, len(FEATURES)))], []
    for (page,) in chosen.collect():
        blocks = page_blocks(page)
        marked = [b for b in blocks if b.element.flags & {"article", "boilerplate element"}]
        rows.append(block_features(marked))
        labels += ["boilerplate element" not in b.element.flags for b in marked]
    x, y, weights = np.concatenate(rows), np.array(labels, float), PRIOR.copy()
    for _ in range(10):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - pull * (weights - PRIOR)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights)), slope)
    return weights


def minimum_cut(odds: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels (content or not) with the least total cost, found by maximum flow.

    A block labelled against its log-odds costs their size; an edge between different labels costs
    its weight. A block whose odds outweigh all its edges has its label in every minimum cut, so it
    is settled first and its edges are added to its neighbours' odds. Flow decides the others.
    """
    n, near = len(odds), [dict() for _ in odds]
    for (a, b), w in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + w
    odds, label, queue = list(odds), [None] * n, deque(range(n))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(odds[i]) >= sum(near[i].values()):
            label[i] = odds[i] > 0
            for j, w in near[i].items():
                odds[j] += w if label[i] else -w
                del near[j][i]
                queue.append(j)
    left = [i for i in range(n) if label[i] is None]
    if left:
        source, sink = len(left), len(left) + 1
        at = {i: k for k, i in enumerate(left)}
        arcs = [(at[i], at[j], w, w) for i in left for j, w in near[i].items() if i < j]
        arcs += [(source, at[i], odds[i], 0.0) if odds[i] > 0 else (at[i], sink, -odds[i], 0.0) for i in left]
        reached = maximum_flow(len(left) + 2, arcs, source, sink)
        for i in left:
            label[i] = reached[at[i]]
    return label


def maximum_flow(n: int, arcs: list[tuple[int, int, float, float]], source: int, sink: int) -> list[bool]:
    """Which of ``n`` nodes the source still reaches when the flow to the sink is largest.

    ``arcs`` are (from, to, capacity, capacity back). In each phase nodes are levelled by their
    distance to the sink, and flow takes steps to the next level only, until all such paths are full.
    """
    outgoing, head, left = [[] for _ in range(n)], [], []
    for a, b, there, back in arcs:
        outgoing[a].append(len(head))
        outgoing[b].append(len(head) + 1)
        head += (b, a)
        left += (there, back)
    while True:
        level, queue = [n] * n, deque([sink])
        level[sink] = 0
        while queue:
            b = queue.popleft()
            for e in outgoing[b]:
                if left[e ^ 1] > EMPTY and level[head[e]] == n:
                    level[head[e]] = level[b] + 1
                    queue.append(head[e])
        if level[source] == n:
            break
        turn, path, a = [0] * n, [], source
        while True:
            if a == sink:
                flow = min(left[e] for e in path)
                for e in path:
                    left[e] -= flow
                    left[e ^ 1] += flow
                # Go on from the first arc that is full.
                full = next(k for k, e in enumerate(path) if left[e] <= EMPTY)
                a = head[path[full] ^ 1]
                del path[full:]
            while turn[a] < len(outgoing[a]):
                e = outgoing[a][turn[a]]
                if left[e] > EMPTY and level[head[e]] == level[a] - 1:
                    break
                turn[a] += 1
            if turn[a] < len(outgoing[a]):
                path.append(e)
                a = head[e]
            elif path:
                a = head[path.pop() ^ 1]
                turn[a] += 1
            else:
                break
    reached, queue = [False] * n, deque([source])
    reached[source] = True
    while queue:
        for e in outgoing[queue.popleft()]:
            if left[e] > EMPTY and not reached[head[e]]:
                reached[head[e]] = True
                queue.append(head[e])
    return reached


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by line ends."""
    blocks = page_blocks(page)
    edges: dict[tuple[int, int], float] = {(i, i + 1): ADJACENT for i in range(len(blocks) - 1)}
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        parent = b.element.parent.number if b.element.parent else 0
        if parent in last:
            edges[last[parent], i] = edges.get((last[parent], i), 0.0) + SIBLINGS
        last[parent] = i
    labels = minimum_cut((block_features(blocks) @ weights).tolist(), edges)
    return "\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_text(pages: DataFrame, sample: int = 500) -> DataFrame:
    """``pages`` with ``text``, the main text of each whole ``html``: the article without what surrounds it.

    Blocks are labelled together: a classifier prices each block's labels, and neighbouring blocks
    and blocks of one parent element pay for being parted; the cheapest labelling is a minimum cut.
    Null and empty pages, and pages without content, have an empty text. Repeated rows are treated
    alike. An existing ``text`` is replaced. The classifier is fitted on at most ``sample`` pages.
    """
    weights = fit_blocks(pages, sample)

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in column], dtype=object)

    return pages.withColumn("text", texts("html"))

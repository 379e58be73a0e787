"""Main text of web pages by a minimum cut.

A page is cut into blocks of text. Each block has a cost for being called
content and one for being called boilerplate, from the elements around it and
from a classifier of its text; blocks that follow each other or stand close in
the element tree cost extra if they get different labels. The cheapest labelling
of the whole page is a minimum cut between content and boilerplate.

The text classifier learns from the pages themselves: blocks whose elements say
what they are serve as labels for a model that sees only the text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import map_texts, read_table

# Elements whose text is never shown as text.
SILENT = frozenset("script style head title noscript template svg math iframe object canvas audio video map "
                   "select option textarea button".split())
# Elements that begin and end a block.
BLOCK = frozenset("html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
                  "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table "
                  "tbody td tfoot th thead tr ul".split()) | SILENT
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another of the same kind begins beside them.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog fieldset".split())
CONTENT_NAMES = frozenset("article content entry main post story body text maincontent articlebody".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment comments consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer form gdpr header login masthead "
    "menu menubar modal nav navbar navigation newsletter notice notification overlay pager pagination popup privacy "
    "promo promoted promotion recommended related replies reply respond search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription tags toolbar toc widget".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Log-odds for content, from the elements around a block.
INSIDE_CONTENT = 4.0
INSIDE_BOILERPLATE = -8.0
# The classifier of the text can add or take at most this much.
MOST_FROM_TEXT = 2.0
# Cost of a different label for the next block, and for the block before in the same parent.
ADJACENT = 0.8
SIBLING = 0.4


@dataclass
class Element:
    tag: str
    parent: Element | None
    depth: int = 0
    cue: float = 0.0
    silent: bool = False


@dataclass
class Block:
    text: str
    element: Element
    linked: float  # share of the characters inside links


def _cue(tag: str, attrs: Sequence[tuple[str, str | None]], parent: Element | None) -> float:
    """What an element says about the text inside; boilerplate around it outweighs content."""
    above = parent.cue if parent else 0.0
    if above < 0 or tag in ("html", "body"):
        return above
    names = {n.lower() for key, value in attrs if key in ("class", "id", "role") and value
             for n in _NAME.findall(value)}
    good = tag in CONTENT_TAGS or bool(names & CONTENT_NAMES)
    bad = tag in BOILERPLATE_TAGS or (tag == "header" and above <= 0) or bool(names & BOILERPLATE_NAMES)
    hidden = any(key == "hidden" or (key == "aria-hidden" and value == "true") for key, value in attrs)
    if hidden or (bad and (tag in BOILERPLATE_TAGS or not names & CONTENT_NAMES)):
        return INSIDE_BOILERPLATE
    return INSIDE_CONTENT if good else above


class _Blocks(HTMLParser):
    """Cuts a page into blocks; unclosed and stray tags are taken as browsers take them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.top = Element("", None)
        self.data: list[str] = []
        self.links = self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.data).split())
        if text and not self.top.silent:
            self.blocks.append(Block(text, self.top, min(1.0, self.linked / len(text))))
        self.data, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.data.append(" ")
        if tag not in BLOCK:
            # An inline element matters only if it is named as boilerplate.
            if attrs and tag not in VOID and tag != "a" and _cue(tag, attrs, self.top) < self.top.cue:
                self._open(tag, attrs)
            return
        self.flush()
        if tag in SELF_CLOSING and self.top.tag in SELF_CLOSING[tag]:
            self.top = self.top.parent
        elif self.top.tag == "p":
            self.top = self.top.parent
        if tag not in VOID:
            self._open(tag, attrs)

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.flush()
        self.top = Element(tag, self.top, self.top.depth + 1, _cue(tag, attrs, self.top),
                           self.top.silent or tag in SILENT)
        self.links = 0

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        at = self.top
        while at is not None and at.tag != tag and (tag in BLOCK or at.tag not in BLOCK):
            at = at.parent
        if at is not None and at.tag == tag and at.parent is not None:
            self.flush()
            self.top = at.parent

    def handle_data(self, data: str) -> None:
        self.data.append(data)
        if self.links:
            self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


TEXT_FEATURES = 8


def text_features(block: Block) -> list[float]:
    """What a block's text alone says, for the classifier."""
    n, words = len(block.text), block.text.count(" ") + 1
    marks = sum(map(block.text.count, ".,;:!?"))
    return [1.0, min(np.log(n), 8.0), block.linked, min(1.0, 20 * marks / n), float(block.text[-1] in ".!?…\"”"),
            min(n / words, 20) / 10, float(words <= 3), float("©" in block.text)]


def fit_text_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Logistic regression by Newton steps, both labels counting alike; zeros unless both occur."""
    weights = np.zeros(x.shape[1])
    if len(y) == 0 or y.min() == y.max():
        return weights
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (y - p)) - ridge * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights


def _edges(blocks: Sequence[Block]) -> list[dict[int, float]]:
    """For each block, what it costs to label it unlike each of its neighbours."""
    near: list[dict[int, float]] = [{} for _ in blocks]
    last_in: dict[int, int] = {}

    def link(i: int, j: int, cost: float) -> None:
        near[i][j] = near[j][i] = near[i].get(j, 0.0) + cost

    for i, block in enumerate(blocks):
        if i:
            a, b, steps = blocks[i - 1].element, block.element, 0
            while a is not b:
                a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
                steps += 1
            link(i - 1, i, ADJACENT / max(1, steps))
        parent = id(block.element.parent)
        if parent in last_in:
            link(last_in[parent], i, SIBLING)
        last_in[parent] = i
    return near


def cheapest_labels(odds: Sequence[float], near: list[dict[int, float]]) -> list[bool]:
    """Minimum cut: true for blocks on the content side.

    ``odds`` are the terminal capacities, positive towards content. A block
    whose own odds outweigh all of its edges keeps its side in a minimum cut,
    so it is decided at once and its edges become odds of its neighbours. Only
    what is left needs the maximum flow.
    """
    odds, near = list(odds), [dict(n) for n in near]
    label: dict[int, bool] = {}
    queue = deque(range(len(odds)))
    while queue:
        i = queue.popleft()
        if i in label or abs(odds[i]) < sum(near[i].values()):
            continue
        label[i] = odds[i] > 0
        for j, cost in near[i].items():
            odds[j] += cost if label[i] else -cost
            del near[j][i]
            queue.append(j)
    rest = [i for i in range(len(odds)) if i not in label]
    if rest:
        content = _source_side(rest, odds, near)
        label |= {i: i in content for i in rest}
    return [label[i] for i in range(len(odds))]


def _source_side(nodes: list[int], odds: Sequence[float], near: list[dict[int, float]]) -> set[int]:
    """Nodes that the source still reaches after a maximum flow along shortest paths."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in nodes} | {source: {}, sink: {}}
    for i in nodes:
        room[source][i], room[i][source] = max(odds[i], 0.0), 0.0
        room[i][sink], room[sink][i] = max(-odds[i], 0.0), 0.0
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return set(came) - {source}
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        flow = min(room[i][j] for i, j in path)
        for i, j in path:
            room[i][j] -= flow
            room[j][i] += flow


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page in order, with an empty line between them; empty for null or empty pages."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    from_text = np.clip(np.array([text_features(b) for b in blocks]) @ weights, -MOST_FROM_TEXT, MOST_FROM_TEXT)
    odds = [b.element.cue + float(t) for b, t in zip(blocks, from_text)]
    return "\n\n".join(b.text for b, keep in zip(blocks, cheapest_labels(odds, _edges(blocks))) if keep)


def learn_text_weights(pages: DataFrame, sample_pages: int = 500) -> np.ndarray:
    """Fit the text classifier on the blocks of at most ``sample_pages`` pages, chosen by a hash of the id."""
    def compute(pages_html: list) -> dict:
        known = [[b for b in page_blocks(html) if b.element.cue] for html in pages_html]
        return {"x": [[v for b in page for v in text_features(b)] for page in known],
                "y": [[float(b.element.cue > 0) for b in page] for page in known]}

    chosen = (pages.select("page_id").where("page_id is not null").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages))
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id")
    rows = map_texts(sample, F.col("html"), [F.col("page_id")], compute, "x array<double>, y array<double>").collect()
    rows.sort(key=lambda r: (r["page_id"], r["x"]))
    y = np.array([v for r in rows for v in r["y"]])
    return fit_text_weights(np.array([v for r in rows for v in r["x"]]).reshape(-1, TEXT_FEATURES), y)


def extract_pages(pages: DataFrame, sample_pages: int = 500) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; repeated rows each get a row."""
    weights = learn_text_weights(pages, sample_pages)
    return map_texts(pages, F.col("html"), [F.col("page_id"), F.col("url")],
                     lambda rows: {"text": [main_text(html, weights) for html in rows]}, "text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the crawl and its length in characters."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))

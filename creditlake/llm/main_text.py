"""Main text of web pages, by agreement among the pages of a host.

Every page proposes the container that holds its running text, named by a
generalised path of tags and classes (numbers left out). An article or main
element is never cut: what it holds belongs together. The pages of a host
vote, each with one vote for its own path, and the winning path is then used to
extract all pages of that host. A page without such a container falls back on
its own proposal.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.tables import small_side
from creditlake.shipping import ship_package

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""",
    re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "button", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
CONTAINERS = {"article", "aside", "body", "div", "footer", "form", "header", "main", "nav", "section", "table", "td"}
#: Elements and roles that never belong to an article.
ASIDE_TAGS = {"aside", "footer", "form", "nav"}
ASIDE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "navigation", "search"}
#: Words in class and id names of what stands around an article.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Those of what readers and other pages say, which may be longer than the article before it.
REPLY_WORDS = {"comment", "comments", "disqus", "related", "replies"}
#: Share of a page's running text that a container must hold to be proposed.
MAIN_SHARE = 0.8


@dataclass
class Block:
    """A stretch of text between block elements, and the number of its place in the page's tree."""

    place: int
    text: str
    linked: int
    aside: bool = False

    @property
    def weight(self) -> int:
        """How much running text it has; lists of links have none."""
        return max(0, len(self.text) - 2 * self.linked)


@dataclass
class Tree:
    """The container paths of a page. Place 0 is the page itself; a place comes after the one around it.

    ``article`` is the outermost article or main element at or around a place, -1 if there is none.
    """

    names: list[str] = field(default_factory=lambda: [""])
    outer: list[int] = field(default_factory=lambda: [-1])
    article: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    inner: dict[tuple[int, str], int] = field(default_factory=dict)

    def enter(self, place: int, name: str) -> int:
        """The place of the containers called ``name`` directly in ``place``."""
        found = self.inner.setdefault((place, name), len(self.names))
        if found == len(self.names):
            self.names.append(name)
            self.outer.append(place)
            self.depth.append(self.depth[place] + 1)
            starts = self.article[place] < 0 and name.partition(".")[0] in ("article", "main")
            self.article.append(found if starts else self.article[place])
        return found

    def path(self, place: int) -> tuple[str, ...]:
        names = []
        while place:
            names.append(self.names[place])
            place = self.outer[place]
        return tuple(reversed(names))

    def find(self, path: tuple[str, ...]) -> int | None:
        place = 0
        for name in path:
            if (place := self.inner.get((place, name))) is None:
                return None
        return place


@dataclass
class Page:
    tree: Tree
    blocks: list[Block]


@dataclass
class Element:
    """A container, the blocks from ``first`` to before ``last`` in it, and what marks it as aside."""

    tag: str
    name: str
    aside: bool
    fixed: bool
    reply: bool
    in_article: bool
    first: int
    place: int = 0
    last: int = -1
    has_main: bool = False
    has_article: bool = False


def _describe(tag: str, attributes: str, in_article: bool, first: int) -> Element:
    """An element with its generalised name, and whether it seems to stand beside the article."""
    names: dict[str, str] = {}
    for key, *values in ATTRIBUTE.findall(attributes):
        names.setdefault(key.lower(), "".join(values))
    classes = sorted({re.sub(r"\d+", "#", c) for c in names.get("class", "").lower().split()})
    words = set(re.split(r"[^a-z]+", f"{names.get('class', '')} {names.get('id', '')}".lower()))
    fixed = tag in ASIDE_TAGS - {"form"} or names.get("role", "").lower() in ASIDE_ROLES
    fixed |= tag == "header" and not in_article
    named = words & (ASIDE_WORDS - {"header"} if in_article else ASIDE_WORDS)
    aside = fixed or tag == "form" or tag not in ("body", "article", "main") and bool(named)
    return Element(tag, ".".join([tag, *classes]), aside, fixed, bool(words & REPLY_WORDS), in_article, first)


def _mark_asides(page: Page, elements: list[Element]) -> None:
    """Marks the blocks that stand beside the article.

    An element that encloses the article is not aside, whatever it is called;
    the elements in it are then judged one by one. ``elements`` come in the
    order in which they begin.
    """
    asides = [e for e in elements if e.aside and e.last > e.first]
    if not asides:
        return
    weights = np.array([b.weight for b in page.blocks])
    in_article = np.array([page.tree.article[b.place] >= 0 for b in page.blocks])
    sums = np.concatenate([[0], np.cumsum(weights)])
    #: How many elements that count as aside each block stands in.
    around = np.zeros(len(weights) + 1, np.int64)
    for e in asides:
        around[e.first] += 1
        around[e.last] -= 1
    around = np.cumsum(around)[:-1]

    def encloses_article(e: Element) -> bool:
        inside = sums[e.last] - sums[e.first]
        if e.has_main or not e.has_article and (e.fixed or 2 * inside <= sums[-1]):
            return e.has_main
        others = (around == 0) & (weights > 0)
        if e.has_article:
            return inside > weights[others if e.fixed or e.reply else others & in_article].sum()
        if e.reply:
            return not others[: e.first].any()
        return e.in_article or not (others & in_article).any()

    done = 0
    for e in asides:
        if e.first < done:
            continue
        if encloses_article(e):
            around[e.first : e.last] -= 1
        else:
            done = e.last
    for block, n in zip(page.blocks, around.tolist()):
        block.aside = n > 0


def read_page(source: str) -> Page:
    """The containers and blocks of a page in order; never fails on malformed markup."""
    page = Page(Tree(), [])
    parts: list[str] = []
    elements: list[Element] = []
    stack: list[Element] = []
    opened: Counter[str] = Counter()
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            page.blocks.append(Block(stack[-1].place if stack else 0, text, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) if in_link else 0

    def close() -> Element:
        element = stack.pop()
        opened[element.tag] -= 1
        element.last = len(page.blocks)
        if stack:
            stack[-1].has_main |= element.has_main or element.tag == "main"
            stack[-1].has_article |= element.has_article or element.tag == "article" and not element.reply
        return element

    while found := TAG.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing = bool(found[1] or found[4])
        if tag in RAW:
            if not closing:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source) if tag != "head" else at
            continue
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if tag in CONTAINERS:
            if not closing:
                within = bool(stack) and (stack[-1].in_article or stack[-1].tag in ("article", "main"))
                element = _describe(tag, found[3] or found[6] or "", within, len(page.blocks))
                element.place = page.tree.enter(stack[-1].place if stack else 0, element.name)
                stack.append(element)
                elements.append(element)
                opened[tag] += 1
            elif opened[tag]:
                while close().tag != tag:
                    pass
    add(source[at:])
    flush()
    while stack:
        close()
    _mark_asides(page, elements)
    return page


def main_container(page: Page) -> int | None:
    """The deepest container that holds most of a page's running text, or the whole article around it."""
    tree = page.tree
    weights = [0] * len(tree.names)
    for block in page.blocks:
        weights[block.place] += 0 if block.aside else block.weight
    for place in range(len(weights) - 1, 0, -1):
        weights[tree.outer[place]] += weights[place]
    if not weights[0]:
        return None
    deepest = max((k for k, weight in enumerate(weights) if weight >= MAIN_SHARE * weights[0]), key=tree.depth.__getitem__)
    return tree.article[deepest] if tree.article[deepest] >= 0 else deepest


def text_under(page: Page, place: int) -> str:
    """The text in a container and all containers of the same path."""
    under = [k == place for k in range(len(page.tree.names))]
    for k, outer in enumerate(page.tree.outer[1:], 1):
        under[k] |= under[outer]
    return "\n\n".join(b.text for b in page.blocks if not b.aside and under[b.place])


def extract(source: str, agreed: str | None) -> str:
    """A page's main text, from the agreed container if the page has it, else from its own."""
    page = read_page(source)
    place = page.tree.find(tuple(agreed.split(">"))) if agreed else None
    text = text_under(page, place) if place is not None else ""
    return text or text_under(page, main_container(page) or 0)


def proposed_path(source: str) -> str | None:
    """The path of the container that a page proposes; None if that is the page itself or it has no text."""
    page = read_page(source)
    return ">".join(page.tree.path(main_container(page) or 0)) or None


def agreed_paths(pages: DataFrame) -> DataFrame:
    """The container path that most pages of a host propose: ``host``, ``path``.

    ``pages`` has ``host`` and ``html``. Ties go to the path that comes first
    in code point order.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pa.array([proposed_path(p or "") for p in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("host"), named], ["host", "path"])

    return (
        pages.where("host is not null")
        .mapInArrow(propose, "host string, path string")
        .where("path is not null")
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("votes"))
        .groupBy("host")
        .agg(F.min(F.struct((-F.col("votes")).alias("rank"), "path"))["path"].alias("path"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. White space inside a block
    becomes one space; blocks are joined by an empty line. ``pages`` needs
    ``page_id``, ``url`` and ``html``; other columns are ignored. A null or
    empty page, or one without text, gives an empty text. Pages whose address
    names no host use their own container. Repeated rows give repeated results.
    """
    ship_package(pages.sparkSession)
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    out = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(extract, (p or "" for p in batch.column("html").to_pylist()), batch.column("path").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    voted = small_side(agreed_paths(pages.select("host", "html")))
    return pages.join(voted, "host", "left").select("page_id", "url", "html", "path").mapInArrow(read, out)

"""Main text of web pages by composite text density.

Every element gets a density: characters per tag, lowered by the share of link
text.  The element whose children have the largest sum of densities is the
article, with all other parts of the page that are as dense as its surroundings.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from enumera.llm.text import map_frames
from enumera.session import ship_by_value

ship_by_value(__name__)

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
#: The same for pages whose quotes don't come in pairs: they end no tag and protect nothing.
LOOSE_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe template svg noembed noframes xmp".split())
#: Elements that never hold article text.
ASIDE = RAW | frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
#: Elements inside a line; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names in a class, id or role that mark an element as page furniture, and words that such a name may hold besides.
_NAMES = (
    r"(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|side-?bar|nav(?:bar|igation)?|menu|"
    r"breadcrumbs?|comments?|respond|disqus|replies|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"share|sharing|social|related|recommended|footer|masthead|toolbar|pagination|pager|contentinfo|complementary|search)")
_BESIDE = (
    r"(?:site|page|post|posts|article|articles|main|top|bottom|left|right|header|primary|secondary|global|user|reader|google|media|"
    r"area|bar|block|body|box|buttons?|container|form|icons?|inner|items?|links?|list|outer|section|slot|thread|unit|widgets?|wrap|wrapper|\d+)")
FURNITURE = re.compile(rf"(?:{_BESIDE}[_-]+)*{_NAMES}(?:[_-]+(?:{_NAMES}|{_BESIDE}))*", re.I)
#: The share of a page's text from which an element is no furniture, whatever its name.
NEARLY_ALL = 0.8
#: An open element of these kinds ends where another of its kind, or a block that can't lie inside, begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Node:
    """An element, its counts of characters and tags with and without links, and its place in the page."""

    __slots__ = ("tag", "up", "chars", "tags", "link_chars", "link_tags", "children", "aside", "named", "first", "last", "density", "total")

    def __init__(self, tag: str, up: Node | None, aside: bool, named: bool, first: int):
        self.tag, self.up, self.aside, self.named, self.first, self.last = tag, up, aside, named, first, first
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.children, self.density, self.total = [], 0.0, 0.0
        if up:
            up.children.append(self)


def tags(page: str) -> Iterator[re.Match]:
    """All tags, comments and declarations in order; the caller sends the place where to go on, if it isn't the tag's end.

    A ``<`` that begins none is text.  Every character is read a fixed number of times, however malformed the page is.
    """
    pattern, at, last = TAG, page.find("<"), page.rfind(">")
    # Behind the last > only a comment can begin.
    while 0 <= at and (at < last or page.startswith("<!--", at)):
        found = pattern.match(page, at)
        if not found and pattern is TAG and page[at + 1 : at + 3].strip("/")[:1].isalpha():
            pattern = LOOSE_TAG
            continue
        at = page.find("<", ((yield found) or found.end()) if found else at + 1)


def parse(page: str) -> tuple[Node, list[tuple[str, bool, Node]]]:
    """The body element and the page's pieces of text: ``(text, begins a block, element)``.

    Tags that are never closed or never opened are tolerated as browsers do.
    """
    body = Node("body", None, False, False, 0)
    here, pieces, at, block = body, [], 0, True
    length, opened = len(page), Counter()
    found_tags, go_on = tags(page), None

    def close(node: Node) -> Node:
        node.last = len(pieces)
        opened[node.tag] -= 1
        return node.up

    while at < length:
        try:
            found = found_tags.send(go_on)
        except StopIteration:
            found = None
        text = page[at : found.start() if found else length]
        if text:
            pieces.append((html.unescape(text), block, here))
            block = False
        if not found:
            break
        at = go_on = found.end()
        name = (found[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if found[1]:
            if opened[name]:
                while here.tag != name:
                    here = close(here)
                here = close(here)
        else:
            if name in ENDS_PARAGRAPH and opened["p"] or name in CLOSED_BY:
                node = here
                while node.up and node.tag in INLINE:
                    node = node.up
                ends = ENDS_PARAGRAPH if node.tag == "p" else CLOSED_BY.get(node.tag, ())
                if name in ends:
                    while here is not node:
                        here = close(here)
                    here = close(here)
            marks = " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(found[3])) if found[3] else ""
            hidden = here.aside or name in ASIDE or name == "header" and not (opened["article"] or opened["main"])
            named = any(map(FURNITURE.fullmatch, marks.split()))
            if name in VOID or found[3].endswith("/"):
                here.tags += 1
            elif name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = go_on = end.end() if end else length
            else:
                here = Node(name, here, hidden, named, len(pieces))
                opened[name] += 1
        block = block or name not in INLINE
    while here:
        here.last, here = len(pieces), here.up
    return body, pieces


def _set_named_aside(order: list[Node], pieces: list) -> None:
    """Set elements aside that are named as furniture, unless they hold the page's article or nearly all of its text."""
    size, outside = dict.fromkeys(order, 0), {}
    for text, _, node in pieces:
        if not node.aside:
            size[node] += len("".join(text.split()))
    for node in reversed(order):
        if node.up:
            size[node.up] += size[node]
    for node in order:
        outside[node] = not node.named and (not node.up or outside[node.up])
    # Readers' comments are often article elements too: one outside of all furniture goes first, and one with a furniture name doesn't count.
    article = max((n for n in order if n.tag in ("article", "main") and size[n] and not n.named), key=lambda n: (outside[n], size[n]), default=None)
    spared, node = set(), article
    while node:
        spared.add(node)
        node = node.up
    for node in order:
        large = not article and size[node] >= NEARLY_ALL * size[order[0]]
        node.aside = node.aside or bool(node.up and node.up.aside) or node.named and node not in spared and not large


def _measure(body: Node, pieces: list) -> list[Node]:
    """Count characters and tags below every element and set the densities; all elements in page order."""
    order, stack = [], [body]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(reversed(node.children))
    if any(node.named for node in order):
        _set_named_aside(order, pieces)
    for text, _, node in pieces:
        if not node.aside:
            node.chars += len("".join(text.split()))
    for node in reversed(order):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.up and not node.aside:
            up = node.up
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    ratio = body.link_chars / max(1, body.chars)
    for node in order:
        c, t, lc, lt = node.chars, max(1, node.tags), node.link_chars, node.link_tags
        if c and not node.aside:
            base = math.log(c / max(1, c - lc) * lc + ratio * c + math.e)
            node.density = c / t * math.log(max(1.0, c / max(1, lc) * t / max(1, lt))) / math.log(max(base, math.e))
    for node in order:
        node.total = sum(child.density for child in node.children) + (0 if node.children else node.density)
    return order


def _dense_beside(node: Node, threshold: float) -> list[Node]:
    """The elements outside ``node`` that reach the threshold, and the headings right before kept ones."""
    kept = []
    while node.up:
        follows = False
        for child in reversed(node.up.children):
            if child is node:
                follows = True
                continue
            heading = follows and child.tag in HEADINGS
            found, stack = len(kept), [child]
            while stack:
                part = stack.pop()
                if part.aside or not part.chars:
                    continue
                if part.density >= threshold or heading:
                    kept.append(part)
                elif part.tag not in INLINE:
                    stack.extend(part.children)
            follows = len(kept) > found
        node = node.up
    return kept


def main_text(page: str | None) -> str:
    """The article of a page as one line; empty if there is none."""
    body, pieces = parse(page or "")
    best = max(_measure(body, pieces), key=lambda n: n.total)
    # What lies above the best element and is an article by its tag, or has about as much text, holds it all.
    # Otherwise the least density on the path from the body to the best one is the threshold for the rest of the page.
    threshold, node, path = best.density, best, []
    while node:
        threshold = min(threshold, node.density)
        path.append(node)
        node = node.up
    marked = [n for n in path if n.tag in ("article", "main")]
    top = marked[-1] if marked else next((n for n in reversed(path) if n.total >= 0.5 * best.total), best)
    kept = [top] if marked else sorted([top, *_dense_beside(top, threshold)], key=lambda n: n.first)
    parts = []
    for part in kept:
        parts.append(" ")
        for text, block, node in pieces[part.first : part.last]:
            if not node.aside:
                parts.append(" " + text if block else text)
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and ``n_chars``, its length.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    readers' comments are left out.  Null and empty pages give an empty text.
    Other columns and repeated rows stay; existing ``text`` and ``n_chars``
    columns are replaced.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page) for page in batch["html"]]
            yield batch.drop(columns=["html"]).assign(text=text, n_chars=[len(t) for t in text])

    pages = pages.drop("text", "n_chars")
    kept = [f for f in pages.schema if f.name != "html"]
    return map_frames(pages, extract, StructType([*kept, StructField("text", StringType()), StructField("n_chars", LongType())]))

"""Main text of web pages by composite text density.

A page is read into a tree of block elements. What is never article text
(scripts, menus, headers, footers, sidebars, forms, notices, adverts, reader
comments) is cut off by element and by class, id or role, unless it encloses the
page's main part: such wrappers are plain blocks. Each remaining node
gets its characters per tag, lowered by the share of characters inside links.
The node whose children's densities have the largest sum holds the article. The
lowest density on its way up to the body is the threshold for blocks outside it.
If an ``article`` or ``main`` element encloses that node, it is taken whole.

The text of a block has character references decoded and white space reduced to
single spaces; blocks are joined by line breaks in page order. A null, empty or
textless page gives an empty text, an empty table an empty result. Pages may be of any
length and depth. Of nodes with equal sums the first in breadth-first order is taken.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)

#: Elements that never hold article text; blocks; elements without an end tag.
CUT = set("head nav header footer aside form button menu dialog object canvas audio video".split())
BLOCKS = set("html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary hr center fieldset".split()) | CUT
EMPTY = set("br hr img input meta link wbr area base col embed source track param".split())
#: Words of class, id and role names that mark menus, notices, adverts, comments and the like.
NOISE = set(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices newsletter subscribe signup"
    " sidebar aside nav navbar navigation menu breadcrumb breadcrumbs header footer masthead comment comments reply replies disqus discussion related recommended"
    " share sharing social popup modal overlay widget toolbar pagination pager search login complementary contentinfo alert".split()
)
#: Of these, words that mark what readers wrote; it can be longer than the article.
READERS = set("comment comments reply replies disqus discussion".split())
#: Inside an article these name a part of it; what readers wrote there is marked on its own.
OWN_PARTS = {"discussion"}
#: A start of the first closes an open element of the second.
CLOSES = {x: {"p"} for x in BLOCKS} | {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Elements that an end tag or such a start can't reach across.
FENCES = {"ul", "ol", "table", "article", "main", "section", "div", "body", "blockquote"}


class Node:
    """A block element: its place in the tree, its pieces of text and its counts."""

    __slots__ = ("anchors", "chars", "children", "links", "name", "noisy", "parent", "pieces", "readers", "tags")

    def __init__(self, name: str, parent: Node | None, noisy: bool = False, readers: bool = False) -> None:
        self.noisy, self.readers = noisy, readers
        self.name, self.parent, self.children = name, parent, []
        self.pieces: list = []  # strings and child nodes in page order
        self.chars = self.links = self.tags = self.anchors = 0


def in_order(root: Node) -> list[Node]:
    """All nodes, parents before their children."""
    order = [root]
    for node in order:
        order += node.children
    return order


def cut_noise(root: Node) -> None:
    """Remove noisy nodes, except those around the largest article or main element or most of the page's text outside links."""
    order = in_order(root)
    whole = {id(x): x.chars - x.links for x in order}
    plain = dict(whole)  # without what is cut
    for node in reversed(order[1:]):
        whole[id(node.parent)] += whole[id(node)]
    around = set()
    for name in ("article", "main"):
        node = max((x for x in order if x.name == name and not x.noisy and whole[id(x)]), key=lambda x: whole[id(x)], default=None)
        while node:
            around.add(id(node))
            node = node.parent
    for node in reversed(order):
        if any(x.noisy for x in node.children):
            node.children = [x for x in node.children if not x.noisy]
            node.pieces = [x for x in node.pieces if isinstance(x, str) or not x.noisy]
        plain[id(node)] += sum(plain[id(x)] for x in node.children)
        if id(node) in around or 2 * plain[id(node)] > whole[id(root)] and not (node.readers and around):
            node.noisy = False


def read_tree(html: str) -> Node:
    """The page as a tree of blocks, without what is never article text."""
    root = Node("root", None)
    stack: list[tuple[str, Node]] = [("root", root)]  # open blocks
    link, at = False, 0
    for token in [*_TOKEN.finditer(html), None]:
        node = stack[-1][1]
        if text := html[at : token.start() if token else len(html)]:
            text = unescape(text)
            node.pieces.append(text)
            size = len(text) - text.count(" ")
            node.chars += size
            node.links += size * link
        if token is None:
            break
        at = token.end()
        name = (token[3] or "").lower()
        if not name or token[1]:
            continue
        if name not in BLOCKS:
            link = not token[2] if name == "a" else link
            node.tags += not token[2]
            node.anchors += name == "a" and not token[2]
            if name == "br":
                node.pieces.append(" ")
            continue
        if token[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                if name not in FENCES and name not in CUT and stack[k][0] in FENCES:
                    break
        else:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in CLOSES.get(name, ()):
                    del stack[k:]
                elif stack[k][0] in FENCES:
                    break
        if token[2] or name in EMPTY:
            continue
        link = False
        marks = " ".join(_MARKS.findall(token[4])).lower()
        words = set(re.split(r"[^a-z]+", marks))
        if any(x in ("article", "main") for x, _ in stack):
            words -= OWN_PARTS
        noisy = name in CUT or name not in ("html", "body", "article", "main") and (not NOISE.isdisjoint(words) or _HIDDEN.search(token[4])) or name == "article" and "comment" in marks
        child = Node(name, stack[-1][1], bool(noisy), not READERS.isdisjoint(words))
        stack[-1][1].pieces.append(child)
        stack[-1][1].children.append(child)
        stack.append((name, child))
    cut_noise(root)
    return root


def density(node: Node, share: float) -> float:
    """Composite density: characters per tag, times a logarithm that falls with the node's links.

    ``share`` is the share of link characters in the whole page. Counts of zero
    count as one, and one is added to the logarithm's base, so that pages
    without links keep finite densities.
    """
    if not node.chars:
        return 0.0
    plain, links = max(node.chars - node.links, 1), max(node.links, 1)
    base = 1 + math.log(node.chars / plain * node.links + share * node.chars + math.e)
    return node.chars / max(node.tags, 1) * max(math.log(node.chars / links * max(node.tags, 1) / max(node.anchors, 1), base), 0.0)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block."""
    root = read_tree(html or "")
    order = in_order(root)
    for node in reversed(order[1:]):
        node.parent.chars += node.chars
        node.parent.links += node.links
        node.parent.tags += node.tags + 1
        node.parent.anchors += node.anchors
    share = root.links / max(root.chars, 1)
    densities = {id(node): density(node, share) for node in order}
    best = max(order, key=lambda node: sum(densities[id(x)] for x in node.children))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(densities[id(x)] for x in path)
    enclosing = [x for x in path if x.name in ("article", "main")]
    article = enclosing[-1] if enclosing else None
    ways = {id(x) for x in path}
    blocks: list[str] = []
    line: list[str] = []
    start = article or root
    open_nodes = [(iter(start.pieces), article is not None or best is root)]
    while open_nodes:
        pieces, whole = open_nodes[-1]
        piece = next(pieces, None)
        if isinstance(piece, str):
            line.append(piece)
            continue
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line = []
        if piece is None:
            open_nodes.pop()
        elif whole or piece is best or id(piece) in ways or densities[id(piece)] >= least:
            open_nodes.append((iter(piece.pieces), whole or piece is best))
    return "\n".join(blocks)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The input columns with ``html`` replaced by ``text``, the page's main text; another ``text`` column is dropped."""

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    pages = pages if html == "text" else pages.drop("text")
    return pages.withColumn(html, extracted(F.coalesce(F.col(html), F.lit("")))).withColumnRenamed(html, "text")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its main text and the number of its characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))

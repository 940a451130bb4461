"""The main text of web pages by composite text density.

Every element of a page gets its characters per tag, adjusted for how much of its text is links.
The part whose children's densities add up to the most, among elements at least as dense as the
sparsest on the path from the page's densest element to its body, is the article, together with
equally dense parts beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import common

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold article text.
LEFT_OUT = set("head script style noscript template iframe object svg canvas nav footer aside button select textarea menu dialog".split())
# Words in a class, id or role that mark menus, notices, adverts and reader comments.
MARKED = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
             "menu modal nav navbar navigation newsletter popup promo sidebar sponsored subscribe toolbar widget".split())
# Words that do so only beside other such words or words of layout: an article may well have "related-work" or "search-methods".
VAGUE = set("footer header notice related search share sharing social sponsor".split())
LAYOUT = set("area articles bar block bottom box button buttons container content fixed form global has icons inner item items left "
             "link links list main outer page panel posts primary right secondary section site stories top wrapper".split())
COMMENTS = {"comment", "comments", "disqus"}
# An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BATCH_ROWS = 500


class Node:
    __slots__ = ("tag", "parent", "children", "skip", "marks", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, skip: bool, marks: set[str] = frozenset()):
        self.tag, self.parent, self.skip, self.marks = tag, parent, skip, marks
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class Page(HTMLParser):
    """Builds the element tree, forgiving of elements that are never closed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", None, False)
        self.path = [self.root]  # open elements, and where each tag stands among them
        self.open: dict[str, list[int]] = {}
        self.feed(html)
        self.close()
        _drop_marked(self.root)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end("p", {"button", "table"})
        for other in ENDS.get(tag, ()):
            self._end(other, {"ul", "ol", "dl", "table"})
        node = Node(tag, self.path[-1], self._left_out(tag, attrs), self._marks(tag, attrs))
        self.path[-1].children.append(node)
        if tag not in VOID:
            self.open.setdefault(tag, []).append(len(self.path))
            self.path.append(node)

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT:
            return True
        if tag == "header":  # an article's own header holds its title
            return not self.open.get("article") and not self.open.get("main")
        return tag not in ("article", "main", "h1", "p") and any(k == "hidden" for k, _ in attrs)

    def _marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        if tag == "form":
            return {"form"}
        found: set[str] = set()
        if tag not in ("article", "main", "h1"):
            for name in " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split():
                words = set(re.findall("[a-z]+", name))
                found |= words & MARKED
                if words <= MARKED | VAGUE | LAYOUT:
                    found |= words & VAGUE
        return found

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, set() if tag in BLOCKS else {"article", "div", "p", "li", "td"})

    def _end(self, tag: str, within: set[str]) -> None:
        """Close the innermost ``tag`` and all in it, unless an element of ``within`` stands in between."""
        at = self.open.get(tag)
        if at and all(at[-1] >= self.open[w][-1] for w in within if self.open.get(w)):
            last = at[-1]
            while len(self.path) > last:
                self.open[self.path.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        self.path[-1].children.append(data)


def _length(text: str) -> int:
    return len(text) - text.count(" ") - text.count("\n")


def _drop_marked(root: Node) -> None:
    """Leave out marked elements and forms, except those around the article: they are only wrappers.

    A wrapper holds the longest <article> or <main> or, on pages without these, most of the text outside links.
    Adverts and comments can be longer than the article, so beside an article or main part they stay out.
    """
    order, stack = [], [(root, False)]
    while stack:
        node, in_comments = stack.pop()
        in_comments = in_comments or bool(node.marks & COMMENTS)
        order.append((node, in_comments))
        stack += [(c, in_comments) for c in node.children if isinstance(c, Node) and not c.skip]
    if not any(n.marks for n, _ in order):
        return
    size: dict[Node, int] = {}
    for n, _ in reversed(order):
        size[n] = 0 if n.tag == "a" else sum(_length(c) if isinstance(c, str) else size.get(c, 0) for c in n.children)
    parts = [(n, c) for n, c in order if n.tag in ("article", "main")]
    parts = [n for n, c in parts if not c] or [n for n, _ in parts]
    around = set()
    for tag in ("article", "main"):
        node = max((n for n in parts if n.tag == tag), key=size.get, default=None)
        while node:
            around.add(node)
            node = node.parent
    for n, _ in order:
        most = not parts and 2 * size[n] > size[root]
        n.skip = bool(n.marks) and n not in around and not most


def _count(root: Node) -> list[Node]:
    """Fill in the counts of every kept element, without recursion; the elements come back parents first."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [c for c in node.children if isinstance(c, Node) and not c.skip]
    for node in reversed(order):
        for c in node.children:
            if isinstance(c, str):
                node.chars += _length(c)
            elif not c.skip:
                node.chars += c.chars
                node.tags += c.tags + 1
                node.link_chars += c.link_chars
                node.link_tags += c.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    return order


def main_part(root: Node) -> Node:
    """The element that holds the article."""
    order = _count(root)
    links = root.link_chars / max(root.chars, 1)
    for n in order:
        if n.chars:
            tags, link_chars, link_tags = max(n.tags, 1), max(n.link_chars, 1), max(n.link_tags, 1)
            base = log(n.chars / max(n.chars - n.link_chars, 1) * n.link_chars + links * n.chars + e)
            n.density = n.chars / tags * max(log(n.chars / link_chars * tags / link_tags), 0) / max(log(base + 1), 0.1)
    node = max(order, key=lambda n: n.density)
    least = node.density
    while node.parent:
        node = node.parent
        least = min(least, node.density)

    def total(n: Node) -> float:
        return sum(c.density for c in n.children if isinstance(c, Node) and not c.skip) or n.density

    best = max((n for n in order if n.density >= least), key=total)
    # An inline element or a single block is part of the article around it.
    while best.parent and (best.tag not in BLOCKS or best.tag in ("p", "li", "h1", "h2", "h3", "blockquote", "pre")):
        best = best.parent
    return _whole(best, least)


def _whole(part: Node, least: float) -> Node:
    """The element that also holds the other parts of the same article.

    That is the <article> around the part or, without one, the outermost element that adds a part
    of at least the density ``least`` and more text than links.
    """
    node = part
    while node and node.tag != "article":
        node = node.parent
    if node:
        return node
    below, node = part, part.parent
    while node:
        dense = any(isinstance(c, Node) and c is not below and not c.skip and c.density >= least and c.chars for c in node.children)
        if dense and 2 * (node.link_chars - part.link_chars) < node.chars - part.chars:
            part = node
        below, node = node, node.parent
    return part


def text_of(part: Node) -> str:
    """The blocks' texts in page order, one per line, white space collapsed."""
    lines, line, stack = [], [], [part]
    while stack:
        c = stack.pop()
        if c is None:
            lines.append(" ".join("".join(line).split()))
            line = []
        elif isinstance(c, str):
            line.append(c)
        elif not c.skip:
            inner = c.children[::-1]
            if c.tag == "br":
                line.append(" ")
            stack += [None, *inner, None] if c.tag in BLOCKS else inner
    lines.append(" ".join("".join(line).split()))
    return "\n".join(x for x in lines if x)


def extract_text(html: str | None) -> str:
    """The main text of one page; empty for null, empty and textless pages."""
    return text_of(main_part(Page(html).root)) if html else ""


def extract(pages: DataFrame, id_col: str = "page_id", html: str = "html") -> DataFrame:
    """``text`` and ``n_chars`` (code points) of every row; repeated rows are extracted one by one."""
    kind = pages.select(F.col(id_col)).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                b = whole.slice(at, BATCH_ROWS)
                texts = [extract_text(h) for h in b.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [id_col, "url", "text", "n_chars"])

    return pages.select(F.col(id_col), "url", F.col(html)).mapInArrow(
        run, f"`{id_col}` {kind}, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(common.read(spark, folder, "pages"))

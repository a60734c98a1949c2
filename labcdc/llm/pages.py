"""The main text of web pages by composite text density.

Every element gets the density of its characters per tag, lowered by the share
of them in links.  The element whose children have the largest sum of densities
holds the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = set("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
            "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold the article's text.
SKIPPED = set("script style noscript template head iframe object svg math canvas audio video nav footer aside button "
              "input select textarea label dialog menu".split())
SKIPPED_ROLES = set("navigation banner contentinfo complementary search dialog alert menu".split())
# Classes and ids that mark what surrounds an article, alone or with words that say only where or what kind of box it is.
# Other compounds, such as "has-sidebar", describe the page.
_BOX = r"(?:area|bar|block|box|bottom|container|form|global|inner|js|links?|list|main|outer|page|posts?|section|site|thread|top|wrap|wrapper|\d+)"
_AROUND = (r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|"
           r"notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)")
SKIPPED_NAMES = re.compile(rf"(?:{_BOX}[_-]+)*{_AROUND}(?:[_-]+(?:{_BOX}|{_AROUND}))*", re.I)
# Shares of the page's unlinked text up to which a form, and an element with such a name, are skipped; with more they hold
# the article.  Replies and notices can be longer than a short article.
FORM_LIMIT, NAME_LIMIT = 0.5, 0.8
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")  # where a page breaks off inside a tag
CLOSED_BY_BLOCK = {"p"}
CLOSED_BY_SAME = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}}


class Node:
    __slots__ = ("tag", "parent", "children", "skipped", "limit", "unlinked", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, limit: float = 0):
        self.tag, self.parent, self.skipped, self.limit = tag, parent, skipped, limit
        self.children: list[Node | str] = []


def _limit(tag: str, role: str, names: list[str]) -> float:
    """The share of the page's unlinked text up to which an element is skipped; 0 if it never is."""
    if tag not in ("article", "main") and any(map(SKIPPED_NAMES.fullmatch, names)):
        return NAME_LIMIT
    return FORM_LIMIT if "form" in (tag, role) else 0


class Tree(HTMLParser):
    """The elements of a page, with end tags that authors leave out put in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)
        self.open = Counter()  # elements around the current place, by tag

    def _close_to(self, node: Node) -> None:
        while self.at is not node:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent
        if node.parent:
            self.open[node.tag] -= 1
            self.at = node.parent

    def _open(self, tags: set[str], until: set[str]) -> Node | None:
        if not any(self.open[t] for t in tags):
            return None  # elements that are never closed may lie thousands deep
        node = self.at
        while node.parent and node.tag not in until:
            if node.tag in tags:
                return node
            node = node.parent
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if self._open({"head"}, set()) and tag in BLOCK:
            self._close_to(self._open({"head"}, set()))
        if tag in BLOCK and (p := self._open(CLOSED_BY_BLOCK, BLOCK - CLOSED_BY_BLOCK)):
            self._close_to(p)
        if tag in CLOSED_BY_SAME and (same := self._open({tag}, CLOSED_BY_SAME[tag])):
            self._close_to(same)
        values = dict(attrs)
        names = f"{values.get('class') or ''} {values.get('id') or ''}".split()
        role = values.get("role") or ""
        skipped = bool(tag in SKIPPED or role in SKIPPED_ROLES or "hidden" in values or UNSEEN.search(values.get("style") or "")
                   or (tag == "header" and not self._open({"article", "main"}, set())))
        node = Node(tag, self.at, skipped, _limit(tag, role, names))
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.at.tag == tag and tag in ("svg", "path", "math"):
            self._close_to(self.at)

    def handle_endtag(self, tag: str) -> None:
        if node := self._open({tag}, set()):
            self._close_to(node)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def _walk(root: Node) -> list[Node]:
    """The elements that are not skipped, parents before children."""
    out = [root]
    for node in out:
        out += [c for c in node.children if isinstance(c, Node) and not c.skipped]
    return out


def _skip_surroundings(root: Node) -> None:
    """Skip forms and elements with telling names, except those that hold most of the page's unlinked text."""
    nodes = _walk(root)
    for node in reversed(nodes):
        node.unlinked = 0 if node.tag == "a" else sum(
            len(" ".join(c.split())) if isinstance(c, str) else 0 if c.skipped else c.unlinked for c in node.children)
    for node in nodes:
        node.skipped = node.limit > 0 and node.unlinked <= node.limit * root.unlinked


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        inner = [c for c in node.children if isinstance(c, Node) and not c.skipped]
        own = sum(len(" ".join(c.split())) for c in node.children if isinstance(c, str))
        node.chars = own + sum(c.chars for c in inner)
        node.tags = sum(1 + c.tags for c in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in inner)
        node.link_tags = sum(c.link_tags for c in inner) + link
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        chars, tags, linked = node.chars, max(node.tags, 1), max(node.link_chars, 1)
        base = math.log(chars / max(chars - node.link_chars, 1) * node.link_chars + share * chars + math.e)
        ratio = chars / linked * tags / max(node.link_tags, 1)
        node.density = chars / tags * math.log(max(ratio, 1)) / math.log(max(base, math.e)) if chars else 0.0


def article(root: Node) -> Node:
    """The element with the largest sum of child densities.

    An article in several sections has its text in siblings.  While another
    child of the parent is as dense as the thinnest element between the found
    one and the body, the parent is taken instead, up to an ``article``.
    """
    _skip_surroundings(root)
    nodes = _walk(root)
    _measure(nodes)
    best = max(nodes, key=lambda n: sum(c.density for c in n.children if isinstance(c, Node) and not c.skipped))
    if not any(isinstance(c, Node) and not c.skipped and c.chars for c in best.children):
        best = root
    path, node = [], best
    while node.parent:
        path.append(node)
        node = node.parent
    threshold = min((n.density for n in path), default=0.0)
    inside = next((n for n in path if n.tag == "article"), None)
    if inside:
        return inside
    while best.parent and any(isinstance(c, Node) and not c.skipped and c is not best and c.chars and c.density >= threshold
                              for c in best.parent.children):
        best = best.parent
    return best


def blocks(node: Node) -> list[str]:
    """The text of each block under an element, in page order."""
    out, now = [], []

    def end() -> None:
        if text := " ".join("".join(now).split()):
            out.append(text)
        now.clear()

    todo: list[Node | str | None] = [node]
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            now.append(item)
        elif not item.skipped:
            if item.tag == "br":
                now.append(" ")
            if item.tag in BLOCK:
                end()
                todo.append(None)
            todo += reversed(item.children)
    end()
    return out


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block; empty for a page without text."""
    tree = Tree()
    tree.feed(CUT_TAG.sub("", html or ""))
    tree.close()
    return "\n".join(blocks(article(tree.root)))


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with their main text as ``text`` in place of the HTML column.

    A null page has an empty text.  Repeated rows are extracted each.
    """
    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text")]
    return pages.select(*kept, texts(F.col(html_col)).alias("text"))

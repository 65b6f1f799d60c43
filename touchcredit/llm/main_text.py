"""The main text of a web page by scoring its element tree.

Paragraphs pass points for length and commas to their ancestors, discounted by
the share of linked text. The best container wins, together with siblings
that look like more of the same. Page furniture never enters the tree. Elements
that only a word in their attributes marks as furniture are removed from it, unless
that word marks most of the page's paragraphs; then it lowers their score. Reader
comments are removed however long they are.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Elements that never hold article text, and elements without an end tag.
FURNITURE = set("nav footer aside form script style noscript template iframe svg button select textarea dialog "
                "object canvas head title menu".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby "
             "s samp small span strike strong sub sup time tt u var wbr".split())
PROSE = set("p pre td blockquote li".split())
# Words in class, id or role that mark furniture.
MARKS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
            "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo "
            "promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
COMMENTS = set("comment comments disqus respond".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Tags that are kept beside the best container if they hold few links.
BESIDE = set("p h1 h2 h3 blockquote ul ol pre table header figure".split())
# Starting one of these ends an open paragraph.
ENDS_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav "
             "ol p pre section table ul".split())
SCOPES = set("article section main div body td th table blockquote li".split())


class Node:
    __slots__ = ("tag", "parent", "start", "end", "score", "chars", "linked", "marks")

    def __init__(self, tag: str, parent: Node | None, start: int, marks: frozenset = frozenset()):
        self.marks = marks  # words that mark it or an element around it as furniture
        self.tag, self.parent, self.start, self.end = tag, parent, start, None
        self.score = self.chars = self.linked = 0


class Page(HTMLParser):
    """Text pieces in page order, and the elements that span them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.nodes = [Node("", None, 0)]
        self.open = [self.nodes[0]]
        self.skipped: list[str] = []  # open elements inside page furniture

    def handle_starttag(self, tag, attrs):
        if self.skipped:
            if tag == self.skipped[0]:
                self.skipped.append(tag)
            return
        if tag not in INLINE:
            self.pieces.append(" ")
        if tag in ENDS_P:
            self._close("p")
        if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self._close(tag)
        if tag in VOID:
            return
        if tag in FURNITURE or tag == "header" and not any(n.tag == "article" for n in self.open):
            self.skipped = [tag]
            return
        node = Node(tag, self.open[-1], len(self.pieces), self.open[-1].marks | self._marks(tag, attrs))
        self.nodes.append(node)
        self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif not tag in FURNITURE:
            self.handle_starttag(tag, attrs)

    def _marks(self, tag: str, attrs) -> set[str]:
        if tag in ("html", "body", "main") or not attrs:
            return set()
        values = dict(attrs)
        if "hidden" in values or (values.get("aria-hidden") or "") == "true":
            return {"hidden"}
        named = " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()
        return (COMMENTS if tag == "article" else MARKS).intersection(re.split(r"[^a-z0-9]+", named))

    def handle_endtag(self, tag):
        if self.skipped:
            if tag == self.skipped[0]:
                self.skipped.pop()
                self.pieces.append(" ")
            elif tag in ("body", "html", "article") and tag not in self.skipped:
                self.skipped = []
                self.handle_endtag(tag)
            return
        if tag not in INLINE or self.open[-1].marks:
            self.pieces.append(" ")
        self._close(tag)

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i].tag
            if name == tag:
                for node in self.open[i:]:
                    node.end = len(self.pieces)
                del self.open[i:]
                return
            if name in SCOPES and tag not in SCOPES:
                return

    def handle_data(self, data):
        if not self.skipped:
            self.pieces.append(data)
            self.open[-1].chars += len(data.strip())
            if any(n.tag == "a" for n in self.open[-4:]):
                self.open[-1].linked += len(data.strip())


def _clean(pieces: list[str]) -> str:
    return " ".join("".join(pieces).split())


def _remove_marked(page: Page) -> None:
    """Take marked elements out of the page, but for words that mark most of its paragraphs.

    Words for reader comments stay only where they mark all of the page, headings included.
    """
    marked, total, prose = Counter(), 0, set()
    for node in page.nodes:
        if node.tag in PROSE or node.tag in HEADINGS or node.parent in prose:
            prose.add(node)
            total += node.chars - node.linked
            marked.update(dict.fromkeys(node.marks, node.chars - node.linked))
    removing = {w for n in page.nodes for w in n.marks
                if w == "hidden" or 2 * marked[w] <= total or w in COMMENTS and marked[w] < total}
    for node in page.nodes:
        if not removing.isdisjoint(node.marks) and removing.isdisjoint(node.parent.marks):
            page.pieces[node.start:node.end] = [" ", *[""] * (node.end - node.start - 1)][:node.end - node.start]
    page.nodes = [n for n in page.nodes if removing.isdisjoint(n.marks)]


def _beside(page: Page, best: Node) -> list[Node]:
    """Siblings that look like more of the best container, and, inside an article, those of its ancestors."""
    around, levels = best.parent, [best]
    while around and around.tag not in ("article", "main"):
        around = around.parent
    while around and levels[-1].parent is not around:
        levels.append(levels[-1].parent)
    above = {n.parent: n for n in levels}
    peak = {n: n.score for n in page.nodes}
    for node in reversed(page.nodes[1:]):
        peak[node.parent] = max(peak[node.parent], peak[node])
    return [n for n in page.nodes if n.parent in above and n is not above[n.parent] and (best.marks or not n.marks) and (
        peak[n] >= 0.2 * best.score or n.tag in BESIDE and n.linked < 0.25 * n.chars)]


def main_text(html: str | None) -> str:
    """The article of a page: block texts in order, joined by one space."""
    page = Page()
    page.feed(html or "")
    page.close()
    for node in page.nodes:
        node.end = len(page.pieces) if node.end is None else node.end
    _remove_marked(page)
    for node in reversed(page.nodes[1:]):  # children come after their parents
        node.parent.chars += node.chars
        node.parent.linked += node.linked
    for node in page.nodes:
        if node.tag in ("p", "pre", "td", "blockquote", "h1", "h2", "h3", "li") and node.chars:
            text = _clean(page.pieces[node.start:node.end])
            points = (1 + text.count(",") + min(3, len(text) / 100)) * (1 - node.linked / node.chars)
            points *= 0.5 if node.marks else 1
            above, share = node.parent, 1.0
            while above and share > 0.1:
                above.score += points * share
                above, share = above.parent, share / 2
    best = max(page.nodes, key=lambda n: (n.score * (1 - n.linked / (n.chars or 1)), n.chars))
    if best.parent is None or best.tag in ("body", "html", "article", "main"):
        return _clean(page.pieces[best.start:best.end])
    kept = [best, *_beside(page, best)]
    return _clean([x for n in sorted(kept, key=lambda n: n.start) for x in [" ", *page.pieces[n.start:n.end]]])


def extract(html: Column) -> Column:
    @arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return text(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page row.

    A NULL or empty page, or one of furniture only, has an empty text; repeated rows
    stay; other columns are dropped.
    """
    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))

"""Main text of web pages: paragraphs score their ancestors, the best container is kept.

A page becomes a tree of elements and text blocks. Every block gives points for its length and its
commas to its parent, half of them to the grandparent and less further up. An element's score is
discounted by the share of its text that lies in links. The element with the highest score is the main
container; its siblings stay if they score well themselves or hold plain prose. Inside an article or main
element, everything but link lists stays.

Elements whose class names something beside the article are hidden. If that hides most of a page, such as
a wrapper named after its sidebar, the page is read again with those wrappers shown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never main text.
LEFT_OUT = frozenset("""
    script style noscript template head title nav header footer aside form button select textarea iframe svg
    object dialog menu canvas audio video
""".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""
    html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot
    tr td th blockquote pre figure figcaption address hr details summary fieldset center
""".split())
#: Elements without content or end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark something beside the article.
ASIDE = re.compile(
    r"(?i)(?<!\bhas)(?<!\bwith)(?<!\bno)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|popup|"
    r"modal|nav\w*|menu|breadcrumbs?|sidebar|side|widget|related|recommended|share|social|footer|header|masthead|"
    r"comments?|replies|disqus|respond|login|signup|search|toolbar|pagination|pager|skip|alert|complementary|"
    r"navigation|contentinfo)(?:$|[\s_-])")
#: Those of them that a part of the article may be named after as well. There, links tell navigation from prose.
VAGUE = re.compile(r"(?i)(?<![^\s_-])(?:search|social|share|side|alert|banner|header|footer|login|signup|skip|toolbar|respond|related|widget|menu)"
                   r"(?![^\s_-])")
#: Class names of adverts, which may also stand inside a line of text.
ADVERT = re.compile(r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*)(?:$|[\s_-])")
_BLANK = re.compile(r"\s+")
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}


class _Element:
    __slots__ = ("name", "parent", "hidden", "points", "chars", "linked", "blocks", "aside")

    def __init__(self, name: str, parent: _Element | None, hidden: bool):
        self.name, self.parent, self.hidden = name, parent, hidden
        self.points, self.chars, self.linked, self.blocks = 0.0, 0, 0, 0
        self.aside: _Aside | None = parent.aside if parent else None


class _Aside:
    """An element that its class hides, with the text in it and whether it has the page's title or main part.

    ``vague``: it is part of an article, and its class may say what it is about.
    """

    __slots__ = ("number", "outer", "chars", "linked", "titled", "vague")

    def __init__(self, number: int, outer: _Aside | None, vague: bool):
        self.number, self.outer, self.vague = number, outer, vague
        self.chars, self.linked, self.titled = 0, 0, False


class _Page(HTMLParser):
    """Collects text blocks in page order, each with the element that holds it."""

    def __init__(self, shown: frozenset[int] = frozenset()) -> None:
        """``shown``: elements, by their number among those with such a class, that stay visible."""
        super().__init__(convert_charrefs=True)
        self.shown, self.asides, self.chars, self.found = shown, [], 0, 0
        self.titled = False            # outside hidden elements
        self.at = _Element("", None, False)
        self.elements = [self.at]      # outer ones first
        self.blocks: list[tuple[_Element, str, int]] = []
        self.text: list[str] = []
        self.links = self.in_links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_block()
            self._close_open(tag)
        if tag in EMPTY:
            if tag == "br":
                self.text.append(" ")
            return
        if tag == "a":
            self.links += 1
        elif tag not in BLOCKS and tag not in LEFT_OUT:
            # Only adverts inside a line become elements, with all that they hold.
            advert = self.at.name == "advert" or any(n in ("class", "id") and v and ADVERT.search(v) for n, v in attrs)
            if advert:
                self.at = _Element("advert", self.at, True)
        else:
            hidden = self.at.hidden or tag in LEFT_OUT and not (tag == "header" and self._inside("article"))
            aside, sure = False, False
            for name, value in attrs:
                if name in ("class", "id", "role") and tag not in ("html", "body", "article", "main") and value:
                    aside = aside or bool(ASIDE.search(value))
                    sure = sure or bool(ASIDE.search(VAGUE.sub(".", value)))
                elif name in ("hidden", "aria-hidden"):
                    hidden = hidden or value in (None, "", "hidden", "true")
            vague = aside and not sure and self._inside("article")
            self.at = _Element(tag, self.at, hidden)
            self.elements.append(self.at)
            if aside:
                self.found += 1
                if not hidden and self.found not in self.shown:
                    self.at.aside = _Aside(self.found, self.at.aside, vague)
                    self.asides.append(self.at.aside)
            if self.at.aside:
                self.at.aside.titled |= tag in ("h1", "main")
            else:
                self.titled |= tag in ("h1", "main", "article")

    def _inside(self, tag: str) -> bool:
        e = self.at
        while e and e.name != tag:
            e = e.parent
        return e is not None

    def _close_open(self, tag: str) -> None:
        """End tags that HTML lets authors leave out."""
        if self.at.name == "p" or self.at.name in _CLOSED_BY.get(tag, ()):
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif self.at.name == "advert" and tag not in BLOCKS and tag not in LEFT_OUT:
            self.at = self.at.parent
        elif tag in BLOCKS or tag in LEFT_OUT:
            self.end_block()
            e = self.at
            while e.parent and e.name != tag:
                e = e.parent
            if e.parent:
                self.at = e.parent

    def handle_data(self, data: str) -> None:
        if self.at.aside:
            if not self.at.hidden:
                self.at.aside.chars += len(data.strip())
                self.at.aside.linked += len(data.strip()) if self.links else 0
        elif not self.at.hidden:
            self.chars += len(data.strip())
            self.text.append(data)
            if self.links:
                self.in_links += len(data)

    def end_block(self) -> None:
        if self.text:
            words = _BLANK.sub(" ", "".join(self.text)).strip()
            if words:
                self.blocks.append((self.at, words, min(self.in_links, len(words))))
            self.text, self.in_links = [], 0


    def wrappers(self) -> frozenset[int]:
        """Hidden elements to show after all.

        They hold most of the page's text and its title, or nearly all of a page without one; or they are prose in an
        article whose class may name its subject.
        """
        for aside in reversed(self.asides):                              # inner ones come later
            if aside.outer:
                aside.outer.chars += aside.chars
                aside.outer.linked += aside.linked
                aside.outer.titled |= aside.titled
        total = self.chars + sum(aside.chars for aside in self.asides if not aside.outer)
        return frozenset(aside.number for aside in self.asides
                         if (aside.titled or not self.titled) and aside.chars > total * (0.5 if aside.titled else 0.9)
                         or aside.vague and aside.linked < aside.chars * 0.25)


def _read(html: str, shown: frozenset[int] = frozenset()) -> _Page:
    page = _Page(shown)
    page.feed(html)
    page.close()
    page.end_block()
    return page


def _score(page: _Page) -> _Element:
    """Pass points of all blocks upwards; return the best container."""
    seen: dict[int, _Element] = {}
    for element, words, linked in page.blocks:
        holder = element if element.name not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "li", "td") else \
            element.parent
        points, share = 1 + min(len(words) / 100, 3) + words.count(","), 1.0
        element.chars += len(words)
        element.linked += linked
        while holder is not None and share > 0.1:
            holder.points += points * share
            seen[id(holder)] = holder
            holder, share = holder.parent, share / 2
    for e in reversed(page.elements):                                     # inner ones first
        if e.parent:
            e.parent.chars += e.chars
            e.parent.linked += e.linked
    return max(seen.values(), key=lambda e: e.points * (1 - e.linked / e.chars))


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one per line. Empty if the page has no text.

    Character references are decoded and white space inside a block becomes one space. Headings belong to
    the article. Malformed markup never fails: unclosed elements end where their parents do.
    """
    if not html:
        return ""
    page = _read(html)
    if wrappers := page.wrappers():
        page = _read(html, wrappers)
    if not page.blocks:
        return ""
    best = _score(page)
    least = max(10.0, best.points * 0.2)
    article = best
    while article and article.name not in ("article", "main"):
        article = article.parent
    kept: dict[int, int] = {id(best): 2}

    def belongs(element: _Element) -> int:
        """2 inside the best container or a sibling that scores well or is plain prose; 1 elsewhere in its article."""
        above, outer = [], 0
        while element and id(element) not in kept:                        # pages may nest thousands of elements
            above.append(element)
            element = element.parent
        if element:
            outer = kept[id(element)]
        for e in reversed(above):
            density = e.linked / max(e.chars, 1)
            if outer == 2 or e.parent is not None and e.parent is best.parent and (
                    e.points * (1 - density) >= least or e.name in ("p", "h1", "h2", "blockquote", "pre", "ul", "ol", "table")
                    and density < 0.25):
                outer = 2
            else:
                outer = int(e is article or outer == 1 and density < 0.5)
            kept[id(e)] = outer
        return outer

    return "\n".join(words for element, words, _ in page.blocks if belongs(element))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points).

    One row per input row, repeated and null ids included; null HTML gives an empty text. Each page is
    read on its own, so no rows move between tasks. Other columns are ignored.
    """
    rows = pages.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{url_col}`").alias("url"),
                        F.col(f"`{html_col}`").alias("html"))
    out = rows.mapInArrow(_extract, "id bigint, url string, text string")
    return out.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", 
                      F.length("text").cast("bigint").alias("n_chars"))

"""Main text of web pages by scoring the page's element tree.

Every paragraph earns points for its length and its commas and passes them to the elements around it, the nearer the
more; an element's sum is discounted by the share of its text that lies in links. The best element, or the article
around it, is kept together with those of its siblings that read like text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: Elements whose content is text to the browser, not markup.
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noframes"}
#: Elements that are never part of an article.
_OUTSIDE = _RAW | {"head", "nav", "aside", "footer", "form", "noscript", "template", "svg", "button", "select", "dialog",
                   "menu", "object", "canvas", "audio", "video", "map"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby "
              "s samp small span strike strong sub sup time tt u var wbr br".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPHS = _HEADINGS | {"p", "pre", "li", "td", "th", "dt", "dd", "blockquote", "figcaption", "caption"}
#: An opening tag ends these open elements, up to the element that holds the list or table.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
#: Parts of class names and ids that mark menus, notices, adverts, reader comments and the like.
_MARKS = set("""ad ads adbox advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs captcha comment
comments commentlist consent cookie cookies copyright disclaimer disqus footer gdpr hidden login masthead menu modal nav navbar
navigation newsletter notice notices outbrain overlay pager pagination paywall popup promo promotion recommended related replies
respond share sharing sidebar signup social sponsor sponsored subscribe subscription taboola toolbar tracking widget""".split())
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "menu", "alert"}
#: Class names such as "has-sidebar" describe an element that isn't one itself.
_DENIALS = {"has", "with", "no", "without", "free"}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^'">])*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE = re.compile(r"<(article|main|h1)[\s/>]", re.IGNORECASE)
_COMMAS = re.compile("[,،、，]")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW}


def _set_apart(attributes: str) -> tuple[bool, bool]:
    """Whether the attributes mark an element as outside the article, and whether as a header."""
    found = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values))
    if ("hidden" in found or found.get("aria-hidden", "").lower() == "true" or found.get("role", "").lower() in _ROLES
            or "display:none" in found.get("style", "").replace(" ", "").lower()):
        return True, False
    header = False
    for name in f"{found.get('class', '')} {found.get('id', '')}".split():
        parts = {p.lower() for p in _NAME_PARTS.findall(name)}
        if not parts & _DENIALS:
            if parts & _MARKS:
                return True, False
            header |= "header" in parts
    return False, header


class _Page:
    """The element tree of one page in document order, and its blocks of text."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends, self.outside, self.header = ["#page"], [-1], [0], [False], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open, self._holders, self._counts = [0], [0], Counter()  # open elements, those that aren't inline, tags
        self._parts, self._links, self._owner = [], [], 0
        self._read(source)
        self._close(0)

    def _flush(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                self.blocks.append((self._owner, text, min(len(text), len(" ".join("".join(self._links).split())))))
            self._parts, self._links = [], []

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if self.outside[element]:
            return
        if self.header[element] and not any(self._counts[t] for t in _HEADINGS):
            return
        if not self._parts:
            self._owner = self._holders[-1]
        if "&" in text:
            text = html.unescape(text)
        self._parts.append(text)
        if self._counts["a"]:
            self._links.append(text)

    def _close(self, depth: int) -> None:
        """Ends all open elements from ``depth`` of the stack on."""
        for element in self._open[depth:]:
            self.ends[element] = len(self.tags)
            self._counts[self.tags[element]] -= 1
            if self.tags[element] not in _INLINE:
                self._flush()
                self._holders.pop()
        del self._open[depth:]

    def _end_tag(self, tag: str) -> None:
        if not self._counts[tag]:
            return None
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self.tags[self._open[depth]]
            if open_tag == tag:
                return self._close(depth)
            if tag in _INLINE and open_tag not in _INLINE:
                return None
        return None

    def _implied_ends(self, tag: str) -> None:
        ended, borders = _ENDS.get(tag, ({"p"} | _HEADINGS if tag in _HEADINGS else {"p"}, {"table", "button", "object"}))
        if not any(self._counts[t] for t in ended):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self.tags[self._open[depth]]
            if open_tag in ended:
                self._close(depth)
                return
            if open_tag in borders:
                return

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
            return
        if tag == "a" and self._counts["a"]:
            self._end_tag("a")
        if tag not in _INLINE:
            self._implied_ends(tag)
            self._flush()
        if tag in _EMPTY:
            return
        parent = self._open[-1]
        outside, header = self.outside[parent] or tag in _OUTSIDE, self.header[parent]
        if attributes and not outside and tag not in ("html", "body"):
            outside, marked = _set_apart(attributes)
            header |= marked
        if tag == "header" or header:  # the page's header is left out; that of an article keeps its headings
            inside = self._counts["article"] or self._counts["main"]
            outside, header = outside or not inside, True
        self._open.append(len(self.tags))
        self._counts[tag] += 1
        if tag not in _INLINE:
            self._holders.append(len(self.tags))
        for column, value in ((self.tags, tag), (self.parents, parent), (self.ends, 0), (self.outside, outside),
                              (self.header, header)):
            column.append(value)

    def _read(self, source: str) -> None:
        at = 0
        while True:
            tag_at = source.find("<", at)
            if tag_at < 0:
                self._text(source[at:])
                return
            if tag_at > at:
                self._text(source[at:tag_at])
            following = source[tag_at + 1:tag_at + 2]
            if following in ("!", "?"):
                end = "-->" if source.startswith("<!--", tag_at) else ">"
                stop = source.find(end, tag_at + 2)
                at = len(source) if stop < 0 else stop + len(end)
                continue
            found = _TAG.match(source, tag_at) or _LOOSE_TAG.match(source, tag_at)
            if not found:
                if following.isalpha() and following.isascii() or following == "/":  # a tag that never ends
                    stop = source.find(">", tag_at)
                    at = len(source) if stop < 0 else stop + 1
                else:
                    self._text("<")
                    at = tag_at + 1
                continue
            at, tag = found.end(), found[2].lower()
            if found[1]:
                self._end_tag(tag)
            elif tag in _RAW:
                self._flush()
                stop = _RAW_END[tag].search(source, at)
                at = stop.start() if stop else len(source)
            elif tag == "form" and _ARTICLE.search(source, at, max(source.find("</form", at), at)):
                self._start_tag("div", "")  # some servers wrap the whole page in a form
            else:
                self._start_tag(tag, found[3])

    def _scores(self) -> list[float]:
        scores, sizes, links = ([0.0] * len(self.tags) for _ in range(3))
        for element, text, linked in self.blocks:
            points = (1 + len(_COMMAS.findall(text)) + min(len(text) / 100, 3)) * (1 - linked / len(text))
            holder = self.parents[element] if self.tags[element] in _PARAGRAPHS and element else element
            share = 1
            while holder >= 0 and share < 12:  # farther elements would get next to nothing
                scores[holder] += points / share
                share = 2 if share == 1 else share + 2
                holder = self.parents[holder]
            sizes[element] += len(text)
            links[element] += linked
        for element in range(len(self.tags) - 1, 0, -1):  # children come after their parents
            sizes[self.parents[element]] += sizes[element]
            links[self.parents[element]] += links[element]
        self.density = [link / size if size else 0.0 for link, size in zip(links, sizes)]
        self.sizes = sizes
        return [score * (1 - density) for score, density in zip(scores, self.density)]

    def _reads_like_text(self, element: int, score: float, least: float) -> bool:
        if self.tags[element] in _HEADINGS or score >= least:
            return True
        return self.density[element] < 0.25 and self.sizes[element] >= 80 or self.density[element] == 0 and any(
            text.endswith((".", "!", "?", "。")) for owner, text, _ in self.blocks
            if element <= owner < self.ends[element])

    def main_text(self) -> str:
        if not self.blocks:
            return ""
        scores = self._scores()
        best = max(range(len(scores)), key=lambda e: (scores[e], -e))
        around, article = best, None
        while around > 0:  # the outermost article, or else the main part of the page
            if self.tags[around] == "article" or self.tags[around] == "main" and article is None:
                article = around
            around = self.parents[around]
        if article is not None:
            kept = [(article, self.ends[article])]
        else:
            parent = self.parents[best]
            kept = [(best, self.ends[best])] + [
                (e, self.ends[e]) for e in range(max(parent, 0) + 1, self.ends[parent] if parent >= 0 else 0)
                if self.parents[e] == parent and e != best and self.sizes[e]
                and self._reads_like_text(e, scores[e], max(10.0, scores[best] / 5))]
            if parent > 0:
                kept.append((parent, parent + 1))  # text that lies between the siblings
        return "\n".join(text for owner, text, _ in self.blocks
                         if any(start <= owner < end for start, end in kept))


def main_text(source: str | None) -> str:
    """The main text of one page: its blocks in page order, one a line; empty for null and for pages without text."""
    return _Page(source).main_text() if source else ""


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the column ``text_column``: each page's article without menus, adverts, comments or markup.

    Character references are decoded and white space within a block becomes one space. A null or empty page, and one
    without any text outside its menus and notices, has the empty text. An existing column of the new name is replaced;
    all other columns stay as they are. Pages don't depend on each other, so nothing is shuffled.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(html_column)], pa.string())
            others = [name for name in batch.schema.names if name != text_column]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), texts], [*others, text_column])

    fields = [f for f in pages.schema.fields if f.name != text_column] + [StructField(text_column, StringType())]
    return pages.mapInArrow(extract, StructType(fields))

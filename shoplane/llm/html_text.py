"""Render the visible text of web pages, laid out as a text browser would.

A tree builder closes the tags that authors leave open, visibility rules hide
what a browser would not show, and the renderer keeps paragraphs apart, marks
list items and aligns table cells.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate
from textwrap import wrap

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template title datalist object audio video canvas svg iframe".split())
# Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr fieldset".split())
LINES = frozenset(
    "html body div section article aside header footer nav main address form li dt dd tr caption figcaption "
    "details summary legend option optgroup center menu".split()
)
# An opening tag closes an open element of these, up to the nearest boundary.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
# Tags that may stand in the head; any other opening tag begins the body.
IN_HEAD = frozenset("html head title base link meta style script noscript template".split())
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")
# The contents of deeper elements belong to the one at this depth, unless they are hidden.
MAX_DEPTH = 200
# Longer lines of a cell are wrapped, if another cell follows.
MAX_COLUMN = 60


class Element:
    """An element of the page with its child elements and texts in order."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []

    def visible(self) -> bool:
        if self.tag in HIDDEN or "hidden" in self.attrs:
            return False
        if self.tag == "dialog" and "open" not in self.attrs:
            return False
        return not INVISIBLE.search(self.attrs.get("style") or "")


class TreeBuilder(HTMLParser):
    """Builds the element tree, adding the end tags that the page leaves out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def _close(self, tags: set[str], boundary: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in boundary:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._close({"head"}, set())
        if tag in SPACED or tag in LINES:
            self._close({"p"}, {"td", "th", "table", "li", "button"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        element, parent = Element(tag, dict(attrs)), self.open[-1]
        if len(self.open) >= MAX_DEPTH and tag not in VOID and element.visible():
            parent.children.append(Element("div" if tag in SPACED or tag in LINES else "span", {}))
            element.children = parent.children
        else:
            parent.children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in ("table", "body", "html") else {"table"} if tag != "td" else {"tr"})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._close({"head"}, set())
        self.open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)


class _Page:
    """Lines of text under construction; ``gap`` empty lines are due before the next text."""

    def __init__(self):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = 0
        self.blank = False

    def text(self, data: str) -> None:
        text = BLANKS.sub(" ", data)
        if text[:1] == " ":
            self.blank, text = True, text[1:]
        if text:
            self._begin()
            if self.blank and self.words:
                self.words.append(" ")
            self.words.append(text.rstrip(" "))
            self.blank = text[-1] == " "

    def _begin(self) -> None:
        if not self.words and self.lines:
            self.lines += [""] * self.gap
        if not self.words:
            self.gap = 0

    def end_line(self, gap: int = 0) -> None:
        if self.words:
            self.lines.append("".join(self.words))
            self.words = []
        self.blank = False
        self.gap = max(self.gap, gap)

    def add_lines(self, lines: list[str], gap: int) -> None:
        self.end_line(gap)
        if lines:
            self._begin()
            self.lines += lines
            self.gap = gap


def _render(element: Element, page: _Page) -> None:
    number = 0
    for child in element.children:
        if isinstance(child, str):
            page.text(child)
            continue
        if not child.visible():
            continue
        tag = child.tag
        gap = 1 if tag in SPACED else 0
        if tag == "br":
            if page.words:
                page.end_line()
            elif page.lines:
                page.gap = max(page.gap, 1)
        elif tag == "pre":
            kept = "".join(_plain(child)).expandtabs().strip("\r\n").splitlines()
            page.add_lines([line.rstrip() for line in kept], 1)
        elif tag == "table":
            page.add_lines(_table(child), 1)
        elif tag == "li":
            number += 1
            mark = f"{number}. " if element.tag == "ol" else "- "
            lines = _lines(child)
            page.add_lines([(mark if i == 0 else " " * len(mark)) + s if s else s for i, s in enumerate(lines)], 0)
        elif tag in ("blockquote", "dd"):
            page.add_lines([f"  {s}" if s else s for s in _lines(child)], gap)
        elif gap or tag in LINES:
            page.end_line(gap)
            _render(child, page)
            page.end_line(gap)
        else:
            _render(child, page)


def _lines(element: Element) -> list[str]:
    page = _Page()
    _render(element, page)
    page.end_line()
    return page.lines


def _plain(element: Element) -> list[str]:
    """All visible text of an element as written."""
    texts = []
    for child in element.children:
        if isinstance(child, str):
            texts.append(child)
        elif child.tag == "br":
            texts.append("\n")
        elif child.visible():
            texts += _plain(child)
    return texts


def _rows(element: Element, loose: list[str]) -> list[list[Element]]:
    """Rows of cells of a table; text that stands outside of cells goes to ``loose``."""
    rows = []
    for child in element.children:
        if isinstance(child, str):
            loose += [child] if child.strip() else []
        elif not child.visible():
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            rows += _rows(child, loose)
        elif child.tag == "tr":
            cells = [c for c in child.children if isinstance(c, Element) and c.tag in ("td", "th") and c.visible()]
            rest = Element("div", {})
            rest.children = [c for c in child.children if not (isinstance(c, Element) and c.tag in ("td", "th"))]
            loose += _lines(rest)
            rows.append(cells)
        else:
            holder = Element("div", {})
            holder.children = [child]
            loose += _lines(holder)
    return rows


def _span(cell: Element, name: str, most: int) -> int:
    """How many columns or rows a cell takes up."""
    value = (cell.attrs.get(name) or "").strip()
    return min(max(int(value), 1), most) if value.isdecimal() else 1


def _placed(rows: list[list[Element]]) -> list[list[tuple[int, int, list[str]]]]:
    """Column, columns taken and lines of every cell; cells from rows above keep their columns."""
    placed, taken = [], {}
    for row in rows:
        column, cells = 0, []
        for k, cell in enumerate(row):
            while taken.get(column):
                column += 1
            across, down = _span(cell, "colspan", 1000), _span(cell, "rowspan", 65534)
            lines = _lines(cell)
            if k + 1 < len(row):
                lines = [part for line in lines for part in wrap(line, MAX_COLUMN, break_long_words=False, break_on_hyphens=False) or [""]]
            cells.append((column, across, lines))
            taken.update(dict.fromkeys(range(column, column + across), down))
            column += across
        placed.append(cells)
        taken = {c: left - 1 for c, left in taken.items() if left > 1}
    return placed


def _table(table: Element) -> list[str]:
    """Captions and stray text, then the rows with their cells aligned in columns."""
    loose: list[str] = []
    grid = _placed(_rows(table, loose))
    widths: dict[int, int] = {}
    for row in grid:
        for column, across, cell in row:
            if across == 1 and (column, across, cell) != row[-1]:
                widths[column] = max([widths.get(column, 0), *map(len, cell)])
    for row in grid:
        for column, across, cell in row[-1:]:
            # The last cell of a row only widens its column as far as other cells do, up to the limit.
            if across == 1:
                widths[column] = max([widths.get(column, 0), *(len(s) for s in cell if len(s) <= MAX_COLUMN)])
    columns = max(widths, default=-1) + 2
    starts = list(accumulate((widths[c] + 2 if c in widths else 0 for c in range(columns)), initial=0))
    lines = [BLANKS.sub(" ", s).strip() if "\n" in s else s for s in loose]
    for row in grid:
        for k in range(max((len(cell) for *_, cell in row), default=0)):
            line = ""
            for column, _, cell in row:
                line = (line + "  " if line.strip() else line).ljust(starts[min(column, columns)])
                line += cell[k] if k < len(cell) else ""
            lines.append(line.rstrip())
    return lines


def render_html(html: str | None) -> str | None:
    """The visible text of a page; null stays null, and a page without text gives an empty string."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_lines(builder.root))


@F.pandas_udf(StringType())
def html_text(pages: pd.Series) -> pd.Series:
    """Column function of ``render_html``."""
    return pd.Series([render_html(page) for page in pages], dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page; no page is dropped."""
    return pages.select("page_id", "url", html_text("html").alias("text"))

"""Visible text of HTML pages, laid out roughly as a browser shows it.

A small tree builder applies the implied end tags of HTML, so that unclosed paragraphs, list
items and cells nest properly. The renderer then leaves out what a reader cannot see, puts
blocks on lines of their own, marks list items and aligns the cells of a table in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown.
UNSEEN = set("""head script style template noscript title datalist object iframe audio video canvas
desc metadata defs symbol annotation annotation-xml""".split())
# What stands between the parts of a formula when it is written in one line.
JOINTS = {"mfrac": "/", "msup": "^", "msub": "_", "msubsup": "_^", "mover": "^", "munder": "_", "munderover": "_^"}
# Blocks that stand apart from their neighbours by an empty line, and those that only start a line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set("""address article aside body center dd details dialog div dt fieldset figcaption footer form
header html legend li main nav option section summary tr caption""".split())
# An opening tag closes these open elements, up to the nearest of the given containers.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th", "caption"}, {"tr", "table"}),
    "th": ({"td", "th", "caption"}, {"tr", "table"}), "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    **{part: ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
    **{block: ({"p"}, {"td", "th", "table", "li", "button"}) for block in BLOCKS - {
        "li", "dt", "dd", "option", "tr", "caption", "html", "body", "legend", "summary"}},
}
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
# Cells wider than this do not widen their column, so that one long cell cannot pad all others.
COLUMN_WIDTH = 40
# Deeper lists are not indented further, and the cells of deeper tables run on in one line each row.
INDENTED_LISTS, ALIGNED_TABLES = 20, 20


class Element:
    __slots__ = ("tag", "children", "hidden", "visible", "folded", "start", "apart", "columns", "rows")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.children = tag, []
        style = attributes.get("style") or ""
        self.hidden = (tag in UNSEEN or "hidden" in attributes or tag == "dialog" and "open" not in attributes
                       or bool(NOT_DISPLAYED.search(style)))
        # Invisible elements can hold visible ones; None takes after the parent.
        visibility = VISIBILITY.search(style)
        self.visible = visibility[1].lower() == "visible" if visibility else None
        self.folded = tag == "details" and "open" not in attributes
        # Labels of a drawing have places of their own.
        self.apart = tag == "text" or tag == "tspan" and not attributes.keys().isdisjoint(("x", "y", "dy"))
        start = attributes.get("start") or ""
        self.start = int(start) if tag == "ol" and re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        self.columns, self.rows = (int(n) if re.fullmatch(r"[0-9]{1,5}", n := attributes.get(a) or "1") else 1 for a in ("colspan", "rowspan"))


class TreeBuilder(HTMLParser):
    """Builds the element tree; end tags without a start are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.tags = Counter()  # of the open elements, so that most searches among them are spared

    def _close(self, depth: int) -> None:
        self.tags.subtract(element.tag for element in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.tags["head"]:
            self._close(next(depth for depth, element in enumerate(self.open) if element.tag == "head"))
        if tag in ("html", "body"):
            return
        if tag not in UNSEEN and tag not in VOID and self.open[-1].tag == "head":
            self._close(len(self.open) - 1)  # visible content ends an unclosed head
        closes, within = CLOSED_BY.get(tag, ((), ()))
        for depth in range(len(self.open) - 1, 0, -1) if any(self.tags[t] for t in closes) else ():
            if self.open[depth].tag in closes:
                self._close(depth)
            elif self.open[depth].tag in within:
                break
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # The slash means nothing in HTML, but closes the elements of drawings and formulas.
        drawn = (self.tags["svg"] or self.tags["math"]) and not self.tags["foreignobject"]
        if (drawn or tag in ("svg", "math")) and self.open[-1].tag == tag and tag not in VOID:
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if self.tags[tag] else ():
            if self.open[depth].tag == tag:
                self._close(depth)
                break
            if self.open[depth].tag == "table":
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


class Page:
    """Lines of text with pending space: at most one empty line between blocks. Preformatted
    text keeps all of its own."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False  # an empty line is due before the next text
        self.empty = 0  # so many preformatted empty lines are due there
        self.spaced = True  # white space at this place would be doubled
        self.marked = False  # the line holds nothing but the mark of a list item

    def mark(self, mark: str) -> None:
        self.end_line(whole=True)
        self.line.append(mark)
        self.marked = True

    def break_line(self) -> None:
        """A line break in the text; one on an empty line leaves that line empty."""
        if not self.marked:
            self.empty += not "".join(self.line).strip(" ")
            self.end_line()

    def text(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if self.spaced:
            text = text.lstrip(" ")
        if text:
            self.line.append(text)
            self.spaced, self.marked = text.endswith(" "), False

    def preformatted(self, text: str) -> None:
        for i, line in enumerate(text.replace("\r\n", "\n").split("\n")):
            if i:
                self.empty += not "".join(self.line).strip(" ")
                self.end_line()
            if line:
                self.line.append(line)
                self.spaced, self.marked = line.endswith(" "), False

    def end_line(self, gap: bool = False, whole: bool = False) -> None:
        """End the line if it has text. The first block of a list item starts beside the item's mark,
        so a mark alone is a line only if asked for as a ``whole``."""
        if self.marked and not whole:
            return
        self.marked = False
        line = "".join(self.line).rstrip(" ")
        if line:
            self.whole_line(line)
        self.line, self.spaced = [], True
        self.gap |= gap

    def whole_line(self, line: str) -> None:
        if self.lines:
            self.lines += [""] * max(self.gap, self.empty)
        self.gap, self.empty = False, 0
        self.lines.append(line)


def seen(element: Element, around: bool) -> bool:
    """Whether the element's own text is visible, given whether text around it is."""
    return around if element.visible is None else element.visible


def render(root: Element, tables: int = 0, kept: bool = False, shown: bool = True) -> list[str]:
    """Lines of the visible text below an element that lies in so many ``tables``, in
    preformatted text if ``kept``, and among visible text if ``shown``. Walks with its own stack,
    because pages can nest deeper than Python's calls."""
    page = Page()
    stack: list[tuple] = [(iter(root.children), root, 1, int(root.tag in ("ul", "ol")), kept or root.tag == "pre", seen(root, shown))]
    while stack:
        children, parent, number, lists, kept, shown = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if parent.apart:
                page.text(" ")
            if parent.tag in BLOCKS:
                page.end_line(parent.tag in SPACED, whole=parent.tag == "li")
        elif isinstance(child, str):
            if not shown:
                continue
            if kept:
                page.preformatted(child)
            elif parent.tag not in JOINTS or child.strip():
                page.text(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            if shown:
                page.break_line()
        elif child.tag == "table" and tables < ALIGNED_TABLES:
            page.end_line(True, whole=True)
            for line in table_lines(child, tables + 1, kept, seen(child, shown)):
                page.whole_line(line)
            page.end_line(True)
        elif child.tag not in VOID or child.tag == "hr":
            if child.tag in BLOCKS:
                page.end_line(child.tag in SPACED and not (child.tag in ("ul", "ol") and parent.tag == "li"))
            if child.tag == "li":
                indent = "  " * min(max(0, lists - 1), INDENTED_LISTS)
                if seen(child, shown):
                    page.mark(indent + (f"{number}. " if parent.tag == "ol" else "- "))
                stack[-1] = children, parent, number + 1, lists, kept, shown
            elif child.tag in ("td", "th") and tables >= ALIGNED_TABLES:
                page.text(" ")
            elif child.apart:
                page.text(" ")
            inner = child.children
            if child.folded:
                inner = [c for c in inner if isinstance(c, Element) and c.tag == "summary"][:1]
            if parent.tag in JOINTS:
                if number > 1:
                    page.text(JOINTS[parent.tag][number - 2:number - 1])
                stack[-1] = children, parent, number + 1, lists, kept, shown
                if child.tag == "mrow" and len(inner) > 1:
                    inner = ["(", *inner, ")"]
            elif child.tag == "msqrt":
                inner = ["√(", *inner, ")"]
            stack.append((iter(inner), child, child.start, lists + (child.tag in ("ul", "ol")), kept or child.tag == "pre",
                          seen(child, shown)))
    page.end_line(whole=True)
    return page.lines


def table_rows(table: Element, tables: int, kept: bool, shown: bool) -> list[list[tuple[list[str], int]]]:
    """The cells of every row as lines, each with the number of columns that it spans. A cell that
    spans rows leaves an empty one in each row below."""
    found: list[list[tuple[list[str], int, int]]] = []
    pending = [(part, shown) for part in reversed(table.children)]
    while pending:
        part, around = pending.pop()
        if isinstance(part, str):
            if part.strip() and around:
                found.append([([SPACE.sub(" ", part.strip())], 1, 1)])
        elif part.hidden:
            continue
        elif part.tag in ("thead", "tbody", "tfoot"):
            pending += ((child, seen(part, around)) for child in reversed(part.children))
        elif part.tag == "tr":
            around = seen(part, around)
            found.append([([SPACE.sub(" ", c.strip())], 1, 1) if isinstance(c, str) else (render(c, tables, kept, around), c.columns, c.rows)
                          for c in part.children if isinstance(c, Element) and not c.hidden or isinstance(c, str) and c.strip() and around])
        else:
            found.append([(render(part, tables, kept, around), 1, 1)])
    widest = max(map(len, found), default=0)
    rows, below = [], {}
    for cells in found:
        row, column, cells = [], 0, iter(cells)
        while True:
            if below.get(column, (0, 0))[0]:
                left, columns = below[column]
                below[column], cell = (left - 1, columns), ([], columns, 1)
            elif (cell := next(cells, None)) is None:
                break
            lines, columns, rows_spanned = cell
            columns = max(1, min(columns, widest))
            if rows_spanned > 1:
                below[column] = rows_spanned - 1, columns
            row.append((lines, columns))
            column += columns
        rows.append(row)
    return rows


def table_lines(table: Element, tables: int, kept: bool = False, shown: bool = True) -> list[str]:
    """A table's rows with the cells of a column aligned; rows of one cell stay as they are.
    Cells of several lines stand side by side, or below each other where a line is too wide."""
    rows = table_rows(table, tables, kept, shown)
    lines: list[str] = []
    widths: list[int] = []
    stacked = [max((len(cell) for cell, _ in row), default=0) > 1 and any(len(line) > COLUMN_WIDTH for cell, _ in row[:-1] for line in cell)
               for row in rows]
    for row, below in zip(rows, stacked):
        widths += [0] * (sum(columns for _, columns in row) - len(widths))
        column = 0
        for cell, columns in row[:-1] if not below else ():
            if columns == 1:
                widths[column] = max([widths[column], *(min(len(line), COLUMN_WIDTH) for line in cell)])
            column += columns
    for row, below in zip(rows, stacked):
        cells = [cell for cell, _ in row]
        if below:
            for i, cell in enumerate(cell for cell in cells if cell):
                lines += ["", *cell] if i else cell
        elif len(row) == 1:
            lines += cells[0]
        else:
            ends = [0]
            for _, columns in row:
                ends.append(ends[-1] + columns)
            spans = [sum(widths[a:b]) + 2 * (b - a - 1) for a, b in zip(ends, ends[1:])]
            lines += ("  ".join([*(c.ljust(w) for c, w in zip(line[:-1], spans)), *line[-1:]]).rstrip()
                      for line in zip_longest(*cells, fillvalue=""))
    return lines


def visible_text(html: str | None) -> str:
    """The text a reader sees on the page; empty for a null or empty page. What follows the last
    complete tag is text, even if it looks like the beginning of one."""
    html, builder = html or "", TreeBuilder()
    end = html.rfind(">") + 1
    builder.feed(html[:end])
    builder.close()
    if end < len(html):
        builder.handle_data(unescape(html[end:]))
    return "\n".join(render(builder.root))


def rendered(html: Column | str) -> Column:
    """Text column with the visible text of an HTML column."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(visible_text)

    return texts(html)

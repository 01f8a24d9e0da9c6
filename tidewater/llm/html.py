"""The visible text of web pages, laid out as a reader sees it.

Pages are parsed into a tree with the tags that authors may leave out, parts
that a browser does not show are skipped, and the rest is laid out: paragraphs
apart, list items with their marks and indents, table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import small_batches
from tidewater.sources.tables import read_table

#: Elements nested deeper become siblings, as in browsers; no text is lost.
DEEPEST = 200
#: Between the columns of a table.
COLUMN_GAP = "  "

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to the end tag; tags in it are not tags.
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style title template noscript iframe object video audio canvas svg math datalist"
                   " noembed noframes area param rp dialog".split())
#: Elements that may stand in a head; any other, and text, ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
#: Elements that begin on a new line.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption"
                   " figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup"
                   " option p pre search section summary table ul caption tr td th thead tbody tfoot".split())
#: Blocks with an empty line before and after them.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
SECTIONS = frozenset("thead tbody tfoot".split())
LISTS = frozenset("ul ol menu dir".split())
#: Elements that a start tag ends, and the elements that keep them open.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, set()),
} | {part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"})
     for part in ("thead", "tbody", "tfoot")}
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "td", "th", "tr", "caption", "thead", "tbody", "tfoot", "option", "optgroup"}

_TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*>|"
    r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?")
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_SPACES = re.compile(r"[ \t\n\r\f]+")


class Element:
    """A tag with its attributes and children, which are elements and texts."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []

    def attribute(self, name: str) -> str | None:
        if name not in self.attributes.lower():
            return None
        for found in _ATTRIBUTE.finditer(self.attributes):
            if found[1].lower() == name:
                return unescape(found[2] or found[3] or found[4] or "")
        return None


def _is_closed(element: Element, stack: list[Element]) -> bool:
    """Whether the start tag ends its element by "/", as drawings and formulas and the tags in them may."""
    if not element.attributes.endswith("/"):
        return False
    around = next((e.tag for e in (element, *reversed(stack)) if e.tag in ("svg", "math", "foreignobject")), "")
    *_, last = None, *_ATTRIBUTE.finditer(element.attributes)
    in_value = last and last[4] and last.end() == len(element.attributes)
    return around in ("svg", "math") and not in_value


def _add_text(stack: list[Element], text: str) -> None:
    if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
        stack.pop()
    stack[-1].children.append(unescape(text))


def _open(stack: list[Element], element: Element) -> None:
    """Add ``element`` where its start tag stands, after ending what it implies to end."""
    def end(tags: set[str] | frozenset[str], keepers: set[str] | frozenset[str]) -> None:
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].tag in keepers:
                break
            if stack[at].tag in tags:
                del stack[at:]
                if len(tags) == 1:
                    break

    if stack[-1].tag == "head" and element.tag not in IN_HEAD:
        stack.pop()
    if element.tag in ENDS_PARAGRAPH:
        end({"p"}, {"td", "th", "table", "button", "caption", "li", "body"})
    if element.tag in ENDED_BY:
        end(*ENDED_BY[element.tag])
    if element.tag in ("td", "th") and (stack[-1].tag in SECTIONS or stack[-1].tag in ("table", "colgroup")):
        _open(stack, Element("tr"))
    stack[-1].children.append(element)
    if element.tag not in VOID and len(stack) < DEEPEST:
        stack.append(element)


def parse(page: str) -> Element:
    """The element tree of a page."""
    root = Element("html")
    stack, at = [root], 0
    while found := _TAG.search(page, at):
        if found.start() > at:
            _add_text(stack, page[at:found.start()])
        at = found.end()
        name = found[2] or found[5]
        if not name:
            continue
        tag = name.lower()
        if found[1] or found[4]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                    break
            continue
        element = Element(tag, found[3] or found[6] or "")
        if _is_closed(element, stack):
            stack[-1].children.append(element)
            continue
        _open(stack, element)
        if tag in RAW_TEXT:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            text = page[at:end.start() if end else len(page)]
            at = end.end() if end else len(page)
            element.children.append(unescape(text) if tag in ("textarea", "title") else text)
            if stack[-1] is element:
                stack.pop()
    if at < len(page):
        _add_text(stack, page[at:])
    return root


class _Lines:
    """Lines in the making: text is added to the last one, and blocks begin new ones."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.now: list[str] = []
        self.gap = False

    def text(self, text: str) -> None:
        words = _SPACES.sub(" ", text)
        if not self.now or self.now[-1].endswith(" "):
            words = words.removeprefix(" ")
        if words:
            self.now.append(words)

    def block(self, lines: list[str]) -> None:
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines += lines

    def end_line(self, gap: bool = False) -> None:
        line = "".join(self.now).strip(" ")
        self.now = []
        self.block([line] if line else [])
        self.gap |= gap


def _is_shown(element: Element, shown: bool) -> bool | None:
    """Whether the element's own text is shown; None if all in it is gone."""
    if element.tag in HIDDEN and not (element.tag == "dialog" and element.attribute("open") is not None):
        return None
    if not element.attributes:
        return shown
    if element.attribute("hidden") is not None:
        return None
    style: dict[str, tuple[str, str]] = {}
    for name, value, important in _DECLARATION.findall(_STYLE_COMMENT.sub("", (element.attribute("style") or "").lower())):
        if important or not style.get(name, ("", ""))[1]:
            style[name] = value, important
    if style.get("display", ("",))[0] == "none":
        return None
    return {"visible": True, "initial": True, "hidden": False, "collapse": False}.get(style.get("visibility", ("",))[0], shown)


def _cells(table: Element, shown: bool) -> Iterator[tuple[Element, bool]]:
    """The rows of a table with their visibility, those in its sections included."""
    for child in table.children:
        if isinstance(child, Element) and (own := _is_shown(child, shown)) is not None:
            if child.tag == "tr":
                yield child, own
            elif child.tag in SECTIONS:
                yield from _cells(child, own)


def _beside_rows(table: Element, shown: bool) -> Iterator[tuple[Element | str, bool]]:
    """What stands in a table or its sections outside of rows, with the visibility around it."""
    for child in table.children:
        if isinstance(child, Element) and child.tag in SECTIONS:
            if (own := _is_shown(child, shown)) is not None:
                yield from _beside_rows(child, own)
        elif isinstance(child, str) or child.tag not in ("tr", "colgroup", "col"):
            yield child, shown


def _table(table: Element, shown: bool) -> list[str]:
    """A table's caption, and its rows with the cells padded to the width of their columns."""
    out = _Lines()
    rows: list[list[list[str]]] = []
    for child, around in _beside_rows(table, shown):
        _flow([child], around, out)
    out.end_line()
    for row, row_shown in _cells(table, shown):
        cells: list[list[str]] = []
        for cell in row.children:
            if isinstance(cell, str):
                if cell.strip():
                    cells.append([_SPACES.sub(" ", cell).strip()])
            elif (own := _is_shown(cell, row_shown)) is not None:
                cells.append(_rendered(cell.children, own))
                span = cell.attribute("colspan") or ""
                cells += [[]] * (min(int(span), 100) - 1 if span.isdecimal() else 0)
        rows.append(cells)
    columns = max(map(len, rows), default=0)
    widths = [max((len(line) for row in rows if len(row) > i for line in row[i]), default=0) for i in range(columns)]
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            line = COLUMN_GAP.join((cell[n] if n < len(cell) else "").ljust(width) for cell, width in zip(row, widths))
            out.block([line.rstrip()])
    return out.lines


def _flow(children: list[Element | str], shown: bool, out: _Lines, item: int | None = None,
          in_item: bool = False) -> None:
    """Lay out ``children``; ``item`` is the next number in an ordered list, 0 in others.

    Lists stand apart from other text, but not from that of an item that they are in.
    """
    for child in children:
        if isinstance(child, str):
            if shown:
                out.text(child)
            continue
        own = _is_shown(child, shown)
        if own is None:
            continue
        tag = child.tag
        if tag == "br":
            if out.now:
                out.end_line()
            else:
                out.gap = True
        elif tag not in BLOCKS:
            _flow(child.children, own, out)
        else:
            apart = tag in SPACED and item is None and not (in_item and tag in LISTS)
            out.end_line(gap=apart)
            if tag == "table":
                out.block(_table(child, own))
            elif tag == "pre":
                text = "".join(_texts(child, own)).expandtabs().removeprefix("\n").rstrip()
                out.block([line.rstrip() for line in text.split("\n")] if text else [])
            elif tag == "li":
                mark = f"{item}. " if item else "- "
                lines = _rendered(child.children, own, in_item=True)
                out.block([(mark if i == 0 else " " * len(mark) * bool(line)) + line for i, line in enumerate(lines)])
                item = item + 1 if item else item
            elif tag in LISTS:
                start = child.attribute("start") or ""
                inner = _Lines()
                _flow(child.children, own, inner, (int(start) if start.isdecimal() else 1) if tag == "ol" else 0)
                inner.end_line()
                out.block(inner.lines)
            elif tag in ("blockquote", "dd"):
                out.block([("  " + line).rstrip() for line in _rendered(child.children, own)])
            elif tag == "details" and child.attribute("open") is None:
                _flow([c for c in child.children if isinstance(c, Element) and c.tag == "summary"], own, out)
            else:
                _flow(child.children, own, out)
            out.end_line(gap=apart)


def _texts(element: Element, shown: bool) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, str):
            if shown:
                yield child
        elif (own := _is_shown(child, shown)) is not None:
            if child.tag == "br":
                yield "\n"
            yield from _texts(child, own)


def _rendered(children: list[Element | str], shown: bool, in_item: bool = False) -> list[str]:
    out = _Lines()
    _flow(children, shown, out, in_item=in_item)
    out.end_line()
    return out.lines


def render(page: str | None) -> str:
    """The visible text of a page; empty for null, and for pages that show none."""
    return "\n".join(_rendered([parse(page)], True)) if page else ""


def rendered_text(html: Column | str) -> Column:
    """:func:`render` of a column."""
    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([render(page) for page in pages], dtype=object)

    return rendered(html)


def render_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    small_batches(spark)
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", rendered_text("html").alias("text"))

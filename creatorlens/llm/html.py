"""Visible text of web pages, laid out as a browser would: blocks, lists and aligned tables.

A tree builder supplies the end tags that HTML leaves out, and visibility
rules drop what a reader does not see. The renderer keeps block spacing,
marks list items, and pads table cells so that columns line up.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from creatorlens.llm.words import slices
from creatorlens.session import configure

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL)
#: Tags of a page in which some quote never ends: quotes mean nothing there.
_UNQUOTED_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""")
_UNSEEN = re.compile(r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)")
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup; only a textarea shows it.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
HIDDEN = frozenset("head script style title template noscript iframe noembed noframes datalist audio video canvas object".split())
#: A drawing shows text only inside these elements.
DRAWN_TEXT = frozenset({"text", "foreignobject"})
#: Parts of a drawing that are not shown where they stand.
DRAWN_HIDDEN = frozenset("defs desc metadata symbol clippath mask pattern marker".split())
#: Line breaks around an element: two leave a blank line.
BREAKS = dict.fromkeys(
    "address article aside blockquote dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split(), 2) | dict.fromkeys("body caption center dd details div dt figcaption html legend li "
                                                   "option select summary textarea tr".split(), 1)
#: Opening one of these ends an open element named first, unless one named second is nearer.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
_ENDS_PARAGRAPH = frozenset(k for k, n in BREAKS.items() if n == 2) | {"div", "li", "dd", "dt", "center", "details"}
_SCOPE = frozenset({"td", "th", "table", "caption", "button"})
#: Cells are padded to the widest of their column, up to this width; longer ones are kept whole.
PADDED_WIDTH = 40
#: Spanned cells leave places empty. Tables with more than this many of them for each cell are drawn without spans.
EMPTY_PLACES = 50


def _named(attributes: str) -> dict[str, str]:
    """Attribute values by lower-case name; the first of a name counts."""
    return {name.lower(): unescape("".join(values)) for name, *values in reversed(_ATTRIBUTE.findall(attributes))}


def _hides(attributes: str) -> bool:
    """Whether an element's attributes hide it."""
    if not re.search("(?i)hidden|style", attributes):
        return False
    named = _named(attributes)
    return "hidden" in named or bool(_UNSEEN.search(named.get("style", "")))


def _spans(attributes: str) -> tuple[int, int]:
    """Columns and rows that a cell covers, within the limits that browsers set."""
    if "span" not in attributes.lower():
        return 1, 1
    named = _named(attributes)
    across, down = (re.match(r"\s*0*([0-9]{1,5})(?![0-9])", named.get(f"{way}span", "1")) for way in ("col", "row"))
    return min(max(int(across[1]), 1), 1000) if across else 1, int(down[1]) or 65534 if down else 1


class _Page:
    """Text that grows block by block; line breaks wait until more text follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.lead = ""

    def gap(self, lines: int) -> None:
        self.breaks = max(self.breaks, lines)
        self.space = False

    def write(self, text: str, kept: bool = False) -> None:
        if not kept:
            trimmed = text.strip(" ")
            if not trimmed:
                self.space = self.space or bool(text)
                return
            if (self.space or text[0] == " ") and self.parts and not self.breaks and not self.lead:
                trimmed = " " + trimmed
            self.space = text[-1] == " "
            text = trimmed
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        self.parts.append(self.lead + text)
        self.breaks, self.lead = 0, ""

    def text(self) -> str:
        return "".join(self.parts)


def _placed(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[int, int, str]]]:
    """First column, column after the last, and text of each cell, with places kept free below cells of several rows."""
    taken: dict[int, int] = {}  # column: the row from which it is free again
    placed = []
    for y, row in enumerate(rows):
        at, cells = 0, []
        for text, across, down in row:
            while taken.get(at, 0) > y:
                at += 1
            cells.append((at, at + across, text))
            if down > 1:
                taken.update(dict.fromkeys(range(at, at + across), y + down))
            at += across
        placed.append(cells)
    return placed


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of cells (text, columns, rows), padded so that columns line up."""
    rows = [[(text, across, min(down, len(rows))) for text, across, down in row] for row in rows]
    below = sum(across * (down - 1) for row in rows for _, across, down in row if down > 1)
    if below > EMPTY_PLACES * sum(map(len, rows)):
        rows = [[(text, across, 1) for text, across, _ in row] for row in rows]
    placed = _placed(rows)
    # Columns in which no cell starts take no room.
    starts = sorted({start for row in placed for start, _, _ in row})
    placed = [[(bisect_left(starts, a), bisect_left(starts, b), text) for a, b, text in row] for row in placed]
    if sum(row[-1][0] for row in placed if row) > EMPTY_PLACES * sum(map(len, rows)):
        placed = [[(k, k + 1, text) for k, (_, _, text) in enumerate(row)] for row in placed]
    widths = [0] * len(starts)
    for a, b, text in (cell for row in placed for cell in row):
        if b - a == 1:
            widths[a] = min(max(widths[a], len(text)), PADDED_WIDTH)
    lines = []
    for row in placed:
        parts, at = [], 0
        for a, b, text in row:
            parts += [" " * w for w in widths[at:a]]
            parts.append(text.ljust(sum(widths[a:b]) + 3 * (b - a - 1)))
            at = b
        if any(text for _, _, text in row):
            lines.append(" | ".join(parts).rstrip())
    return "\n".join(lines)


class _Builder:
    """Keeps the open elements, supplies left-out end tags, and renders text as elements open and close."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where elements of a name stand in ``open``
        self.concealed = 0  # open elements from the outermost hidden one on
        self.pages = [_Page()]
        self.tables: list[list[list[tuple[str, int, int]]]] = []
        self.spans: list[tuple[int, int]] = []  # of open cells
        self.folded: list[int] = []  # places after closed details elements, which show their summary only
        self.lists: list[int | None] = []
        self.preformatted = 0
        self.drawings: list[bool] = []  # for open drawings and text elements in them: whether text shows

    def start(self, tag: str, attributes: str) -> None:
        if tag in ENDED_BY:
            self._end_nearest(*ENDED_BY[tag])
        if tag in _ENDS_PARAGRAPH:
            self._end_nearest({"p"}, _SCOPE)
        if tag in VOID:
            if not self.concealed and tag in ("br", "hr"):
                page = self.pages[-1]
                page.breaks += tag == "br" and page.breaks < 2
                page.space = False
                if tag == "hr":
                    page.gap(2)
            return
        if (self.drawings or tag == "svg") and attributes.endswith("/"):
            return
        folded = self._folded() and tag != "summary"
        self.places[tag].append(len(self.open))
        self.open.append(tag)
        if (self.concealed or folded or tag in HIDDEN or (self.drawings and tag in DRAWN_HIDDEN)
                or (attributes and _hides(attributes)) or (tag == "dialog" and "open" not in _named(attributes))):
            self.concealed += 1
            return
        if tag == "details" and "open" not in _named(attributes):
            self.folded.append(len(self.open))
        page = self.pages[-1]
        if tag == "svg" or (self.drawings and tag in DRAWN_TEXT):
            self.drawings.append(tag != "svg")
            if tag != "svg":
                page.gap(1)
        if tag in BREAKS:
            page.gap(1 if tag in ("ul", "ol") and self.lists else BREAKS[tag])
        if tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            mark = "- "
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                mark = f"{self.lists[-1]}. "
            page.lead = "  " * min(max(len(self.lists) - 1, 0), 20) + mark
        elif tag == "pre":
            self.preformatted += 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.pages.append(_Page())
            self.spans.append(_spans(attributes))

    def end(self, tag: str) -> None:
        self._end_nearest({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def _folded(self) -> bool:
        """Whether what comes next stands directly in a closed details element."""
        return bool(self.folded) and self.folded[-1] == len(self.open)

    def _end_nearest(self, ended: set, unless: set) -> None:
        """Close the outermost of the ``ended`` elements above the nearest one in ``unless``, with all inside it."""
        bound = max((self.places[name][-1] for name in unless if self.places[name]), default=-1)
        found = [places[-1] if len(ended) == 1 else places[bisect_left(places, bound)]
                 for places in (self.places[name] for name in ended) if places and places[-1] > bound]
        while found and len(self.open) > min(found):
            self._close()

    def _close(self) -> None:
        if self._folded():
            self.folded.pop()
        tag = self.open.pop()
        self.places[tag].pop()
        if self.concealed:
            self.concealed -= 1
            return
        if tag in ("td", "th") and self.tables:
            cell = _SPACE.sub(" ", self.pages.pop().text()).strip()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append((cell, *self.spans.pop()))
            return
        page = self.pages[-1]
        if self.drawings and (tag == "svg" or tag in DRAWN_TEXT):
            if self.drawings.pop():
                page.gap(1)
        if tag == "table":
            drawn = _table(self.tables.pop())
            if drawn:
                page.gap(2)
                page.write(drawn, kept=True)
        elif tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "pre":
            self.preformatted -= 1
        elif tag == "li":
            page.lead = ""
        if tag in BREAKS:
            page.gap(1 if tag in ("ul", "ol") and self.lists else BREAKS[tag])

    def text(self, raw: str) -> None:
        if self.concealed or not raw or self._folded() or (self.drawings and not self.drawings[-1]):
            return
        text = unescape(raw) if "&" in raw else raw
        if self.preformatted:
            self.pages[-1].write(text, kept=True)
        else:
            self.pages[-1].write(_SPACE.sub(" ", text))


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees; empty for null, empty and invisible pages."""
    builder, at, html = _Builder(), 0, html or ""
    pattern, start, last = _TAG, html.find("<"), html.rfind(">")
    while start >= 0 and (start < last or html.startswith("<!--", start)):
        found = pattern.match(html, start)
        if not found:
            if pattern is _TAG and html[start + 1: start + 3].lstrip("/")[:1].isalpha():
                pattern = _UNQUOTED_TAG
            else:
                start = html.find("<", start + 1)
            continue
        builder.text(html[at: start])
        at = found.end()
        start = html.find("<", at)
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            builder.end(tag)
            continue
        builder.start(tag, found[3])
        if tag in RAW:
            end = re.compile(rf"(?i)</{tag}\s*>").search(html, at)
            builder.text(html[at: end.start() if end else len(html)])
            builder.end(tag)
            at = end.end() if end else len(html)
            start = html.find("<", at)
    builder.text(html[at:])
    while builder.open:
        builder._close()
    return builder.pages[0].text()


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [visible_text(html) for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and visible text of every page; other columns are ignored, repeated pages stay repeated."""
    configure(pages.sparkSession)
    return pages.selectExpr("cast(page_id as bigint) page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string")

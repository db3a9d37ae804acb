"""Per-page HTML reading on executors, built on the standard ``html.parser``.

One pass over a page's text yields everything the extraction jobs need:
anchors in document order, the elements that a selector picks, and the
rows and cells of tables that carry an id.  Comments, and
script and style content, are skipped by the tokenizer itself, and
character references in text and attribute values are decoded.  Cells and
rows left open are closed when the next one starts, as browsers do.

Plain markup, which is nearly all of a usual page, is told apart by one
regular expression.  Of it, runs of plain rows and cells are kept as they are
until they are asked for, and tags that nothing asks for are passed over.  From
the first spot that is anything else, ``html.parser`` reads on, and both end in
the same handlers.

These helpers run inside Arrow batch functions; Spark distributes the pages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SECTIONS = ("thead", "tbody", "tfoot")
_NO_CLASSES: frozenset[str] = frozenset()
_SELECTOR_STEP = re.compile(r"([\w-]*)((?:[#.][\w-]+)*)")
# Elements that have no end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that are read whatever is selected; cells or rows may follow the tags in the other sets.
_READ = frozenset(("a", "table", *_SECTIONS, "tr", "td", "th"))
_IN_ROWS = frozenset(("tr", "td", "th", "a"))
_BEFORE_CELLS = frozenset(("tr", "/td", "/th"))
_BEFORE_ROWS = frozenset(("table", "/tr", *_SECTIONS, *[f"/{name}" for name in _SECTIONS]))

# Markup that can be read in one way only: well-formed tags, comments, scripts and document types, after any text.
_SPACE = r"[ \t\r\n\f]"
_ATTRIBUTE = r"""[^\s"'<>/=]++(?:=(?:"[^"]*+"|'[^']*+'|[^\s"'<>=]++))?+"""
_ATTRIBUTES = f"((?:{_SPACE}++{_ATTRIBUTE})*+)"
_PLAIN = re.compile(rf"""([^<]*+)(?:
    <(?!(?i:script|style)\b)([a-zA-Z][a-zA-Z0-9]*+){_ATTRIBUTES}{_SPACE}*+(/?)>
  | </([a-zA-Z][a-zA-Z0-9]*+){_SPACE}*+>
  | <((?i:script|style)){_ATTRIBUTES}>((?:[^<]++|<(?!!--|/\s*(?i:script|style)))*+)</\6>
  | <!--(?!-?>)(?:[^-]++|-(?!-\s*!?>))*+-->
  | <!(?i:doctype)\b[^<>]*+>
)""", re.VERBOSE)
_START, _END, _SCRIPT = 4, 5, 8  # number of the last group in each of the first three
# Cells that hold text or one link, with no ">" inside a tag.
_SIMPLE_ATTRIBUTES = rf"""(?:{_SPACE}++[^\s"'<>/=]++(?:=(?:"[^"<>]*+"|'[^'<>]*+'|[^\s"'<>=]++))?+)*+"""
_CELL_CONTENT = rf"{_SIMPLE_ATTRIBUTES}>(?:<a{_SIMPLE_ATTRIBUTES}>[^<]*+</a>|[^<]*+)</t"
_CELL_RUN = rf"(?:\s*+<t(?:d{_CELL_CONTENT}d>|h{_CELL_CONTENT}h>))++"
_CELLS = re.compile(_CELL_RUN)
_ROWS = re.compile(rf"(?:\s*+<tr{_SIMPLE_ATTRIBUTES}>{_CELL_RUN}\s*+</tr>)++")
_CELL = re.compile(r"<(t[dh])([^>]*+)>(?:<a([^>]*+)>)?+([^<]*+)")
_CELL_TEXT = re.compile(r"<t[dh][^>]*+>(?:<a[^>]*+>)?+([^<]*+)")
# Tags without attributes that only a selector by name could ask for.
_BARE = re.compile(r"(?:[^<]*+</?(?:col|colgroup|caption|div|section|span|h[1-6]|p|b|ul|li)>)++")
_NAME_AND_VALUE = re.compile(r"""([^\s"'<>/=]++)(?:=("[^"]*+"|'[^']*+'|[^\s"'<>=]++))?+""")


def _attributes(source: str) -> list[tuple[str, str | None]]:
    """Names and values in the ``source`` of a plain tag's attributes."""
    return [(name.lower(), unescape(value[1:-1] if value[0] in "\"'" else value) if value else None)
            for name, value in _NAME_AND_VALUE.findall(source)]


def _href(attrs: list[tuple[str, str | None]]) -> str | None:
    return next((v or "" for k, v in attrs if k == "href"), None)


def _links(attributes: str) -> list[str]:
    """The href in the ``attributes`` of a plain anchor, if it has one."""
    href = _href(_attributes(attributes))
    return [] if href is None else [href]


def clean_text(text: str) -> str:
    """White-space runs collapsed to one space, surrounding space removed."""
    return " ".join(text.split())


def _span(attrs: list[tuple[str, str | None]], name: str) -> int:
    """How many columns or rows a cell covers; one where the value is missing or no number."""
    value = next((v for k, v in attrs if k == name), None) or ""
    return max(1, int(value)) if value.strip().isdecimal() else 1


@dataclass(slots=True)
class Cell:
    tag: str
    colspan: int = 1
    rowspan: int = 1
    parts: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


@dataclass
class Element:
    """An element met by a selector; ``end`` stays None if it is never closed."""

    tag: str
    steps: frozenset[int]
    start: int
    end: int | None = None
    depth: int = 1
    picked: bool = False  # whether it meets the last step, so that its text is wanted
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return clean_text("".join(self.parts))


class Selector:
    """Finds elements by tag, ``#id`` and ``.class`` while a page's tags go by.

    Steps are separated by spaces, each inside an element of the step before.
    An element ends at the end tag that balances its name, so one that is
    never closed runs to the end of the page.
    """

    def __init__(self, text: str):
        self.found: list[Element] = []
        self.open: list[Element] = []
        self._steps = []
        for step in text.split():
            match = _SELECTOR_STEP.fullmatch(step)
            if not match:
                raise ValueError(f"unsupported selector: {text}")
            marks = re.findall(r"[#.][\w-]+", match[2])
            self._steps.append((match[1].lower(), {m[1:] for m in marks if m[0] == "#"}, {m[1:] for m in marks if m[0] == "."}))
        # A tag can only match a step if one of these is in its attributes' source; a step by name alone fits any.
        self._marks = [min(ids | classes, default="") for _, ids, classes in self._steps]
        marks = "|".join(map(re.escape, self._marks))
        self._given = re.compile(rf"""(?i:id|class)=(?:"[^"]*?(?:{marks})|'[^']*?(?:{marks})|[^\s"'>]*?(?:{marks}))""")
        self.marked = not self.may_pick("")

    def may_pick(self, source: str) -> bool:
        """Whether tags in ``source``, or one with these attributes, could match a step."""
        if "&" in source or "" in self._marks:
            return True
        return any([mark in source for mark in self._marks]) and self._given.search(source) is not None

    def passes_rows(self) -> bool:
        """Whether rows and cells inside the open elements can't change them."""
        return not any([element.picked or element.tag in _IN_ROWS for element in self.open])

    def started(self, tag: str, attrs: list[tuple[str, str | None]], at: int) -> None:
        for element in self.open:
            element.depth += element.tag == tag
        if self.marked and not attrs:
            return
        given = dict(reversed(attrs))
        ids, classes = {given.get("id")}, set((given.get("class") or "").split())
        steps = frozenset(i for i, (name, wanted, marked) in enumerate(self._steps)
                          if name in ("", tag) and wanted <= ids and marked <= classes)
        if not steps:
            return
        reached, last = 0, len(self._steps) - 1
        for element in self.open:
            reached += reached < last and reached in element.steps
        element = Element(tag, steps, at, at if tag in _VOID else None)
        if reached == last and last in steps:
            element.picked = True
            self.found.append(element)
        if tag not in _VOID:
            self.open.append(element)

    def ended(self, tag: str, at: int) -> None:
        if not self.open:
            return
        for element in self.open:
            element.depth -= element.tag == tag
            if not element.depth:
                element.end = max(at, element.start)
        self.open = [e for e in self.open if e.depth]

    def text(self, data: str) -> None:
        for element in self.open:
            if element.picked:
                element.parts.append(data)


@dataclass(slots=True)
class Row:
    section: str | None
    classes: frozenset[str]
    hidden: bool
    content: list[Cell | str] = field(default_factory=list)  # cells, and the markup of plain ones

    @property
    def cells(self) -> list[Cell]:
        out: list[Cell] = []
        for part in self.content:
            out += [part] if isinstance(part, Cell) else _plain_cells(part)
        return out

    @property
    def markup(self) -> str | None:
        """The row's cells as markup, if all are plain and none spans others."""
        first = self.content[0] if len(self.content) == 1 else None
        return first if isinstance(first, str) and not _may_span(first) else None


def _may_span(markup: str) -> bool:
    return "span" in markup or "span" in markup.lower()


def _plain_cells(markup: str) -> list[Cell]:
    spans = _may_span(markup)
    out = []
    for tag, attributes, link, text in _CELL.findall(markup):
        attrs = _attributes(attributes) if spans else []
        out.append(Cell(tag, _span(attrs, "colspan"), _span(attrs, "rowspan"), [unescape(text)], _links(link) if link else []))
    return out


@dataclass
class Table:
    table_id: str | None
    seq: int = 0
    section: str | None = None
    rows: list[Row] = field(default_factory=list)
    closed: bool = False
    headed: bool = False  # whether it has a thead element


class PageReader(HTMLParser):
    """Collects anchors, the elements a selector picks and id'd tables of a page."""

    def __init__(self, text: str, selector: str | None = None, tables: bool = False, anchors: bool = False):
        super().__init__(convert_charrefs=True)
        self._text = text
        self._tag: tuple[int, int] | None = None  # where a plain tag starts and ends
        self._want_tables = tables
        self._want_anchors = anchors
        self.anchors: list[str | None] = []
        self._selector = Selector(selector) if selector else None
        self.tables: list[Table] = []
        self._open: list[Table] = []
        self._outer: list[tuple[Row | None, Cell | None]] = []
        self._row: Row | None = None
        self._cell: Cell | None = None
        self._seq = 0

    # positions ---------------------------------------------------------
    def _offset(self) -> int:
        if self._tag:
            return self._tag[0]
        line, col = self.getpos()
        return self._line_starts[line - 1] + col if line - 1 < len(self._line_starts) else len(self._text)

    def _after_tag(self) -> int:
        return self._tag[1] if self._tag else self._offset() + len(self.get_starttag_text() or "")

    # plain markup --------------------------------------------------------
    def _plain_start(self, tag: str, attributes: str, start: int, end: int, closed: bool = False) -> None:
        self._tag = start, end
        (self.handle_startendtag if closed else self.handle_starttag)(tag, _attributes(attributes) if attributes else [])

    def _plain_end(self, tag: str, start: int) -> None:
        self._tag = start, start
        self.handle_endtag(tag)

    def _may_take(self, run: str) -> bool:
        """Whether a run of plain cells can be kept as it is: none may be selected or hold an anchor that is wanted."""
        return not (self._selector and (not self._selector.passes_rows() or self._selector.may_pick(run)) or self._want_anchors and "<a" in run)

    def _take_rows(self, run: str) -> None:
        """Adds a run of plain rows to the table."""
        self._close_row()
        if not self._open:
            return
        table = self._open[-1]
        for row in run.split("</tr>")[:-1]:
            start, _, cells = row.partition(">")
            attributes = start.lstrip()[3:]
            table.rows.append(self._new_row(table, _attributes(attributes) if attributes else [], [cells]))

    def read(self) -> "PageReader":
        """Reads the whole page: plain markup here, the rest from the first other spot on by the tokenizer."""
        text, selector, at, refused_rows, refused_cells = self._text, self._selector, 0, 0, 0
        by_marks = selector is None or selector.marked
        while True:
            if by_marks and self._cell is None and not (selector and selector.open) and (bare := _BARE.match(text, at)):
                at = bare.end()
            if not (found := _PLAIN.match(text, at)):
                break
            before, start, attributes, closed, end, script, script_attributes, content = found.groups()
            at, kind = found.end(), found.lastindex
            selecting = selector and selector.open
            if before and (selecting or self._cell is not None):
                self.handle_data(unescape(before))
            if kind == _START:
                tag = start.lower()
                if tag in _READ or selecting or selector and selector.may_pick(attributes):
                    self._plain_start(tag, attributes, found.end(1), at, bool(closed))
            elif kind == _END:
                tag = end.lower()
                if tag in _READ or selecting:
                    self._plain_end(tag, found.end(1))
                tag = "/" + tag
            elif kind == _SCRIPT:
                self._plain_start(script.lower(), script_attributes, found.end(1), found.end(7) + 1)
                self.handle_data(content)
                self._plain_end(script.lower(), found.end(8))
                continue
            else:
                continue
            if tag in _BEFORE_ROWS and at >= refused_rows and (rows := _ROWS.match(text, at)):
                if self._may_take(rows[0]):
                    self._take_rows(rows[0])
                    at = rows.end()
                else:
                    refused_rows = rows.end()
            elif tag in _BEFORE_CELLS and at >= refused_cells and (cells := _CELLS.match(text, at)):
                if self._may_take(cells[0]):
                    if self._row is not None:
                        self._row.content.append(cells[0])
                    at = cells.end()
                else:
                    refused_cells = cells.end()
        self._tag = None
        self._line_starts = [at] + [m.end() for m in re.compile("\n").finditer(text, at)]
        self.feed(text[at:])
        return self.finish()

    # selected elements -----------------------------------------------------
    @property
    def selected(self) -> list[Element]:
        return self._selector.found if self._selector else []

    @property
    def fragment(self) -> str | None:
        """Exact source inside the first selected element; None without one or if it is never closed."""
        first = next(iter(self.selected), None)
        return None if first is None or first.end is None else self._text[first.start:first.end]

    # tables --------------------------------------------------------------
    def _close_cell(self) -> None:
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        self._row = None

    @staticmethod
    def _new_row(table: Table, attrs: list[tuple[str, str | None]], content: list[Cell | str]) -> Row:
        cls = _NO_CLASSES
        style = ""
        for k, v in attrs:
            if k == "class" and v:
                cls = frozenset(v.split())
            elif k == "style" and v:
                style = v
        return Row(table.section, cls, bool(style and _HIDDEN.search(style)), content)

    def parse_marked_section(self, i, report=1):
        """``<![...]>`` outside foreign content is a comment up to the next ``>``."""
        return self.parse_bogus_comment(i)

    def parse_comment(self, i, report=1):
        """A comment that is never closed runs to the end of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag, attrs):
        if tag == "a" and (self._want_anchors or self._cell is not None):
            href = _href(attrs)
            if self._want_anchors:
                self.anchors.append(href)
            if self._cell is not None and href is not None:
                self._cell.links.append(href)
        if self._selector:
            self._selector.started(tag, attrs, self._after_tag())
        if not self._want_tables:
            return
        if tag == "table":
            tid = None
            for k, v in attrs:
                if k == "id":
                    tid = v
                    break
            # The row around a nested table goes on after it.
            self._outer.append((self._row, self._cell))
            self._close_row()
            table = Table(tid, seq=self._seq)
            self._seq += 1
            self._open.append(table)
            return
        if not self._open:
            return
        table = self._open[-1]
        if tag in _SECTIONS:
            self._close_row()
            table.section = tag
            table.headed |= tag == "thead"
        elif tag == "tr":
            self._close_row()
            self._row = self._new_row(table, attrs, [])
            table.rows.append(self._row)
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                return
            self._cell = Cell(tag, _span(attrs, "colspan"), _span(attrs, "rowspan"))
            self._row.content.append(self._cell)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self._selector and tag not in _VOID:
            self._selector.ended(tag, self._offset())

    def handle_endtag(self, tag):
        if self._selector:
            self._selector.ended(tag, self._offset())
        if not self._want_tables or not self._open:
            return
        if tag == "table":
            self._close_row()
            table = self._open.pop()
            table.closed = True
            self.tables.append(table)
            self._row, self._cell = self._outer.pop()
        elif tag in _SECTIONS:
            self._close_row()
            self._open[-1].section = None
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.parts.append(data)
        if self._selector:
            self._selector.text(data)

    def finish(self) -> "PageReader":
        self.close()
        self._close_row()
        while self._open:
            self.tables.append(self._open.pop())
        return self


def read_page(text: str | None, selector: str | None = None, tables: bool = False,
              anchors: bool = False) -> PageReader:
    return PageReader(text or "", selector, tables, anchors).read()


def page_anchors(text: str | None) -> list[str | None]:
    """Each anchor's href in document order; None when it has no href."""
    return read_page(text, anchors=True).anchors


def inner_source(text: str | None, selector: str) -> str | None:
    """Exact source between the start tag of the first element selected and its end tag."""
    return read_page(text, selector).fragment


def first_tables(reader: PageReader, closed_only: bool) -> list[Table]:
    """First table per id, in document order of their start tags."""
    seen: set[str] = set()
    out: list[Table] = []
    for t in sorted(reader.tables, key=lambda t: t.seq):
        if t.table_id is None or t.table_id in seen:
            continue
        seen.add(t.table_id)
        if t.closed or not closed_only:
            out.append(t)
    return out


Line = list[Cell | None]


def _lines(rows: list[Row]) -> list[Line | str]:
    """Each row's cell at every column; rows of plain cells that nothing reaches into stay markup.

    A cell that spans columns or rows fills all places it covers.
    """
    out: list[Line | str] = []
    above: dict[int, tuple[Cell, int]] = {}  # by column: the cell that reaches down, and for how many more rows
    for row in rows:
        if not above and (markup := row.markup) is not None:
            out.append(markup)
            continue
        line: Line = []
        below: dict[int, tuple[Cell, int]] = {}

        def put(cell: Cell, more_rows: int) -> None:
            if more_rows:
                below[len(line)] = (cell, more_rows)
            line.append(cell)

        def put_spanned() -> None:
            while len(line) in above:
                cell, more_rows = above.pop(len(line))
                put(cell, more_rows - 1)

        for cell in row.cells:
            put_spanned()
            for _ in range(cell.colspan):
                above.pop(len(line), None)
                put(cell, cell.rowspan - 1)
        while above:
            line.extend([None] * (min(above) - len(line)))
            put_spanned()
        out.append(line)
        above = below
    return out


def grid(rows: list[Row]) -> list[Line]:
    """The cell at every column of each row; one that spans columns or rows fills all places it covers."""
    return [_plain_cells(line) if isinstance(line, str) else line for line in _lines(rows)]


def _texts(line: Line | str) -> list[str | None]:
    if isinstance(line, str):
        return [" ".join(text.split()) for text in map(unescape, _CELL_TEXT.findall(line))]
    return [cell and cell.text for cell in line]


def _first_link(line: Line | str) -> str | None:
    """The first link in the line's first cell."""
    if isinstance(line, str):
        link = _CELL.search(line)[3]
        links = _links(link) if link else []
    else:
        links = line[0].links if line and line[0] else []
    return links[0] if links else None


def _header_and_lines(table: Table, removed: frozenset[str], leading_header: bool = False) -> tuple[list[str | None], list[Line | str]]:
    """The last remaining header row's texts and the visible body rows.

    With ``leading_header`` a table without a thead takes its leading rows of
    header cells only as such rows.
    """
    kept = [r for r in table.rows if not (r.classes & removed)]
    head = [r for r in kept if r.section == "thead"]
    body = [r for r in kept if r.section in (None, "tbody") and not r.hidden]
    foot = [r for r in kept if r.section == "tfoot" and not r.hidden]
    if leading_header and not table.headed:
        while body and (cells := body[0].cells) and all(c.tag == "th" for c in cells):
            head.append(body.pop(0))
    return _texts(_lines(head)[-1]) if head else [], _lines(body) + _lines(foot)


def _padded(header: list[str | None], rows: list[list]) -> tuple[list[str | None], list[list]]:
    """Header and rows, all as long as the longest."""
    width = max([len(header), *map(len, rows)])
    return header + [None] * (width - len(header)), [r if len(r) == width else r + [None] * (width - len(r)) for r in rows]


def header_and_cells(table: Table, removed: frozenset[str],
                     leading_header: bool = False) -> tuple[list[str | None], list[Line]]:
    """The last remaining header row's texts and the cells of the visible body rows, spanning cells repeated.

    With ``leading_header`` a table without a thead takes its leading rows of
    header cells only as such rows.
    """
    header, lines = _header_and_lines(table, removed, leading_header)
    return _padded(header, [_plain_cells(line) if isinstance(line, str) else line for line in lines])


def header_body_and_links(table: Table, removed: frozenset[str]) -> tuple[list[str | None], list[list[str | None]], list[str | None]]:
    """``header_and_cells`` as texts, and the first link in each row's first cell."""
    header, lines = _header_and_lines(table, removed)
    return *_padded(header, [_texts(line) for line in lines]), [_first_link(line) for line in lines]


def header_and_body(table: Table, removed: frozenset[str]) -> tuple[list[str | None], list[list[str | None]]]:
    """``header_and_cells`` as texts."""
    return header_body_and_links(table, removed)[:2]


__all__ = [
    "Cell", "Element", "Row", "Selector", "Table", "PageReader", "clean_text", "read_page", "page_anchors", "inner_source",
    "first_tables", "grid", "header_and_cells", "header_and_body", "header_body_and_links",
]

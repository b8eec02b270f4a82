"""Render an HTML tree as plain text, the way a text browser would display it."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from admart.llm.html_style import Styles
from admart.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)

# Tags that are hidden, have margins or preserve whitespace in the HTML default stylesheet.
HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe noembed noframes noscript rp script style template
    title video""".split()
)
LIST_TAGS = frozenset(("ul", "ol", "menu"))
MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr p pre table xmp".split())
)
PREFORMATTED_TAGS = frozenset(("pre", "textarea", "xmp"))
LINE_BREAKING_TAGS = (
    BLOCK_TAGS | TABLE_PART_TAGS | frozenset(("legend", "option", "textarea"))
)
INDENTED_TAGS = frozenset(("blockquote", "dd"))
BLOCK_DISPLAYS = frozenset(("block", "flex", "grid", "list-item", "table", "table-row"))

BULLET, INDENT, COLUMN_GAP = "* ", "  ", 2
# Beyond these limits, text is still rendered in full but is no longer indented or aligned.
MAX_NESTING = 16
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_COLUMNS = 64

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    source = (
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    body, sheets = parse(source)
    styles, page_flow = Styles(sheets), _TextFlow()
    # Use an explicit stack with one generator per element to avoid the recursion limit.
    stack = [_lay_out(body, _LayoutContext(page_flow), styles)]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_lay_out(*child, styles))
        else:
            stack.pop()
    return "\n".join(page_flow.finish())


class _TextFlow:
    """A line buffer that collapses whitespace and the margins between blocks."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._margin_due = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self.break_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def break_line(self) -> None:
        line, self._parts = "".join(self._parts), []
        self.add_lines([line.replace("\xa0", " ").rstrip(" ")])

    def end_block(self, has_margin: bool = False) -> None:
        if self._parts:
            self.break_line()
        self._margin_due |= has_margin

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._margin_due and lines[0] and self._lines and self._lines[-1]:
                self._lines.append("")
            self._margin_due = False
            self._lines += lines

    def finish(self) -> list[str]:
        self.end_block()
        non_empty = [line_no for line_no, line in enumerate(self._lines) if line]
        return self._lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


@dataclass
class _Table:
    """A table's rows of cells and, for each column, the last row occupied by a rowspan."""

    rows: list[list[_Cell]] = field(default_factory=list)
    taken_until: dict[int, int] = field(default_factory=dict)

    def add(self, lines: list[str], column_span: int, row_span: int) -> None:
        row = self.rows[-1]
        column = row[-1].column + row[-1].span if row else 0
        while self.taken_until.get(column, 0) >= len(self.rows):
            column += 1
        for spanned_column in range(
            column, min(column + column_span, MAX_ALIGNED_COLUMNS)
        ):
            self.taken_until[spanned_column] = len(self.rows) + row_span - 1
        row.append(_Cell(column, column_span, lines))

    def lines(self) -> Iterator[str]:
        widths = [0] * MAX_ALIGNED_COLUMNS
        for cell in sorted(
            (cell for row in self.rows for cell in row), key=lambda cell: cell.span
        ):
            span_widths = widths[cell.column : cell.column + cell.span]
            if cell.lines and span_widths:
                cell_width = (
                    min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
                    + COLUMN_GAP
                )
                widths[cell.column + len(span_widths) - 1] += max(
                    cell_width - sum(span_widths), 0
                )
        offsets = dict(enumerate(accumulate(widths, initial=0)))
        for row in self.rows:
            parts, line_widths = defaultdict(list), defaultdict(int)
            for cell in row:
                for line_no, line in enumerate(cell.lines):
                    min_gap = COLUMN_GAP if line_widths[line_no] else 0
                    gap = max(
                        offsets.get(cell.column, 0) - line_widths[line_no], min_gap
                    )
                    parts[line_no].append(" " * gap + line)
                    line_widths[line_no] += gap + _display_width(line)
            yield from ("".join(line).rstrip(" ") for line in parts.values())


@dataclass
class _ListMarkers:
    """Generates list item markers: bullets, or sequential numbers starting at `number`."""

    number: int | None = None

    def before(self, item: Element) -> str:
        if self.number is None:
            return BULLET
        item_number = _parse_int_attribute(item, "value", self.number)
        self.number = item_number + 1
        return f"{item_number}. "


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its parent."""

    flow: _TextFlow
    visible: bool = True
    preformatted: bool = False
    nesting: int = 0
    markers: _ListMarkers | None = None
    table: _Table | None = None


def _lay_out(
    element: Element, context: _LayoutContext, styles: Styles
) -> Iterator[tuple]:
    """Write an element to its text flow, yielding each child element and its context in order."""
    tag = element.tag
    attributes = element.attributes
    parent_flow = context.flow
    style = styles.of(element)
    is_closed = tag in ("dialog", "details") and "open" not in attributes
    hidden_by_default = "hidden" in attributes or (is_closed and tag == "dialog")
    display = style.get("display", "none" if hidden_by_default else "")
    if tag in HIDDEN_TAGS or display == "none":
        return
    if tag == "br":
        parent_flow.break_line()
        return

    in_grid = context.table is not None and tag in TABLE_PART_TAGS and tag != "caption"
    is_block = display in BLOCK_DISPLAYS or (
        tag in LINE_BREAKING_TAGS and not display.startswith("inline")
    )
    has_margin = tag in MARGIN_TAGS and not (tag in LIST_TAGS and context.markers)
    has_own_flow = (
        tag in CELL_TAGS
        if in_grid
        else is_block and (tag == "li" or tag in INDENTED_TAGS)
    )
    has_own_flow = has_own_flow and (in_grid or context.nesting < MAX_NESTING)
    child_context = _derive_context(element, style, context)
    if has_own_flow:
        child_context = child_context._replace(
            flow=_TextFlow(), nesting=context.nesting + 1
        )
    if in_grid and tag == "tr":
        context.table.rows.append([])
    if is_block:
        parent_flow.end_block(has_margin)

    for child in element.children:
        if is_closed and tag == "details" and getattr(child, "tag", None) != "summary":
            continue
        if not isinstance(child, str):
            yield child, child_context
        else:
            child_context.flow.write(
                child if child_context.visible else " ", child_context.preformatted
            )

    if has_own_flow and in_grid:
        spans = (
            max(_parse_int_attribute(element, name, 1), 1)
            for name in ("colspan", "rowspan")
        )
        context.table.add(child_context.flow.finish(), *spans)
    elif has_own_flow:
        first_prefix = (
            (context.markers or _ListMarkers()).before(element)
            if tag == "li"
            else INDENT
        )
        lines = child_context.flow.finish()
        prefixes = [first_prefix, *[" " * len(first_prefix)] * len(lines)]
        parent_flow.add_lines(
            [line and prefix + line for prefix, line in zip(prefixes, lines)]
        )
    elif tag == "table" and child_context.table:
        parent_flow.end_block()
        parent_flow.add_lines(list(child_context.table.lines()))
    if is_block:
        parent_flow.end_block(has_margin)


def _derive_context(
    element: Element, style: dict[str, str], context: _LayoutContext
) -> _LayoutContext:
    tag, changes = element.tag, {}
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        changes["visible"] = style["visibility"] == "visible"
    if tag in PREFORMATTED_TAGS or "white-space" in style:
        changes["preformatted"] = style.get("white-space", "pre").startswith("pre")
    if tag == "ol":
        changes["markers"] = _ListMarkers(_parse_int_attribute(element, "start", 1))
    elif tag in LIST_TAGS:
        changes["markers"] = _ListMarkers()
    elif tag == "table":
        changes["table"] = _Table() if context.nesting < MAX_NESTING else None
    return context._replace(**changes) if changes else context


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return a line's display width. Wide characters count as two columns, combining ones as zero."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)

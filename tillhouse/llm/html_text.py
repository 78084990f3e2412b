"""Render the visible content of an HTML page as plain text.

Block elements get their own lines, paragraphs are separated by a blank line, list items are marked
and indented, and table cells are aligned in columns. Visibility is determined by an element's tag,
``hidden`` attribute and inline style; stylesheets and scripts are not evaluated.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillhouse.llm.expressions import expand_struct
from tillhouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)
from tillhouse.llm.tasks import make_text_udf

# Browser defaults for unstyled elements.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_BLOCK_LEVEL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"optgroup", "option"}
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})

INDENT = "  "
BULLET = "* "
COLUMN_GAP = 2

# Limits padding. A wider cell is not truncated; it only shifts the rest of its own row.
MAX_COLUMN_WIDTH = 80

_MAX_COLUMN_SPAN = 1000
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and visible ``text`` of each row's full ``html``, without a shuffle.

    Null or empty HTML produces empty text. The title is null if the page has none.
    """
    render_udf = make_text_udf(
        pages.sparkSession, render_page, "title string, text string"
    )
    return expand_struct(pages, render_udf("html"))


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a page."""
    root = parse(html)
    title_nodes = (
        node
        for node in root.children
        if isinstance(node, Element) and node.tag == "title"
    )
    title = next(
        (" ".join("".join(node.children).split()) for node in title_nodes), None
    )
    return title, "\n".join(_render_lines(root, _Context()))


class _Canvas:
    """A line buffer that collapses adjacent block margins to the largest and trims outer ones."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._unfinished: list[str] = []
        self._margin = 0

    def write(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if not self._unfinished or self._unfinished[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self._unfinished.append(text)

    def write_preformatted(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.break_line()
            if line:
                self._unfinished.append(line)

    def break_line(self) -> None:
        line = "".join(self._unfinished).replace("\N{NO-BREAK SPACE}", " ").rstrip()
        self._unfinished = []
        if line:
            self.add_lines([line])
        else:
            self._margin += 1

    def end_block(self, margin: int = 0) -> None:
        if self._unfinished:
            self.break_line()
        self._margin = max(self._margin, margin)

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            self._lines += [""] * self._margin + lines if self._lines else lines
            self._margin = 0

    def finish(self) -> list[str]:
        self.end_block()
        return self._lines


class _ListMarkers:
    """Generates the bullet or number for each item in a list."""

    def __init__(self, element: Element):
        self._numbered = element.tag == "ol"
        self._next = _parse_int_attribute(element, "start", 1)

    def take(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + 1
        return f"{number}. " if self._numbered else BULLET


@dataclass(frozen=True)
class _Context:
    """Rendering state that an element inherits from its ancestors."""

    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None

    def inside(self, element: Element) -> "_Context":
        style, overrides = _parse_style(element), {}
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            overrides["visible"] = style["visibility"] == "visible"
        if element.tag in _PREFORMATTED_TAGS or "white-space" in style:
            overrides["preformatted"] = style.get("white-space", "pre").startswith(
                "pre"
            )
        if element.tag in LIST_TAGS:
            overrides["markers"] = _ListMarkers(element)
        return replace(self, **overrides) if overrides else self


def _render_lines(element: Element, context: _Context) -> list[str]:
    canvas = _Canvas()
    for child in element.children:
        _render_node(child, canvas, context)
    return canvas.finish()


def _render_node(
    node: Element | str, canvas: _Canvas, parent_context: _Context
) -> None:
    if isinstance(node, str):
        if parent_context.visible:
            (
                canvas.write_preformatted
                if parent_context.preformatted
                else canvas.write
            )(node)
        return
    tag = node.tag
    display = _get_display(node)
    context = parent_context.inside(node)
    if display == "none":
        return
    is_block = not display.startswith(("inline", "contents"))
    is_nested_list = tag in LIST_TAGS and parent_context.markers is not None
    margin = int(tag in _MARGIN_TAGS and not is_nested_list)
    if is_block or tag == "table":
        canvas.end_block(margin)

    if tag == "br":
        canvas.break_line()
    elif tag == "table":
        canvas.add_lines(_render_table(list(_iter_table_rows(node, canvas, context))))
    elif is_block and tag == "li":
        marker = parent_context.markers.take(node) if parent_context.markers else BULLET
        canvas.add_lines(_apply_hanging_indent(marker, _render_lines(node, context)))
    elif is_block and tag in _INDENTED_TAGS:
        canvas.add_lines(_apply_hanging_indent(INDENT, _render_lines(node, context)))
    else:
        for child in node.children:
            _render_node(child, canvas, context)

    if is_block:
        canvas.end_block(margin)


def _get_display(element: Element) -> str:
    if element.tag in _HIDDEN_TAGS:
        return "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    tag_display = "block" if element.tag in _BLOCK_LEVEL_TAGS else "inline"
    default_display = (
        "none" if is_closed_dialog or "hidden" in element.attributes else tag_display
    )
    return _parse_style(element).get("display") or default_display


def _parse_style(element: Element) -> dict[str, str]:
    style = element.attributes.get("style")
    if not style:
        return {}
    declarations = (
        decl.partition(":")
        for decl in style.lower().replace("!important", "").split(";")
    )
    return {name.strip(): value.strip() for name, _, value in declarations}


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    """Prefix the first line with ``marker`` and indent the remaining lines by its width."""
    return [
        line and (" " * len(marker) if i else marker) + line
        for i, line in enumerate(lines)
    ]


@dataclass(frozen=True)
class _Cell:
    lines: list[str]
    columns: range
    alignment: str


def _iter_table_rows(
    parent: Element, canvas: _Canvas, context: _Context
) -> Iterator[list[_Cell]]:
    """Yield each row's cells. Captions and content outside cells are rendered above the table."""
    rowspan_ends: dict[int, int] = {}
    row_index = 0
    for part in _extract_table_parts(parent, ROW_GROUP_TAGS | {"tr"}, canvas, context):
        part_context = context.inside(part)
        if part.tag in ROW_GROUP_TAGS:
            yield from _iter_table_rows(part, canvas, part_context)
            continue
        cells, column = [], 0
        for cell in _extract_table_parts(part, CELL_TAGS, canvas, part_context):
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            columns = range(column, column + colspan)
            column = column + colspan
            if (rowspan := _parse_int_attribute(cell, "rowspan", 1)) > 1:
                rowspan_ends |= dict.fromkeys(columns, row_index + rowspan)
            alignment = (
                _parse_style(cell).get("text-align")
                or cell.attributes.get("align", "").lower()
            )
            cells.append(
                _Cell(
                    _render_lines(cell, part_context.inside(cell)), columns, alignment
                )
            )
        row_index += 1
        yield [cell for cell in cells if cell.lines]


def _extract_table_parts(
    parent: Element, tags: frozenset, canvas: _Canvas, context: _Context
) -> list[Element]:
    """Return the displayed children matching ``tags``; render non-matching ones to the canvas."""
    parts = []
    for child in parent.children:
        if isinstance(child, str) or child.tag not in tags:
            _render_node(child, canvas, context)
        elif _get_display(child) != "none":
            parts.append(child)
    canvas.end_block()
    return parts


def _render_table(rows: list[list[_Cell]]) -> list[str]:
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            left = offsets[cell.columns.start]
            right = offsets[cell.columns.stop] - COLUMN_GAP
            for i, text in enumerate(cell.lines):
                free_width = max(right - left - _display_width(text), 0)
                start = left + {"right": free_width, "center": free_width // 2}.get(
                    cell.alignment, 0
                )
                padding = max(
                    start - line_widths[i], COLUMN_GAP if line_widths[i] else 0
                )
                line_parts[i] += " " * padding, text
                line_widths[i] += padding + _display_width(text)
        lines += ("".join(parts).rstrip() for parts in line_parts)
    return lines


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Compute each column's start offset so that every cell fits the columns it spans."""
    cells_by_end = defaultdict(list)
    for cell in cells:
        cells_by_end[cell.columns.stop].append(cell)
    offsets, offset = {}, 0
    for column in sorted({cell.columns.start for cell in cells} | cells_by_end.keys()):
        for cell in cells_by_end[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, offsets[cell.columns.start] + width + COLUMN_GAP)
        offsets[column] = offset
    return offsets


def _display_width(text: str) -> int:
    """Return the display width of ``text`` in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in base_chars
    )

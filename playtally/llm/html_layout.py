"""Render an HTML element tree as plain text, with blocks on separate lines, list markers and aligned table cells."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate

from playtally.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element

COLUMN_GAP = 2

# Longer lines overflow their cell instead of widening the column, so one paragraph cannot pad every other row.
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 64

# Elements with margins get a blank line before and after; preformatted elements preserve whitespace.
_MARGIN_TAGS = HEADINGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "listing",
    "p",
    "pre",
    "table",
    "xmp",
}
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_BLOCK_LAYOUT_TAGS = BLOCKS | {"option", "textarea"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_TABLE_ROWS = ("thead", "tbody", "tr", "tfoot")

_COLLAPSIBLE = re.compile(r"[\t\n\f\r]")
_SPACES = re.compile(r"  +")
_LINE_END = re.compile(r"\r\n?|\n")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def render(root: Element) -> str:
    """Render an element tree as plain text with a browser-like layout, without wrapping lines."""
    return "\n".join(_render_lines(root.children))


class _LineBuffer:
    """Buffer for the completed lines of a layout box and the line currently being written."""

    def __init__(self):
        self.lines: list[str] = []
        self.pieces: list[str] = []
        self.wants_blank_line = False

    def write(self, text: str) -> None:
        text = _SPACES.sub(" ", _COLLAPSIBLE.sub(" ", text))
        if not self.pieces or self.pieces[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.pieces.append(text)

    def write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(_LINE_END.split(text)):
            if line_index:
                self.break_line()
            if line:
                self.pieces.append(line)

    def break_line(self) -> None:
        self.add_lines(["".join(self.pieces).replace("\xa0", " ").rstrip()])
        self.pieces = []

    def end_block(self, spaced: bool) -> None:
        if self.pieces:
            self.break_line()
        self.wants_blank_line |= spaced

    def add_lines(self, lines: list[str]) -> None:
        for line in lines:
            if line and self.wants_blank_line and self.lines and self.lines[-1]:
                self.lines.append("")
            if line or self.lines:
                self.lines.append(line)
            self.wants_blank_line = False


def _render_lines(
    nodes: list, verbatim: bool = False, in_list: bool = False
) -> list[str]:
    """Render `nodes` in their own layout box and return the lines, without leading or trailing blank lines."""
    buffer = _LineBuffer()
    _lay_out(Element("div", children=nodes), buffer, verbatim, in_list)
    buffer.end_block(spaced=False)
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _lay_out(
    parent: Element, buffer: _LineBuffer, verbatim: bool, in_list: bool
) -> None:
    markers = _list_markers(parent)
    for node in parent.children:
        if isinstance(node, str):
            (buffer.write_verbatim if verbatim else buffer.write)(node)
            continue
        if node.tag == "br":
            buffer.break_line()
            continue
        display = node.style.get(
            "display", "block" if node.tag in _BLOCK_LAYOUT_TAGS else "inline"
        )
        whitespace_mode = node.style.get(
            "white-space",
            "pre" if verbatim or node.tag in _PREFORMATTED_TAGS else "normal",
        )
        preserve_whitespace = whitespace_mode.startswith("pre")
        if display.startswith(("inline", "contents")) and node.tag != "table":
            _lay_out(node, buffer, preserve_whitespace, in_list)
            continue

        has_margin = node.tag in _MARGIN_TAGS or node.tag in LISTS and not in_list
        buffer.end_block(has_margin)
        if node.tag == "table":
            buffer.add_lines(_render_table(node))
        elif (
            node.tag == "li"
            or node.tag in _INDENTS
            or node.tag in LISTS
            and parent.tag in LISTS
        ):
            marker = next(markers) if node.tag == "li" else _INDENTS.get(node.tag, "  ")
            content = [node] if node.tag in LISTS else node.children
            buffer.add_lines(
                _apply_hanging_indent(
                    marker, _render_lines(content, preserve_whitespace, in_list)
                )
            )
        else:
            _lay_out(node, buffer, preserve_whitespace, in_list or node.tag in LISTS)
        buffer.end_block(has_margin)


def _list_markers(parent: Element) -> Iterator[str]:
    """Yield the bullet or number for each direct `li` child of `parent`."""
    items = [
        node
        for node in parent.children
        if not isinstance(node, str) and node.tag == "li"
    ]
    step = -1 if "reversed" in parent.attributes else 1
    number = _parse_int_attribute(parent, "start", 1 if step > 0 else len(items)) - step
    for item in items:
        number = _parse_int_attribute(item, "value", number + step)
        yield f"{number}. " if parent.tag == "ol" else "* "


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    return [
        line and (" " * len(marker) if line_index else marker) + line
        for line_index, line in enumerate(lines)
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_table(table: Element) -> list[str]:
    """Render the caption and any content outside the cells, then the rows with columns sized to fit their content."""
    rows = list(_lay_out_rows(table))
    widths = [0] * max((end for row in rows for _, end, _, _ in row), default=0)
    for start, end, _, lines in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell[1] - cell[0]
    ):
        if lines:
            required_width = (
                min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
            )
            widths[end - 1] += max(required_width - sum(widths[start:end]), 0)
    column_offsets = [0, *accumulate(widths)]

    result = _render_lines(
        [
            node
            for node in table.children
            if isinstance(node, str) or node.tag not in _TABLE_ROWS
        ]
    )
    for row in rows:
        height = max((len(lines) for *_, lines in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for start, end, alignment, lines in row:
            for line_index, line in enumerate(lines):
                free_width = max(
                    column_offsets[end]
                    - column_offsets[start]
                    - COLUMN_GAP
                    - _display_width(line),
                    0,
                )
                indent = column_offsets[start] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(alignment, 0)
                padding = max(
                    indent - line_widths[line_index],
                    COLUMN_GAP if line_widths[line_index] else 0,
                )
                line_parts[line_index] += [" " * padding, line]
                line_widths[line_index] += padding + _display_width(line)
        result += ["".join(parts).rstrip() for parts in line_parts]
    return result


def _lay_out_rows(table: Element) -> Iterator[list[tuple[int, int, str, list[str]]]]:
    """Yield each row's cells as (start column, end column, alignment, lines), skipping columns occupied by a rowspan."""
    sections = [
        node
        for node in table.children
        if not isinstance(node, str) and node.tag in _TABLE_ROWS
    ]
    sections.sort(key=lambda section: {"thead": 0, "tfoot": 2}.get(section.tag, 1))
    rows = [row for section in sections for row in _children_or_self(section, {"tr"})]
    rowspan_ends: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        row_cells, column = [], 0
        for cell in _children_or_self(row, CELLS):
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            end = column + min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_SPAN
            )
            rowspan_ends |= dict.fromkeys(
                range(column, end), row_index + _parse_int_attribute(cell, "rowspan", 1)
            )
            alignment = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            row_cells.append((column, end, alignment, _render_lines(cell.children)))
            column = end
        yield row_cells


def _children_or_self(
    element: Element, tags: set[str] | frozenset[str]
) -> list[Element]:
    """Return the element's children if they all match `tags` and the element does not, otherwise `[element]`."""
    all_match = all(
        not isinstance(node, str) and node.tag in tags for node in element.children
    )
    return element.children if all_match and element.tag not in tags else [element]


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )

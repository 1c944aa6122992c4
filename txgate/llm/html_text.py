"""Extract visible text from HTML pages, preserving layout, without a shuffle.

All visible text is kept, including menus and footers. Block elements start on a new line,
paragraphs and headings are surrounded by blank lines, list items get a marker and a hanging indent,
and table cells are padded into columns. Visibility follows the HTML standard's default styles, the
`hidden` attribute and inline styles; style sheets and scripts are not evaluated.
"""

import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from txgate.llm.batches import map_columns_in_arrow
from txgate.llm.documents import sanitised_text
from txgate.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    build_tree,
    tag_set,
)

# Wider cells overflow their column, so that one long cell does not add padding to every other row.
MAX_COLUMN_WIDTH = 60
_MAX_SPAN = 64
_CELL_SEPARATOR = " | "

# Default element rendering, as defined by the HTML standard.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_LIST_TAGS = tag_set("dir menu ol ul")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_MARGIN_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_INDENTED_TAGS = tag_set("blockquote dd")
_BLOCK_DISPLAYS = tag_set("block flex flow-root grid list-item table table-row")

# Roman symbols for one, five and ten at each decimal place (units first), and a template per digit.
_ROMAN_PLACES = ("ivx", "xlc", "cdm", "m")
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")

_NEW_LINE, _BLANK_LINE = 1, 2
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")

Node = Element | str


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return `page_id` and the visible `text` extracted from `html` for each input row.

    Pages that are null, empty or have no visible content yield an empty string. Malformed markup
    is repaired, and long or deeply nested pages are not truncated. Pages are rendered
    independently, so ids may be null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """

    def render_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[render(html) for html in html_batch.to_pylist()]]

    html_df = pages_df.select("page_id", sanitised_text("html").alias("html"))
    return map_columns_in_arrow(html_df, ["html"], render_batch, "text STRING")


def render(html: str) -> str:
    return "\n".join(_lines([build_tree(html)], _Style())).replace("\xa0", " ")


def _bullet_marker(item: Element) -> str:
    return "- "


class _Style(NamedTuple):
    """Rendering state inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    in_item: bool = False
    # Returns the marker for the next item of the enclosing list.
    mark: Callable[[Element], str] = _bullet_marker


class _TextFlow:
    """Line buffer that defers spaces and margins until more text is written."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._space = False

    def words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def verbatim(self, lines: Iterable[str]) -> None:
        for index, line in enumerate(lines):
            if index:
                self.line_break()
            if line:
                self._write(line)

    def line_break(self) -> None:
        self._breaks += 1

    def margin(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def lines(self) -> list[str]:
        return ["".join(parts).rstrip(" ") for parts in self._lines]

    def _write(self, text: str) -> None:
        if not self._lines:
            self._lines.append([])
        elif self._breaks:
            self._lines += [[] for _ in range(self._breaks)]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False


def _lines(nodes: Iterable[Node], style: _Style) -> list[str]:
    flow = _TextFlow()
    for node in nodes:
        _render_node(node, style, flow)
    return flow.lines()


def _render_node(node: Node, style: _Style, flow: _TextFlow) -> None:
    if isinstance(node, str):
        if style.visible and style.preformatted:
            flow.verbatim(node.split("\n"))
        else:
            flow.words(node if style.visible else " ")
        return
    tag = node.tag
    inline_style = _parse_inline_style(node)
    if _is_hidden(node, inline_style):
        return
    style, margin = _inherit_style(node, inline_style, style), _get_margin(
        tag, inline_style, style
    )
    flow.margin(margin)
    if tag == "br":
        flow.line_break()
    elif tag == "table":
        flow.verbatim(_table(node, style))
    elif tag == "li":
        marker = style.mark(node)
        flow.verbatim(
            _apply_hanging_indent(
                marker, _lines(node.children, style._replace(in_item=True))
            )
        )
    elif tag in _INDENTED_TAGS:
        flow.verbatim(_apply_hanging_indent("  ", _lines(node.children, style)))
    else:
        for child in _get_visible_children(node):
            _render_node(child, style, flow)
    flow.margin(margin)


def _parse_inline_style(element: Element) -> dict[str, str]:
    if "style" not in element.attributes:
        return {}
    declarations = (
        part.partition(":") for part in element.attributes["style"].lower().split(";")
    )
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


def _is_hidden(element: Element, inline_style: dict[str, str]) -> bool:
    return (
        element.tag in _HIDDEN_TAGS
        or inline_style.get("display", "none" if "hidden" in element.attributes else "")
        == "none"
        or (element.tag == "dialog" and "open" not in element.attributes)
    )


def _inherit_style(
    element: Element, inline_style: dict[str, str], style: _Style
) -> _Style:
    if element.tag in _PREFORMATTED_TAGS or inline_style.get(
        "white-space", ""
    ).startswith("pre"):
        style = style._replace(preformatted=True)
    if inline_style.get("visibility") in ("visible", "hidden", "collapse"):
        style = style._replace(visible=inline_style["visibility"] == "visible")
    if element.tag in _LIST_TAGS:
        style = style._replace(
            mark=_make_list_numberer(element) if element.tag == "ol" else _bullet_marker
        )
    return style


def _get_margin(tag: str, inline_style: dict[str, str], style: _Style) -> int:
    display = inline_style.get("display", "")
    if display.startswith("inline"):
        return 0
    if tag in _MARGIN_TAGS and not (tag in _LIST_TAGS and style.in_item):
        return _BLANK_LINE
    return (
        _NEW_LINE
        if tag in BLOCK_TAGS or tag in TABLE_PART_TAGS or display in _BLOCK_DISPLAYS
        else 0
    )


def _get_visible_children(element: Element) -> list[Node]:
    """Return all children, except for `select` and closed `details`, which show only a subset."""
    if element.tag == "details" and "open" not in element.attributes:
        return list(_find_descendants(element, "summary"))[:1]
    if element.tag == "select":
        options = list(_find_descendants(element, "option"))
        if "multiple" not in element.attributes:
            options = [option for option in options if "selected" in option.attributes][
                -1:
            ] or options[:1]
        return [part for option in options for part in (" ", option, " ")]
    return element.children


def _find_descendants(element: Element, tag: str) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element):
            yield from [child] if child.tag == tag else _find_descendants(child, tag)


def _get_int_attribute(element: Element, name: str, default: int = 1) -> int:
    """Parse an integer attribute, returning `default` if it is missing or invalid."""
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _make_list_numberer(ordered_list: Element) -> Callable[[Element], str]:
    """Return a function that numbers list items, respecting `start`, `reversed` and `value`."""
    default_start = step = 1
    if "reversed" in ordered_list.attributes:
        items = _find_descendants(ordered_list, "li")
        default_start, step = (
            sum(not _is_hidden(item, _parse_inline_style(item)) for item in items),
            -1,
        )
    number = _get_int_attribute(ordered_list, "start", default_start) - step

    def get_next_marker(item: Element) -> str:
        nonlocal number
        number = _get_int_attribute(item, "value", number + step)
        numeral_type = item.attributes.get("type") or ordered_list.attributes.get(
            "type", "1"
        )
        return f"{_format_numeral(number, numeral_type)}. "

    return get_next_marker


def _format_numeral(number: int, numeral_type: str) -> str:
    """Format a number as letters (a, A) or Roman numerals (i, I), falling back to digits."""
    numeral = ""
    if numeral_type in ("a", "A"):
        remaining = number
        while remaining > 0:
            remaining, letter_index = divmod(remaining - 1, 26)
            numeral = string.ascii_lowercase[letter_index] + numeral
    elif numeral_type in ("i", "I") and 0 < number < 4000:
        for digit, place_symbols in zip(reversed(str(number)), _ROMAN_PLACES):
            symbol_map = dict(zip(_ROMAN_PLACES[0], place_symbols))
            numeral = "".join(map(symbol_map.get, _ROMAN_DIGITS[int(digit)])) + numeral
    return (numeral.upper() if numeral_type.isupper() else numeral) or str(number)


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    indent = " " * len(marker)
    return [
        line and (indent if index else marker) + line
        for index, line in enumerate(lines)
    ]


class _Cell(NamedTuple):
    columns: range
    lines: list[str]


def _table(table: Element, style: _Style) -> list[str]:
    """The caption and any content outside cells, and then the rows."""
    rows: list[list[tuple[Element, list[str]]]] = [[]]
    preamble = _TextFlow()

    def collect_rows(parent: Element, style: _Style) -> None:
        for child in parent.children:
            if (
                isinstance(child, str)
                or child.tag not in TABLE_PART_TAGS
                or child.tag == "caption"
            ):
                _render_node(child, style, preamble)
            elif _is_hidden(child, inline_style := _parse_inline_style(child)):
                continue
            elif child.tag in CELL_TAGS:
                rows[-1].append((child, _lines([child], style)))
            else:
                if child.tag not in ROW_GROUP_TAGS:
                    rows.append([])
                collect_rows(child, _inherit_style(child, inline_style, style))

    collect_rows(table, style)
    return preamble.lines() + _render_grid(_build_grid(rows))


def _build_grid(rows: list[list[tuple[Element, list[str]]]]) -> list[list[_Cell]]:
    """Assign each cell a column range, inserting empty placeholders below cells with a rowspan."""
    next_free_row: dict[int, int] = {}
    grid = []
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element, lines in row:
            while next_free_row.get(column, 0) > row_index:
                cells.append(_Cell(range(column, column + 1), []))
                column += 1
            colspan, rowspan = (
                min(max(_get_int_attribute(element, attr), 1), _MAX_SPAN)
                for attr in ("colspan", "rowspan")
            )
            cells.append(_Cell(range(column, column + colspan), lines))
            next_free_row.update(dict.fromkeys(cells[-1].columns, row_index + rowspan))
            column += colspan
        grid.append(cells)
    return grid


def _render_grid(grid: list[list[_Cell]]) -> list[str]:
    column_widths: dict[int, int] = defaultdict(int)

    def get_cell_width(cell: _Cell) -> int:
        separator_width = len(_CELL_SEPARATOR) * (len(cell.columns) - 1)
        return separator_width + sum(column_widths[column] for column in cell.columns)

    for cell in sorted(
        (cell for row in grid for cell in row), key=lambda cell: len(cell.columns)
    ):
        required_width = min(
            max(map(_display_width, cell.lines), default=0), MAX_COLUMN_WIDTH
        )
        column_widths[cell.columns[-1]] += max(required_width - get_cell_width(cell), 0)

    lines = []
    for row in grid:
        for index in range(max((len(cell.lines) for cell in row), default=0)):
            while len(row[-1].lines) <= index:
                row.pop()
            texts = ("".join(cell.lines[index : index + 1]) for cell in row)
            padded = (
                text + " " * (get_cell_width(cell) - _display_width(text))
                for cell, text in zip(row, texts)
            )
            lines.append(_CELL_SEPARATOR.join(padded).rstrip(" "))
    return lines


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    spacing_chars = (
        char for char in text if unicodedata.category(char) not in ("Mn", "Me", "Cf")
    )
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in spacing_chars
    )

"""Parse HTML into a tree, following the browser parsing rules that affect visible text.

Optional tags are implied as in the HTML standard, unmatched end tags are ignored, and any
input is parsed in linear time.
"""

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

# Deeper elements are flattened into siblings, which preserves their text and bounds recursion
# when the tree is traversed.
MAX_DEPTH = 128


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main menu nav ol p pre search section "
    "summary table ul xmp"
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_FOREIGN_TAGS = tag_set("math svg")
_SCOPE_TAGS = CELL_TAGS | tag_set("applet caption marquee object table template")
_STRUCTURAL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | _SCOPE_TAGS
_ITEM_SCOPE_TAGS = _STRUCTURAL_TAGS - tag_set("address div p")
_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
_TABLE_SCOPE_TAGS = tag_set("table template")

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _STRUCTURAL_TAGS),
    "li": (tag_set("li"), _ITEM_SCOPE_TAGS),
    "dd": (tag_set("dd dt"), _ITEM_SCOPE_TAGS),
    "dt": (tag_set("dd dt"), _ITEM_SCOPE_TAGS),
    "option": (tag_set("option"), tag_set("select")),
    "optgroup": (tag_set("optgroup"), tag_set("select")),
    "rp": (tag_set("rp rt"), tag_set("ruby")),
    "rt": (tag_set("rp rt"), tag_set("ruby")),
}

# Every alternative also accepts the end of the input, which prevents backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)(?:>|\Z)
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    depth: int = 0


def build_tree(html: str) -> Element:
    """Parse a page and return its body element. Head content is included and identified by tag."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    html = _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html)
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.text(unescape(html[pos : match.start()]))
        pos = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif builder.start(tag, attributes):
            if tag in ("listing", "pre", "textarea") and html.startswith("\n", pos):
                pos += 1
            if tag in _RAW_TEXT_TAGS:
                end_tag = re.compile(
                    rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE
                ).search(html, pos)
                raw_text = html[pos : end_tag.start() if end_tag else len(html)]
                builder.text(unescape(raw_text) if tag == "textarea" else raw_text)
                pos += len(raw_text)
    builder.text(unescape(html[pos:]))
    return builder.body


class _TreeBuilder:
    """Builds the element tree using a stack of open elements."""

    def __init__(self) -> None:
        self.body = Element("body")
        self._open = [self.body]

    def text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(self, tag: str, raw_attributes: str) -> bool:
        """Handle a start tag and return whether it leaves a new element open."""
        pairs = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
        attributes = {name.lower(): unescape("".join(value)) for name, *value in pairs}
        if tag in ("html", "body"):
            self.body.attributes = attributes | self.body.attributes
            return False
        if tag in ("head", "colgroup") or (
            tag in TABLE_PART_TAGS and not self._enter_table(tag)
        ):
            return False
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._open.pop()
        self._push(Element(tag, attributes))
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and self._find(_FOREIGN_TAGS, ())
        ):
            self._open.pop()
            return False
        return True

    def end(self, tag: str) -> None:
        if tag == self._open[-1].tag != "body":
            self._open.pop()
        elif tag == "br":
            self.start("br", "")
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag == "template":
            self._close((tag,), ())
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE_TAGS)
        elif tag == "li":
            self._close((tag,), _SCOPE_TAGS | tag_set("ol ul"))
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE_TAGS
            )
            and tag == "p"
        ):
            self._open[-1].children.append(Element("p"))

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element such as `b`, leaving nested block elements open."""
        if depth := self._find((tag,), _SCOPE_TAGS):
            self._open[depth:] = [
                element for element in self._open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _enter_table(self, tag: str) -> bool:
        """Close or insert elements to give a table part a valid parent; return False if there is none."""
        parent_tags = _TABLE_SCOPE_TAGS
        if tag in CELL_TAGS or tag == "tr":
            parent_tags = parent_tags | ROW_GROUP_TAGS | ({"tr"} - {tag})
        if depth := self._find(parent_tags, ()):
            del self._open[depth + 1 :]
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._push(Element("tr"))
        return bool(depth)

    def _push(self, element: Element) -> None:
        if self._open[-1].depth == MAX_DEPTH:
            self._open.pop()
        element.depth = self._open[-1].depth + 1
        self._open[-1].children.append(element)
        self._open.append(element)

    def _find(self, target_tags: Container[str], scope_tags: Container[str]) -> int:
        """Return the stack index of the innermost matching element in scope, or 0 if not found."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in target_tags:
                return depth
            if tag in scope_tags:
                break
        return 0

    def _close(self, target_tags: Container[str], scope_tags: Container[str]) -> bool:
        if depth := self._find(target_tags, scope_tags):
            del self._open[depth:]
        return bool(depth)

"""Parse HTML into an element tree, inferring omitted start and end tags."""

import re
from dataclasses import dataclass, field
from html import unescape

# Element categories defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)

# Scope boundaries: a tag inside one of these elements never closes an element outside it.
_DEFAULT_SCOPE = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE = frozenset({"table", "template"})
_LIST_SCOPE = _DEFAULT_SCOPE | LIST_TAGS
_STRUCTURAL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "li": ({"li"}, _LIST_SCOPE),
    "dd": ({"dd", "dt"}, _DEFAULT_SCOPE | {"dl"}),
    "dt": ({"dd", "dt"}, _DEFAULT_SCOPE | {"dl"}),
    "option": ({"option"}, _DEFAULT_SCOPE | {"select"}),
    "optgroup": ({"optgroup"}, _DEFAULT_SCOPE | {"select"}),
}

# Allowed parent elements for each table part.
_TABLE_PARENTS = {
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, {"table"}),
    "tr": ROW_GROUP_TAGS | {"table"},
    **dict.fromkeys(CELL_TAGS, ROW_GROUP_TAGS | {"table", "tr"}),
}

# As in browsers, elements nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 200

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,})")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes and children (elements and text nodes)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse HTML, however malformed, into a tree. The root represents html, head and body."""
    html = html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").replace("\0", "")
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(_resolve_references(html[position : markup.start()]))
        position = markup.end()
        closing_slash, name, raw_attrs = markup.groups()
        if not name or (tag := name.lower()) in ("html", "head", "body"):
            continue
        if closing_slash:
            builder.end(tag)
            continue
        builder.start(
            Element(tag, _parse_attributes(raw_attrs)),
            self_closing=raw_attrs.endswith("/"),
        )
        if tag in _RAW_TEXT_TAGS and builder.current.tag == tag:
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            text, position = html[position:end], end
            builder.add_text(
                _resolve_references(text) if tag in ("textarea", "title") else text
            )
    builder.add_text(_resolve_references(html[position:]))
    return builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]

    @property
    def current(self) -> Element:
        return self._open[-1]

    def add_text(self, text: str) -> None:
        if text:
            self.current.children.append(text)

    def start(self, element: Element, self_closing: bool = False) -> None:
        tag = element.tag
        if tag in TABLE_PART_TAGS and not self._make_room_in_table(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _DEFAULT_SCOPE)
        if len(self._open) > MAX_DEPTH or (
            tag in HEADING_TAGS and self.current.tag in HEADING_TAGS
        ):
            self._open.pop()
        self.current.children.append(element)
        self._open.append(element)
        # Self-closing syntax only takes effect in embedded SVG and MathML.
        if tag in _VOID_TAGS or (
            self_closing and self._depth_of({"svg", "math"}, _STRUCTURAL_TAGS)
        ):
            self._open.pop()

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(Element(tag))
        elif tag == "p":
            if not self._close({tag}, _DEFAULT_SCOPE):
                self.current.children.append(Element(tag))
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag in BLOCK_TAGS or tag in _DEFAULT_SCOPE:
            scope = _LIST_SCOPE if tag == "li" else _DEFAULT_SCOPE
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
        elif not self._close({tag}, _STRUCTURAL_TAGS) and (
            depth := self._depth_of({tag}, _DEFAULT_SCOPE)
        ):
            # Misnested tags: closing an inline element leaves a block nested inside it open.
            del self._open[depth]

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the open cell or row as needed and insert a missing row.

        Return False if not inside a table.
        """
        parent_depth = self._depth_of(_TABLE_PARENTS[tag], _TABLE_SCOPE)
        if parent_depth:
            del self._open[parent_depth + 1 :]
            if tag in CELL_TAGS and self.current.tag != "tr":
                self.start(Element("tr"))
        return bool(parent_depth)

    def _close(self, tags: frozenset | set, scope: frozenset) -> bool:
        depth = self._depth_of(tags, scope)
        if depth:
            del self._open[depth:]
        return bool(depth)

    def _depth_of(self, tags: frozenset | set, scope: frozenset) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                return depth
            if tag in scope:
                break
        return 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attrs))
    return {name.lower(): "".join(value_groups) for name, *value_groups in matches}


def _resolve_references(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects very long integer strings. Truncating to eight digits is safe because the
    # value is still outside the Unicode range.
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )

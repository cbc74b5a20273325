"""Parse HTML, including malformed markup, into layout elements and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements that define the page layout. Paragraph-level tags belong to their enclosing container.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header main"
    " menu nav ol section table td th tr ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# End tag patterns for elements whose content is not rendered as page text.
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in (
        "audio canvas datalist iframe noembed noframes noscript object script select style svg"
        " template textarea title video"
    ).split()
}
# Inline elements that may hold hidden content or adverts within a text block.
_INLINE_TAGS = frozenset("a b em font i ins label small span strong".split())
_EXCLUDED_INLINE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement hidden sponsored".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")


@dataclass(eq=False)
class Element:
    """A layout element. ``names`` holds its id, classes and role, plus ``"hidden"`` if hidden."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    children: list["Element"] = field(default_factory=list)
    blocks: list["Block"] = field(default_factory=list)


@dataclass(frozen=True)
class Block:
    """A run of text between block boundaries. ``n_linked`` counts its characters inside links."""

    element: Element
    text: str
    n_linked: int


def parse_html(markup: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements, parents before children, and its text blocks in document order."""
    parser, position = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        parser.add_text(markup[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in _NON_RENDERED_END_PATTERNS and not attributes.endswith("/"):
            position = _NON_RENDERED_END_PATTERNS[tag].search(markup, position).end()
        elif tag and tag not in _DOCUMENT_TAGS:
            parser.open(tag, attributes)
    parser.add_text(markup[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    """Parser state for one page.

    The only inline elements tracked are links, buttons, adverts and hidden elements.
    """

    def __init__(self):
        self.elements = [Element("body", (), None)]
        self.blocks = []
        self._open: list[tuple[str, Element]] = [("body", self.elements[0])]
        self._n_open = Counter()
        self._parts = []
        self._n_linked = 0
        self._in_link = False
        self._skipped: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._skipped:
            self._parts.append(text := _decode_entities(raw_text))
            self._n_linked += self._in_link * len(text)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open[-1][1]
            self.blocks.append(Block(element, text, min(self._n_linked, len(text))))
            element.blocks.append(self.blocks[-1])
        self._parts, self._n_linked, self._skipped = [], 0, []

    def open(self, tag: str, attributes: str) -> None:
        if tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS or tag == "button":
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            element = self._open[-1][1]
            names = _extract_element_names(attributes)
            if names or tag not in _PARAGRAPH_TAGS:
                element = Element(tag, names, element)
                element.parent.children.append(element)
                self.elements.append(element)
            self._open.append((tag, element))
            self._n_open[tag] += 1
        elif (
            tag in self._skipped[:1]
            or not self._skipped
            and _is_excluded(tag, attributes)
        ):
            self._skipped.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self.end_block()

    def close(self, tag: str) -> None:
        if tag in self._skipped[:1]:
            self._skipped.pop()
        elif self._n_open[tag]:
            self.end_block()
            while self._pop() != tag:
                pass
        if tag == "a" or tag in _CONTAINER_TAGS:
            self._in_link = False

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag


def _decode_entities(raw_text: str) -> str:
    # Truncate decimal character references to eight digits: no valid code point is that long,
    # and Python raises an error when parsing an integer with thousands of digits.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text) if "&#" in raw_text else raw_text
    )


def _is_excluded(tag: str, attributes: str) -> bool:
    opens_inline_element = tag in _INLINE_TAGS and not attributes.endswith("/")
    return opens_inline_element and not _EXCLUDED_INLINE_NAMES.isdisjoint(
        _extract_element_names(attributes)
    )


def _extract_element_names(attributes: str) -> tuple[str, ...]:
    names = []
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if key in ("id", "class", "role"):
            names += value.strip("\"'").split()
        elif key == "hidden" or key == "style" and _DISPLAY_NONE_PATTERN.search(value):
            names.append("hidden")
    return tuple(sorted(names))

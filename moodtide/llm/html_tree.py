"""A lenient, non-recursive HTML parser that produces elements and text blocks in linear time."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "p pre li dd dt caption figcaption address summary".split()
)

# Block-level elements, and void elements (which cannot have content).
_BLOCKS = PARAGRAPHS | frozenset(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu nav
    ol section table tbody td tfoot th thead tr ul""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open tags it implicitly closes and the containers that limit the scope of the search.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. Only the root, which represents the body, has no parent."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"


class TextNode(NamedTuple):
    """A span of decoded text, with its block index and innermost enclosing element."""

    content: str
    block: int
    element: Element


def parse_html(source: str) -> tuple[list[Element], list[TextNode]]:
    """Return all elements (parents first) and text nodes in document order, skipping comments, scripts and styles."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(source):
        builder.add_text(source[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(source[position:])
    return builder.elements, builder.texts


def is_block(element: Element) -> bool:
    """Return whether the element starts and ends a text block."""
    return element.tag in _BLOCKS or element.parent is None


class _TreeBuilder:
    def __init__(self):
        self.elements = [Element("body", {}, None)]
        self.texts: list[TextNode] = []
        self._stack = self.elements[:]
        self._depths = defaultdict(list)
        self._block = 0

    def add_text(self, raw: str) -> None:
        if raw:
            content = (
                html.unescape(_LONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self.texts.append(TextNode(content, self._block, self._stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_within(("p", *HEADINGS) if tag in PARAGRAPHS else ("p",), ())
            self._block += 1
        if tag in _IMPLIED_END_TAGS:
            self._end_within(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.add_text(" ")
        is_self_closing = tag in _VOID or (
            tag not in _BLOCKS and attributes[-2:] in ("/", " /", '"/', "'/")
        )
        if not is_self_closing and tag not in ("html", "head", "body"):
            parsed_attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            self.elements.append(Element(tag, parsed_attributes, self._stack[-1]))
            self._depths[tag].append(len(self._stack))
            self._stack.append(self.elements[-1])

    def close(self, tag: str) -> None:
        self._block += tag in _BLOCKS
        self._end_within(HEADINGS if tag in HEADINGS else (tag,), ())

    def _end_within(self, tags: Iterable[str], containers: Iterable[str]) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless any ``containers`` are open in it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(containers):
            while len(self._stack) > depth:
                self._depths[self._stack.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

"""Extract the main text of web pages by scoring the element tree.

Boilerplate is removed based on tags, roles, class names and ids. Each remaining paragraph is scored by its length and
comma count, and the score propagates to its ancestors with a weight that decays with distance. Container scores are
discounted by link density. The highest-scoring container is kept, along with siblings that appear to continue it.
"""

import re
from collections import Counter
from itertools import groupby, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.arrays import map_texts
from moodtide.llm.html_tree import (
    HEADINGS,
    PARAGRAPHS,
    Element,
    TextNode,
    is_block,
    parse_html,
)
from moodtide.llm.rows import text_or_empty

# The fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 10
SIBLING_SHARE = 0.2
SENTENCE_CHARS = 25
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8

# Tags, roles and class or id tokens that indicate boilerplate, and tokens that indicate the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())

# Tokens that follow one of these qualifiers, as in has-comments or tag-social, do not describe the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each page, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed and joined by a
    blank line. Unclosed and unmatched tags are tolerated. If containers tie on score, the first is selected.

    Null HTML and boilerplate-only pages produce empty text. Every input row produces one output row, including
    duplicate rows and rows with a null id or url.
    """
    text = map_texts(text_or_empty("html"), _extract_main_texts, "string")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _extract_main_texts(sources: pa.Array) -> pa.Array:
    return pa.array(
        [_Page(*parse_html(source)).main_text() for source in sources.to_pylist()],
        pa.string(),
    )


class _Page:
    """A page's non-boilerplate blocks, with the per-element character counts and scores derived from them."""

    def __init__(self, elements: list[Element], text_nodes: list[TextNode]):
        self.elements = elements
        self.blocks = _extract_content_blocks(elements, text_nodes)
        self.chars = Counter()
        self.link_chars = Counter()
        self.points = Counter()
        for text, link_chars, element in self.blocks:
            self.chars[element] += len(text)
            self.link_chars[element] += link_chars
            score = (
                min(len(text) / SENTENCE_CHARS, 1)
                + min(len(text) / 100, 3)
                + sum(map(text.count, ",，、،"))
            )
            ancestor = element.parent if element.tag in PARAGRAPHS else element
            for weight in ANCESTOR_SHARES:
                self.points[ancestor] += weight * score
                if not (ancestor := ancestor.parent):
                    break
        _accumulate_subtree_totals(elements, self.chars)
        _accumulate_subtree_totals(elements, self.link_chars)

    def main_text(self) -> str:
        if not self.blocks:
            return ""
        top_candidate = max(self.points, key=self._score)
        content_root = self._widened(top_candidate)
        sibling_threshold = SIBLING_SHARE * self._score(top_candidate)
        selected = set()
        for element in self.elements:
            if element is content_root or (
                element.parent is content_root.parent
                and self._continues(content_root, element, sibling_threshold)
            ):
                selected.add(element)
            elif element.parent in selected and (
                content_root.tag == "article" or not self._is_menu(element)
            ):
                selected.add(element)
        return "\n\n".join(
            block.text
            for block in self.blocks
            if block.element in selected and self._score(top_candidate) > 0
        )

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def _score(self, element: Element) -> float:
        has_content_hint = element.tag in (
            "article",
            "main",
        ) or not _CONTENT_NAMES.isdisjoint(_get_attribute_tokens(element))
        return (self.points[element] + CONTENT_BONUS * has_content_hint) * (
            1 - self._link_density(element)
        )

    def _widened(self, candidate: Element) -> Element:
        """Return the candidate's enclosing article, falling back to its outermost wrapper that adds no text."""
        article = candidate
        while article and article.tag != "article":
            article = article.parent
        while (
            candidate.parent and self.chars[candidate.parent] == self.chars[candidate]
        ):
            candidate = candidate.parent
        return article or candidate

    def _continues(
        self, content_root: Element, sibling: Element, threshold: float
    ) -> bool:
        """Return whether a sibling continues the main content.

        Containers must meet the score threshold. Prose paragraphs qualify, but only an ``h1`` if the root is an article.
        """
        if sibling.tag not in PARAGRAPHS:
            return self.points[sibling] * (1 - self._link_density(sibling)) >= max(
                threshold, CONTENT_BONUS / 2
            )
        is_prose = sibling.tag in HEADINGS or self.chars[sibling] >= SENTENCE_CHARS
        is_eligible = content_root.tag != "article" or sibling.tag == "h1"
        return (
            is_prose
            and is_eligible
            and self._link_density(sibling) < PROSE_LINK_DENSITY
        )

    def _is_menu(self, element: Element) -> bool:
        is_container = is_block(element) and element.tag not in PARAGRAPHS
        return is_container and self._link_density(element) >= MENU_LINK_DENSITY


def _extract_content_blocks(
    elements: list[Element], text_nodes: list[TextNode]
) -> list[_Block]:
    boilerplate = set()
    wrappers = _find_page_wrappers(elements, text_nodes)
    link_elements = set()
    enclosing_blocks = {}
    for element in elements:
        if element.parent in boilerplate or _is_boilerplate(
            element, element in wrappers
        ):
            boilerplate.add(element)
        if element.parent in link_elements or (
            element.tag == "a" and "href" in element.attributes
        ):
            link_elements.add(element)
        enclosing_blocks[element] = (
            element if is_block(element) else enclosing_blocks[element.parent]
        )

    blocks = []
    for _, group in groupby(
        (node for node in text_nodes if node.element not in boilerplate),
        attrgetter("block"),
    ):
        parts = list(group)
        if text := " ".join("".join(part.content for part in parts).split()):
            non_blank = [part for part in parts if not part.content.isspace()]
            non_link_chars = sum(
                len(part.content)
                for part in non_blank
                if part.element not in link_elements
            )
            blocks.append(
                _Block(
                    text,
                    max(len(text) - non_link_chars, 0),
                    enclosing_blocks[non_blank[0].element],
                )
            )
    return blocks


def _find_page_wrappers(
    elements: list[Element], text_nodes: list[TextNode]
) -> set[Element]:
    """Return elements containing most of the text and an ``h1`` or ``main``, such as a form around the whole page."""
    char_counts = Counter()
    landmarks = Counter(
        element for element in elements if element.tag in ("h1", "main")
    )
    for node in text_nodes:
        char_counts[node.element] += len(node.content)
    _accumulate_subtree_totals(elements, char_counts)
    _accumulate_subtree_totals(elements, landmarks)
    return {
        element
        for element in landmarks
        if 2 * char_counts[element] > char_counts[elements[0]]
    }


def _is_boilerplate(element: Element, wraps_page: bool) -> bool:
    attributes = element.attributes
    tokens = _get_attribute_tokens(element)
    style = element.attributes.get("style", "")
    if element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE.search(style)
    ):
        return True
    if element.tag == "header":
        return element.parent.tag != "article" and not wraps_page
    return (
        element.tag == "form" or not _BOILERPLATE_NAMES.isdisjoint(tokens)
    ) and not wraps_page


def _get_attribute_tokens(element: Element) -> list[str]:
    """Tokenise an element's classes, microdata properties and id. Heading ids are skipped as they repeat the text."""
    attribute_names = (
        ("class", "itemprop")
        if element.tag in HEADINGS
        else ("class", "itemprop", "id")
    )
    names = [
        name
        for attribute in attribute_names
        for name in element.attributes.get(attribute, "").split()
    ]
    parts = (map(str.lower, _NAME_PART.findall(name)) for name in names)
    return [
        word
        for words in parts
        for word in takewhile(lambda word: word not in _QUALIFIERS, words)
    ]


def _accumulate_subtree_totals(elements: list[Element], counts: Counter) -> None:
    """Update ``counts`` in place so that each element's count includes those of all its descendants."""
    for element in elements[:0:-1]:
        if count := counts.get(element):
            counts[element.parent] += count

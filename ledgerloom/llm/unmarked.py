"""Detect reader comments, teasers and ads that cannot be identified by tag or class name.

They are detected by a label, such as "12 comments", or by their structure: a list of similar
entries after the article, each starting with a byline or a link.
"""

import re
from collections import Counter
from collections.abc import Iterator

from ledgerloom.llm.markup import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    select_with_ancestors,
    select_with_descendants,
)

# Headings of comment and teaser sections, headings that can also belong to the article itself, and ad labels.
SECTION_HEADING_PATTERN = re.compile(
    r"(\d+|no|one|reader|readers|user|your) (comments?|repl(y|ies)|responses?|thoughts?)( (on|to) [\"“].*)?"
    r"|(comments|replies|responses) \(?\d+\)?|(add|leave|post) a (comment|reply)"
    r"|(related|more|recommended) (articles|posts|stories)|you (may|might) also like"
)
AMBIGUOUS_HEADINGS = ("comments", "replies", "responses")
AD_LABELS = ("advert", "advertisement", "sponsored", "sponsored content")

BYLINE_TAGS = frozenset("a b cite em i small span strong time".split())
MAX_HEADING_CHARS = 80
MAX_AD_CHARS = 300
MIN_PROSE_CHARS = 100


def find_unmarked_boilerplate(
    elements: list[Element], text_lengths: Counter[Element]
) -> set[Element]:
    """Return the boilerplate among `elements`, given in document order with lengths from `compute_text_lengths`."""
    return set(_PageStructure(elements, text_lengths).clutter())


class _PageStructure:
    """Structural index of a page, used to detect boilerplate.

    `around` holds the headlines, main landmarks and their ancestors. `inside` holds the elements within an article.
    """

    def __init__(self, elements: list[Element], text_lengths: Counter[Element]):
        self.elements, self.chars = elements, text_lengths
        self.around = select_with_ancestors(
            elements, lambda element: element.tag == "h1" or element.landmark == "main"
        )
        h1_parents = {element.parent for element in elements if element.tag == "h1"}
        self.inside = select_with_descendants(
            elements,
            lambda element: element in h1_parents or element.landmark == "article",
        )

    def clutter(self) -> Iterator[Element]:
        prose_chars, paragraph_parents = 0, set()
        for element in self.elements:
            if element.tag == "p":
                prose_chars += self.chars[element]
                paragraph_parents.add(element.parent)
            elif element.block is element:
                yield from self._captioned(element)
                is_outside_article = not (
                    element in self.around
                    or element in self.inside
                    or element.parent in paragraph_parents
                )
                if (
                    prose_chars > MIN_PROSE_CHARS
                    and is_outside_article
                    and self._is_signed_series(element)
                ):
                    yield element

    def _captioned(self, container: Element) -> Iterator[Element]:
        """Yield sections under a boilerplate heading, ad labels, and short containers that start with an ad label.

        A section ends at the next heading of the same or a higher level.
        """
        children = self._parts(container)
        section_level = None
        for child, next_child in zip(children, [*children[1:], None], strict=False):
            label = self._caption(child)
            if child.tag in HEADING_TAGS and (
                section_level is None or child.tag <= section_level
            ):
                is_article_heading = (
                    child in self.inside
                    and next_child is not None
                    and next_child.tag in ("p", "pre")
                )
                starts_boilerplate = SECTION_HEADING_PATTERN.fullmatch(label) or (
                    label in AMBIGUOUS_HEADINGS and not is_article_heading
                )
                section_level = (
                    child.tag if starts_boilerplate and child.tag != "h1" else None
                )
            if child in self.around:
                section_level = None
            elif section_level:
                yield child
            elif label in AD_LABELS and container.tag not in (
                "li",
                "ol",
                "td",
                "th",
                "tr",
                "ul",
            ):
                if (
                    child is children[0]
                    and self.chars[container] < MAX_AD_CHARS
                    and self._is_box(container, children)
                ):
                    yield container
                elif child.tag in ("div", "p"):
                    yield child

    def _is_box(self, container: Element, children: list[Element]) -> bool:
        """Return whether a container has no headline, main landmark or direct text of its own."""
        return container not in self.around and self.chars[container] == sum(
            self.chars[child] for child in children
        )

    def _is_signed_series(self, container: Element) -> bool:
        entries = [
            child for child in self._parts(container) if child.tag not in HEADING_TAGS
        ]
        return len(entries) > 1 and all(
            entry.tag == entries[0].tag and self._is_signed(entry) for entry in entries
        )

    def _is_signed(self, entry: Element) -> bool:
        """Return whether a short name, date or linked title precedes an entry's blocks. Plain headings do not count."""
        children = self._parts(entry)
        if (
            not any(child.tag in BLOCK_TAGS for child in children[1:])
            or self.chars[children[0]] > MAX_HEADING_CHARS
        ):
            return False
        header_nodes = [
            node for node in children[0].walk() if not isinstance(node, str)
        ]
        if any(node.tag in HEADING_TAGS for node in header_nodes):
            return any(
                node.is_link and not node.attributes["href"].startswith("#")
                for node in header_nodes
            )
        return any(node.tag in BYLINE_TAGS for node in header_nodes)

    def _parts(self, container: Element) -> list[Element]:
        return [
            child
            for child in container.children
            if not isinstance(child, str) and self.chars[child]
        ]

    def _caption(self, element: Element) -> str:
        """Return an element's normalized lowercase text, or an empty string if it is long or has nested blocks."""
        if self.chars[element] > MAX_HEADING_CHARS:
            return ""
        fragments = []
        for node in element.walk():
            if isinstance(node, str):
                fragments.append(node)
            elif node is not element and node.tag in BLOCK_TAGS:
                return ""
        return " ".join("".join(fragments).lower().split()).rstrip(":")

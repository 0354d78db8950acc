"""Removal of HTML elements whose tags or attributes mark them as boilerplate rather than article content."""

import re
from collections.abc import Callable
from enum import Enum, auto

from ledgerloom.llm.markup import (
    HEADING_TAGS,
    Element,
    select_with_ancestors,
    compute_text_lengths,
    select_with_descendants,
)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer iframe menu nav noembed noframes noscript object script
    select style svg template textarea title video""".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie
    cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
NEGATIVE_KEYWORDS = BOILERPLATE_KEYWORDS | COMMENT_KEYWORDS

# Class or id keywords that indicate an article.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

PAGE_LEVEL_TAGS = ("html", "body", "main")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# An h1 with less sibling text than this is more likely the site name than a headline.
MIN_BODY_CHARS = 100


class PageRegion(Enum):
    """The location of an element: outside any article, inside an article, or in an article's header."""

    PAGE = auto()
    ARTICLE = auto()
    HEADER = auto()


def remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Clear boilerplate elements in place and return the elements outside their subtrees.

    The page header is removed, whereas an article's header keeps its headings.
    """
    wrappers = _find_content_wrappers(elements)
    heading_containers = select_with_ancestors(
        elements, lambda element: element.tag in HEADING_TAGS
    )
    regions = {}
    for element in elements:
        parent_region = (
            regions.get(element.parent) if element.parent else PageRegion.PAGE
        )
        region = parent_region and _classify_region(
            element, parent_region, element in wrappers, element in heading_containers
        )
        if region:
            regions[element] = region
        else:
            element.children = []
    return list(regions)


def _classify_region(
    element: Element, parent_region: PageRegion, is_wrapper: bool, has_heading: bool
) -> PageRegion | None:
    """Return the element's region given `parent_region`, or None if it is boilerplate."""
    if element.tag in PAGE_LEVEL_TAGS:
        return PageRegion.ARTICLE if element.landmark else parent_region
    if _is_definite_boilerplate(element) or (
        not is_wrapper and _is_likely_boilerplate(element)
    ):
        return None
    region = (
        PageRegion.ARTICLE
        if element.landmark or element.words & ARTICLE_KEYWORDS
        else parent_region
    )
    if parent_region is PageRegion.HEADER or (
        not is_wrapper and "header" in (element.tag, *element.words)
    ):
        if region is PageRegion.PAGE or not has_heading:
            return None
        return PageRegion.ARTICLE if element.tag in HEADING_TAGS else PageRegion.HEADER
    return region


def _is_definite_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


def _is_likely_boilerplate(element: Element) -> bool:
    return element.tag not in PAGE_LEVEL_TAGS and (
        element.tag == "form" or not element.words.isdisjoint(NEGATIVE_KEYWORDS)
    )


def _find_content_wrappers(elements: list[Element]) -> set[Element]:
    """Return the elements that contain a landmark or the headline, as well as most of the non-boilerplate text.

    These are kept even if they are forms or have a misleading class or id. Comments are often marked up as
    articles, so an element with a comment keyword is kept only if it contains the headline.
    """
    visible_elements = [
        element for element in elements if element.tag not in BOILERPLATE_TAGS
    ]
    text_lengths = compute_text_lengths(visible_elements)
    candidates = select_with_ancestors(
        elements,
        lambda node: node.tag == "h1"
        and text_lengths[node.parent] - text_lengths[node] > MIN_BODY_CHARS,
    )
    comments = select_with_descendants(
        elements,
        lambda node: node not in candidates
        and not node.words.isdisjoint(COMMENT_KEYWORDS),
    )
    candidates |= select_with_ancestors(
        elements, lambda node: node.landmark is not None and node not in comments
    )
    text_lengths = compute_text_lengths(
        [
            element
            for element in visible_elements
            if element in candidates or not _is_likely_boilerplate(element)
        ]
    )
    return {
        element
        for element in candidates
        if 2 * text_lengths[element] > text_lengths[elements[0]]
    }

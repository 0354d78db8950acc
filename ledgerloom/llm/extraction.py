"""Main text extraction from web pages by scoring the DOM tree.

Boilerplate such as menus, ads and comments is pruned first (see `clutter` and `unmarked`). Each
remaining paragraph is scored by length and comma count, and its score propagates to its ancestors with
a weight that decays at each level. A container's score is discounted by its link density. The
highest-scoring container is kept, along with any siblings that continue the article.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerloom.llm.clutter import ARTICLE_KEYWORDS, PAGE_LEVEL_TAGS, remove_boilerplate
from ledgerloom.llm.corpus import sanitize_text
from ledgerloom.llm.markup import (
    BLOCK_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_html,
    compute_text_lengths,
    select_with_descendants,
)
from ledgerloom.llm.unmarked import find_unmarked_boilerplate

# Class or id keywords that boost a container's score, and comma characters from several scripts.
CONTENT_KEYWORDS = ARTICLE_KEYWORDS | {"body", "content", "main", "text"}
COMMAS = ",،、，"

# Tags that are part of the body text but can also be containers.
TEXT_BLOCK_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}

FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
LANDMARK_SCORES = {"article": 25, "main": 10}
CONTENT_FACTOR = 1.5
HEADLINE_FACTOR = 3
DATA_CELL_CHARS = 150
SIBLING_SCORE_RATIO = 0.2
PROSE_LINK_DENSITY = 0.33
MENU_LINK_DENSITY = 0.7


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract `text` from each row's full `html` (see `html_to_main_text`), replacing any existing `text` column.

    Null HTML produces an empty string. Rows are processed independently without a shuffle, so nulls in other
    columns, duplicate rows and empty inputs are preserved.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html.as_py()) for html in html_batch], pa.string()
        )

    return pages_df.withColumn("text", extract_text_udf(sanitize_text("html")))


def html_to_main_text(html: str) -> str:
    """Return the article text in document order with whitespace collapsed, or an empty string if there is none.

    Accepts any input, of any length or nesting depth. Ties between containers are broken by document order.
    """
    page = _ScoredPage(*_prune_boilerplate(parse_html(html)))
    text_parts, stack = [], page.article()[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            text_parts.append(node)
        elif node not in page.menus:
            separator = [" "] if node.tag in BLOCK_TAGS else []
            stack += [*separator, *reversed(node.children), *separator]
        else:
            text_parts.append(" ")
    return " ".join("".join(text_parts).split())


def _prune_boilerplate(
    elements: list[Element],
) -> tuple[list[Element], Counter[Element]]:
    """Remove both marked and unmarked boilerplate, and return the remaining elements and their text lengths."""
    elements = remove_boilerplate(elements)
    text_lengths = compute_text_lengths(elements)
    boilerplate = find_unmarked_boilerplate(elements, text_lengths)
    if not boilerplate:
        return elements, text_lengths
    removed = select_with_descendants(elements, lambda element: element in boilerplate)
    for element in boilerplate:
        element.children = []
    elements = [element for element in elements if element not in removed]
    return elements, compute_text_lengths(elements)


class _ScoredPage:
    """A pruned page with the text length, link text length, text block count and score of each element's subtree.

    `own_points` holds the score of paragraphs directly inside an element, or inside an element it only wraps.
    `headlines` holds h1 elements and their wrappers with no other text, and `titled` holds their parents.
    """

    def __init__(self, elements: list[Element], text_lengths: Counter[Element]):
        self.elements, self.chars = elements, text_lengths
        self.link_chars = Counter()
        self.blocks = Counter()
        self.points = Counter()
        self.own_points = Counter()
        for element in reversed(self.elements):
            if element.is_link:
                self.link_chars[element] = self.chars[element]
            self.link_chars[element.parent] += self.link_chars[element]
        self.menus = set(self._menus())
        for block, score in self._paragraph_points():
            ancestor = block.parent.block if block.tag in PARAGRAPH_TAGS else block
            self.blocks[block] += 1
            self.own_points[ancestor] += score
            for weight in ANCESTOR_WEIGHTS:
                self.points[ancestor] += weight * score
                if ancestor.parent is None:
                    break
                ancestor = ancestor.parent.block
        self.landmarks = Counter(element.landmark for element in self.elements)
        self.headlines = {element for element in self.elements if element.tag == "h1"}
        for element in reversed(self.elements[1:]):
            self.blocks[element.parent] += self.blocks[element]
            if self.chars[element.parent] == self.chars[element]:
                self.own_points[element.parent] += self.own_points[element]
                self.headlines.update(
                    [element.parent] if element in self.headlines else []
                )
        self.titled = {headline.parent for headline in self.headlines}

    def article(self) -> list[Element | str]:
        """Return the highest-scoring container and the siblings that belong to the same article.

        If they cover all of their parent's text and still lack a headline, repeat with the parent's siblings.
        """
        candidates = [element for element in self.elements if element in self.points]
        if not candidates:
            return []
        best = ancestor = max(candidates, key=self._score)
        while ancestor and ancestor.landmark != "article":
            ancestor = ancestor.parent
        best = ancestor or best
        while best.parent and _is_fragment(best, self.chars[best]):
            best = best.parent
        while best.parent:
            is_complete = best.landmark is not None or best in self.titled
            article_nodes = [
                node
                for node in best.parent.children
                if node is best or self._continues(node, best, is_complete)
            ]
            text_length = sum(
                len(node.strip()) if isinstance(node, str) else self.chars[node]
                for node in article_nodes
            )
            if (
                is_complete
                or best.parent in self.titled
                or text_length < self.chars[best.parent]
            ):
                return article_nodes
            best = best.parent
        return [best]

    def _menus(self) -> Iterator[Element]:
        """Yield the blocks that consist mostly of links, ignoring the text of any nested menus."""
        link_counts = Counter()
        link_chars = Counter()
        menu_chars = Counter()
        for element in reversed(self.elements):
            if element.is_link:
                link_counts[element], link_chars[element] = 1, self.chars[element]
            is_mostly_links = link_chars[element] > MENU_LINK_DENSITY * (
                self.chars[element] - menu_chars[element]
            )
            if is_mostly_links and _is_menu_candidate(element, link_counts[element]):
                link_counts[element], link_chars[element], menu_chars[element] = (
                    0,
                    0,
                    self.chars[element],
                )
                yield element
            for counter in (link_counts, link_chars, menu_chars):
                counter[element.parent] += counter[element]

    def _paragraph_points(self) -> Iterator[tuple[Element, float]]:
        """Yield each block with its paragraph score, based on its own text and excluding nested blocks."""
        text_lengths = Counter()
        comma_counts = Counter()
        menu_elements = select_with_descendants(
            self.elements, lambda element: element in self.menus
        )
        for element in self.elements:
            if element in menu_elements:
                continue
            for child in element.children:
                if isinstance(child, str) and not child.isspace():
                    text_lengths[element.block] += len(child.strip())
                    comma_counts[element.block] += sum(map(child.count, COMMAS))
        for block, length in text_lengths.items():
            yield block, min(
                length / FULL_PARAGRAPH_CHARS, 1
            ) ** 2 + length / CHARS_PER_POINT + comma_counts[block]

    def _score(self, element: Element) -> float:
        """Score a container. Landmarks of one type split their bonus, as teasers and comments are often marked as articles."""
        score = (
            self.points[element]
            + LANDMARK_SCORES.get(element.landmark, 0)
            / self.landmarks[element.landmark]
        )
        score += (
            (HEADLINE_FACTOR - 1) * self.own_points[element] * (element in self.titled)
        )
        content_signals = bool(element.words & CONTENT_KEYWORDS) + (
            element.landmark == "article"
        )
        return (
            score * CONTENT_FACTOR**content_signals * (1 - self._link_density(element))
        )

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def _continues(self, node: Element | str, best: Element, is_complete: bool) -> bool:
        """Return whether a sibling continues the article. If the article looks complete, the tag and class must match."""
        if isinstance(node, str):
            return not is_complete
        if node in self.headlines:
            return best not in self.titled
        if self._link_density(node) > PROSE_LINK_DENSITY:
            return False
        same_tag_and_class = (node.tag, node.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        same_series = (
            same_tag_and_class
            and not node.landmark
            and (node.tag == "section" or "class" in node.attributes)
        )
        meets_threshold = self.own_points[node] >= SIBLING_SCORE_RATIO * max(
            self.points[best], self.own_points[best]
        )
        if is_complete:
            return same_series or (same_tag_and_class and meets_threshold)
        if same_tag_and_class and self._is_wrapped_paragraph(best):
            return True
        return (
            same_series
            or meets_threshold
            or node.tag in TEXT_BLOCK_TAGS
            or node.tag not in BLOCK_TAGS
            or node in self.titled
        )

    def _is_wrapped_paragraph(self, element: Element) -> bool:
        """Return whether the element is a single paragraph next to the headline, as on pages that wrap each paragraph."""
        return (
            element.parent in self.titled
            and element.parent.tag not in PAGE_LEVEL_TAGS
            and self.blocks[element] == 1
        )


def _is_menu_candidate(element: Element, link_count: int) -> bool:
    """Return whether the element could be a menu.

    A paragraph needs three links and a container two, but a link directly inside a div counts as a banner.
    """
    if element.tag in PARAGRAPH_TAGS:
        return element.tag == "p" and link_count > 2
    is_banner = element.tag == "div" and any(
        not isinstance(child, str) and child.is_link for child in element.children
    )
    return (
        element.block is element
        and not element.landmark
        and (link_count > 1 or is_banner)
    )


def _is_fragment(element: Element, text_length: int) -> bool:
    """Return whether a container is only a fragment of an article, such as a list, quotation or part of a data table."""
    has_blocks = any(
        not isinstance(child, str) and child.tag in BLOCK_TAGS
        for child in element.children
    )
    is_data_cell = (
        element.tag in ("td", "th") and text_length < DATA_CELL_CHARS and not has_blocks
    )
    return (
        is_data_cell or element.tag in TEXT_BLOCK_TAGS or element.tag in ("tbody", "tr")
    )

"""A lenient HTML parser that builds an element tree, since web pages are often malformed."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser

# HTML tags grouped by structural role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
CONTAINER_TAGS = frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup html
    main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"br", "hr"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b big cite code em font i mark q s small span strong sub sup time tt u".split()
)

# Rules for optional end tags: start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLICIT_CLOSE_RULES = {
    "li": (["li"], ["menu", "ol", "ul"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
    "body": (["head"], []),
}

# Prefixes of CSS classes that only describe a state or topic, and a pattern matching one word in any naming convention.
MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Python rejects integer strings with thousands of digits. Truncating is safe: eight digits already exceed the Unicode range.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. `block` is the element itself if it is block-level, otherwise its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    depth: int
    block: "Element | None" = None
    children: list["Element | str"] = field(default_factory=list)

    @cached_property
    def words(self) -> set[str]:
        """The lowercase words in the class and id. Heading ids are ignored because they are often generated from the text."""
        names = self.attributes.get("class", "").split()
        names += (
            [] if self.tag in HEADING_TAGS else self.attributes.get("id", "").split()
        )
        return {
            word.lower()
            for name in names
            if not name.startswith(MODIFIER_PREFIXES)
            for word in NAME_TOKEN_PATTERN.findall(name)
        }

    @cached_property
    def landmark(self) -> str | None:
        """The landmark type ("article" or "main") declared by the tag or ARIA role, or None."""
        return next(
            (
                kind
                for kind in (self.tag, self.attributes.get("role"))
                if kind in ("article", "main")
            ),
            None,
        )

    @property
    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.attributes

    def walk(self) -> Iterator["Element | str"]:
        """Yield this element and all descendant elements and text nodes in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            if not isinstance(node, str):
                stack += reversed(node.children)


def parse_html(html: str) -> list[Element]:
    """Parse HTML into a list of elements in document order, starting with a synthetic root. Character references are decoded."""
    builder = _TreeBuilder()
    builder.feed(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.elements


def compute_text_lengths(elements: list[Element]) -> Counter[Element]:
    """Return the text length of each element's subtree. `elements` must be in document order; omitted ones count as empty."""
    text_lengths = Counter()
    for element in reversed(elements):
        text_lengths[element] += sum(
            len(child.strip()) for child in element.children if isinstance(child, str)
        )
        text_lengths[element.parent] += text_lengths[element]
    return text_lengths


def select_with_ancestors(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the `elements` that match `predicate` and all their ancestors."""
    selected = set()
    for element in reversed(elements):
        if element in selected or predicate(element):
            selected.update((element, element.parent or element))
    return selected


def select_with_descendants(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the `elements` that match `predicate` and all their descendants."""
    selected = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("html", {}, None, 0)
        self.current.block = self.current
        self.elements = [self.current]
        self.open_depths = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLICIT_CLOSE_RULES:
            close_depth, boundary_depth = (
                max(map(self._depth, tags), default=0)
                for tags in IMPLICIT_CLOSE_RULES[tag]
            )
            if close_depth > boundary_depth:
                self._close_from(close_depth)
        if tag in BLOCK_TAGS and tag != "br" and self.current.block.tag == "p":
            self._close_from(self.current.block.depth)
        if tag == "a":
            self.handle_endtag("a")

        element = Element(
            tag,
            {name: value or "" for name, value in attrs},
            self.current,
            self.current.depth + 1,
        )
        element.block = element if tag in BLOCK_TAGS else self.current.block
        self.current.children.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self.current = element
            self.open_depths[tag].append(element.depth)

    def handle_endtag(self, tag: str) -> None:
        depth = (
            max(map(self._depth, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth(tag)
        )
        if depth > (self.current.block.depth if tag in INLINE_TAGS else 0):
            self._close_from(depth)
        elif tag in ("p", "br"):
            self.handle_starttag("br", [])

    def handle_data(self, data: str) -> None:
        self.current.children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base implementation may raise an error."""
        return self.parse_bogus_comment(i, report)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self.open_depths[tag]
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while self.current.depth >= depth:
            self.open_depths[self.current.tag].pop()
            self.current = self.current.parent

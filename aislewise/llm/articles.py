"""Article extraction from pages that match their host's wrapper.

The article is the region where the host's pages have most of their variable, non-link text. The
wrapper aggregates this across pages, so even a one-line article next to long comments is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import dropwhile

from aislewise.llm.markup import collapse_lists
from aislewise.llm.wrappers import BOILERPLATE_MARKER, MIN_SUPPORT, TEXT, Pattern

# Elements that can contain a whole article, rather than being part of one.
_CONTAINERS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# A container is the main content if it has at least this fraction of its parent's variable text.
_MAIN_CONTENT_RATIO = 0.6
# That rule does not apply if sibling prose accounts for at least this fraction.
_PROSE_RATIO = 0.2
# A text slot outside paragraphs and headings is a menu if its link density exceeds this ratio.
_MENU_RATIO = 0.8
# Comments and teasers are records: repeated containers that share a field of at most this average
# length, such as a name or a date. Their text is down-weighted by `_RECORD_WEIGHT`.
_MAX_FIELD_CHARS = 50
_RECORD_WEIGHT = 0.1


@dataclass(slots=True)
class _Match:
    """A page node paired with its wrapper pattern.

    `weight` measures how much variable text it typically holds. `is_marked` is true if it is or
    contains an `<article>` or `<main>`, and `has_records` if most of its weight comes from records.
    """

    part: Pattern
    pattern: Pattern
    children: list[_Match]
    weight: float
    is_marked: bool = False
    has_records: bool = False

    def texts(self) -> Iterator[str]:
        if self.part.text:
            yield self.part.text
        for child in self.children:
            yield from child.texts()

    def headlines(self) -> Iterator[_Match]:
        if self.part.tag == "h1":
            yield self
        for child in self.children:
            yield from child.headlines()


class WrapperMismatchError(Exception):
    """Raised when a page does not match the wrapper."""


def extract_article_blocks(page: Pattern, wrapper: Pattern) -> list[str]:
    """Extract the article's text blocks, adding the nearest preceding headline if it has none."""
    region = _Matcher(page, wrapper).match(page, wrapper, "body", in_article=False)
    headline: list[_Match] = []
    while region and (main_child := _find_main_child(region)):
        for sibling in region.children:
            if sibling is main_child:
                break
            headline = [match for match in sibling.headlines() if match.weight][
                -1:
            ] or headline
        region = main_child
    if not region:
        return []
    # Drop trailing records as comments, unless the article has no other body content.
    body = list(dropwhile(lambda child: child.has_records, reversed(region.children)))[
        ::-1
    ]
    if any(child.part.tag != "h1" for child in body):
        region.children = body
    matches = [region] if any(region.headlines()) else [*headline, region]
    return [text for match in matches for text in match.texts()]


@dataclass(frozen=True)
class _Matcher:
    page: Pattern
    wrapper: Pattern

    def match(
        self, node: Pattern, pattern: Pattern, parent_tag: str, in_article: bool
    ) -> _Match | None:
        """Match `node` against `pattern`, filtering out boilerplate, template text and menus."""
        if node.token == TEXT:
            return self._match_text(node, pattern, parent_tag)
        tag, patterns = node.tag, pattern.match(node)
        if patterns is None:
            if not self.wrapper.abridged:
                raise WrapperMismatchError
            patterns = _resolve_child_patterns(pattern, node)
        pairs = zip(node.children, patterns)
        if node.token.endswith(BOILERPLATE_MARKER) and not self._wraps_article(node):
            pairs = (pair for pair in pairs if in_article and pair[0].tag == "h1")
        is_article_tag = tag in ("article", "main")
        child_matches = (
            self.match(*pair, tag, in_article or is_article_tag) for pair in pairs
        )
        children = [child for child in child_matches if child]
        if not children:
            return None
        for child in children:
            # Weights are summed over pages, so rescale a rare container or common ones outrank it.
            is_rare = child.pattern.count < MIN_SUPPORT <= pattern.count
            if (
                is_rare
                and child.part.tag in _CONTAINERS
                and 2 * child.part.chars > self.page.chars
            ):
                child.weight *= pattern.count / child.pattern.count
        weight = _total_weight(children)
        if pattern.repeated and _is_record(pattern):
            return _Match(
                node, pattern, children, weight * _RECORD_WEIGHT, has_records=True
            )
        is_marked = is_article_tag or any(child.is_marked for child in children)
        records = [child for child in children if child.has_records]
        has_records = bool(records) and 2 * _total_weight(records) > weight
        return _Match(node, pattern, children, weight, is_marked, has_records)

    def _match_text(
        self, node: Pattern, pattern: Pattern, parent_tag: str
    ) -> _Match | None:
        is_template = (
            pattern.text is not None
            and len(pattern.witnesses) >= MIN_SUPPORT
            and 2 * pattern.count >= self.wrapper.count
        )
        if is_template:
            return _Match(node, pattern, [], 0) if parent_tag == "h1" else None
        is_prose = parent_tag == "p" or parent_tag in _HEADINGS
        if pattern.link_chars > _MENU_RATIO * pattern.chars and not is_prose:
            return None
        return _Match(node, pattern, [], pattern.chars - pattern.link_chars)

    def _wraps_article(self, node: Pattern) -> bool:
        """Check whether a node flagged as boilerplate contains the article.

        Some sites wrap the whole page in a form, or in a container named after its sidebar.
        """
        if node.tag not in _CONTAINERS:
            return False
        tags = {descendant.tag for descendant in node.walk()}
        has_most_text = 2 * node.chars > self.page.chars
        return (
            "main" in tags
            or {"h1", "article"} <= tags
            or has_most_text
            and {"h1", "p"} <= tags
        )


def _resolve_child_patterns(pattern: Pattern, node: Pattern) -> list[Pattern]:
    """Resolve each child's pattern by token, then by tag wildcard, then from the child itself."""
    folded = pattern if pattern.folded else pattern.copy().fold()
    lookup = {child.token: child for child in folded.children}
    unmatched = [
        collapse_lists(child.copy())
        for child in node.children
        if child.token not in lookup
    ]
    fallback_patterns = Pattern(node.token, unmatched).fold().children
    # A wildcard matches a single element, so assign it to the largest candidate.
    for child in sorted(fallback_patterns, key=lambda child: -child.chars):
        lookup[child.token] = lookup.pop(child.wildcard, child)
    return [lookup[token] for token in node.tokens]


def _total_weight(matches: list[_Match]) -> float:
    """Sum weights once per pattern, since a pattern's weight already covers all its matches."""
    return sum({id(match.pattern): match.weight for match in matches}.values())


def _is_record(pattern: Pattern) -> bool:
    if len(pattern.children) < 2 or pattern.tag not in ("article", "div", "li"):
        return False
    if {child.tag for child in pattern.children} <= {TEXT, "ol", "ul"}:
        return False
    return any(
        child.count >= pattern.count
        and child.chars <= _MAX_FIELD_CHARS * child.count
        and (child.tag not in ("h1", "h2", "h3") or child.link_chars)
        for child in pattern.children
    )


def _find_main_child(region: _Match) -> _Match | None:
    """Return the child that contains the whole article, or None if no single child does."""
    if region.part.tag == "article":
        return None
    marked = [child for child in region.children if child.is_marked]
    candidates = marked or [
        child for child in region.children if child.part.tag in _CONTAINERS
    ]
    best = max(candidates, key=lambda child: child.weight, default=None)
    if not best or sum(child.pattern is best.pattern for child in candidates) > 1:
        return None
    total = _total_weight(region.children)
    prose = [
        c
        for c in region.children
        if c.part.tag not in _CONTAINERS and c.part.tag != "h1"
    ]
    is_dominant = (
        best.weight >= _MAIN_CONTENT_RATIO * total
        and _total_weight(prose) < _PROSE_RATIO * total
    )
    return best if marked or is_dominant else None

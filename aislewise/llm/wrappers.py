"""Wrapper induction: union-free regular expressions that describe the pages of a host.

A single page is an expression that matches only itself. Aligning it with another page generalizes
it (Crescenzi, Mecca and Merialdo, 2001): differing texts become slots, tokens with differing counts
become repeated groups, and tokens missing from one side become optional. The token streams are
balanced, so an expression is a tree and is aligned level by level. Two expressions align the same
way as two pages, so tasks can learn wrappers independently and merge the results.

Every new token grows the expression. To limit its size, containers whose names vary between pages
are merged into a wildcard for their tag. If it is still too large, its rarest parts are pruned;
these can be recovered from each page at extraction time.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

TEXT = "#text"
# Token suffix for elements whose markup indicates boilerplate rather than article content.
BOILERPLATE_MARKER = " #furniture"

# A text is part of the template once it appears unchanged with this many distinct articles.
MIN_SUPPORT = 3

# A container's name is treated as variable once it has appeared under this many rare names.
_MIN_NAMES = 16


@dataclass(slots=True)
class Pattern:
    """A wrapper tree node: an element with its allowed children, or a text node.

    The children of a `folded` pattern have distinct tokens. Adjacent `repeated` siblings form one
    group, which may occur any number of times. `text` is None for a slot. `count`, `chars` and
    `link_chars` are totals over all matches, and `witnesses` holds digests of a few articles from
    the matched pages. An `abridged` wrapper omits some tokens of the pages it was learned from.
    """

    token: str
    children: list[Pattern] = field(default_factory=list)
    text: str | None = None
    chars: int = 0
    link_chars: int = 0
    count: int = 1
    witnesses: list[int] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    folded: bool = False
    abridged: bool = False

    @property
    def tag(self) -> str:
        """The element's tag name, without the classes included in its token."""
        return self.token.partition(" ")[0]

    @property
    def wildcard(self) -> str:
        """The wildcard token that matches this element under any name."""
        return f"{self.tag} *{BOILERPLATE_MARKER if self.token.endswith(BOILERPLATE_MARKER) else ''}"

    @property
    def tokens(self) -> list[str]:
        """The children's tokens, in order."""
        return [child.token for child in self.children]

    def walk(self) -> Iterator[Pattern]:
        """Yield this pattern and its descendants in document order."""
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += reversed(pattern.children)

    def copy(self) -> Pattern:
        """Return a copy that can be aligned and folded without mutating this pattern."""
        return replace(self, children=[child.copy() for child in self.children])

    def align(self, other: Pattern) -> Pattern:
        """Generalize this pattern in place to also cover `other`, which must not be reused."""
        if self.text != other.text:
            self.text = None
        if self.text is not None and len(self.witnesses) < MIN_SUPPORT:
            self.witnesses = sorted({*self.witnesses, *other.witnesses})
        self.count += other.count
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.abridged |= other.abridged
        if self.tokens == other.tokens:
            self.folded |= other.folded
            for child, other_child in zip(self.children, other.children):
                child.align(other_child)
        else:
            self.children = _resolve_mismatches(
                self.fold().children, other.fold().children
            )
        return self

    def fold(self) -> Pattern:
        """Collapse the children from a token to its next occurrence into one repeated group."""
        if not self.folded:
            self.children, self.folded = _collapse_children(self.children), True
        return self

    def abridge(self, max_tokens: int) -> Pattern:
        """Merge variable names, then prune optional nodes, rarest first, down to `max_tokens`.

        Nodes that occur on at least half of the pages may be part of the template and are always
        kept, even above the limit. They total at most twice the tokens of an average page.
        """
        for pattern in self.walk():
            if pattern.folded:
                self.abridged |= _merge_rare_children(pattern)
        min_count = 1
        while 2 * min_count < self.count and sum(1 for _ in self.walk()) > max_tokens:
            min_count = min(2 * min_count, (self.count + 1) // 2)
            for pattern in self.walk():
                retained = [
                    c
                    for c in pattern.children
                    if not c.optional or c.count >= min_count
                ]
                self.abridged |= len(retained) < len(pattern.children)
                pattern.children = retained
        return self

    def match(self, page: Pattern) -> list[Pattern] | None:
        """Return the matching child pattern for each child of `page`, or None on a mismatch."""
        if not self.folded:
            return self.children if self.tokens == page.tokens else None
        by_token = {child.token: child for child in self.children}
        required = {child.token for child in self.children if not child.optional}
        tokens = page.tokens
        return (
            [by_token[t] for t in tokens]
            if required <= set(tokens) <= set(by_token)
            else None
        )

    def to_bytes(self) -> bytes:
        """Serialize the pattern for storage in a binary column."""
        return zlib.compress(json.dumps(self, default=_get_field_values).encode(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> Pattern:
        """Deserialize a pattern written by `to_bytes`."""

        def build_node(token: str, children: list, *rest: object) -> Pattern:
            return cls(token, [build_node(*child) for child in children], *rest)

        return build_node(*json.loads(zlib.decompress(data)))


def _get_field_values(pattern: Pattern) -> list:
    return [getattr(pattern, name) for name in pattern.__dataclass_fields__]


def _collapse_children(children: list[Pattern]) -> list[Pattern]:
    collapsed: list[Pattern] = []
    index_by_token: dict[str, int] = {}
    for child in children:
        index = index_by_token.setdefault(child.token, len(collapsed))
        if index == len(collapsed):
            collapsed.append(child)
            continue
        collapsed[index].align(child)
        if not (collapsed[index].repeated and collapsed[-1].repeated):
            for member in collapsed[index:]:
                member.repeated = True
    return collapsed


def _merge_rare_children(parent: Pattern) -> bool:
    """Merge rare children that share a tag and together occur about once per parent.

    Return whether any children were merged.
    """
    groups: dict[str, list[Pattern]] = defaultdict(list)
    for child in parent.children:
        if (
            child.optional
            and child.count < MIN_SUPPORT
            or child.token == child.wildcard
        ):
            groups[child.wildcard].append(child)
    merged_ids: set[int] = set()
    for wildcard, group in groups.items():
        is_variable = len(group) >= _MIN_NAMES or any(
            child.token == wildcard for child in group
        )
        if (
            is_variable
            and round(sum(child.count for child in group) / parent.count) == 1
        ):
            group[0].token = wildcard
            for child in group[1:]:
                group[0].align(child)
                merged_ids.add(id(child))
    parent.children = [
        child for child in parent.children if id(child) not in merged_ids
    ]
    return bool(merged_ids)


def _resolve_mismatches(left: list[Pattern], right: list[Pattern]) -> list[Pattern]:
    """Merge two folded child lists. Tokens in conflicting order form one repeated group."""
    index_by_token = {child.token: index for index, child in enumerate(left)}
    shared_tokens = {child.token for child in right} & index_by_token.keys()
    merged: list[Pattern] = []
    cursor = 0
    for child in right:
        index = index_by_token.get(child.token)
        if index is None:
            merged.append(child)
            continue
        left[index].align(child)
        for member in left[index:cursor]:
            member.repeated = True
        merged += left[cursor : index + 1]
        cursor = max(cursor, index + 1)
    merged += left[cursor:]
    for child in merged:
        child.optional |= child.token not in shared_tokens
    return merged

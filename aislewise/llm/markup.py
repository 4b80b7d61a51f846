"""Parse HTML into a balanced stream of block tokens and text, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

from aislewise.llm.wrappers import BOILERPLATE_MARKER, TEXT, Pattern

# Block-level elements, which delimit a block of text. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Form controls and embedded content, whose text is never rendered as prose.
_IGNORED_TAGS = frozenset(
    "audio button canvas label noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Layout containers, which can be distinguished from identical siblings by position.
_LAYOUT_TAGS = frozenset("div table tbody td tr".split())
# Tags, and keywords in a class, id or role, that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe toolbar".split()
)

# The text of elements nested deeper than this is flattened into the enclosing element.
MAX_DEPTH = 120
_MAX_POSITIONAL_SIBLINGS = 16

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#0*+\d{8,};?|(?<=&#)0+(?=\d)")


def parse_page(html: str) -> Pattern:
    """Parse a page into a pattern matching only that page, minus scripts, styles and comments."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def collapse_lists(page: Pattern) -> Pattern:
    """Collapse lists that are detectable from a single page, such as paragraphs and list items."""
    for pattern in reversed(list(page.walk())):
        if len(pattern.children) > 1 and _is_list(pattern.children):
            pattern.fold()
    return page


@dataclass(slots=True)
class _OpenElement:
    """An element that has not been closed yet, with the buffered text of its current block."""

    tag: str
    pattern: Pattern
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            link_chars = min(self.link_chars, len(text))
            self.pattern.children.append(Pattern(TEXT, [], text, len(text), link_chars))
        self.pieces, self.link_chars = [], 0


class _TreeBuilder:
    def __init__(self) -> None:
        self._stack = [_OpenElement("", Pattern("body"))]
        self._n_open: Counter[str] = Counter()
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        self._after_break = self._after_break and text.isspace()
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(_shorten_char_reference, text))
        self._stack[-1].pieces.append(text)
        if self._in_link:
            self._stack[-1].link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._break_line()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
        ):
            return
        elif (
            tag in _IGNORED_TAGS
            or self._n_open[tag]
            or _is_hidden_or_boilerplate(tag, attributes)
        ):
            self._push(tag, Pattern(tag))

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._stack[-1].end_block()

    def finish(self) -> Pattern:
        page = self._stack[0].pattern
        while self._stack:
            self._pop()
        return page

    def _break_line(self) -> None:
        """Treat one line break as whitespace and two consecutive breaks as the end of a block."""
        if self._after_break:
            self._stack[-1].end_block()
        self.add_text(" ")
        self._after_break = True

    def _start_block(self, tag: str, attributes: str) -> None:
        while self._stack[-1].tag == "p" or self._stack[
            -1
        ].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        parent = self._stack[-1]
        parent.end_block()
        if tag in _VOID_TAGS:
            return
        token = _build_element_token(tag, attributes)
        if (
            token
            and len(self._stack) > MAX_DEPTH
            and not token.endswith(BOILERPLATE_MARKER)
        ):
            self._push(tag, parent.pattern)
            return
        self._push(tag, pattern := Pattern(token or tag))
        if token and len(self._stack) <= MAX_DEPTH + 1:
            parent.pattern.children.append(pattern)

    def _push(self, tag: str, pattern: Pattern) -> None:
        self._stack.append(_OpenElement(tag, pattern))
        self._n_open[tag] += 1

    def _pop(self) -> str:
        element = self._stack.pop()
        element.end_block()
        self._n_open[element.tag] -= 1
        self._in_link &= element.tag not in ("p", "li", "td")
        if not self._stack or self._stack[-1].pattern is not element.pattern:
            _finalize_pattern(element.pattern)
        return element.tag


def _is_list(children: list[Pattern]) -> bool:
    """Return whether the sibling patterns form a list.

    Layout containers are distinguished by position, unless there are many of them or adjacent
    siblings have the same structure.
    """
    content_tokens = [
        child.token for child in children if child.tag not in _LAYOUT_TAGS
    ]
    return (
        len(set(content_tokens)) < len(content_tokens)
        or len(children) > _MAX_POSITIONAL_SIBLINGS
        or any(
            left.token == right.token
            and len(left.children) > 1
            and left.tokens == right.tokens
            for left, right in pairwise(children)
        )
    )


def _finalize_pattern(pattern: Pattern) -> None:
    """Drop empty children, sum character counts and label a bare div with its first child's tag."""
    pattern.children = [child for child in pattern.children if child.chars]
    for child in pattern.children:
        pattern.chars += child.chars
        pattern.link_chars += child.link_chars
    if pattern.token == "div" and pattern.children:
        pattern.token += f" >{pattern.children[0].tag}"


def _build_element_token(tag: str, attributes: str) -> str | None:
    """Build a token from the tag and its class or id names, minus digits. Return None if hidden."""
    if not attributes:
        return tag + BOILERPLATE_MARKER if tag in _BOILERPLATE_TAGS else tag
    parsed_attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in parsed_attrs or _HIDING_STYLE.search(
        parsed_attrs.get("style", "").lower()
    ):
        return None
    classes, id_words, roles = (
        _names(parsed_attrs.get(name, "")) for name in ("class", "id", "role")
    )
    has_boilerplate_keyword = tag != "main" and not _BOILERPLATE_KEYWORDS.isdisjoint(
        classes + id_words + roles
    )
    name = "main" if "main" in roles else tag
    token = " ".join([name, *(classes or id_words)])
    return (
        token + BOILERPLATE_MARKER
        if has_boilerplate_keyword or tag in _BOILERPLATE_TAGS
        else token
    )


def _names(value: str) -> list[str]:
    return [
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _STATE_CLASS.sub("", value))
    ]


def _is_hidden_or_boilerplate(tag: str, attributes: str) -> bool:
    """Return whether an inline element is hidden or its attributes mark it as boilerplate."""
    return bool(attributes) and (
        _build_element_token(tag, attributes) or BOILERPLATE_MARKER
    ).endswith(BOILERPLATE_MARKER)


def _shorten_char_reference(match: re.Match) -> str:
    """Replace an overlong numeric character reference, or strip a reference's leading zeros.

    Python rejects integers with thousands of digits, and no code point needs more than seven.
    """
    return "\N{REPLACEMENT CHARACTER}" if match[0].startswith("&") else ""

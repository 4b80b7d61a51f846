"""Text cleaning in DuckDB SQL. Each function takes a SQL expression and returns a new one."""

from __future__ import annotations

from aislewise.functions.text import REPLACEMENT_CAP, ascii_spellings

_SPACE = r"\x09-\x0d\x1c-\x20"


def _literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def _replace(text: str, pattern: str, replacement: str, cap: int | None) -> str:
    if cap is None:
        return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"
    head = f"regexp_extract(whole, '(?s)^(?:.*?{pattern}){{0,{cap}}}')"
    joined = f"{_replace('head', pattern, replacement, None)} || substr(whole, length(head) + 1)"
    return _let("whole", text, _let("head", head, joined))


def flatten_newlines(text: str, cap: int | None = REPLACEMENT_CAP) -> str:
    """Replace newlines with spaces."""
    return _replace(text, r"\n", " ", cap)


def fold_to_ascii(text: str) -> str:
    """Transliterate text to ASCII, dropping characters that have no ASCII equivalent."""
    characters = _literal("".join(ascii_spellings()))
    replacements = (
        f"string_split({_literal(chr(9).join(ascii_spellings().values()))}, chr(9))"
    )
    ascii_form = (
        f"if(unicode(c) < 128, c, coalesce({replacements}[instr({characters}, c)], ''))"
    )
    transliterated = (
        f"list_transform(regexp_extract_all({text}, '(?s).'), lambda c: {ascii_form})"
    )
    return f"array_to_string(list_append({transliterated}, ''), '')"


def strip_punctuation(text: str, cap: int | None = REPLACEMENT_CAP) -> str:
    """Remove characters other than word characters and whitespace."""
    return _replace(text, rf"[^\w{_SPACE}]", "", cap)


def drop_short_tokens(text: str, cap: int | None = REPLACEMENT_CAP) -> str:
    """Remove standalone numbers and single lowercase letters."""
    return _replace(text, r"\b(?:[0-9]+|[a-z])\b *", "", cap)


def strip_digits(text: str) -> str:
    """Remove all digits."""
    return _replace(text, "[0-9]", "", None)


def strip_edges(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return _replace(text, f"^[{_SPACE}]+|[{_SPACE}]+$", "", None)


def clean_text_sql(text: str, cap: int | None = REPLACEMENT_CAP) -> str:
    """Apply all cleaning steps in order; null becomes ''."""
    text = fold_to_ascii(flatten_newlines(f"coalesce({text}, '')", cap))
    text = strip_digits(drop_short_tokens(strip_punctuation(text, cap), cap))
    return strip_edges(f"lower({text})")


def words(cleaned_text: str) -> str:
    """Tokenize cleaned text into a list of words."""
    return f"regexp_extract_all({cleaned_text}, '[^{_SPACE}]+')"


def pieces(word: str) -> str:
    """List the distinct character n-grams of a word."""
    ngrams = "list_transform(range(1, length(w) - n + 2), lambda i: substr(w, i, n))"
    body = f"list_distinct(flatten(list_transform([3, 4, 5, 6], lambda n: {ngrams})))"
    return _let("w", f"'<' || {word} || '>'", body)


def with_search_term(searches_sql: str) -> str:
    """Build a subquery that adds `term`: the normalized `search_text`, or null if that is empty."""
    term = f"nullif(array_to_string({words(clean_text_sql('search_text'))}, ' '), '')"
    return f"(SELECT *, {term} AS term FROM ({searches_sql}))"

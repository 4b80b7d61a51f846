"""Normalization and tokenization of product names and searches, as native Spark expressions."""

from __future__ import annotations

import json
import string
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum replacements per name, applied separately to newlines, punctuation and short tokens. The
# saved word models were trained on text cleaned with this cap, so search queries must use it too.
REPLACEMENT_CAP = 32

# Word delimiters in cleaned text.
WHITESPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f "

# ASCII transliterations for Latin letters that have no Unicode decomposition.
LETTER_TRANSLITERATIONS = {
    "ß": "ss",
    "ẞ": "SS",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "đ": "d",
    "Đ": "D",
}

# Lengths of the character n-grams (subwords) used to compare words.
SUBWORD_LENGTHS = range(3, 7)


def _build_char_class(characters: Iterable[str]) -> str:
    """Build a flat regex character class, which Java matches much faster than nested classes."""
    return (
        "["
        + "".join(f"\\x{ord(character):02x}" for character in sorted(characters))
        + "]"
    )


_ASCII = {chr(code) for code in range(128)}
_WORD = _build_char_class(_ASCII - set(WHITESPACE)) + "+"
_PUNCTUATION = _build_char_class(
    _ASCII - set(string.ascii_letters + string.digits + "_" + WHITESPACE)
)
_SHORT_TOKEN = r"\b(?:[0-9]+|[a-z])\b *"


@cache
def ascii_spellings() -> dict[str, str]:
    """Map non-ASCII characters to their ASCII transliterations using NFKD decomposition."""
    letter_table = str.maketrans(LETTER_TRANSLITERATIONS)
    # Beyond the first two Unicode planes only ideographs decompose, and never into ASCII.
    decomposable = filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000)))
    transliterations = dict(LETTER_TRANSLITERATIONS)
    for character in decomposable:
        decomposed = unicodedata.normalize("NFKD", character).translate(letter_table)
        if ascii_form := decomposed.encode("ascii", "ignore").decode():
            transliterations[character] = ascii_form
    return transliterations


def _replace(text: Column, pattern: str, replacement: str, cap: int | None) -> Column:
    """Replace the first `cap` matches (all if `cap` is None), leaving the rest unchanged."""
    if cap is None:
        return F.regexp_replace(text, pattern, replacement)
    return F.array_join(F.split(text, pattern, cap + 1), replacement)


def flatten_newlines(text: Column, cap: int | None = REPLACEMENT_CAP) -> Column:
    """Replace newlines with spaces."""
    return _replace(text, "\n", " ", cap)


def fold_to_ascii(text: Column) -> Column:
    """Strip accents, expand ligatures and compatibility forms, and drop other non-ASCII characters.

    Spark has no Unicode normalization, but the ASCII part of a decomposition does not depend on
    adjacent characters, so a per-character lookup table gives the same result inside the JVM.
    """
    single_char = {
        key: value for key, value in ascii_spellings().items() if len(value) == 1
    }
    multi_char = {
        key: value for key, value in ascii_spellings().items() if len(value) > 1
    }
    multi_char_map = F.from_json(F.lit(json.dumps(multi_char)), "map<string, string>")

    def transliterate(run: Column) -> Column:
        return F.when(F.ascii(run) < 128, run).otherwise(
            F.try_element_at(multi_char_map, run)
        )

    unaccented = F.translate(text, "".join(single_char), "".join(single_char.values()))
    runs = F.regexp_extract_all(unaccented, F.lit(r"(?s)\p{ASCII}+|."), 0)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(
        F.array_join(F.transform(runs, transliterate), "")
    )


def strip_punctuation(text: Column, cap: int | None = REPLACEMENT_CAP) -> Column:
    """Remove ASCII characters other than letters, digits, underscores and whitespace."""
    return _replace(text, _PUNCTUATION, "", cap)


def drop_short_tokens(text: Column, cap: int | None = REPLACEMENT_CAP) -> Column:
    """Remove standalone numbers and single lowercase letters, along with their trailing spaces."""
    return _replace(text, _SHORT_TOKEN, "", cap)


def strip_digits(text: Column) -> Column:
    """Remove all digits."""
    return F.regexp_replace(text, "[0-9]+", "")


def strip_edges(text: Column) -> Column:
    """Trim leading and trailing `WHITESPACE` characters."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_text(text: Column, cap: int | None = REPLACEMENT_CAP) -> Column:
    """Remove accents, punctuation, numbers and single letters, then lowercase; null becomes ''.

    Lowercasing runs after token removal, so 'Vitamina C' keeps its 'C' but 'x 6' loses its 'x'.
    """
    filled = F.coalesce(text, F.lit(""))
    ascii_text = fold_to_ascii(filled)

    def apply_replacements(limit: int | None) -> Column:
        unpunctuated = strip_punctuation(flatten_newlines(ascii_text, limit), limit)
        return drop_short_tokens(unpunctuated, limit)

    cleaned = apply_replacements(None)
    if cap is not None:
        # Most searches are too short to reach the cap, and uncapped replacement is twice as fast.
        cleaned = F.when(F.octet_length(filled) < cap, cleaned).otherwise(
            apply_replacements(cap)
        )
    return strip_edges(F.lower(strip_digits(cleaned)))


def split_words(cleaned_text: Column | str) -> Column:
    """Tokenize cleaned text into words, preserving order."""
    return F.regexp_extract_all(cleaned_text, F.lit(_WORD), 0)


def term_of(search_text: Column) -> Column:
    """Normalize a search query to its cleaned words joined by single spaces; '' if none remain."""
    return F.array_join(split_words(clean_text(search_text)), " ")


def pieces_of(word: Column) -> Column:
    """Return the distinct character n-grams of '<word>' with lengths in `SUBWORD_LENGTHS`."""
    padded = F.concat(F.lit("<"), word, F.lit(">"))
    ngrams = [
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
        for n in SUBWORD_LENGTHS
    ]
    return F.array_distinct(F.concat(*ngrams))


def word_ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams as space-separated strings."""
    start_words = F.slice(words, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))
    return F.transform(
        start_words, lambda _, i: F.array_join(F.slice(words, i + 1, n), " ")
    )

"""Transliteration of any script to ASCII, so that normalization doesn't drop whole words.

Text is split into *graphemes*: single characters or short sequences read as a unit, such as a
consonant and its vowel sign. Spark collects the distinct graphemes, ICU's Unicode transforms
romanize each one once, and Spark applies the resulting lookup table. Pictographs and symbols are
replaced by their Unicode names, so a pizza emoji still matches 'pizza', and flags by country names.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.text import ascii_spellings

# Symbols that annotate a name but aren't part of it (e.g. trademark), and the kana long vowel mark.
IGNORED_SYMBOLS = frozenset("©®™℠°ー")

# Unicode categories for currency symbols and other symbols, including emoji.
NAMED_CATEGORIES = ("Sc", "So")

_REGIONAL_INDICATORS = range(0x1F1E6, 0x1F200)
_INDIC_BLOCKS = [
    f"[{chr(start)}-{chr(start + 0x7F)}]" for start in range(0x0900, 0x0E00, 0x80)
]

# Character sequences transliterated as a unit. Including single characters, these patterns match
# fewer than two million graphemes, which bounds the lookup table size for any input.
_GRAPHEME_PATTERNS = (
    # A kana with an optional gemination mark (sokuon), voicing mark and small kana.
    "[っッ]?[ぁ-ゖァ-ヺ][゙゚]?[ぁぃぅぇぉゃゅょァィゥェォャュョ]?",
    # An Indic letter with its vowel sign or other combining marks.
    *(rf"[{block}&&\p{{L}}][{block}&&\p{{M}}]{{1,2}}" for block in _INDIC_BLOCKS),
    # Greek digraphs.
    "[αεηοΑΕΗΟ][υύΥΎ]|[γΓ][γκξχΓΚΞΧ]",
    # A Hangul syllable decomposed into jamo.
    "[ᄀ-ᄒ][ᅡ-ᅵ][ᆨ-ᇂ]?",
    # A Thai leading vowel and its consonant.
    "[เ-ไ][ก-ฮ]",
    # A flag emoji (two regional indicators).
    f"[{chr(_REGIONAL_INDICATORS[0])}-{chr(_REGIONAL_INDICATORS[-1])}]{{2}}",
    r"\P{ASCII}",
)
_GRAPHEME_REGEX = "|".join(_GRAPHEME_PATTERNS)

# Spark map lookups are linear scans, so the table is hash-bucketed into maps of about this size.
_GRAPHEMES_PER_MAP = 8


def collect_non_ascii_graphemes(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct non-ASCII graphemes in a column as a sorted list."""
    matches = F.array_distinct(F.regexp_extract_all(column, F.lit(_GRAPHEME_REGEX), 0))
    graphemes = df.filter(~_is_ascii(F.col(column))).select(
        F.explode(matches).alias("cluster")
    )
    return sorted(row.cluster for row in graphemes.distinct().collect())


def build_transliteration_table(
    spark: SparkSession, graphemes: Sequence[str]
) -> dict[str, str]:
    """Map each grapheme to its ASCII transliteration."""
    icu = spark._jvm.com.ibm.icu

    def expand_flag(grapheme: str) -> str:
        if len(grapheme) < 2 or ord(grapheme[0]) not in _REGIONAL_INDICATORS:
            return grapheme
        country_code = "".join(
            chr(ord("A") + _REGIONAL_INDICATORS.index(ord(char))) for char in grapheme
        )
        return f" {icu.util.ULocale('und', country_code).getDisplayCountry(icu.util.ULocale.ENGLISH)} "

    transliterator = icu.text.Transliterator.getInstance("NFC; Any-Latin; Latin-ASCII")
    romanized = transliterator.transliterate(
        "".join(f"{expand_flag(grapheme)}\n" for grapheme in graphemes)
    )
    pairs = zip(graphemes, romanized.split("\n")[:-1], strict=True)
    return {
        grapheme: _transliterate_grapheme(grapheme, latin) for grapheme, latin in pairs
    }


def transliterate(text: Column, table: Mapping[str, str]) -> Column:
    """Replace each non-ASCII grapheme in `text` with its transliteration from `table`."""
    buckets = [{} for _ in range(len(table) // _GRAPHEMES_PER_MAP + 1)]
    for grapheme, replacement in table.items():
        buckets[zlib.crc32(grapheme.encode()) % len(buckets)][grapheme] = replacement
    lookup = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, string>>")

    def replace_token(token: Column) -> Column:
        bucket = lookup[(F.crc32(token) % len(buckets)).cast("int")]
        return F.when(F.ascii(token) < 128, token).otherwise(bucket[token])

    tokens = F.regexp_extract_all(text, F.lit(rf"\p{{ASCII}}+|{_GRAPHEME_REGEX}"), 0)
    return F.when(_is_ascii(text), text).otherwise(
        F.array_join(F.transform(tokens, replace_token), "")
    )


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def _transliterate_grapheme(grapheme: str, latin: str) -> str:
    if grapheme in IGNORED_SYMBOLS:
        return ""
    if grapheme in ascii_spellings():
        return ascii_spellings()[grapheme]
    name = unicodedata.name(grapheme[0], "")
    if len(grapheme) == 1 and unicodedata.category(grapheme) in NAMED_CATEGORIES:
        return f" {name.lower()} "
    # ICU prefixes a standalone small kana with a tilde.
    ascii_text = latin.encode("ascii", "ignore").decode().replace("~", "")
    # Pad CJK ideographs: they are written without spaces, but each represents a word or syllable.
    return f" {ascii_text} " if name.startswith("CJK") else ascii_text

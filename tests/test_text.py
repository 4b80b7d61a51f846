"""Tests for text cleaning against known examples and a pure-Python reference implementation."""

import re
import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewise.functions import text
from tests.support import read_table

TRANSLITERATION_TABLE = str.maketrans(
    dict(zip("ßẞæÆœŒøØłŁđĐ", "ss SS ae AE oe OE o O l L d D".split(), strict=True))
)

# Synthetic product names, some deliberately malformed.
CLEANING_EXAMPLES = {
    "Aceite de Oliva 500 ml": "aceite de oliva ml",
    "Lima-Cola Light 1.5L": "limacola light l",
    "Piña y Limón x 6": "pina limon",
    "Piña-Limón x 6": "pinalimon",
    "Vitamina C": "vitamina c",
    "vitamina c": "vitamina",
    "Azúcar 500g": "azucar g",
    "Pan & Queso": "pan  queso",
    "Té\nVerde": "te verde",
    "pack_12 Pingüino": "pack_ pinguino",
    "\t7ZIP\x1f": "zip",
    "Æble ﬁno ＰＡＣＫ™": "aeble fino packtm",
    "té 抹茶 молоко 🍕": "te",
    "123": "",
    None: "",
    "!" * 34 + "ab": "!!ab",
    "ab\n" * 34: "ab " * 32 + "ab\nab",
    "a " * 34: "a a",
}


def fold(value):
    decomposed = unicodedata.normalize("NFKD", value)
    return (
        decomposed.translate(TRANSLITERATION_TABLE).encode("ascii", "ignore").decode()
    )


def reference_clean(value, cap):
    """Apply the cleaning rules token by token, tracking each capped rule's replacement limit."""
    remaining = dict.fromkeys(
        ["line feed", "punctuation", "short token"], cap or sys.maxsize
    )

    def consume_quota(rule):
        remaining[rule] -= 1
        return remaining[rule] >= 0

    value = fold(
        "".join(
            " " if c == "\n" and consume_quota("line feed") else c for c in value or ""
        )
    )
    value = "".join(
        c
        for c in value
        if c.isalnum() or c.isspace() or c == "_" or not consume_quota("punctuation")
    )
    parts = []
    for token, spaces, rest in re.findall(r"(\w*)( *)(\W*)", value):
        is_short = token.isdigit() or (len(token) == 1 and token.islower())
        parts.append(
            rest if is_short and consume_quota("short token") else token + spaces + rest
        )
    return "".join(c for c in "".join(parts) if not c.isdigit()).lower().strip()


def apply(spark, transform, values):
    df = spark.createDataFrame(list(enumerate(values)), "at long, value string")
    return [
        row[1] for row in sorted(df.select("at", transform(F.col("value"))).collect())
    ]


def test_clean_text_matches_examples(spark):
    assert apply(spark, text.clean_text, CLEANING_EXAMPLES) == list(
        CLEANING_EXAMPLES.values()
    )


def test_ascii_folding_matches_reference_for_all_characters(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    chunks = ["".join(characters[i : i + 500]) for i in range(0, len(characters), 500)]
    assert apply(spark, text.fold_to_ascii, chunks) == list(map(fold, chunks))


def test_folded_separator_count_never_exceeds_input_byte_length():
    """This invariant guarantees that a text with fewer bytes than the cap cannot reach it."""
    for character, replacement in text.ascii_spellings().items():
        assert len(re.findall(r"\W", replacement)) <= len(character.encode())


@pytest.mark.parametrize("cap", [2, 32, None])
@settings(max_examples=5, deadline=None, database=None)
@given(
    values=st.lists(
        st.text("aZ_09 \n\t\x1c\x00!-ñé́\xa0½ǿ™抹", max_size=150), min_size=30
    )
)
def test_clean_text_matches_reference(spark, cap, values):
    cleaned = apply(spark, lambda value: text.clean_text(value, cap), values)
    assert cleaned == [reference_clean(value, cap) for value in values]


@pytest.mark.parametrize("cap", [32, None])
def test_realistic_names_are_cleaned_without_truncation(spark, large_dir, cap):
    names = read_table(large_dir, "products")["product_name"].unique().to_pylist()
    cleaned = apply(spark, lambda value: text.clean_text(value, cap), names)
    assert cleaned == [reference_clean(name, cap) for name in names]
    assert max(map(len, cleaned)) > 2000


def test_spelling_variants_normalize_to_same_term(spark):
    spellings = ["Azúcar", " azucar?", "AZUCAR 500", "pan &\tqueso", "?", None]
    assert apply(spark, text.term_of, spellings) == ["azucar"] * 3 + [
        "pan queso",
        "",
        "",
    ]


def test_character_ngrams_are_distinct_and_include_boundary_markers(spark):
    short_ngrams, repeated_ngrams = apply(spark, text.pieces_of, ["y", "aaaaa"])
    assert short_ngrams == ["<y>"]
    assert sorted(repeated_ngrams) == sorted(
        "<aa aaa aa> <aaa aaaa aaa> <aaaa aaaaa aaaa> <aaaaa aaaaa>".split()
    )

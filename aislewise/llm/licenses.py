"""License detection using n-gram matching and diagonal voting.

Each document's word n-grams are hashed and joined to the template n-grams. A match at word `i` of
the text and word `j` of a template votes for the diagonal `i - j`. A verbatim copy puts all its
votes on one diagonal, while each insertion or deletion shifts the remaining votes to an adjacent
one, so nearby diagonals are merged into a span. A span is accepted if its matches, verified word
for word and chained in template order, cover enough of both the span and the template. Only
matches are shuffled, never the document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.columns import (
    nested_literal,
    document_key,
    index_range,
    extract_words,
)
from aislewise.llm.license_templates import KEY_PHRASES, NOTICES, LicenseTemplate

# A word is a run of characters other than ASCII controls, spaces, punctuation and uppercase.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Bounds the broadcast table of template n-grams, which has about one row per word.
MAX_TEMPLATE_WORDS = 200_000

_NGRAMS_SCHEMA = (
    "array<struct<template: int, label: string, length: int, drift: int, needed: double, "
    "offset: int, gram: array<string>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = KEY_PHRASES + NOTICES,
    gram_words: int = 3,
    max_drift: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan (`doc_id`, `text`) rows for licenses and return (`doc_id`, `n_words`, `spans`).

    Each span has `first_word` and `last_word` (zero-based), `template` (an index into `templates`),
    `label` and `score`: the number of matched words divided by the span or template length,
    whichever is greater. Spans are sorted by those fields and may overlap. Matching ignores ASCII
    case and punctuation. Non-exact templates must reach `min_score` and tolerate up to `max_drift`
    inserted or deleted words per gap.

    Null and empty texts have no words or spans, and texts are never truncated. Rows are
    deduplicated by id and text, null ids are preserved, and other columns are ignored. Empty input
    yields empty output.
    """
    ngrams = _build_template_ngrams(templates, gram_words, max_drift, min_score)
    spans = _verified(
        _merge_diagonals(
            _collect_diagonal_votes(_find_ngram_matches(documents, ngrams))
        )
    )
    return (
        spans.groupBy("key", "n_words")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .select("key.doc_id", F.col("n_words").cast("long"), "spans")
    )


def _build_template_ngrams(
    templates: Sequence[LicenseTemplate],
    gram_words: int,
    max_drift: int,
    min_score: float,
) -> list[dict]:
    """Build one row per template n-gram. A template under n words yields one shorter n-gram."""
    to_lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    ngrams = []
    for template_index, template in enumerate(templates):
        words = re.findall(_WORD_PATTERN, template.text.translate(to_lower))
        if not words:
            raise ValueError(f"a template of {template.label} has no words")
        width = min(gram_words, len(words))
        metadata = {
            "template": template_index,
            "label": template.label,
            "length": len(words),
            "drift": 0 if template.exact else min(max_drift, len(words) // 2),
            "needed": 1.0 if template.exact else min_score,
        }
        offsets = range(len(words) - width + 1)
        ngrams += [
            metadata | {"offset": i, "gram": words[i : i + width]} for i in offsets
        ]
    if not 0 < len(ngrams) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    return ngrams


def _find_ngram_matches(documents: DataFrame, ngrams: list[dict]) -> DataFrame:
    """Return the document n-grams that also occur in a template.

    Each document's first position is always kept, so unmatched documents remain in the output.
    """
    template_ngrams = documents.sparkSession.range(0, 1, 1, 1).select(
        F.inline(nested_literal(ngrams, _NGRAMS_SCHEMA))
    )
    widths = sorted({len(row["gram"]) for row in ngrams})
    lower_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words, position = F.col("words"), F.col("at")
    hashes = [
        F.xxhash64(*(F.get(words, position + i) for i in range(width)))
        for width in widths
    ]
    document_ngrams = (
        documents.select(
            document_key().alias("key"),
            extract_words(lower_text, _WORD_PATTERN).alias("words"),
        )
        .withColumn("at", F.explode_outer(index_range(F.size(words))))
        .withColumn("hash", F.explode(F.array(*hashes)))
    )
    words_match = F.slice(words, position + 1, F.size("gram")) == F.col("gram")
    return (
        document_ngrams.join(
            F.broadcast(template_ngrams),
            (F.col("hash") == F.xxhash64("gram")) & words_match,
            "left",
        )
        .filter(F.col("template").isNotNull() | position.isNull() | (position == 0))
        .withColumns({"n_words": F.size(words), "width": F.size("gram")})
    )


_TEMPLATE_MATCH_KEY = (
    "key",
    "n_words",
    "template",
    "label",
    "length",
    "width",
    "drift",
    "needed",
)


def _collect_diagonal_votes(matches: DataFrame) -> DataFrame:
    diagonal = (F.col("at") - F.col("offset")).alias("diagonal")
    return matches.groupBy(*_TEMPLATE_MATCH_KEY, diagonal).agg(
        F.collect_set(F.struct("at", "offset")).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("template", "diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "drift"
    )
    return (
        diagonals.withColumn("apart", starts_new_band)
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy(*_TEMPLATE_MATCH_KEY, "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verified(bands: DataFrame) -> DataFrame:
    """Add a `span` column, which is null for bands scoring below the template's threshold."""
    width = F.col("width")
    first_vote = F.get("votes", 0)

    def build_chain_state(vote: Column, n_matched: Column) -> Column:
        return F.struct(
            vote.at.alias("at"), vote.offset.alias("offset"), n_matched.alias("matched")
        )

    def extend_chain(chain: Column, vote: Column) -> Column:
        n_added = F.least(vote.at - chain.at, vote.offset - chain.offset, width)
        return F.when(
            n_added > 0, build_chain_state(vote, chain.matched + n_added)
        ).otherwise(chain)

    chained = bands.withColumn(
        "chain",
        F.aggregate("votes", build_chain_state(first_vote, width), extend_chain),
    )
    last_word = F.col("chain.at") + width - 1
    score = F.try_divide(
        "chain.matched", F.greatest("length", last_word - first_vote.at + 1)
    )
    span = F.struct(
        first_vote.at.cast("long").alias("first_word"),
        last_word.cast("long").alias("last_word"),
        "template",
        "label",
        score.alias("score"),
    )
    return chained.withColumn("span", F.when(score >= F.col("needed"), span))

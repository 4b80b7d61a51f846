"""Exact edit-distance join, using blocking keys that similar words are guaranteed to share.

Two words within `k` edits become equal after deleting at most `k` characters from each, so short
words are keyed by their deletion variants. The variant count grows as O(length^k), so long words
are split into `k + 1` segments instead: `k` edits leave at least one segment intact and shift it by
at most `k` positions (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.rows import repartition_evenly

MAX_EDIT_DISTANCE = 2

# Dictionary words up to this length are keyed by deletion variants, longer ones by segments.
MAX_SHORT_WORD_LENGTH = 20

_N_SEGMENTS = MAX_EDIT_DISTANCE + 1


def find_closest_words(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the closest dictionary word for each `word`, if one is within `MAX_EDIT_DISTANCE`.

    `dictionary` has `word` and `n_occurrences` columns. Ties are broken by highest frequency, then
    lexicographic order.
    """
    probes = repartition_evenly(words).select(
        "word", F.explode(_probe_keys(F.col("word"))).alias("key")
    )
    index = repartition_evenly(dictionary).select(
        F.col("word").alias("suggestion"),
        "n_occurrences",
        F.explode(_index_keys(F.col("word"))).alias("key"),
    )
    sort_key = F.struct(
        "n_edits", (-F.col("n_occurrences")).alias("rarity"), "suggestion"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return (
        probes.join(index.hint("shuffle_merge"), "key")
        .withColumn("n_edits", F.levenshtein("word", "suggestion", MAX_EDIT_DISTANCE))
        .filter(F.col("n_edits") >= 0)
        .groupBy("word")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "word",
            "best.suggestion",
            "best.n_edits",
            (-F.col("best.rarity")).alias("n_occurrences"),
        )
    )


def _index_keys(word: Column) -> Column:
    length = F.length(word)
    segment_keys = F.array(
        *(_segment_key(word, length, n, F.lit(0)) for n in range(_N_SEGMENTS))
    )
    return F.when(length <= MAX_SHORT_WORD_LENGTH, _deletion_keys(word)).otherwise(
        segment_keys
    )


def _probe_keys(word: Column) -> Column:
    """Return join keys covering every short or long dictionary word that could match `word`."""
    length = F.length(word)
    shifts = F.sequence(F.lit(-MAX_EDIT_DISTANCE), F.lit(MAX_EDIT_DISTANCE))

    def segment_keys(candidate_length: Column) -> Column:
        def keys_for_shift(shift: Column) -> Column:
            keys = (
                _segment_key(word, candidate_length, n, shift)
                for n in range(_N_SEGMENTS)
            )
            return F.array(*keys)

        return F.flatten(F.transform(shifts, keys_for_shift))

    candidate_lengths = F.sequence(
        length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE
    )
    long_lengths = F.filter(candidate_lengths, lambda n: n > MAX_SHORT_WORD_LENGTH)
    long_word_keys = F.array_distinct(
        F.flatten(F.transform(long_lengths, segment_keys))
    )
    can_match_short_words = length <= MAX_SHORT_WORD_LENGTH + MAX_EDIT_DISTANCE
    all_keys = F.concat(_deletion_keys(word), long_word_keys)
    return F.when(can_match_short_words, all_keys).otherwise(long_word_keys)


def _deletion_keys(word: Column) -> Column:
    """Hash every variant of `word` with up to `MAX_EDIT_DISTANCE` characters deleted."""

    def hash_variants(text: Column, start: Column, edits_left: int) -> Column:
        current_key = F.array(F.xxhash64(text))
        if not edits_left:
            return current_key
        # Deleting from left to right visits each combination of positions exactly once.
        positions = F.when(start <= F.length(text), F.sequence(start, F.length(text)))
        variant_keys = F.transform(
            positions,
            lambda pos: hash_variants(
                F.overlay(text, F.lit(""), pos, 1), pos, edits_left - 1
            ),
        )
        return F.concat(current_key, F.coalesce(F.flatten(variant_keys), F.array()))

    return F.array_distinct(hash_variants(word, F.lit(1), MAX_EDIT_DISTANCE))


def _segment_key(
    word: Column, length: Column, segment_index: int, shift: Column
) -> Column:
    """Hash a segment of `word`, using the boundaries for a word of `length` offset by `shift`."""
    start, end = (
        (length * n / _N_SEGMENTS).cast("int")
        for n in (segment_index, segment_index + 1)
    )
    return F.xxhash64(
        length, F.lit(segment_index), F.substr(word, start + shift + 1, end - start)
    )

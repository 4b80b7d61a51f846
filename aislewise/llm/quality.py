"""Quality filtering based on how far a document deviates from its language profile.

Each text is summarized by two histograms: one over character classes, and one over the language's
most common words. Both are compared with the language profile using Jensen-Shannon distance.
Menus, all-caps text, symbol noise and keyword lists have high distances; prose has low ones.
All metrics are column expressions, so evaluating documents requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.columns import (
    WORD_PATTERN,
    nested_literal,
    let,
    null_to_empty,
    index_range,
    unwrap_rows,
    with_column_once,
    extract_words,
    wrap_rows,
)
from aislewise.llm.tables import collect_at_most
from aislewise.sources.scratch import Workspace

# The character histogram has buckets for whitespace, these classes, and symbols (everything else).
_LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_UPPERCASE_LETTERS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_NEUTRAL_PUNCTUATION = r".,;:'\"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}…、。，"
_EMPHATIC_PUNCTUATION = r"!?¡¿！？"

_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Stop words, which occur in prose on any topic, are short.
MAX_COMMON_WORD_CHARS = 6

# Class shares are quantized to this many steps to bound the median's aggregation state.
_SHARE_QUANTIZATION_STEPS = 1000

# Profiles are embedded in the query plan as literals, one per language.
MAX_LANGUAGES = 2_000

_PROFILES_SCHEMA = (
    "array<struct<lang: string, class_shares: array<double>, "
    "words: array<string>, word_shares: array<double>>>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's typical distributions of character classes and common words."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class DistanceTolerance:
    """The maximum allowed distance between a histogram and its language profile.

    The check is skipped below `min_count` observations. Otherwise, the squared distance may exceed
    `distance` squared by `noise` / observations, which matches how sampling error decays.
    """

    distance: float
    noise: float
    min_count: int

    def allows(self, distance: Column, count: Column) -> Column:
        """Return whether a histogram of `count` observations passes. A null distance always passes."""
        threshold = F.sqrt(self.distance**2 + self.noise / F.greatest(count, F.lit(1)))
        return (count < self.min_count) | F.coalesce(distance <= threshold, F.lit(True))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    characters: DistanceTolerance = DistanceTolerance(
        distance=0.15, noise=30.0, min_count=100
    )
    words: DistanceTolerance = DistanceTolerance(distance=0.18, noise=5.0, min_count=30)


def learn_language_profiles(
    documents: DataFrame, n_common_words: int = 20
) -> list[LanguageProfile]:
    """Learn one profile per `lang` value, including null, from all texts with at least one word.

    Class shares are medians over documents, so they are robust to junk unless it is the majority.
    Common words are the most frequent short words of lowercase or caseless letters, with ties
    broken by code point. Empty input produces no profiles.
    """
    texts = documents.filter(F.col("text").rlike(WORD_PATTERN)).select(
        F.col("lang").cast("string"), "text"
    )
    medians = collect_at_most(_median_class_shares(texts), MAX_LANGUAGES, "languages")
    with Workspace("references") as workspace:
        word_counts = workspace.keep(_count_word_frequencies(texts))
        totals = dict(word_counts.groupBy("lang").agg(F.sum("count")).collect())
        common_words = dict(_find_common_words(word_counts, n_common_words).collect())
    return [
        LanguageProfile(
            lang,
            [share / (sum(shares) or 1) for share in shares],
            [entry.word for entry in common_words.get(lang, [])],
            [entry["count"] / totals[lang] for entry in common_words.get(lang, [])],
        )
        for lang, shares in sorted(
            medians, key=lambda row: (row.lang is None, row.lang)
        )
    ]


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag to (`text`, `lang`) rows, overwriting same-named columns.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and `#*$%&|<>` symbols.
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a word n-gram that occurs more than once.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `char_distance`, `word_distance`: distance to the profile of the row's language, or to the
      nearest profile if that language has none. Null if the text has no words or there are no
      profiles.

    `profiles` are learned from `documents` if not provided. A null text is treated as empty and fails.
    Values equal to a threshold pass. Rows are evaluated independently, never truncated or deduplicated.
    """
    evaluated = _apply_quality_rules(documents, profiles, rules)
    metric_names = evaluated.schema["measured"].dataType.names
    metrics = {name: F.col("measured")[name] for name in metric_names}
    return unwrap_rows(
        evaluated, **metrics, base_failed=F.col("base_failed"), kept=F.col("kept")
    )


def drop_low_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    return unwrap_rows(_apply_quality_rules(documents, profiles, rules).filter("kept"))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance (0 to 1) between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _apply_quality_rules(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile] | None,
    rules: QualityRules,
) -> DataFrame:
    if profiles is None:
        profiles = learn_language_profiles(documents)
    text = null_to_empty("row.text")
    lang = F.col("row.lang")
    metrics_expr = let(
        F.struct(
            extract_words(text).alias("words"), _extract_rare_chars(text).alias("rare")
        ),
        lambda parts: _compute_metrics(
            text, parts.words, parts.rare, lang, profiles, rules
        ),
    )
    metrics = F.col("measured")
    too_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | too_repetitive
    passes_char_check = rules.characters.allows(
        metrics.char_distance, metrics.word_chars
    )
    passes_word_check = rules.words.allows(metrics.word_distance, metrics.n_words)
    return with_column_once(wrap_rows(documents), "measured", metrics_expr).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & passes_char_check & passes_word_check,
        }
    )


def _compute_metrics(
    text: Column,
    words: Column,
    rare_chars: Column,
    lang: Column,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Column:
    all_profiles = nested_literal(
        [asdict(profile) for profile in profiles], _PROFILES_SCHEMA
    )
    matching_profiles = F.filter(
        all_profiles, lambda profile: profile.lang.eqNullSafe(lang)
    )
    candidates = F.when(F.size(matching_profiles) > 0, matching_profiles).otherwise(
        all_profiles
    )
    common_words = sorted({word for profile in profiles for word in profile.words})

    def min_char_distance(shares: Column) -> Column:
        return F.array_min(
            F.transform(
                candidates,
                lambda profile: jensen_shannon_distance(shares, profile.class_shares),
            )
        )

    def min_word_distance(word_counts: Column) -> Column:
        return F.array_min(
            F.transform(
                candidates,
                lambda profile: _word_distance(word_counts, F.size(words), profile),
            )
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(rare_chars, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }
    distances = {
        "char_distance": let(
            _char_class_histogram(text, rare_chars), min_char_distance
        ),
        "word_distance": let(
            _count_values(F.filter(words, lambda w: w.isin(common_words))),
            min_word_distance,
        ),
    }
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        *(
            F.when(F.size(words) > 0, value).alias(name)
            for name, value in distances.items()
        ),
    )


def _remove_chars(text: Column, char_class: str) -> Column:
    return F.regexp_replace(text, f"[{char_class}]+", "")


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(_remove_chars(text, f"^{char_class}"))


def _extract_rare_chars(text: Column) -> Column:
    """Remove spaces and lowercase letters, which make up most of typical prose."""
    # An explicit ASCII character class is by far the fastest to match, so always apply it first.
    return _remove_chars(_remove_chars(text, f"{ascii_lowercase} "), _LOWERCASE_LETTERS)


def _char_class_histogram(text: Column, rare_chars: Column) -> Column:
    """Compute the normalized character class histogram of a non-empty text."""
    without_periods_commas = F.replace(F.replace(rare_chars, F.lit(".")), F.lit(","))

    def compute_shares(stats: Column) -> Column:
        counts = [
            stats.n_blanks + _count_chars(stats.rest, r"\s"),
            stats.n_chars - stats.n_blanks - F.length(rare_chars),
            F.length(without_periods_commas)
            - F.length(stats.rest)
            + _count_chars(stats.rest, _UPPERCASE_LETTERS),
            _count_chars(stats.rest, _DIGITS),
            F.length(rare_chars)
            - F.length(without_periods_commas)
            + _count_chars(stats.rest, _NEUTRAL_PUNCTUATION),
            _count_chars(stats.rest, _EMPHATIC_PUNCTUATION),
        ]
        return F.array(*(count / stats.n_chars for count in counts))

    precomputed = F.struct(
        F.length(text).alias("n_chars"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))).alias(
            "n_blanks"
        ),
        _remove_chars(without_periods_commas, ascii_uppercase).alias("rest"),
    )
    return _append_other_bucket(let(precomputed, compute_shares))


def _word_distance(word_counts: Column, n_words: Column, profile: Column) -> Column:
    shares = F.transform(
        profile.words, lambda word: F.coalesce(word_counts[word], F.lit(0)) / n_words
    )
    return jensen_shannon_distance(
        _append_other_bucket(shares), _append_other_bucket(profile.word_shares)
    )


def _count_values(values: Column) -> Column:
    """Return a map from each distinct array element to its count."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_bounds = F.filter(
            index_range(F.size(sorted_values) + 1),
            lambda i: ~F.get(sorted_values, i).eqNullSafe(F.get(sorted_values, i - 1)),
        )
        return let(
            run_bounds,
            lambda bounds: F.transform(
                index_range(F.size(bounds) - 1),
                lambda i: F.struct(sorted_values[bounds[i]], bounds[i + 1] - bounds[i]),
            ),
        )

    return F.map_from_entries(let(F.sort_array(values), run_length_encode))


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by any window of `window_size` words that occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(
                F.get(sorted_windows, i - 1).hash, F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(window_size)),
        )
        return _array_sum(lengths)

    def count_from_hashes(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        starts = let(F.sort_array(windows), find_duplicate_starts)
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    return let(_window_hashes(words, window_size), count_from_hashes)


def _window_hashes(words: Column, window_size: int) -> Column:
    """Hash each sliding window of `window_size` words by combining its word hashes."""

    def hash_windows(word_hashes: Column) -> Column:
        return F.transform(
            index_range(F.size(word_hashes) - window_size + 1),
            lambda start: F.xxhash64(
                *(word_hashes[start + offset] for offset in range(window_size))
            ),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _append_other_bucket(shares: Column) -> Column:
    """Append an "other" bucket holding the remaining probability mass."""
    return let(
        shares,
        lambda arr: F.array_append(arr, F.greatest(1 - _array_sum(arr), F.lit(0.0))),
    )


def _median_class_shares(texts: DataFrame) -> DataFrame:
    text = F.col("text")
    shares = let(
        _extract_rare_chars(text),
        lambda rare_chars: _char_class_histogram(text, rare_chars),
    )
    return (
        texts.select("lang", F.posexplode(shares).alias("kind", "share"))
        .groupBy("lang", "kind")
        .agg(
            F.median(F.rint(F.col("share") * _SHARE_QUANTIZATION_STEPS)).alias("steps")
        )
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("kind", "steps"))).steps)
    )


def _count_word_frequencies(texts: DataFrame) -> DataFrame:
    """Count words per language, grouping those too long to be common under the empty string."""
    word = F.when(F.length("word") <= MAX_COMMON_WORD_CHARS, F.col("word")).otherwise(
        ""
    )
    words = texts.select("lang", F.explode(extract_words("text")).alias("word"))
    return words.groupBy("lang", word.alias("word")).count()


def _find_common_words(word_counts: DataFrame, n_words: int) -> DataFrame:
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return (
        word_counts.filter(F.col("word").rlike(rf"\A[{_LOWERCASE_LETTERS}]+\z"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= n_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))))
    )

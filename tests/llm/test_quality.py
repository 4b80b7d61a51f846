"""Tests that the quality filters compute exact counts, keep prose and drop low-quality text."""

import math
import random
import re
from collections import Counter

import pytest

from aislewise.llm.jobs import quality_report
from aislewise.llm.quality import (
    LanguageProfile,
    drop_low_quality,
    evaluate_quality,
    learn_language_profiles,
)
from tests.llm.corpora import (
    assert_native_plan,
    make_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import read_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_counts(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(doc_words) < 10 or 100 * len(repeated) > 20 * len(doc_words)
    return (
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def distance(left, right):
    pairs = [*zip(left, right), *zip(right, left)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "a ", "B\t", "\n", "\n", "é# ", "<|>\r\n", " "]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(70))), "en")
        for i in range(300)
    ]
    unique_words = " ".join(f"u{i}" for i in range(39))
    rows += [
        (400, f"a b c d e {unique_words} x a b c d e"),
        (401, f"a b c d e {unique_words} a b c d e"),
    ]
    rows += [(402, "again " * 50_000), *make_edge_case_rows()]
    quality_df = evaluate_quality(with_conflicting_columns(make_df(spark, rows)))
    actual = quality_df.collect()
    expected = [expected_base_counts(row[1]) for row in rows]
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in actual] == expected
    assert not any(row.kept and row.base_failed for row in actual)
    assert [row.base_failed for row in actual if row.doc_id in (400, 401)] == [
        False,
        True,
    ]
    assert_native_plan(quality_df)


def test_distances_use_document_language_or_fall_back_to_nearest_profile(spark):
    near = LanguageProfile("near", [0.2, 0.8, 0, 0, 0, 0, 0], ["ab", "zz"], [0.4, 0.1])
    far = LanguageProfile("far", [0, 0, 1, 0, 0, 0, 0], ["q"], [0.9])
    rows = [(1, "ab ab É7.!\n#", lang) for lang in ("near", "far", None)]
    actual = evaluate_quality(make_df(spark, rows), [near, far]).collect()
    class_shares = [count / 12 for count in (3, 4, 1, 1, 1, 1, 1)]
    near_distances = distance(class_shares, near.class_shares), distance(
        [0.5, 0, 0.5], [0.4, 0.1, 0.5]
    )
    far_distances = distance(class_shares, far.class_shares), distance(
        [0, 1], [0.9, 0.1]
    )
    for row, expected in zip(
        actual, [near_distances, far_distances, near_distances], strict=True
    ):
        assert (row.char_distance, row.word_distance) == pytest.approx(expected)


def test_language_profiles_use_medians_and_most_frequent_plain_words(spark):
    rows = [
        (1, "b a a", "x"),
        (2, "b c a", "x"),
        (3, "# # # #", "x"),
        (4, "d", None),
        (5, "", "y"),
    ]
    assert learn_language_profiles(make_df(spark, rows), n_common_words=2) == [
        LanguageProfile("x", [0.4, 0.6, 0, 0, 0, 0, 0], ["a", "b"], [0.3, 0.2]),
        LanguageProfile(None, [0, 1, 0, 0, 0, 0, 0], ["d"], [1.0]),
    ]


def test_filter_agrees_with_quality_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table(medium_dir, "labels").to_pylist()
    }
    base_passed_rows = [
        row
        for row in quality_report(spark, medium_dir).collect()
        if not row.base_failed
    ]
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in base_passed_rows
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_drop_low_quality_leaves_passing_rows_unchanged(spark):
    text = random_text(random.Random(0), 40)
    documents = with_conflicting_columns(
        make_df(spark, [(1, text), (1, text), (2, "too short"), (3, None)])
    )
    documents = documents.withColumnRenamed("size", "kept")
    assert (
        drop_low_quality(documents).collect()
        == documents.filter("doc_id = 1").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_df(spark, [])).collect() == []

"""Tests that the Jaccard similarity join finds the same groups as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import jaccard
from aislewise.llm.arrays import hash_words
from aislewise.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from aislewise.llm.jobs import near_copies
from aislewise.llm.jobs_sql import NEAR_COPIES
from tests.llm.corpora import (
    run_corpus_sql,
    make_df,
    ascii_lower,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_table, sort_rows, collect_sorted


def brute_force(rows, width, threshold):
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = words(ascii_lower(text))
        starts = range(max(len(tokens) - width, 0) + 1) if tokens else []
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union = len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        if overlap and overlap >= Fraction(str(threshold)) * union:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    component_ids = [min(members, default=None) for members in ids]
    return sort_rows(
        zip((row[0] for row in rows), map(len, shingle_sets), component_ids)
    )


def make_near_duplicates(rng, n_texts):
    """Generate rows by making small edits to earlier texts, so many pairs are near the threshold."""
    texts = [
        random_text(rng, rng.choice([2, 9, 30, 60]), vocabulary=40).split()
        for _ in range(12)
    ]
    while len(texts) < n_texts:
        tokens = list(rng.choice(texts))
        pos = rng.randrange(len(tokens) + 1)
        inserted = random_text(rng, rng.randrange(3), vocabulary=40).upper().split()
        tokens[pos : pos + rng.randrange(3)] = inserted
        texts.append(tokens)
    return list(zip(rng.sample(range(5000), n_texts), map(" ".join, texts)))


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aA é\n\x00\x1c") | st.text("ab", min_size=60), min_size=1
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(texts, pa.string()))
    tokens = [word for text in texts for word in words(ascii_lower(text))]
    assert counts.tolist() == [len(words(text)) for text in texts]
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@pytest.mark.parametrize(
    ("width", "threshold", "n_orders", "limits"),
    [
        (4, 0.85, 3, {}),
        (2, 0.8, 2, {"TILE_SIDE": 2, "BROADCAST_KEYS": 0}),
        (5, 0.5, 4, {}),
    ],
)
def test_groups_match_brute_force(
    spark, monkeypatch, width, threshold, n_orders, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(jaccard, name, value)
    rows = make_near_duplicates(random.Random(width), 400) + make_edge_case_rows()
    rows.append((None, rows[0][1]))
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(make_df(spark, rows)), width, threshold, n_orders
    )
    assert collect_sorted(result_df) == brute_force(rows, width, threshold)


def test_similarity_threshold_is_inclusive(spark):
    tokens = random_text(random.Random(0), 23).split()
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:20])),
        (3, " ".join(tokens[4:])),
    ]
    result_df = find_near_duplicate_groups(make_df(spark, rows), 4, 0.85)
    assert collect_sorted(result_df) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_large_group_needs_few_comparisons_per_document(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    tokens = random_text(random.Random(0), 120).split()
    rows = [
        (i, " ".join([*tokens[: i % 120], f"own{i}", *tokens[i % 120 :]]))
        for i in range(1500)
    ]
    assert {
        row.component_id
        for row in find_near_duplicate_groups(make_df(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 15 * len(rows)


def test_keeps_one_unchanged_row_per_group(spark):
    text = random_text(random.Random(1), 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (None, text),
        (2, f"{text} more"),
        (5, ""),
        (6, ""),
    ]
    documents_df = with_conflicting_columns(make_df(spark, rows))
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert collect_sorted(deduped_df.select("doc_id", "text")) == [
        (2, f"{text} more"),
        (5, ""),
        (6, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        near_copies(spark, medium_dir).toArrow(),
        run_corpus_sql(medium_dir, NEAR_COPIES),
    )

"""Tests that data mixing meets each source's word budget exactly."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislewise.llm import mixing
from aislewise.llm.jobs import MIX_CONFIG
from aislewise.llm.mixing import mix_sources, plan_mix, allocate_word_budget
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted

_RNG = random.Random(1)
ROWS = make_edge_case_rows() + [
    (
        i,
        random_text(_RNG, _RNG.randrange(1, 400)),
        "en",
        _RNG.choice(["web", "web", "B", "a", "c"]),
    )
    for i in range(600)
]


def redistribute_with_cap(sizes, weights, total, max_epochs):
    targets, remaining = {}, set(sizes)
    while remaining:
        per_weight = (total - sum(targets.values())) / sum(
            weights[name] for name in remaining
        )
        over_cap = {
            name
            for name in remaining
            if per_weight * weights[name] > max_epochs * sizes[name]
        }
        if not over_cap:
            return targets | {name: per_weight * weights[name] for name in remaining}
        targets |= {name: max_epochs * sizes[name] for name in over_cap}
        remaining -= over_cap
    return targets


@given(
    st.dictionaries(
        st.text(max_size=2), st.tuples(st.integers(0, 500), st.integers(1, 9))
    )
)
def test_budget_is_redistributed_until_no_source_exceeds_cap(sources):
    sizes, weights = ({name: pair[i] for name, pair in sources.items()} for i in (0, 1))
    expected = redistribute_with_cap(
        sizes, weights, Fraction(3, 2) * sum(sizes.values()), 2
    )
    assert allocate_word_budget(sizes, weights, 1.5, 2) == expected


def test_positional_weights_are_assigned_in_code_point_order_nulls_last():
    sizes = dict.fromkeys([None, "é", "a", "B"], 13)
    assert allocate_word_budget(sizes, (5, 2, 1), 0.25, 1) == {
        "B": 5,
        "a": 2,
        "é": 1,
        None: 5,
    }
    assert allocate_word_budget(sizes, {"a": 1}, 1, 2) == {
        "B": 0,
        "a": 26,
        "é": 0,
        None: 0,
    }


def test_each_source_meets_its_budget_exactly(spark):
    plan = plan_mix(
        with_conflicting_columns(make_df(spark, ROWS)), **MIX_CONFIG
    ).collect()
    assert Counter((row.doc_id, row.text) for row in plan) == Counter(
        row[:2] for row in ROWS
    )
    assert all(row.size == len(words(row.text)) and row.key == "extra" for row in plan)
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_plan_depends_on_seed_but_not_on_partitions_or_ranges(spark, monkeypatch):
    def collect_plan(df, seed):
        return collect_sorted(
            plan_mix(df, **MIX_CONFIG, seed=seed).select("doc_id", "size", "taken")
        )

    baseline = collect_plan(make_df(spark, ROWS), seed=0)
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 3)
    assert collect_plan(make_df(spark, ROWS[::-1]).repartition(5), seed=0) == baseline
    assert collect_plan(make_df(spark, ROWS), seed=1) != baseline


def test_output_word_counts_match_plan(spark):
    documents_df = with_conflicting_columns(make_df(spark, ROWS))
    mixed_df = mix_sources(documents_df, **MIX_CONFIG)
    assert mixed_df.columns == documents_df.columns
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(words(row.text))
        assert any(
            original[0] == row.doc_id and (original[1] or "").startswith(row.text)
            for original in ROWS
        )
    for row in plan_mix(documents_df, **MIX_CONFIG).collect():
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts


def test_mixing_uses_broadcast_join_without_shuffle(spark):
    mixed_df = mix_sources(make_df(spark, ROWS[-100:]), **MIX_CONFIG)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "partitioning" not in plan


def test_budget_cutoff_can_fall_within_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 10)
    rows = [(1, "a b c d", "en", None)] * 101 + [
        (2, "e f", "en", "one"),
        (3, " ", "en", "blank"),
    ]
    weights = {None: 404, "one": 2, "blank": 1}
    mixed_df = mix_sources(make_df(spark, rows), weights, total_share=1.5, max_epochs=2)
    text_counts = Counter(row.text for row in mixed_df.collect())
    assert text_counts == {"a b c d": 151, "a b": 1, "e f": 1, "e": 1}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_df(spark, []), **MIX_CONFIG).count() == 0


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_mix(make_df(spark, ROWS), **MIX_CONFIG)

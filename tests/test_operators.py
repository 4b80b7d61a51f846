"""Test the generic operators against brute force, forcing partitioning on small inputs."""

import random
from collections import Counter
from functools import cache
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from aislewise.operators import components
from aislewise.operators.components import connected_components
from aislewise.operators.containment import find_unmatched_terms
from aislewise.operators.joins import asof_join, lookup_join, null_safe_anti_join
from aislewise.operators.ordering import with_position_and_lag
from aislewise.operators.rows import (
    MAX_COPIES_PER_CHUNK,
    profile_columns,
    repeat_rows,
    sample_rows,
)
from aislewise.operators.spelling import MAX_SHORT_WORD_LENGTH, find_closest_words
from tests.support import sort_rows, settings, collect_sorted


def nulls_first(value):
    return (value is not None, value)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, how):
    left = [(1, "a", 10), (1, "a", 10), (1, None, 11), (None, "a", 12), (2, "b", 13)]
    left = spark.createDataFrame(left, "x int, y string, n int")
    lookup = [(1, "a", 0), (1, None, 1), (None, "a", 2)]
    lookup = spark.createDataFrame(lookup, "x int, y string, m int")
    assert collect_sorted(lookup_join(left, lookup, ["x", "y"], how)) == collect_sorted(
        left.join(lookup, ["x", "y"], how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_with_and_without_shuffling_hash(spark, how):
    keys = [(1, "a"), (1, "a"), (1, None), (None, "a"), (None, None), (2, ""), (3, "b")]
    rows = [(n, *key) for n, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "n int, x int, y string")
    lookup_df = df.filter("n < 6").withColumnRenamed("n", "value")
    hash_df, no_hash_df = (
        lookup_join(df, lookup_df, ["x", "y"], how, flag) for flag in (True, False)
    )
    assert no_hash_df.columns == hash_df.columns
    assert collect_sorted(no_hash_df) == collect_sorted(hash_df)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_null_safe_anti_join_matches_null_keys(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    assert collect_sorted(
        null_safe_anti_join(df, df.filter("key IS NULL"), ["key"])
    ) == [("",), ("a",)]


@pytest.mark.parametrize(
    "slice_of", [None, lambda time_col: F.floor(F.col(time_col) / 7)]
)
def test_asof_join_finds_latest_row_at_or_before_event(spark, slice_of):
    rng = random.Random(3)
    events = [
        (rng.choice([1, 2, 3, None]), rng.choice([None, *range(99)]))
        for _ in range(300)
    ]
    history = {
        (rng.choice([1, 2]), rng.randrange(10, 90)): rng.random() for _ in range(25)
    }
    history_rows = [(*key_and_time, value) for key_and_time, value in history.items()]
    joined_df = asof_join(
        spark.createDataFrame(events, "key int, at int"),
        spark.createDataFrame(history_rows, "key int, since int, v double"),
        ["key"],
        "at",
        "since",
        slice_of,
    )

    def get_latest(key, ts):
        prior = [
            (t, v)
            for (k, t), v in history.items()
            if k == key and ts is not None and t <= ts
        ]
        return max(prior, default=(None, None))

    assert collect_sorted(joined_df.select("key", "at", "latest.*")) == sort_rows(
        (*event, *get_latest(*event)) for event in events
    )


@pytest.mark.parametrize("largest_whole", [0, 150, 400])
def test_sliced_position_and_lag_match_per_group_sort(
    spark, monkeypatch, largest_whole
):
    monkeypatch.setattr(
        "aislewise.operators.ordering.LARGEST_WHOLE_GROUP", largest_whole
    )
    rng = random.Random(4)
    rows = [
        (rng.choice([1, 1, 2, None]), rng.choice([None, *range(60)]), n)
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "key int, at int, n int")
    result_df = with_position_and_lag(
        df, ["key"], ["at", "n"], F.floor(F.col("at") / 4), "at"
    )

    expected = []
    sorted_rows = sorted(rows, key=lambda row: list(map(nulls_first, row)))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        previous = None
        for position, row in enumerate(group, start=1):
            expected.append((*row, position, previous))
            previous = row[1]
    assert collect_sorted(result_df) == sort_rows(expected)


def test_sample_is_independent_of_order_and_partitioning(spark):
    rows = [(n % 40, None if n % 3 else "x") for n in range(100)]
    df = spark.createDataFrame(rows, "n int, note string").coalesce(1)
    reversed_df = spark.createDataFrame(rows[::-1], "n int, note string").repartition(7)
    sample = collect_sorted(sample_rows(df, 5, seed=1))
    assert len(sample) == 5 and not Counter(sample) - Counter(rows)
    assert sample == collect_sorted(sample_rows(reversed_df, 5, seed=1))
    assert sample != collect_sorted(sample_rows(df, 5, seed=2))
    assert collect_sorted(sample_rows(df, 120, seed=1)) == sort_rows(rows)


def test_sample_is_uniform_with_duplicate_rows(spark):
    df = spark.range(3000).select(F.greatest("id", F.lit(999)).alias("id"))
    sampled_ids = [
        row.id for seed in range(10) for row in sample_rows(df, 100, seed).collect()
    ]
    assert sampled_ids.count(999) / len(sampled_ids) == pytest.approx(1 / 3, abs=0.05)


def test_profile_distinguishes_null_from_empty_and_blank(spark):
    df = spark.createDataFrame(
        [("", 0), (" ", None), (None, None)], "name string, n long"
    )
    assert collect_sorted(profile_columns(df)) == [
        ("n", "bigint", 3, 1, 0),
        ("name", "string", 3, 2, 1),
    ]
    assert {row[2:] for row in collect_sorted(profile_columns(df.limit(0)))} == {
        (0, 0, 0)
    }


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = {
        "none": 0,
        "one": 1,
        "even": MAX_COPIES_PER_CHUNK,
        "many": 9 * MAX_COPIES_PER_CHUNK + 7,
    }
    result_df = repeat_rows(
        spark.createDataFrame(list(counts.items()), "name string, n long"), "n"
    )
    assert dict(result_df.groupBy("name").count().collect()) == +Counter(counts)
    assert (
        result_df.filter("name = 'many'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    nodes = [f"{rng.choice('aZñ😀ｚ')}{n}" for n in range(1500)]
    rng.shuffle(nodes)
    chain = nodes[:1000]
    star = nodes[1000:1400]
    ring = nodes[1400:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), n) for n in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges + edges[:50], "a string, b string")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = collect_sorted(connected_components(edges_df, edges_at_once=20))
    groups = (chain, star, ring)
    assert actual == sort_rows(
        (n, min(group)) for group in groups for n in group if n != min(group)
    )


def test_connected_components_merges_small_graph_in_multiple_tasks(spark, monkeypatch):
    original_merge = components._merged
    task_counts = []

    def merge_spy(edges, edges_at_once):
        task_counts.append(edges.select(F.spark_partition_id()).distinct().count())
        return original_merge(edges, edges_at_once)

    monkeypatch.setattr(components, "_merged", merge_spy)
    chain_df = spark.range(200).selectExpr("id", "id + 1 AS next")
    assert collect_sorted(connected_components(chain_df)) == sort_rows(
        (n, 0) for n in range(1, 201)
    )
    assert task_counts[0] > 1 and len(task_counts) > 1
    assert connected_components(chain_df.limit(0)).collect() == []


@cache
def edits(left, right):
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = edits(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, edits(left[1:], right) + 1, edits(left, right[1:]) + 1
    )


def test_finds_closest_word_within_edit_distance_two_at_any_length(spark):
    rng = random.Random(6)
    lengths = [
        1,
        2,
        3,
        4,
        6,
        9,
        *range(MAX_SHORT_WORD_LENGTH - 2, MAX_SHORT_WORD_LENGTH + 4),
        40,
    ]
    dictionary = {
        "".join(rng.choices("abc", k=n)): rng.randint(1, 3) for n in lengths * 2
    }

    def add_typos(word):
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([0, len(word), rng.randint(0, len(word))])
            word = (
                word[:pos]
                + rng.choice(["", "a", "d"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    words = {add_typos(word) for word in list(dictionary) * 12} - {""}
    expected = []
    for word in words:
        candidates = [other for other in dictionary if abs(len(other) - len(word)) <= 2]
        ranked = sorted(
            (edits(word, other), -dictionary[other], other) for other in candidates
        )
        if ranked and ranked[0][0] <= 2:
            expected.append((word, ranked[0][2], ranked[0][0], -ranked[0][1]))

    result_df = find_closest_words(
        spark.createDataFrame([(word,) for word in words], "word string"),
        spark.createDataFrame(
            list(dictionary.items()), "word string, n_occurrences long"
        ),
    )
    assert collect_sorted(result_df) == sort_rows(expected)


@pytest.mark.parametrize("names_per_shard", [2, 1000])
def test_term_matches_only_if_single_name_contains_all_words(spark, names_per_shard):
    rng = random.Random(7)
    words = ["de"] * 6 + [f"w{n}" for n in range(14)]
    names = [
        (rng.choice([1, 2]), "  ".join(rng.choices(words, k=4))) for _ in range(60)
    ]
    terms = {
        (
            rng.choice([1, 2, 3]),
            " ".join(rng.choices([*words, "w"], k=rng.randint(1, 4))),
        )
        for _ in range(300)
    }
    unmatched_df = find_unmatched_terms(
        spark.createDataFrame(list(terms), "country_id long, term string"),
        spark.createDataFrame(
            [*names, (1, ""), (None, "w")], "country_id long, clean_text string"
        ),
        names_per_shard,
    )
    assert collect_sorted(unmatched_df) == sort_rows(
        (country, term)
        for country, term in terms
        if not any(
            c == country and set(term.split()) <= set(name.split()) for c, name in names
        )
    )


def test_null_empty_and_duplicate_inputs_cause_no_false_matches(spark):
    names = [
        (1, "aa bb"),
        (1, "aa bb"),
        (1, "bb cc cc"),
        (1, None),
        (1, ""),
        (None, "aa bb"),
    ]
    matched = [(1, "bb aa"), (1, "bb aa"), (1, "cc cc"), (1, "cc cc"), (1, "cc bb cc")]
    unmatched = [(1, "aa cc"), (1, "aa dd"), (1, "dd ee"), (2, "aa"), (None, "aa bb")]
    terms = [*matched, *unmatched, *unmatched, (1, None), (1, "")]
    unmatched_df = find_unmatched_terms(
        spark.createDataFrame(terms, "country_id long, term string"),
        spark.createDataFrame(names, "country_id long, clean_text string"),
    )
    assert collect_sorted(unmatched_df) == sort_rows(unmatched)

"""Tests that the n-gram tries match a dictionary-based reference regardless of sharding."""

import math
import mmap
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm.elias_fano import EliasFano, encode
from aislewise.llm.jobs import document_scores
from aislewise.llm.ngram_blocks import NgramBlock, ShardLayout
from aislewise.llm.ngram_model import NgramModel, score_documents, train_ngram_model
from aislewise.llm.ngram_trie import (
    PROBABILITIES,
    NgramTrie,
    SplitWords,
    build_serialized_trie,
    quantize,
)
from aislewise.sources.scratch import Workspace
from tests import support
from tests.llm.corpora import (
    make_df,
    ascii_lower,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, read_table, collect_shuffle_stats

NO_SPLIT_WORDS = SplitWords(
    np.array([], np.uint64), np.array([], int), np.array([], int)
)


def quantize_probability(probability):
    return PROBABILITIES[quantize(np.array(probability))] if probability > 0 else 0


def compute_reference_scores(train_rows, rows, discounts):
    """Score rows using dict-based interpolated absolute discounting, quantized to match the tries."""
    counts_by_context = defaultdict(Counter)
    for _, text, *_ in train_rows:
        tokens = [None, *words(ascii_lower(text)), None]
        for pos in range(1, len(tokens)):
            for context_len in range(min(pos, len(discounts)) + 1):
                counts_by_context[tuple(tokens[pos - context_len : pos])][
                    tokens[pos]
                ] += 1
    totals = {context: counts.total() for context, counts in counts_by_context.items()}
    for doc_id, text, *_ in rows:
        tokens = [None, *words(ascii_lower(text)), None]
        n_known = 0
        unigram_score = 0
        score = 0
        for pos in range(1, len(tokens)):
            count = counts_by_context[()][tokens[pos]]
            probability = (count + 1) / (
                totals.get((), 0) + len(counts_by_context[()]) + 1
            )
            n_known = n_known + (count > 0)
            unigram_score = unigram_score + math.log10(probability)
            for context_len, discount in enumerate(discounts[:pos], start=1):
                if total := totals.get(
                    context := tuple(tokens[pos - context_len : pos])
                ):
                    discounted_prob = quantize_probability(
                        (counts_by_context[context][tokens[pos]] - discount) / total
                    )
                    probability *= quantize_probability(
                        discount * len(counts_by_context[context]) / total
                    )
                    probability += discounted_prob
            score += math.log10(min(probability, 1))
        yield doc_id, len(tokens) - 1, n_known, unigram_score, score


def assert_same_scores(actual_df, expected):
    for row, expected_row in zip(
        sort_rows(map(tuple, actual_df.collect())), sort_rows(expected), strict=True
    ):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def make_skewed_rows(seed, n_rows):
    rng = random.Random(seed)
    texts = (
        " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(40)))
        for _ in range(n_rows)
    )
    return list(enumerate(texts, start=1000 * seed))


@settings(deadline=None)
@given(st.sampled_from([3, 300, 2**50]), st.data())
def test_elias_fano_access_and_successor_search_match_numpy(limit, data):
    values = np.sort(
        np.array(data.draw(st.lists(st.integers(0, limit), max_size=80)), np.int64)
    )
    encoded = EliasFano(encode(values))
    targets = np.array(
        [*values, *values + 1, *data.draw(st.lists(st.integers(0, 9 * limit))), 0]
    )
    indices, is_match = encoded.successor(targets)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_encoded_size_and_quantization_error_are_bounded():
    values = np.sort(np.random.default_rng(0).integers(0, 1024 * 10_000, 10_000))
    assert 8 * len(encode(values)) < 12.1 * len(values)
    probabilities = np.geomspace(1e-7, 1, 1000)
    assert (
        np.abs(np.log10(PROBABILITIES[quantize(probabilities)] / probabilities)).max()
        < 0.045
    )


def test_trie_is_read_in_place_from_memory_mapped_file(tmp_path):
    ngrams = [np.array([5, 5, 9], np.uint64), np.array([1, 2, 1], np.uint32)]
    (tmp_path / "trie").write_bytes(
        build_serialized_trie(ngrams, np.array([3, 1, 2]), [0.5], NO_SPLIT_WORDS)
    )
    with open(tmp_path / "trie", "rb") as file:
        trie = NgramTrie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    counts, codes = trie.look_up(
        [np.array([5, 9, 7], np.uint64), np.array([1, 2, 1], np.uint32)]
    )
    assert counts.tolist() == [4, 2, 0]
    expected = [[1 / 4, 2.5 / 4], [1 / 4, 0], [1, 0]]
    assert np.allclose(PROBABILITIES[codes[:, 0]], expected, rtol=0.03)


def test_block_deduplicates_ngrams():
    block = NgramBlock(pa.array(["a b " * 1000] * 3), ShardLayout(2, 7, NO_SPLIT_WORDS))
    assert sorted(block.counts) == [3, 3, 2997, 3000]


@pytest.mark.parametrize(
    ("discounts", "shard_tokens", "n_waves", "n_replicas"),
    [((0.75, 0.9), 10**6, 1, 1), ((0.5,), 900, 2, 1), ((0.6, 0.7, 0.8), 500, 1, 3)],
)
def test_scores_match_reference(spark, discounts, shard_tokens, n_waves, n_replicas):
    train_rows = make_skewed_rows(1, 300) + [
        row for row in make_edge_case_rows() if len(row[1] or "") < 999
    ]
    rows = make_skewed_rows(2, 100) + train_rows[:50] + make_edge_case_rows()
    model = train_ngram_model(
        with_conflicting_columns(make_df(spark, train_rows)), discounts, shard_tokens
    )
    assert (len(model.layout.split.hashes) > 0) == (model.layout.n_shards > 1)
    scores_df = score_documents(
        with_conflicting_columns(make_df(spark, rows)), model, n_waves, n_replicas
    )
    assert_same_scores(scores_df, compute_reference_scores(train_rows, rows, discounts))


def test_scoring_waves_do_not_shuffle_tries(spark, monkeypatch):
    rows = make_skewed_rows(4, 60)
    model = train_ngram_model(make_df(spark, rows), shard_tokens=100)
    tables_before = spark.catalog.listTables()
    original_result = Workspace.result
    shuffled_columns = []

    def record_shuffles(workspace, wave_df):
        shuffled_columns.extend(
            columns for columns, _ in collect_shuffle_stats(wave_df)
        )
        return original_result(workspace, wave_df)

    monkeypatch.setattr(Workspace, "result", record_shuffles)
    scores_df = score_documents(make_df(spark, rows), model, n_waves=2)
    assert_same_scores(scores_df, compute_reference_scores(rows, rows, (0.75, 0.9)))
    assert len(shuffled_columns) == 4 and not any(
        "image" in columns for columns in shuffled_columns
    )
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(
    ("feature", "is_on"),
    [
        ("spark.sql.unionOutputPartitioning", "true"),
        ("spark.sql.unionOutputPartitioning", "false"),
        ("spark.sql.sources.bucketing.enabled", "false"),
        ("spark.sql.adaptive.enabled", "false"),
    ],
)
def test_edge_case_scores_match_reference_across_spark_configs(spark, feature, is_on):
    rows = make_skewed_rows(5, 30) + [
        (None, "W1 W2"),
        (1, None),
        (2, ""),
        (3, "W1"),
        (3, "W1"),
    ]
    model = train_ngram_model(make_df(spark, rows), shard_tokens=200)
    with support.settings(spark, {feature: is_on}):
        scores_df = score_documents(make_df(spark, rows), model, n_waves=1)
    assert_same_scores(scores_df, compute_reference_scores(rows, rows, (0.75, 0.9)))


def test_tries_load_from_relative_scratch_path(spark, tmp_path, monkeypatch):
    relative_path = os.path.relpath(tmp_path / "scratch space")
    monkeypatch.setattr(
        "aislewise.sources.scratch._shared_folder", lambda _: relative_path
    )
    rows = make_skewed_rows(6, 10)
    scores_df = score_documents(
        make_df(spark, rows), train_ngram_model(make_df(spark, rows)), n_waves=1
    )
    assert_same_scores(scores_df, compute_reference_scores(rows, rows, (0.75, 0.9)))


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    rows = make_skewed_rows(3, 60)
    train_ngram_model(make_df(spark, rows), shard_tokens=400).save(f"{tmp_path}/model")
    scores_df = score_documents(
        make_df(spark, rows), NgramModel.load(spark, f"{tmp_path}/model"), 1
    )
    assert_same_scores(scores_df, compute_reference_scores(rows, rows, (0.75, 0.9)))


def test_training_and_scoring_handle_empty_input(spark):
    model = train_ngram_model(make_df(spark, []))
    assert score_documents(make_df(spark, [(1, "a b")]), model, 1).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(make_df(spark, []), model, 1).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = document_scores(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(read_table(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)

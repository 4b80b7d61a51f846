"""Tests that M-tree top-k search returns the same results as brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm.jobs import nearest_embeddings
from aislewise.llm.jobs_sql import NEAREST_EMBEDDINGS
from aislewise.llm.mtree import MTree, TopKSearch
from aislewise.llm.top_k import build_trees, quantize, search_trees
from tests.llm.corpora import run_corpus_sql, make_df, with_conflicting_columns
from tests.support import assert_same_table

EMBEDDING_COLUMNS = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}


def brute_force(vectors: dict, query_ids, k):
    results = []
    for query_id in query_ids:
        candidates = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(candidates)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(results)


def searched(matrix, n_queries, k, page_size):
    ids = np.arange(len(matrix))
    tree = MTree.from_bytes(MTree.build(ids, matrix, page_size).to_bytes())
    search = TopKSearch(tree, ids[:n_queries], matrix[:n_queries], k)
    expected = brute_force(dict(enumerate(matrix.tolist())), range(n_queries), k)
    assert list(zip(*search.run())) == [
        (query_id, *neighbor) for query_id, _, *neighbor in expected
    ]
    return search


@pytest.mark.parametrize("limit", [1, 2, 1000, 10**9])
@pytest.mark.parametrize("page_size", [2, 5, 64])
def test_ranking_is_exact_for_ties_zeros_and_large_dot_products(limit, page_size):
    matrix = np.random.default_rng(limit).integers(-limit, limit, (300, 3))
    searched(matrix, n_queries=25, k=7, page_size=page_size)


def test_pruning_skips_most_dot_products_for_clustered_vectors():
    rng = np.random.default_rng(0)
    matrix = rng.integers(-900, 900, (40, 16)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4000, 16)
    )
    search = searched(rng.permutation(matrix), n_queries=5, k=10, page_size=16)
    assert search.n_products < 0.4 * 5 * len(matrix)


def test_edge_case_vectors_match_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(3)
    valid_vectors = dict(enumerate((rng.integers(-8, 8, (150, 4)) / 8).tolist()))
    valid_vectors |= dict.fromkeys(range(150, 230), [0.5] * 4)
    valid_vectors |= {230: [], 240: [-0.0001, 3.0], 250: [1.0] * 6}
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [-math.inf],
        [1e30, 1.0],
    ]
    rows = [*valid_vectors.items(), *enumerate(invalid_vectors, start=300)]
    rows += [(None, [1.0]), (250, [1.0] * 6), (240, [-1.0])]
    vectors_df = quantize(
        with_conflicting_columns(make_df(spark, rows, EMBEDDING_COLUMNS))
    )
    trees = build_trees(vectors_df, shard_rows=60, page_size=4)
    result_df = search_trees(
        trees, vectors_df.filter("vec_id % 10 = 0"), k=10, block_rows=10
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        quantized, range(0, 251, 10), 10
    )


def test_search_handles_small_and_empty_inputs(spark):
    two_row_df = quantize(make_df(spark, [(0, [1.0]), (1, [-1.0])], EMBEDDING_COLUMNS))
    empty_df = quantize(make_df(spark, [], EMBEDDING_COLUMNS))
    assert search_trees(build_trees(two_row_df), two_row_df).count() == 2
    assert search_trees(build_trees(two_row_df), empty_df).count() == 0
    assert search_trees(build_trees(empty_df), two_row_df).count() == 0


def test_nearest_embeddings_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, NEAREST_EMBEDDINGS)
    assert_same_table(nearest_embeddings(spark, medium_dir).toArrow(), expected)

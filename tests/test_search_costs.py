"""Tests for shuffle volume and per-task memory use when building and searching the index."""

import itertools
import tracemalloc
from datetime import datetime
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from aislewise.functions.matrices import sum_rows_by_group, to_vectors
from aislewise.models import product_index, word_model
from aislewise.models.product_index import ProductIndex
from aislewise.models.word_model import WordModel
from aislewise.operators import cells, neighbours
from tests import support

# Synthetic words with random vectors. Product names are word pairs, some heavily duplicated.
WORDS = ["".join(letters) for letters in itertools.product("abcd", repeat=3)]
PAIRS = [" ".join(pair) for pair in itertools.combinations(WORDS, 2)]
NAMES = PAIRS + 12 * PAIRS[:20]


@pytest.fixture(scope="module")
def model(spark):
    vectors = np.random.default_rng(0).normal(size=(len(WORDS), 4)).tolist()
    rows = list(zip(WORDS, vectors))
    return WordModel(spark.createDataFrame(rows, "word string, vector array<float>"))


@pytest.fixture(scope="module")
def products(spark):
    defaults = {"country_id": 1, "loaded_at": datetime(2022, 9, 1)}
    rows = [
        defaults | {"product_id": str(n), "product_name": name}
        for n, name in enumerate(NAMES)
    ]
    return spark.createDataFrame(support.make_arrow_table("products", rows))


@pytest.fixture(scope="module")
def stored(products, model, tmp_path_factory):
    return ProductIndex.build(str(tmp_path_factory.mktemp("index")), products, model)


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame(
        [(1, term) for term in PAIRS[:300]], ["country_id", "term"]
    )


def test_query_is_shuffled_once_for_neighbouring_cells(stored, terms):
    matches = stored.search_texts(terms, "term", 3, n_probes=12)
    n_shuffled = sum(
        n_rows
        for columns, n_rows in support.collect_shuffle_stats(matches)
        if "vector" in columns
    )
    assert n_shuffled < len(NAMES) + 8 * terms.count()


@pytest.mark.parametrize(("group_products", "n_thinned"), [(65_536, 100_000), (30, 2)])
def test_search_returns_top_k_from_probed_cells_only(
    stored, terms, monkeypatch, group_products, n_thinned
):
    monkeypatch.setattr("aislewise.operators.cells.GROUP_PRODUCTS", group_products)
    monkeypatch.setattr("aislewise.models.product_index.GROUP_PRODUCTS", group_products)
    monkeypatch.setattr("aislewise.models.product_index.MAX_THINNED_SETS", n_thinned)
    monkeypatch.setattr(stored, "_routing", None)
    queries = stored.model.embed(terms, "term").drop("n_used")
    entries = sorted(stored.entries().select("product_id", "cell", "vector").collect())
    matrix = support.to_normalized_matrix(row.vector for row in entries)
    expected = []
    for query in stored._router().with_cells(queries, 2, 5).collect():
        cosines = (matrix @ support.to_normalized_matrix([query.vector])[0]).round(6)
        cosines[~np.isin([row.cell for row in entries], query.cells)] = -2
        top_indices = np.argsort(-cosines, kind="stable")[:5]
        expected += [(query.term, entries[i].product_id) for i in top_indices]
    with support.settings(
        stored.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        matches = support.collect_sorted(
            stored.search(queries, 5, n_probes=2).select("term", "product_id")
        )
    assert sorted(matches) == sorted(expected)


def measure_peak_memory_mb(func) -> float:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_embedding_many_unknown_words_uses_bounded_memory():
    broadcast = Mock(value=(np.ones((1, 100), np.float32), {"abc": 0}, {"<ab": [0]}))
    texts = [[f"ab{n}{letter}" for letter in "wxyz"] for n in range(10_000)]
    batches = [pa.record_batch({"_words": texts})]

    def embed():
        assert sum(
            map(len, word_model._embed_batches(broadcast, "_words", batches))
        ) == len(texts)

    assert measure_peak_memory_mb(embed) < 45


def test_scoring_many_pairs_uses_bounded_memory():
    vectors = to_vectors(np.random.default_rng(1).normal(size=(3000, 4)))
    tables = [
        pa.table({name: np.arange(3000), "vector": vectors})
        for name in ("query", "item")
    ]
    assert measure_peak_memory_mb(lambda: neighbours._top_k_matches(10, *tables)) < 12


def test_fit_centroids_uses_one_python_worker_per_task(stored):
    centroids = cells.fit_centroids(stored.entries().drop("cell"))
    assert support.max_python_workers_per_task(centroids.table) == 1
    assert sum(row.n_products for row in centroids.table.collect()) == len(NAMES)


@pytest.fixture
def written(monkeypatch):
    """Record the columns and shuffle stats of each DataFrame written to Parquet during a test."""
    original_parquet = DataFrameWriter.parquet
    writes = []

    def record_write(writer, path):
        writes.append((writer._df.columns, support.collect_shuffle_stats(writer._df)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


def test_index_build_writes_vectors_once_without_shuffling_them(
    products, model, tmp_path, written
):
    ProductIndex.build(str(tmp_path), products, model)
    entry_columns = {"product_id", "vector"}
    assert sum(entry_columns <= set(columns) for columns, _ in written) == 1
    assert not any(
        entry_columns <= set(columns)
        for _, shuffles in written
        for columns, _ in shuffles
    )


def test_index_built_from_vectors_matches_default(
    stored, products, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(model, "embedding_step", lambda: None)
    rebuilt = ProductIndex.build(str(tmp_path), products, model)
    assert rebuilt.listings().schema == stored.listings().schema
    assert sorted(rebuilt.listings().collect()) == sorted(stored.listings().collect())


def test_texts_are_embedded_and_routed_by_one_python_worker(stored, terms, monkeypatch):
    expected = stored.search(stored.model.embed(terms, "term").drop("n_used"), 1)
    monkeypatch.setattr(
        product_index, "materialize", spy := Mock(wraps=product_index.materialize)
    )
    matches = stored.search_texts(terms, "term", 1)
    for df in [matches, *(call.args[0] for call in spy.call_args_list)]:
        assert support.max_python_workers_per_task(df) == 1
    support.assert_same_table(matches.toArrow(), expected.toArrow())


def test_summing_gradients_uses_bounded_memory():
    groups = np.arange(50_001) % 3
    gradients = np.ones((50_001, 100), np.float32)
    assert measure_peak_memory_mb(lambda: sum_rows_by_group(groups, gradients, 3)) < 4
    assert (sum_rows_by_group(groups, gradients, 3) == 16_667).all()

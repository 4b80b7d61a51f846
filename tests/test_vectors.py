"""Tests for embedding and neighbour search: known results and consistency across strategies."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislewise.functions.matrices import to_vectors
from aislewise.models.topics import with_topics
from aislewise.models.word_model import MAX_WORDS_PER_BATCH, WordModel
from aislewise.operators.averages import mean_vectors
from aislewise.operators.cells import Centres, fit_centroids
from aislewise.operators.components import connected_components
from aislewise.operators.neighbours import find_edges_in_cells, find_nearest
from aislewise.operators.terms import searched_terms, searched_words
from aislewise.sources.inputs import InputTables
from tests.support import (
    assert_same_table,
    settings,
    collect_sorted,
    to_normalized_matrix,
)

TOY_VECTORS = {
    "aceite": [3.0, 4.0],
    "oliva": [4.0, 3.0],
    "leche": [0.0, 2.0],
    "pan": [-1.0, 0.0],
    "sal": [1.0, 0.0],
    "nada": [0.0, 0.0],
}


def make_toy_model(spark, **options):
    vectors_df = spark.createDataFrame(
        list(TOY_VECTORS.items()), "word string, vector array<float>"
    )
    return WordModel(vectors_df, **options)


def make_vector_df(spark, key_col, matrix):
    table = pa.table({key_col: np.arange(len(matrix)), "vector": to_vectors(matrix)})
    return spark.createDataFrame(table).repartition(3)


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_bytes": 0}], ids=["broadcast", "joined"]
)
def test_text_embedding_is_mean_of_normalized_word_vectors(spark, options):
    expected = {
        "aceite oliva": (2, [0.7, 0.7]),
        "leche  pan\tpan": (3, [-2 / 3, 1 / 3]),
        "aceitee": (1, [0.6, 0.8]),
        "nada zzzz leche": (1, [0.0, 1.0]),
        "pan sal": (2, [0.0, 0.0]),
        "nada": (0, [0.0, 0.0]),
        "": (0, [0.0, 0.0]),
    }
    texts_df = spark.createDataFrame(
        [(text,) for text in [*expected, ""]], "text string"
    )
    rows = make_toy_model(spark, **options).embed(texts_df, "text").collect()
    assert len(rows) == len(expected) + 1
    for text, n_used, vector in rows:
        assert (n_used, vector) == (expected[text][0], pytest.approx(expected[text][1]))


def test_long_texts_are_embedded_without_truncation(spark):
    lengths = [MAX_WORDS_PER_BATCH // 3 + n for n in range(40)] + [
        2 * MAX_WORDS_PER_BATCH
    ]
    texts_df = spark.createDataFrame(
        [(n, "sal " * n + "leche") for n in lengths], ["n", "text"]
    )
    rows = make_toy_model(spark).embed(texts_df, "text").drop("text").collect()
    assert sorted(row.n for row in rows) == lengths
    for n, n_used, vector in rows:
        assert (n_used, vector) == (n + 1, pytest.approx([n / (n + 1), 1 / (n + 1)]))


def test_embeddings_match_with_and_without_broadcast(spark, small_dir):
    inputs = InputTables(spark, small_dir)
    models = [
        WordModel(inputs["word_vectors"], max_bytes) for max_bytes in (0, 1 << 30)
    ]
    assert_same_table(
        *(model.embed(searched_terms(inputs), "term").toArrow() for model in models)
    )
    assert_same_table(
        *(model.embed(searched_words(inputs), "word").toArrow() for model in models)
    )
    assert_same_table(
        *(model.compose(searched_words(inputs)).toArrow() for model in models)
    )


def test_groups_are_averaged_across_batches(spark):
    matrix = np.random.default_rng(4).normal(size=(200, 3))
    groups = np.maximum(np.arange(200) // 4, 25)
    df = make_vector_df(spark, "id", matrix).selectExpr(
        "greatest(id div 4, 25) AS key", "vector"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        means = mean_vectors(df, "key").collect()
    assert sorted(row.key for row in means) == list(range(25, 50))
    for key, n, vector in means:
        assert n == sum(groups == key) and np.allclose(
            vector, matrix[groups == key].mean(axis=0)
        )


def test_model_rejects_inconsistent_vector_dimensions(spark):
    vectors_df = spark.createDataFrame(
        [("a", [1.0]), ("b", [1.0, 2.0])], ["word", "vector"]
    )
    with pytest.raises(ValueError, match="different lengths"):
        WordModel(vectors_df).embed(vectors_df.select("word"), "word")


@pytest.mark.parametrize(
    "route",
    [
        {"smaller": "items"},
        {"smaller": "queries"},
        {"max_broadcast_bytes": 0, "tile_rows": 16},
    ],
    ids=["items broadcast", "queries broadcast", "tiled"],
)
@pytest.mark.parametrize("k", [1, 7, 200])
def test_exact_neighbours_match_brute_force(spark, route, k):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(50, 5))
    items = rng.normal(size=(90, 5))
    items[60:] = items[0] * rng.uniform(0.5, 2, size=(30, 1))
    input_dfs = make_vector_df(spark, "q", queries), make_vector_df(
        spark, "item", items
    )
    neighbours_df = find_nearest(*input_dfs, k, **route)

    cosines = to_normalized_matrix(queries) @ to_normalized_matrix(items).T
    top_k_indices = np.argsort(-cosines.round(6), axis=1, kind="stable")[:, :k]
    actual = neighbours_df.orderBy("q", "rank_no").toArrow()
    assert actual["item"].to_pylist() == top_k_indices.ravel().tolist()
    assert np.allclose(
        actual["cosine"], np.take_along_axis(cosines, top_k_indices, axis=1).ravel()
    )


def test_near_duplicates_are_connected_without_enumerating_all_pairs(spark):
    rng = np.random.default_rng(2)
    matrix = np.repeat(np.eye(4), [300, 20, 2, 1], axis=0)
    df = make_vector_df(spark, "id", matrix + rng.normal(scale=0.01, size=matrix.shape))
    queries_df = df.withColumn("cells", F.lit([0]))
    items_df = df.withColumn("cell", F.lit(0))
    edges_df = find_edges_in_cells(queries_df, items_df, 0.95, tile_rows=128)

    assert edges_df.count() < 10 * len(matrix)
    component_sizes_df = connected_components(edges_df).groupBy("root").count()
    assert sorted(collect_sorted(component_sizes_df)) == [(0, 299), (300, 19), (320, 1)]


@pytest.mark.parametrize("n_directions", [1, 2, 19, 20, 21, 45])
def test_topic_count_is_min_of_requested_and_distinct_directions(spark, n_directions):
    # Most vectors are nearly parallel, which makes empty topic clusters more likely.
    rng = np.random.default_rng(n_directions)
    directions = np.eye(6)[np.arange(n_directions) % 3] + rng.normal(
        0, 0.01, (n_directions, 6)
    )
    df = make_vector_df(spark, "id", np.vstack([directions, 3 * directions]))
    topics = [row.topic for row in sorted(with_topics(df, 20, seed=1).collect())]
    assert set(topics) == set(range(min(20, n_directions)))
    assert topics[:n_directions] == topics[n_directions:]


def test_probed_cells_match_country_and_cover_min_products(spark):
    matrix = np.random.default_rng(3).normal(size=(600, 8))
    products_df = make_vector_df(spark, "product_id", matrix).withColumn(
        "country_id", F.when(F.col("product_id") < 597, 1).otherwise(2).cast("long")
    )
    centroids = fit_centroids(products_df)
    cells = {centroid["cell"]: centroid for centroid in centroids.table.collect()}
    assert 12 < len(cells) < 50

    for row in centroids.with_cells(
        centroids.with_cell(products_df), 2, min_products=100
    ).collect():
        assert row.cells[0] == row.cell
        assert {cells[cell]["country_id"] for cell in row.cells} == {row.country_id}
        cell_sizes = [cells[cell]["n_products"] for cell in row.cells]
        assert sum(cell_sizes) >= (100 if row.country_id == 1 else 3)
        assert len(cell_sizes) <= 2 or sum(cell_sizes[:-1]) < 100


def test_cell_assignments_match_with_and_without_broadcast(spark, monkeypatch):
    def assign_cells():
        centroids = Centres(
            fit_centroids(products_df.filter("product_id < 900"), density=2).table
        )
        return sorted(
            centroids.with_cells(products_df, 3, min_products=60)
            .drop("vector")
            .collect()
        )

    matrix = np.vstack([np.random.default_rng(5).normal(size=(900, 12)), np.zeros(12)])
    products_df = make_vector_df(spark, "product_id", matrix)
    products_df = products_df.withColumn("country_id", F.least("product_id", F.lit(2)))
    broadcast_rows = assign_cells()
    monkeypatch.setattr("aislewise.operators.cells.MAX_BROADCAST_CENTRES", 8)
    monkeypatch.setattr("aislewise.operators.joins.MAX_BROADCAST_ROWS", 1)
    assert assign_cells() == broadcast_rows
    assert len({row.cells[0] for row in broadcast_rows if row.cells}) > 40


def test_top_k_is_merged_across_batches_within_a_task(spark):
    matrix = np.random.default_rng(6).integers(1, 4, size=(300, 3)).astype(float)
    queries_df = make_vector_df(spark, "query", matrix[:20])
    items_df = make_vector_df(spark, "item", matrix)
    expected = collect_sorted(find_nearest(queries_df, items_df, 5).drop("cosine"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        neighbours_df = find_nearest(
            queries_df, items_df.coalesce(2), 5, smaller="queries"
        )
        assert collect_sorted(neighbours_df.drop("cosine")) == expected

"""Test lookups that use a model trained and saved by the library."""

import numpy as np
import pytest

from aislewise.models.product_index import ProductIndex
from aislewise.models.word_model import WordModel
from aislewise.models.word_training import load_model
from aislewise.plans import lookups
from aislewise.plans.index import search_product_matches
from aislewise.plans.words import similar_words
from aislewise.sources.inputs import InputTables
from tests.support import assert_matches_sql, assert_same_table, to_normalized_matrix
from tests.test_training import ALL_WORDS

REQUESTS = f"""
FROM (SELECT 'word' AS kind, word AS request FROM ({ALL_WORDS})
      UNION SELECT 'id', product_id FROM products WHERE country_id = 1
      UNION SELECT 'text', search_text FROM menu_searches
      UNION SELECT 'text', search_text FROM nested_searches)
WHERE request IS NOT NULL
"""


@pytest.fixture(scope="module")
def first_run(spark, medium_dir, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    return store, lookups.trained_model_lookups(spark, medium_dir, store_dir=store)


@pytest.fixture
def model_dir(first_run, monkeypatch):
    monkeypatch.setattr(
        lookups, "save_subword_model", lambda *_: pytest.fail("trained again")
    )
    monkeypatch.setattr(ProductIndex, "build", lambda *_: pytest.fail("indexed again"))
    return f"{first_run[0]}/catalog/1/subword_model"


def test_every_request_returns_nearest_neighbours(
    spark, medium_dir, first_run, model_dir
):
    assert_matches_sql(first_run[1].select("kind", "request"), medium_dir, REQUESTS)
    rows = first_run[1].toArrow().to_pylist()
    words = dict(
        load_model(InputTables(spark, medium_dir), model_dir).vectors.collect()
    )
    indexed_rows = [row for row in rows if row["kind"] == "id" and row["vector"]]
    products = {str(int(row["request"])): row["vector"] for row in indexed_rows}
    for kind, candidates in {"word": words, "id": products, "text": products}.items():
        matrix = to_normalized_matrix(candidates.values())
        hits = []
        for row in (row for row in rows if row["kind"] == kind):
            if row["vector"] is None:
                assert row["found"] == row["cosines"] == []
                continue
            cosines = dict(
                zip(candidates, matrix @ to_normalized_matrix([row["vector"]])[0])
            )
            if kind == "word":
                cosines.pop(row["request"], None)
            assert (
                len(set(row["found"])) == 10
                and row["cosines"] == sorted(row["cosines"])[::-1]
            )
            assert np.allclose(row["cosines"], [cosines[item] for item in row["found"]])
            top_k_threshold = np.partition(list(cosines.values()), -10)[-10]
            hits += [cosine >= top_k_threshold - 0.00001 for cosine in row["cosines"]]
        assert np.mean(hits) >= 0.9


def test_new_requests_reuse_stored_model_and_index(
    spark, medium_dir, first_run, model_dir
):
    rows = lookups.trained_model_lookups(
        spark,
        medium_dir,
        1,
        first_run[0],
        words=["aceitte"],
        ids=["none"],
        texts=["¡ACEITE 1 l!"],
    ).collect()
    results = {row.kind: row.found for row in rows}
    assert (
        "aceite" in results["word"]
        and results["id"] == []
        and len(results["text"]) == 10
    )


def test_other_jobs_accept_saved_model(spark, medium_dir, first_run, model_dir):
    expected = first_run[1].filter("kind = 'word' AND request = 'aceite'").first()
    neighbours = (
        similar_words(spark, medium_dir, model_dir=model_dir)
        .filter("word = 'aceite'")
        .collect()
    )
    assert {row.similar_word for row in neighbours} == set(expected.found)
    matches_df = search_product_matches(
        spark, medium_dir, 1, first_run[0], model_dir=model_dir
    )
    assert (
        "aceite"
        in matches_df.filter("term = 'aceite' AND rank_no = 1")
        .first()
        .product_name.lower()
    )


def test_subword_embeddings_match_for_broadcast_and_join(spark, medium_dir, model_dir):
    broadcast_model = load_model(InputTables(spark, medium_dir), model_dir)
    join_model = WordModel(
        broadcast_model.vectors,
        max_broadcast_bytes=0,
        learned_pieces=broadcast_model.pieces(),
    )
    texts_df = spark.createDataFrame(
        [("aceitte oliva",), ("oliva qqqq aceitte",), ("",)], ["text"]
    )
    joined_df = join_model.embed(texts_df, "text")
    assert_same_table(
        joined_df.toArrow(), broadcast_model.embed(texts_df, "text").toArrow()
    )
    assert joined_df.select("vector").distinct().count() == 2

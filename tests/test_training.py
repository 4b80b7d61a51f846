"""Tests for the vocabulary and embedding quality of trained word models."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from aislewise.models import skip_gram
from aislewise.models.word_model import WordModel
from aislewise.models.word_training import train_subword_vectors, train_word_vectors
from aislewise.plans import training
from aislewise.plans.catalog import product_corpus_export
from aislewise.plans.catalog_sql import (
    CORPUS_WORD_COUNTS,
    DEFAULT_COUNTRY_NAMES,
    current_products_where,
)
from aislewise.plans.terms_sql import SEARCHED_WORDS
from aislewise.sources.tables import StoredTable
from tests.support import (
    assert_matches_sql,
    sql_rows,
    collect_sorted,
    to_normalized_matrix,
    write_tables,
)

VOCABULARY = f"FROM ({CORPUS_WORD_COUNTS}) WHERE n_occurrences >= 5"
ALL_WORDS = f"SELECT word FROM ({CORPUS_WORD_COUNTS}) UNION {SEARCHED_WORDS}"


def vectors_by_word(df):
    vectors = {row.word: np.array(row.vector) for row in df.collect()}
    assert all(
        vector.shape == (100,) and np.isfinite(vector).all()
        for vector in vectors.values()
    )
    return vectors


def same_label_probability(labels):
    counts = np.array(list(Counter(labels).values()))
    return (counts * (counts - 1)).sum() / (counts.sum() * (counts.sum() - 1))


def same_category_lift(vectors, input_dir):
    """Return the lift over chance of a word's nearest neighbour sharing its top-level category."""
    category_counts = defaultdict(Counter)
    for row in sql_rows(
        input_dir, f"SELECT * {DEFAULT_COUNTRY_NAMES} AND category_path <> ''"
    ):
        for word in set(row["clean_text"].split()):
            category_counts[word][row["category_path"].split(" > ")[0]] += 1
    labels = np.array(
        [
            max(
                sorted(category_counts[word]), key=category_counts[word].get, default=""
            )
            for word in vectors
        ]
    )
    matrix = to_normalized_matrix(vectors.values())
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -2)
    return np.mean(labels == labels[cosines.argmax(axis=1)]) / same_label_probability(
        labels
    )


def test_every_frequent_word_gets_a_vector(spark, data_dir):
    model = training.word_model_train(spark, data_dir)
    assert_matches_sql(model.drop("vector"), data_dir, VOCABULARY)
    assert all(vector.any() for vector in vectors_by_word(model).values())


def test_nearest_neighbour_words_share_category(spark, large_dir):
    assert (
        same_category_lift(
            vectors_by_word(training.word_model_train(spark, large_dir)), large_dir
        )
        >= 5
    )


@pytest.mark.parametrize("train", [train_word_vectors, train_subword_vectors])
def test_more_blocks_do_not_degrade_embedding_quality(
    spark, large_dir, monkeypatch, train
):
    def measure_lift(n_blocks):
        monkeypatch.setattr(skip_gram, "MIN_BLOCKS", n_blocks)
        model = train(corpus).withColumnRenamed("token", "word")
        words = model.filter("kind = 'word'") if "kind" in model.columns else model
        return same_category_lift(vectors_by_word(words), large_dir)

    corpus = product_corpus_export(spark, large_dir)
    assert measure_lift(64) >= 0.95 * measure_lift(4) >= 5


@pytest.mark.parametrize("names", [["pan"] * 5, ["pan", "sal"] * 5, ["pan sal"] * 4])
def test_tiny_corpora_produce_valid_models(spark, tmp_path, names):
    input_dir = write_tables(
        tmp_path, products=[{"country_id": 1, "product_name": n} for n in names]
    )
    model = training.word_model_train(spark, input_dir)
    assert_matches_sql(model.drop("vector"), input_dir, VOCABULARY)
    assert all(vector.any() for vector in vectors_by_word(model).values())


def test_subword_model_embeds_typos_near_correct_words(spark, large_dir):
    model = training.subword_model_train(spark, large_dir)
    expected = f"""
    SELECT word, word IN (SELECT word {VOCABULARY}) AS in_vocabulary FROM ({ALL_WORDS})
    """
    assert_matches_sql(model.drop("vector"), large_dir, expected)
    vectors = vectors_by_word(model)
    vocabulary = [row["word"] for row in sql_rows(large_dir, VOCABULARY)]
    assert (
        same_category_lift({word: vectors[word] for word in vocabulary}, large_dir) >= 5
    )

    typos_sql = f"""
    WITH known AS ({VOCABULARY}), typo AS (FROM ({ALL_WORDS}) ANTI JOIN known USING (word))
    SELECT typo.word, min(known.word) AS meant
    FROM typo JOIN known ON abs(length(typo.word) - length(known.word)) <= 1
    WHERE length(typo.word) >= 6 AND levenshtein(typo.word, known.word) = 1
    GROUP BY ALL HAVING count(*) = 1
    """
    matrix = to_normalized_matrix(vectors[word] for word in vocabulary)
    hits_at_10 = [
        vocabulary.index(row["meant"])
        in np.argsort(-(matrix @ vectors[row["word"]]))[:10]
        for row in sql_rows(large_dir, typos_sql)
    ]
    assert len(hits_at_10) > 500 and np.mean(hits_at_10) >= 0.7


def test_catalog_model_run_pairs_products_in_same_category(spark, large_dir):
    products = sql_rows(large_dir, current_products_where("country_id = 1"))
    categories = {row["product_id"]: row["category_path"] for row in products}
    indexed = (
        training.catalog_model_run(spark, large_dir).filter("is_indexed").collect()
    )
    hits = [
        categories[r.product_id] == categories[r.nearest_id]
        for r in indexed
        if categories[r.product_id]
    ]
    assert np.mean(hits) >= 20 * same_label_probability(
        categories[row.product_id] for row in indexed
    )


def test_restarted_run_reuses_saved_model(spark, awkward_dir, tmp_path, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("aislewise.operators.cells.Centres.with_cell", interrupt)
        training.catalog_model_run(spark, awkward_dir, store_dir=str(tmp_path))

    monkeypatch.setattr(
        training, "train_word_vectors", lambda *_: pytest.fail("trained again")
    )
    result = training.catalog_model_run(spark, awkward_dir, store_dir=str(tmp_path))
    expected = f"SELECT product_id, clean_text FROM ({current_products_where('country_id = 1')})"
    assert_matches_sql(result.select("product_id", "clean_text"), awkward_dir, expected)

    saved_model = WordModel(
        StoredTable(spark, tmp_path / "catalog/1/word_model").read()
    )
    rows = saved_model.embed(result, "clean_text").collect()
    vectors = {row.product_id: row.vector for row in rows}
    assert {row.is_indexed for row in rows} == {True, False}
    for row in rows:
        assert row.is_indexed == any(row.vector) == (row.nearest_id is not None)
        if row.is_indexed:
            vector, nearest_vector = to_normalized_matrix(
                [row.vector, vectors[row.nearest_id]]
            )
            assert row.nearest_id != row.product_id and row.cosine == pytest.approx(
                vector @ nearest_vector
            )

    rerun_result = training.catalog_model_run(
        spark, awkward_dir, store_dir=str(tmp_path)
    )
    assert collect_sorted(rerun_result.drop("cosine")) == collect_sorted(
        result.drop("cosine")
    )

"""Tests for language identification, with accuracy evaluated on held-out documents."""

import zlib

import numpy as np
import pytest

from aislewise.llm.jobs import document_languages
from aislewise.llm.language import (
    _extract_features,
    _sample_by_language,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import make_df, make_edge_case_rows, with_conflicting_columns
from tests.support import read_table

# Synthetic sentences in Latin and Greek scripts.
LATIN = "the cat sat on the mat and then left"
GREEK = "η γάτα κάθισε στο χαλί και μετά έφυγε"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, LATIN, "en"),
        (1, LATIN, "en"),
        (2, GREEK, "el"),
        (3, "123", "xx"),
        (4, "x", None),
    ]
    return train_language_model(
        with_conflicting_columns(make_df(spark, [*rows, (5, None, "yy")]))
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table(medium_dir, "documents").to_pylist()
    }
    rows = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_feature_dot_product_matches_presence_kernel():
    def extract_ngrams(text):
        padded = b"   " + text + b"   "
        return {
            padded[start : start + n]
            for start in range(len(text) + 3)
            for n in range(1, 5)
        }

    a, b = b"banana bandana", b"cabana"
    features = _extract_features([a, b])
    expected = len(extract_ngrams(a) & extract_ngrams(b)) / np.sqrt(
        len(extract_ngrams(a)) * len(extract_ngrams(b))
    )
    assert features[0] @ features[1] == pytest.approx(expected)
    assert (features[1] == _extract_features([b])[0]).all()


def test_long_documents_are_classified_on_full_text(spark, model):
    latin, greek = f"{LATIN} ", f"{GREEK} "
    rows = [(1, latin * 500 + greek * 2000), (2, greek * 200 + latin * 2000)]
    predictions = (
        identify_languages(make_df(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == ["el", "en"]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15 😀")]
    predictions = identify_languages(
        with_conflicting_columns(make_df(spark, rows)), model
    ).collect()
    assert model.languages == ["el", "en"]
    for (doc_id, text, *_), row in zip(rows, predictions, strict=True):
        assert row.doc_id == doc_id
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert row.lang_pred != "und" or row.score == 0


def test_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [(i, f"text {i}", "rare" if i < 5 else "common") for i in range(2000)]
    counts = dict(
        _sample_by_language(make_df(spark, rows), max_documents=40)
        .groupBy("lang")
        .count()
        .collect()
    )
    assert counts["rare"] == 5 and 0 < counts["common"] <= 35


def test_training_and_prediction_handle_empty_input(spark, model):
    empty_model = train_language_model(make_df(spark, []))
    assert identify_languages(make_df(spark, [(1, LATIN)]), empty_model).collect() == [
        (1, "und", 0.0)
    ]
    assert identify_languages(make_df(spark, []), model).count() == 0

"""Unsupervised training of word embeddings on product names, and loading of saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.models.skip_gram import (
    TrainingSettings,
    train_skip_gram,
    build_vocabulary,
    blend_subword_vectors,
)
from aislewise.models.word_model import WordModel
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import StoredTable


def train_word_vectors(
    corpus: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return `word`, `n_occurrences` and a skip-gram `vector` per frequent word in `clean_text`."""
    vocabulary = build_vocabulary(corpus, settings)
    token_vectors = train_skip_gram(corpus, vocabulary, settings, with_pieces=False)
    return vocabulary.join(
        token_vectors.select(F.col("token").alias("word"), "vector"), "word"
    )


def train_subword_vectors(
    corpus: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train a `vector` per `token`; `kind` distinguishes frequent words from their subwords."""
    token_vectors = train_skip_gram(
        corpus, build_vocabulary(corpus, settings), settings
    )
    return blend_subword_vectors(materialize(token_vectors, "parts"))


def load_model(inputs: InputTables, model_dir: str | None = None) -> WordModel:
    """Load the word or subword model at `model_dir`, defaulting to the `word_vectors` input."""
    if model_dir is None:
        return WordModel(inputs["word_vectors"])
    model_df = StoredTable(inputs.spark, model_dir).read()
    if "kind" not in model_df.columns:
        return WordModel(model_df)
    words, subwords = (
        model_df.filter(F.col("kind") == kind).select(
            F.col("token").alias(kind), "vector"
        )
        for kind in ("word", "piece")
    )
    return WordModel(words, learned_pieces=subwords)

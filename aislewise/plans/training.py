"""Jobs that train word models on a catalog, including the end-to-end nearest-neighbour pipeline."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import HOME_COUNTRY_ID
from aislewise.models.product_index import ProductIndex
from aislewise.models.skip_gram import TrainingSettings
from aislewise.models.word_model import WordModel
from aislewise.models.word_training import (
    load_model,
    train_subword_vectors,
    train_word_vectors,
)
from aislewise.operators.catalog import filter_by_country, with_clean_name, count_words
from aislewise.operators.terms import searched_words
from aislewise.plans.catalog import catalog_dir, product_corpus_export
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import materialize, resolve_store_folder
from aislewise.sources.tables import StoredTable


def _word_model_table(
    spark: SparkSession, store_dir: str, country_id: int
) -> StoredTable:
    return StoredTable(spark, f"{catalog_dir(spark, store_dir, country_id)}/word_model")


def word_model_train(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Export one country's corpus, train word vectors on it, then save and reload them."""
    store_dir = resolve_store_folder(spark, store_dir)
    corpus = product_corpus_export(spark, data_dir, country_id, store_dir)
    table = _word_model_table(spark, store_dir, country_id)
    return table.replace(
        train_word_vectors(corpus, settings), settings=asdict(settings)
    )


def subword_model_dir(spark: SparkSession, store_dir: str, country_id: int) -> str:
    """Return the path of one country's subword model in the store."""
    return f"{catalog_dir(spark, store_dir, country_id)}/subword_model"


def save_subword_model(
    inputs: InputTables, country_id: int, store_dir: str, settings: TrainingSettings
) -> str:
    """Train one country's subword model from scratch, save it and return its path."""
    corpus = product_corpus_export(inputs.spark, inputs.data_dir, country_id, store_dir)
    model_dir = subword_model_dir(inputs.spark, store_dir, country_id)
    vectors = train_subword_vectors(corpus, settings)
    StoredTable(inputs.spark, model_dir).replace(vectors, settings=asdict(settings))
    return model_dir


def words_in_use(inputs: InputTables, country_id: int) -> DataFrame:
    """Return each distinct `word` from one country's product names and from all searches."""
    word_counts = count_words(
        with_clean_name(filter_by_country(inputs["products"], country_id))
    )
    return word_counts.select("word").union(searched_words(inputs)).distinct()


def subword_model_train(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train word and subword vectors jointly, so that the model can embed misspellings.

    Saves the word and subword vectors, and returns the saved model's embedding of every word in
    the catalog and the searches. Searches are not part of the training data.
    """
    inputs = InputTables(spark, data_dir)
    words = materialize(words_in_use(inputs, country_id), "words")
    model_dir = save_subword_model(
        inputs, country_id, resolve_store_folder(spark, store_dir), settings
    )
    return load_model(inputs, model_dir).word_vectors(words)


def catalog_model_run(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run the catalog pipeline: clean, export, train, embed, index and find nearest neighbours.

    On restart, a model that was fully saved with the same settings is reused, and an index built
    with that model is updated instead of rebuilt.
    """
    products = filter_by_country(InputTables(spark, data_dir)["products"], country_id)
    store_dir = resolve_store_folder(spark, store_dir)
    model_table = _word_model_table(spark, store_dir, country_id)
    if model_table.notes.get("settings") == asdict(settings):
        model = WordModel(model_table.read())
    else:
        model = WordModel(
            word_model_train(spark, data_dir, country_id, store_dir, settings)
        )

    index_path = f"{catalog_dir(spark, store_dir, country_id)}/word_model_index"
    index = ProductIndex.refresh(index_path, products, model)
    # Two neighbours are enough, since at most one is a self-match.
    nearest_neighbours = (
        index.similar(2)
        .filter(F.col("similar_id") != F.col("product_id"))
        .groupBy("product_id")
        .agg(
            F.min_by("similar_id", "rank_no").alias("nearest_id"),
            F.min_by("cosine", "rank_no").alias("cosine"),
        )
    )
    listings = index.listings().select(
        "product_id", "clean_text", F.col("reason").isNull().alias("is_indexed")
    )
    return listings.join(nearest_neighbours, "product_id", "left")

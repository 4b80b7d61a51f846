"""Intermediate steps from raw product names and searches to clean text, vectors and index cells."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import HOME_COUNTRY_ID
from aislewise.functions import text
from aislewise.functions.rules import product_number
from aislewise.models.product_index import embed_products
from aislewise.models.word_model import WordModel
from aislewise.operators.catalog import latest_versions, filter_by_country
from aislewise.operators.neighbours import find_nearest
from aislewise.operators.terms import search_texts, searched_words, with_term
from aislewise.plans.index import Catalog
from aislewise.sources.inputs import InputTables

_CLEANING_STEPS = [
    text.flatten_newlines,
    text.fold_to_ascii,
    text.strip_punctuation,
    text.drop_short_tokens,
    text.strip_digits,
    F.lower,
    text.strip_edges,
]


def _trace_cleaning_step(
    inputs: InputTables, step: Callable[[Column], Column]
) -> DataFrame:
    """Return each product name before and after the given cleaning step."""
    input_col = F.col("product_name")
    for prior_step in _CLEANING_STEPS[: _CLEANING_STEPS.index(step)]:
        input_col = prior_step(input_col)
    names = (
        inputs["products"]
        .fillna("")
        .select("product_id", input_col.alias("text_before"))
    )
    return names.withColumn("text_after", step(F.col("text_before")))


def names_on_one_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names before and after replacing newlines with spaces."""
    return _trace_cleaning_step(InputTables(spark, data_dir), text.flatten_newlines)


def names_in_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names before and after ASCII folding."""
    return _trace_cleaning_step(InputTables(spark, data_dir), text.fold_to_ascii)


def names_without_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names before and after removing punctuation."""
    return _trace_cleaning_step(InputTables(spark, data_dir), text.strip_punctuation)


def names_without_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names before and after removing numeric and single-letter tokens."""
    return _trace_cleaning_step(InputTables(spark, data_dir), text.drop_short_tokens)


def names_without_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names before and after removing the remaining digits."""
    return _trace_cleaning_step(InputTables(spark, data_dir), text.strip_digits)


def names_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names before and after trimming leading and trailing whitespace."""
    return _trace_cleaning_step(InputTables(spark, data_dir), text.strip_edges)


def country_products(
    spark: SparkSession, data_dir: str, country_id: int = HOME_COUNTRY_ID
) -> DataFrame:
    """Return the raw product rows for one country."""
    return filter_by_country(InputTables(spark, data_dir)["products"], country_id)


def filled_listings(
    spark: SparkSession, data_dir: str, country_id: int = HOME_COUNTRY_ID
) -> DataFrame:
    """Return the id, name and category of one country's products, with nulls replaced by ''."""
    products = country_products(spark, data_dir, country_id)
    return products.select("product_id", "product_name", "category_path").fillna("")


def product_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product id with its numeric index id, or null if it has none."""
    numeric_id = product_number(F.col("product_id")).alias("product_number")
    return InputTables(spark, data_dir)["products"].select("product_id", numeric_id)


def spelling_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct search text with its normalized term, or null if it has none."""
    distinct_texts = (
        search_texts(InputTables(spark, data_dir)).select("search_text").distinct()
    )
    return with_term(distinct_texts, keep_termless=True)


def composed_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary search words with vectors composed from their subwords."""
    inputs = InputTables(spark, data_dir)
    return WordModel(inputs["word_vectors"]).compose(searched_words(inputs))


def product_vectors(
    spark: SparkSession, data_dir: str, country_id: int = HOME_COUNTRY_ID
) -> DataFrame:
    """Return the embeddings of one country's current products, including zero vectors."""
    catalog = Catalog(InputTables(spark, data_dir), country_id)
    embeddings = embed_products(latest_versions(catalog.products), catalog.model)
    return embeddings.select("product_id", "clean_text", "vector")


def product_cells(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the index cell assigned to each product."""
    index = Catalog(InputTables(spark, data_dir), country_id, store_dir).index()
    return index.entries().select("cell", "product_id", "clean_text")


def product_keywords(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the exact `k` nearest words to each product, to help interpret its embedding."""
    catalog = Catalog(InputTables(spark, data_dir), country_id, store_dir)
    products = catalog.vectors().select("product_id", "vector")
    matches = find_nearest(products, catalog.model.directed_words(), k)
    return matches.select("product_id", "rank_no", "word", "cosine")

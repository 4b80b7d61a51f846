"""Jobs that preprocess product catalog text for modelling."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import HOME_COUNTRY_ID
from aislewise.functions.text import clean_text, split_words
from aislewise.operators.catalog import (
    filter_by_country,
    count_ngrams,
    find_units_of_measure,
    with_clean_name,
    remove_words,
)
from aislewise.operators.rows import profile_columns, sample_rows
from aislewise.operators.transliteration import (
    collect_non_ascii_graphemes,
    transliterate,
    build_transliteration_table,
)
from aislewise.sources.corpus import read_corpus, write_corpus
from aislewise.sources.inputs import InputTables, Tables
from aislewise.sources.published import publish
from aislewise.sources.scratch import materialize, resolve_store_folder
from aislewise.sources.tables import StoredTable

# Maps each table that contains free text to its text column.
TEXT_COLUMNS = {
    "products": "product_name",
    "menu_searches": "search_text",
    "nested_searches": "search_text",
}


def catalog_dir(spark: SparkSession, store_dir: str | None, country_id: int) -> str:
    """Return the directory for one country's catalog exports, models and indexes."""
    return f"{resolve_store_folder(spark, store_dir)}/catalog/{country_id}"


def raw_texts(tables: Tables) -> DataFrame:
    """Union non-null product and search text as `raw_text`, with `source_table` and `loaded_at`."""
    text_dfs = [
        tables[name].select(
            F.lit(name).alias("source_table"),
            F.col(column).alias("raw_text"),
            "loaded_at",
        )
        for name, column in TEXT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, text_dfs).filter(F.col("raw_text").isNotNull())


def product_names_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase product names and strip accents, punctuation, numbers and isolated letters."""
    return with_clean_name(InputTables(spark, data_dir)["products"]).drop("loaded_at")


def product_full_text_clean(
    spark: SparkSession, data_dir: str, country_id: int = HOME_COUNTRY_ID
) -> DataFrame:
    """Concatenate category and name, then clean the text with no limit on replacements."""
    products = filter_by_country(
        InputTables(spark, data_dir)["products"], country_id
    ).fillna("")
    texts = products.select(
        "product_id",
        F.concat_ws(" ", "category_path", "product_name").alias("full_text"),
    )
    return texts.withColumn("clean_text", clean_text(F.col("full_text"), cap=None))


def catalog_profile(
    spark: SparkSession, data_dir: str, country_id: int = HOME_COUNTRY_ID
) -> DataFrame:
    """Profile one country's catalog: data type, non-null count and empty count per column."""
    products = filter_by_country(InputTables(spark, data_dir)["products"], country_id)
    return profile_columns(
        products.withColumn("clean_text", clean_text(F.col("product_name")))
    )


def catalog_sample(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    n: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Sample `n` random products with their raw and cleaned names, to spot-check the cleaning."""
    products = filter_by_country(InputTables(spark, data_dir)["products"], country_id)
    listings = products.select("product_id", "product_name", "category_path").fillna("")
    return with_clean_name(sample_rows(listings, n, seed))


def product_corpus_export(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
) -> DataFrame:
    """Export one country's cleaned names as a CSV corpus, then read it back and return it.

    The directory `<store_dir>/catalog/<country_id>/corpus` contains only the latest export.
    """
    names = with_clean_name(
        filter_by_country(InputTables(spark, data_dir)["products"], country_id)
    )
    path = f"{catalog_dir(spark, store_dir, country_id)}/corpus"
    publish(spark, path, partial(write_corpus, names))
    return read_corpus(spark, path)


def name_ngram_counts(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    longest: int = 3,
) -> DataFrame:
    """Count word n-grams in cleaned product names, to identify units and stop words."""
    names = with_clean_name(
        filter_by_country(InputTables(spark, data_dir)["products"], country_id)
    )
    return count_ngrams(names, longest)


def product_names_without_units(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
) -> DataFrame:
    """Find and store the units of measure of a catalog, and remove them from its cleaned names."""
    products = filter_by_country(InputTables(spark, data_dir)["products"], country_id)
    units_table = StoredTable(
        spark, f"{catalog_dir(spark, store_dir, country_id)}/units"
    )
    # Safe to collect: units have at most three letters, so the list is small for any catalog size.
    units = [
        row.unit
        for row in units_table.replace(find_units_of_measure(products)).collect()
    ]
    return remove_words(
        with_clean_name(products).select("product_id", "clean_text"), units
    )


def name_transliteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate distinct product names and searches from any script to ASCII, then clean them.

    `n_words_gained` is the number of additional words retained compared with cleaning alone.
    """
    grouped = raw_texts(InputTables(spark, data_dir)).groupBy(
        "source_table", "raw_text"
    )
    texts = materialize(grouped.agg(F.count("*").alias("n_rows")), "texts")
    lookup_table = build_transliteration_table(
        spark, collect_non_ascii_graphemes(texts, "raw_text")
    )
    n_baseline_words = F.size(split_words(clean_text(F.col("raw_text"), cap=None)))
    return (
        texts.withColumn("ascii_text", transliterate(F.col("raw_text"), lookup_table))
        .withColumn("clean_text", clean_text(F.col("ascii_text"), cap=None))
        .withColumn(
            "n_words_gained", F.size(split_words("clean_text")) - n_baseline_words
        )
    )

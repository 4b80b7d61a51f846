"""Product listings: name cleaning, version deduplication, word counts and units of measure."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.domain import PRODUCT_KEY
from aislewise.functions.rules import product_number
from aislewise.functions.text import clean_text, fold_to_ascii, word_ngrams, split_words

# Columns that identify and order a listing's versions; the maximum is the latest version.
VERSION_COLUMNS = ("loaded_at", "product_name", "category_path")

# Maximum letters in a unit of measure, which caps the number of distinct units at 18,278.
MAX_UNIT_LENGTH = 3


def filter_by_country(products: DataFrame, country_id: int) -> DataFrame:
    """Return the rows for the given country."""
    return products.filter(F.col("country_id") == country_id)


def with_clean_name(products: DataFrame) -> DataFrame:
    """Add the cleaned product name as `clean_text` and fill null input strings with ''."""
    cleaned = products.withColumn("clean_text", clean_text(F.col("product_name")))
    return cleaned.fillna("", products.columns)


def versions_with_numeric_id(products: DataFrame) -> DataFrame:
    """Parse `product_id` as a number, drop rows with invalid ids and fill null strings with ''."""
    parsed = products.withColumn("product_id", product_number(F.col("product_id")))
    return parsed.filter(F.col("product_id").isNotNull()).fillna("")


def latest_versions(products: DataFrame) -> DataFrame:
    """Return each listing's latest version per country, breaking ties by greatest name and path."""
    return (
        versions_with_numeric_id(products)
        .groupBy(*PRODUCT_KEY)
        .agg(F.max(F.struct(*VERSION_COLUMNS)).alias("version"))
        .select(*PRODUCT_KEY, "version.*")
    )


def current_products(products: DataFrame) -> DataFrame:
    """Return `latest_versions` with a `clean_text` column added."""
    return with_clean_name(latest_versions(products))


def count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each word in `clean_text`."""
    words = texts.select(F.explode(split_words("clean_text")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n_occurrences"))


def count_ngrams(texts: DataFrame, max_n: int) -> DataFrame:
    """Count total and document frequency of each n-gram of up to `max_n` words in `clean_text`."""
    text_counts = texts.groupBy(split_words("clean_text").alias("words")).agg(
        F.count("*").alias("n")
    )
    ngrams_by_length = [
        F.struct(
            F.lit(length).alias("n_words"),
            F.sort_array(word_ngrams(F.col("words"), length)).alias("runs"),
        )
        for length in range(1, max_n + 1)
    ]

    def flag_first_occurrence(ngram: Column, index: Column) -> Column:
        # The array is sorted, so duplicate n-grams within a text are adjacent.
        is_first = ~ngram.eqNullSafe(F.get("runs", index - 1))
        return F.struct(ngram.alias("ngram"), is_first.alias("is_first"))

    return (
        text_counts.select("n", F.inline(F.array(*ngrams_by_length)))
        .select("n", "n_words", F.inline(F.transform("runs", flag_first_occurrence)))
        .groupBy("ngram", "n_words")
        .agg(
            F.sum("n").alias("n_occurrences"),
            F.sum(F.when(F.col("is_first"), F.col("n"))).alias("n_names"),
        )
    )


def find_units_of_measure(products: DataFrame) -> DataFrame:
    """Find short alphabetic tokens, such as 'ml', that follow a digit in most occurrences."""
    name = F.lower(fold_to_ascii(F.col("product_name")))
    tokens = F.regexp_extract_all(name, F.lit("(?:[0-9] ?)?[a-z]+"), 0)
    letters = F.btrim("run", F.lit("0123456789 "))
    return (
        products.select(F.explode(tokens).alias("run"))
        .filter(F.length(letters) <= MAX_UNIT_LENGTH)
        .groupBy(letters.alias("unit"))
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_if(F.col("run") != letters).alias("n_after_digit"),
        )
        .filter(2 * F.col("n_after_digit") > F.col("n_occurrences"))
    )


def remove_words(texts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add `bare_text` (`clean_text` without `stop_words`) and the count `n_removed`."""
    filtered_words = F.filter("_words", lambda word: ~word.isin(*stop_words))
    return (
        texts.withColumn("_words", split_words("clean_text"))
        .withColumn("_kept", filtered_words)
        .select(
            *texts.columns,
            F.array_join("_kept", " ").alias("bare_text"),
            (F.size("_words") - F.size("_kept")).alias("n_removed"),
        )
    )

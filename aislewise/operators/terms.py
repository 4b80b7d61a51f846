"""Search terms: search text normalized like product names, so that spelling variants match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.text import term_of, split_words
from aislewise.sources.inputs import Tables


def with_term(searches: DataFrame, keep_termless: bool = False) -> DataFrame:
    """Add the normalized `term` for each `search_text`.

    Searches with no term are dropped, or kept with a null `term` if `keep_termless` is set.
    """
    # Explode an array of zero or one terms to normalize each text only once. A filter on a plain
    # column would be pushed below the projection, duplicating the normalization expression.
    terms = F.array_remove(F.array(term_of(F.col("search_text"))), "")
    return searches.withColumn(
        "term", (F.explode_outer if keep_termless else F.explode)(terms)
    )


def search_texts(tables: Tables) -> DataFrame:
    """Union `search_text` from both raw logs, with an `is_menu` flag marking the source."""
    menu = tables["menu_searches"].select("search_text", F.lit(True).alias("is_menu"))
    nested = tables["nested_searches"].select(
        "search_text", F.lit(False).alias("is_menu")
    )
    return menu.unionByName(nested)


def term_usage(tables: Tables) -> DataFrame:
    """Return each search term with its all-time row count per log and number of raw spellings.

    Rows are pre-aggregated by spelling, so each spelling is normalized only once.
    """
    spelling_counts = (
        search_texts(tables)
        .groupBy("search_text")
        .agg(
            F.count_if("is_menu").alias("n_menu"),
            F.count_if(~F.col("is_menu")).alias("n_nested"),
        )
    )
    return (
        with_term(spelling_counts)
        .groupBy("term")
        .agg(
            F.sum("n_menu").alias("n_menu"),
            F.sum("n_nested").alias("n_nested"),
            F.count("*").alias("n_spellings"),
        )
    )


def searched_terms(tables: Tables) -> DataFrame:
    """Return all distinct search terms."""
    return term_usage(tables).select("term")


def searched_words(tables: Tables) -> DataFrame:
    """Return the distinct words across all search terms."""
    terms = with_term(search_texts(tables).select("search_text").distinct())
    return terms.select(F.explode(split_words("term")).alias("word")).distinct()

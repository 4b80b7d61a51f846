"""Search term jobs across all users: usage, trends, conversion, reformulations and spelling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.domain import HOME_COUNTRY_ID, SESSION_VERTICAL_KEY, VISIT_KEY
from aislewise.functions.rules import all_not_null
from aislewise.functions.times import time_slice
from aislewise.operators.catalog import filter_by_country, with_clean_name, count_words
from aislewise.operators.funnel import browsing_vertical_visits
from aislewise.operators.joins import lookup_join
from aislewise.operators.ordering import with_position_and_lag, top_k
from aislewise.operators.searches import searches_by_vertical_visit
from aislewise.operators.spelling import find_closest_words
from aislewise.operators.terms import (
    search_texts,
    searched_words,
    term_usage,
    with_term,
)
from aislewise.period import STUDY_PERIOD, Period
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import materialize

# Shorter words have too many candidates within edit distance 2 to be worth correcting.
MIN_CORRECTABLE_WORD_LENGTH = 4

# Number of groups that the per-task frequent-items sketches are merged into before the final merge.
SKETCH_GROUPS = 64


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dictionary of cleaned search terms, with usage counts from both search logs."""
    return term_usage(InputTables(spark, data_dir))


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the terms with at least `min_share` of all searches, without counting rare ones.

    A frequent-items sketch with `m` counters has an error below `3.5 / m` of all searches. It is
    sized to keep the error under `0.25 * min_share`, and the reporting threshold is
    `0.75 * min_share`, so every term at or above `min_share` is returned and none below half of it.
    """
    n_counters = math.ceil(16 / min_share)
    terms = with_term(search_texts(InputTables(spark, data_dir)))
    sketches = terms.groupBy(F.spark_partition_id() % SKETCH_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(term, {n_counters})").alias("sketch"),
        F.count("*").alias("n_total"),
    )
    # Group by a constant so that empty input yields no rows rather than an unusable sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n_total").alias("n_total"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_counters})")), "n_total"
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("n_total"))
        .toDF("term", "approx_searches", "n_total")
    )


def trending_terms(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD, k: int = 10
) -> DataFrame:
    """Return the top `k` terms by week-over-week visitor gain for each full week but the first."""
    weeks = period.full_weeks()
    weekly_visitors = (
        with_term(searches_by_vertical_visit(InputTables(spark, data_dir), weeks))
        .groupBy(F.trunc("session_date", "week").alias("week_start"), "term")
        .agg(F.count_distinct("visitor_id").alias("n_visitors"))
    )
    prev_week = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trending = (
        weekly_visitors.withColumn(
            "n_previous", F.zeroifnull(F.max("n_visitors").over(prev_week))
        )
        .withColumn("gain", F.col("n_visitors") - F.col("n_previous"))
        .filter((F.col("week_start") > weeks.start) & (F.col("gain") > 0))
    )
    ranked = top_k(trending, ["week_start"], [F.desc("gain"), "term"], k)
    return ranked.select(
        "week_start", "rank_no", "term", "n_visitors", "n_previous", "gain"
    )


def term_conversion(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count vertical visits with a click, add-to-cart or transaction, per vertical and term."""
    inputs = InputTables(spark, data_dir)
    visit_terms = (
        with_term(searches_by_vertical_visit(inputs, period))
        .select(*SESSION_VERTICAL_KEY, "term")
        .distinct()
    )
    return (
        lookup_join(
            visit_terms,
            browsing_vertical_visits(inputs["funnel_sessions"], period),
            SESSION_VERTICAL_KEY,
        )
        .groupBy("vertical", "term")
        .agg(
            F.count("*").alias("n_stops"),
            F.count_if(F.col("product_clicked") > 0).alias("n_clicked"),
            F.count_if(F.col("add_to_cart") > 0).alias("n_carted"),
            F.count_if(F.col("transacted") > 0).alias("n_transacted"),
        )
        .withColumn("cart_rate", F.col("n_carted") / F.col("n_stops"))
    )


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count query reformulations between consecutive in-shop searches within a visit."""
    searches = InputTables(spark, data_dir)["menu_searches"]
    valid_searches = with_term(searches.filter(all_not_null(["search_ts", *VISIT_KEY])))
    lagged_searches = with_position_and_lag(
        valid_searches.select(*VISIT_KEY, "search_ts", "term").distinct(),
        keys=VISIT_KEY,
        order=["search_ts", "term"],
        slice_of=time_slice("search_ts"),
        carry="term",
    )
    rewrites = materialize(
        lagged_searches.filter(F.col("previous") != F.col("term"))
        .groupBy(F.col("previous").alias("from_term"), F.col("term").alias("to_term"))
        .agg(
            F.count("*").alias("n_rewrites"),
            F.count_distinct(*VISIT_KEY).alias("n_visits"),
        ),
        "rewrites",
    )
    totals = rewrites.groupBy("from_term").agg(F.sum("n_rewrites").alias("n_from"))
    return lookup_join(rewrites, totals, ["from_term"]).select(
        *rewrites.columns,
        (F.col("n_rewrites") / F.col("n_from")).alias("rewrite_share"),
    )


def spelling_suggestions(
    spark: SparkSession, data_dir: str, country_id: int = HOME_COUNTRY_ID
) -> DataFrame:
    """Suggest a catalog word within edit distance 2 for each searched word not in the catalog."""
    inputs = InputTables(spark, data_dir)
    product_names = with_clean_name(filter_by_country(inputs["products"], country_id))
    dictionary = materialize(count_words(product_names), "dictionary")
    unknown_words = (
        searched_words(inputs)
        .filter(F.length("word") >= MIN_CORRECTABLE_WORD_LENGTH)
        .join(dictionary, "word", "left_anti")
    )
    return find_closest_words(unknown_words, dictionary)

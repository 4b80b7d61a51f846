"""Grocery funnel reports: conversion, drop-off, audience overlap and active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.domain import FUNNEL_STEPS
from aislewise.functions.rules import as_flag
from aislewise.operators.funnel import (
    browsing_rows,
    browsing_vertical_visits,
    max_aggregates,
    with_searched,
)
from aislewise.operators.ordering import share_of_group
from aislewise.operators.orders import qc_buyers
from aislewise.operators.searches import searched_vertical_visits
from aislewise.period import STUDY_PERIOD, Period
from aislewise.plans.study import Study
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import resolve_store_folder
from aislewise.sources.tables import StoredTable

MAIN_STEPS = (
    "shop_details",
    "searched",
    "product_clicked",
    "add_to_cart",
    "checkout_loaded",
    "transacted",
)

# Each Theta sketch keeps 2^13 hashes (64 KB): exact up to that cardinality, about 1% error above.
SKETCH_BITS = 13


def funnel_conversion(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Count the users who reach the main funnel steps, by country and vertical, with subtotals."""
    user_base = Study(InputTables(spark, data_dir), period, store_dir).base()
    # Order matters: the labels are indexed by grouping_id().
    grouping_sets = {
        "country_vertical": ["user_id", "country", "vertical"],
        "country": ["user_id", "country"],
        "vertical": ["user_id", "vertical"],
        "all": ["user_id"],
    }
    users = user_base.groupingSets(
        list(grouping_sets.values()), "user_id", "country", "vertical"
    ).agg(
        F.lit(list(grouping_sets))[F.grouping_id()].alias("grouped_by"),
        *max_aggregates(MAIN_STEPS),
    )
    return (
        users.groupBy("grouped_by", "country", "vertical")
        .agg(
            F.count("*").alias("n_users"),
            *(F.count_if(F.col(step) > 0).alias(f"n_{step}") for step in MAIN_STEPS),
        )
        .withColumn("conversion", F.col("n_transacted") / F.col("n_users"))
    )


def funnel_dropoff(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Count users by the furthest funnel step they reached, per segment and vertical.

    `n_with_gaps` counts users missing an earlier step because of deep links or lost events.
    """
    user_base = Study(InputTables(spark, data_dir), period, store_dir).base()
    users = user_base.groupBy("user_id", "segment", "vertical").agg(
        *max_aggregates(FUNNEL_STEPS)
    )
    step_flags = [as_flag(F.col(step) > 0) for step in FUNNEL_STEPS]
    depth = F.greatest(
        *(flag * step_no for step_no, flag in enumerate(step_flags, start=1))
    )
    last_step = F.element_at(F.lit(list(FUNNEL_STEPS)), depth)
    return (
        users.groupBy("segment", "vertical", last_step.alias("last_step"))
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(sum(step_flags) < depth).alias("n_with_gaps"),
        )
        .withColumn("user_share", share_of_group("n_users", "segment", "vertical"))
    )


def search_conversion_lift(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compare add-to-cart rates of visits with and without a search, by vertical and platform."""
    inputs = InputTables(spark, data_dir)
    vertical_visits = browsing_vertical_visits(inputs["funnel_sessions"], period)
    searched = F.col("searched") == 1
    added_to_cart = F.col("add_to_cart") > 0
    search_cart_rate = F.try_divide("n_searched_carted", "n_searched")
    no_search_cart_rate = F.try_divide("n_other_carted", "n_other")
    return (
        with_searched(vertical_visits, searched_vertical_visits(inputs, period))
        .groupBy("vertical", "platform")
        .agg(
            F.count_if(searched).alias("n_searched"),
            F.count_if(searched & added_to_cart).alias("n_searched_carted"),
            F.count_if(~searched).alias("n_other"),
            F.count_if(~searched & added_to_cart).alias("n_other_carted"),
        )
        .withColumn("lift", F.try_divide(search_cart_rate, no_search_cart_rate))
    )


def vertical_overlap(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the Jaccard overlap of verticals' users without a QC order, for cross-promotion.

    Users are pre-aggregated by combination of verticals, so pairs are generated from vertical
    names only and the pair count does not grow with the number of users.
    """
    inputs = InputTables(spark, data_dir)
    combination_counts = (
        browsing_rows(inputs["funnel_sessions"], period)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("vertical")).alias("verticals"))
        .join(qc_buyers(inputs["customer_orders"], period), "user_id", "left_anti")
        .groupBy("verticals")
        .count()
    )
    a, b = F.col("vertical_a"), F.col("vertical_b")
    pair_counts = (
        combination_counts.withColumn("vertical_a", F.explode("verticals"))
        .withColumn(
            "vertical_b",
            F.explode(F.filter("verticals", lambda vertical: vertical >= a)),
        )
        .groupBy(a, b)
        .agg(F.sum("count").alias("n_both"))
    )
    # The self-pair (a == b) holds the vertical's total user count.
    vertical_total = F.max(F.when(a == b, F.col("n_both")))
    pairs_with_totals = pair_counts.select(
        a,
        b,
        vertical_total.over(Window.partitionBy(a)).alias("n_users_a"),
        vertical_total.over(Window.partitionBy(b)).alias("n_users_b"),
        "n_both",
    )
    union_size = F.col("n_users_a") + F.col("n_users_b") - F.col("n_both")
    return pairs_with_totals.filter(a < b).withColumn(
        "overlap", F.col("n_both") / union_size
    )


def rolling_active_browsers(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count daily, rolling seven-day and first-time active users per vertical within the period.

    Each active day starts an interval that ends on the user's next active day or after seven days,
    whichever comes first. A user's intervals never overlap, so a running sum of +1 at each start
    and -1 at each end gives the exact seven-day distinct count.
    """
    active_days = (
        browsing_rows(InputTables(spark, data_dir)["funnel_sessions"], period)
        .groupBy("vertical", "user_id")
        .agg(F.sort_array(F.collect_set("session_date")).alias("days"))
        .select("vertical", "days", F.posexplode("days").alias("at", "day"))
    )
    end_date = F.least(F.date_add("day", 7), F.get("days", F.col("at") + 1))
    daily_deltas = (
        active_days.select(
            "vertical",
            "at",
            F.stack(F.lit(2), "day", F.lit(1), end_date, F.lit(-1)).alias(
                "session_date", "change"
            ),
        )
        .groupBy("vertical", "session_date")
        .agg(
            F.count_if(F.col("change") == 1).alias("n_users"),
            F.sum("change").alias("change"),
            F.count_if((F.col("change") == 1) & (F.col("at") == 0)).alias("n_new"),
        )
    )
    metrics_entry = F.struct("session_date", F.struct("n_users", "change", "n_new"))
    date_spine = F.sequence(F.lit(period.start), F.lit(period.end))
    day_metrics = F.try_element_at("by_day", F.col("session_date"))
    cumulative_window = Window.partitionBy("vertical").orderBy("session_date")
    return (
        daily_deltas.groupBy("vertical")
        .agg(F.map_from_entries(F.collect_list(metrics_entry)).alias("by_day"))
        .withColumn("session_date", F.explode(date_spine))
        .select(
            "vertical",
            "session_date",
            F.zeroifnull(day_metrics["n_users"]).alias("n_users"),
            F.sum(F.zeroifnull(day_metrics["change"]))
            .over(cumulative_window)
            .alias("n_users_7d"),
            F.zeroifnull(day_metrics["n_new"]).alias("n_new"),
        )
    )


def approx_browser_reach(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Estimate each vertical's distinct users per day, month and period from daily sketches.

    Theta sketches are used because their estimate depends only on the set of users, not on row
    order or partitioning.
    """
    browsing_df = browsing_rows(InputTables(spark, data_dir)["funnel_sessions"], period)
    # Hash user_id first: sketches ignore empty strings, but an empty ID counts as a user here.
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)
    path = f"{resolve_store_folder(spark, store_dir)}/reach_sketches/{period.label}"
    daily_sketches = StoredTable(spark, path).replace(
        browsing_df.groupBy("session_date", "vertical").agg(
            F.count("*").alias("n_rows"), sketch.alias("users")
        )
    )

    def time_bucket(grain: str, start: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), start.alias("span_start"))

    time_buckets = F.array(
        time_bucket("day", F.col("session_date")),
        time_bucket("month", F.trunc("session_date", "month")),
        time_bucket("period", F.lit(period.start)),
    )
    return (
        daily_sketches.select("*", F.inline(time_buckets))
        .groupBy("grain", "span_start", "vertical")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_BITS)).alias(
                "approx_users"
            ),
        )
    )

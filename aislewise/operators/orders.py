"""Per-user order flags, segments, histories and purchase sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.domain import FOOD_COUNTERS, FOOD_TYPES, OTHER_SERVICE_TYPES, QC_COUNTERS
from aislewise.functions.rules import (
    as_flag,
    has_business_type_not_in,
    id_to_string,
    is_counted_order,
    is_food_order,
    is_qc_order,
    segment_label,
)
from aislewise.functions.times import to_calendar_date, time_slice
from aislewise.operators.ordering import with_position_and_lag
from aislewise.period import Period

ORDER_KEY = ("user_id", "order_id", "ordered_at")
_DETAIL_COLUMNS = ("business_type_id", *FOOD_COUNTERS, *QC_COUNTERS)


def _is_prior_non_food(period: Period) -> Column:
    is_before_period = F.col("order_date") < period.start
    return is_before_period & has_business_type_not_in(FOOD_TYPES + OTHER_SERVICE_TYPES)


def orders_in_period(orders: DataFrame, period: Period) -> DataFrame:
    """Return the Food and QC order rows booked in the period."""
    return orders.filter(period.covers("order_date") & is_counted_order())


def order_history(orders: DataFrame, period: Period) -> DataFrame:
    """Return the distinct non-Food orders booked before the period, with no lookback limit."""
    prior_orders = orders.filter(_is_prior_non_food(period))
    return prior_orders.select(*ORDER_KEY, "business_type_id", *QC_COUNTERS).distinct()


def user_segments(orders: DataFrame, period: Period) -> DataFrame:
    """Return each ordering user's four order flags, segment and first QC order date in the period.

    Uses a single scan and a single min/max aggregation, so it works on batch and streaming input.
    """
    in_period = period.covers("order_date")
    is_prior = _is_prior_non_food(period)
    is_qc = is_qc_order()
    conditions = {
        "food_in_period": in_period & is_food_order(),
        "qc_in_period": in_period & is_qc,
        "qc_before": is_prior & is_qc,
        "market_before": is_prior & (F.col("n_market") > 0),
    }
    flags = [
        F.max(as_flag(condition)).alias(name) for name, condition in conditions.items()
    ]
    first_qc_day = F.min(F.when(conditions["qc_in_period"], F.col("order_date")))
    return (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*flags, first_qc_day.alias("first_qc_day"))
        .select(
            "user_id", *conditions, segment_label().alias("segment"), "first_qc_day"
        )
    )


def qc_buyers(orders: DataFrame, period: Period) -> DataFrame:
    """Return each QC buyer's first QC order date in the period, with `user_id` as a string."""
    qc_orders = orders.filter(period.covers("order_date") & is_qc_order())
    return (
        qc_orders.filter(F.col("user_id").isNotNull())
        .groupBy(id_to_string("user_id").alias("user_id"))
        .agg(F.min("order_date").alias("first_qc_day"))
    )


def distinct_orders_in_period(orders: DataFrame, period: Period) -> DataFrame:
    """Return the period's Food and QC orders, deduplicated to one row per order version."""
    return (
        orders_in_period(orders, period).select(*ORDER_KEY, *_DETAIL_COLUMNS).distinct()
    )


def order_sequence(orders: DataFrame, period: Period) -> DataFrame:
    """Return the period's distinct orders with a per-user `order_number` and `latency_days`.

    Latency is the number of calendar days since the user's previous order: 0 if that is unknown,
    and null if the order has no timestamp. Orders with a null timestamp sort first.
    """
    distinct_orders = distinct_orders_in_period(orders, period)
    # Orders with a null timestamp sort by id, so slice them by id range instead.
    id_range = F.when(F.col("ordered_at").isNull(), F.shiftright("order_id", 20))
    sequenced = with_position_and_lag(
        distinct_orders,
        keys=["user_id"],
        order=["ordered_at", "order_id", *_DETAIL_COLUMNS],
        slice_of=F.struct(
            time_slice("ordered_at").alias("time"), id_range.alias("ids")
        ),
        carry="ordered_at",
    )
    day = to_calendar_date("ordered_at")
    return sequenced.select(
        *distinct_orders.columns,
        F.col("position").alias("order_number"),
        F.datediff(day, F.coalesce(to_calendar_date("previous"), day)).alias(
            "latency_days"
        ),
    )


def daily_order_summary(orders: DataFrame) -> DataFrame:
    """Aggregate orders into `n_orders` and `last_ordered_at` per user and `day`.

    Expects deduplicated orders with non-null timestamps.
    """
    return orders.groupBy("user_id", to_calendar_date("ordered_at").alias("day")).agg(
        F.count("*").alias("n_orders"), F.max("ordered_at").alias("last_ordered_at")
    )


def purchase_gaps(daily_orders: DataFrame) -> DataFrame:
    """Return each user's order count, last order time, last and longest gaps, and order `days`.

    Takes the output of `daily_order_summary`. Repeat orders on the same day have a gap of 0, so
    daily rows determine every gap, and even the most active user has few rows to sort.
    """
    previous_day = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    last_order_gap = F.when(F.col("n_orders") == 1, F.col("gap")).otherwise(0)
    return (
        daily_orders.withColumn("gap", F.zeroifnull(F.datediff("day", previous_day)))
        .groupBy("user_id")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.max("last_ordered_at").alias("last_ordered_at"),
            F.max_by(last_order_gap, "day").alias("last_latency_days"),
            F.max("gap").alias("max_latency_days"),
            F.collect_list(F.struct("day", "n_orders", "last_ordered_at")).alias(
                "days"
            ),
        )
    )

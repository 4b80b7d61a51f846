"""Intermediate steps from the raw orders and accounts to order flags and time between orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.rules import is_counted_order
from aislewise.functions.times import to_calendar_date
from aislewise.operators.orders import ORDER_KEY, distinct_orders_in_period, qc_buyers
from aislewise.period import STUDY_PERIOD, Period
from aislewise.plans.orders import order_sequence_latency, user_order_segments
from aislewise.sources.inputs import InputTables


def orders_before_period(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return all order rows booked before the period."""
    return InputTables(spark, data_dir)["customer_orders"].filter(
        F.col("order_date") < period.start
    )


def counted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows whose business type is Food or QC."""
    return InputTables(spark, data_dir)["customer_orders"].filter(is_counted_order())


def distinct_period_orders(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the period's Food and QC orders, deduplicating redelivered records."""
    return distinct_orders_in_period(
        InputTables(spark, data_dir)["customer_orders"], period
    )


def booking_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from each order's booking date (used by period filters) to its placement."""
    lag_days = F.datediff(to_calendar_date("ordered_at"), "order_date").alias(
        "lag_days"
    )
    return InputTables(spark, data_dir)["customer_orders"].select(
        *ORDER_KEY, "order_date", lag_days
    )


def period_flags(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each buyer's flags for Food and QC orders in the period."""
    segments = user_order_segments(spark, data_dir, period)
    return segments.select("user_id", "food_in_period", "qc_in_period")


def history_flags(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each buyer's flags for QC and market orders before the period."""
    segments = user_order_segments(spark, data_dir, period)
    return segments.select("user_id", "qc_before", "market_before")


def segment_sizes(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count buyers per segment."""
    segments = user_order_segments(spark, data_dir, period)
    return segments.groupBy("segment").agg(F.count("*").alias("n_users"))


def period_qc_buyers(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the period's QC buyers, with `user_id` cast to string for joins to tracking data."""
    return qc_buyers(InputTables(spark, data_dir)["customer_orders"], period)


def order_numbers(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each order's sequence number among the user's orders in the period."""
    return order_sequence_latency(spark, data_dir, period).select(
        *ORDER_KEY, "order_number"
    )


def order_gaps(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the days since the user's previous order in the period, or 0 for their first."""
    return order_sequence_latency(spark, data_dir, period).select(
        *ORDER_KEY, "latency_days"
    )

"""Order history jobs: segmentation, purchase latency, adoption and attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.domain import QC_VERTICALS, VISIT_KEY
from aislewise.functions.rules import (
    all_not_null,
    id_to_string,
    is_food_order,
    is_known_user,
    is_qc_order,
)
from aislewise.functions.times import time_slice, timestamp_ntz_literal
from aislewise.operators.cohorts import filter_by_users
from aislewise.operators.funnel import browsing_rows
from aislewise.operators.joins import asof_join, lookup_join
from aislewise.operators.orders import (
    ORDER_KEY,
    order_history,
    order_sequence,
    orders_in_period,
    user_segments,
)
from aislewise.operators.terms import with_term
from aislewise.period import STUDY_PERIOD, Period
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import materialize

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def user_order_segments(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Segment users with orders by their Food and QC purchases during and before the period."""
    return user_segments(InputTables(spark, data_dir)["customer_orders"], period).drop(
        "first_qc_day"
    )


def order_sequence_latency(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Number each user's orders within the period and compute the days since the previous order."""
    return order_sequence(InputTables(spark, data_dir)["customer_orders"], period)


def earlier_orders(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the full, deduplicated non-Food order history before the period."""
    return order_history(InputTables(spark, data_dir)["customer_orders"], period)


def approx_latency_quantiles(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the mean and approximate p50, p90 and p99 of days between orders per segment."""
    orders = InputTables(spark, data_dir)["customer_orders"].filter(
        F.col("user_id").isNotNull()
    )
    latencies = order_sequence(orders, period).filter(
        (F.col("order_number") > 1) & F.col("latency_days").isNotNull()
    )
    segments = user_segments(orders_in_period(orders, period), period).select(
        "user_id", "segment"
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "latency_days", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        lookup_join(latencies, segments, ["user_id"])
        .groupBy("segment")
        .agg(
            F.count("*").alias("n_gaps"),
            F.avg("latency_days").alias("mean_days"),
            *(
                quantiles[i].alias(f"p{percentile}_days")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def food_to_qc_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report QC adoption and time to adoption for monthly cohorts of users who started with Food."""
    orders = InputTables(spark, data_dir)["customer_orders"]
    first_orders = (
        orders.filter(all_not_null(["user_id", "order_date"]))
        .groupBy("user_id")
        .agg(
            F.min(F.when(is_food_order(), F.col("order_date"))).alias("first_food"),
            F.min(F.when(is_qc_order(), F.col("order_date"))).alias("first_qc"),
        )
    )
    days_to_qc = F.datediff("first_qc", "first_food")
    food_first_users = first_orders.filter(
        F.col("first_food").isNotNull() & (days_to_qc.isNull() | (days_to_qc > 0))
    )
    return food_first_users.groupBy(
        F.trunc("first_food", "month").alias("start_month")
    ).agg(
        F.count("*").alias("n_starters"),
        F.count(days_to_qc).alias("n_adopted"),
        F.count_if(days_to_qc <= 30).alias("n_within_30_days"),
        # The exact median keeps one counter per distinct number of days, not one per user.
        F.median(days_to_qc).alias("median_days"),
    )


def search_order_attribution(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    lookback_hours: int = 24,
) -> DataFrame:
    """Attribute each order in the period to the user's last in-shop search in the lookback window.

    Only searches in the time range that could match an order are read. The range is derived from
    `ordered_at`, which does not always fall on the order's booking date.
    """
    inputs = InputTables(spark, data_dir)
    lookback = timedelta(hours=lookback_hours)
    orders = materialize(
        orders_in_period(inputs["customer_orders"], period)
        .filter(all_not_null(ORDER_KEY))
        .groupBy(*ORDER_KEY)
        .agg((F.count_if(is_qc_order()) > 0).alias("is_qc"))
        .withColumn("searcher", id_to_string("user_id")),
        "orders",
    )
    min_ts, max_ts = orders.agg(
        F.min("ordered_at") - lookback, F.max("ordered_at")
    ).first()
    in_range = (
        F.col("search_ts").between(
            timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
        )
        if max_ts
        else F.lit(False)
    )
    buyers = orders.select(F.col("searcher").alias("user_id")).distinct()
    searches = (
        with_term(
            filter_by_users(
                inputs["menu_searches"].filter(is_known_user() & in_range), buyers
            )
        )
        .groupBy(F.col("user_id").alias("searcher"), "search_ts")
        .agg(F.min("term").alias("term"))
    )
    joined = asof_join(
        orders, searches, ["searcher"], "ordered_at", "search_ts", time_slice
    )
    in_lookback = F.col("latest.search_ts") >= F.col("ordered_at") - lookback
    attributed = joined.withColumn("credited", F.when(in_lookback, F.col("latest")))
    return attributed.select(*ORDER_KEY, "is_qc", "credited.search_ts", "credited.term")


def payment_order_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Reconcile the payments logged by the grocery funnel with confirmed QC orders.

    Returns one row per user, vertical and day with a payment or an order. `outcome` indicates
    whether the other source has a match on the same day, on an adjacent day, or neither.
    """
    inputs = InputTables(spark, data_dir)
    keys = ["user_id", "vertical", "activity_date"]
    payments = (
        browsing_rows(inputs["funnel_sessions"], period)
        .filter(F.col("vertical").isin(*QC_VERTICALS) & (F.col("transacted") > 0))
        .withColumnRenamed("session_date", "activity_date")
        .select(*keys, *VISIT_KEY, F.lit(True).alias("is_payment"))
    )
    confirmed_verticals = F.array(
        *(F.when(F.col(f"n_{name}") > 0, name) for name in QC_VERTICALS)
    )
    purchases = orders_in_period(
        inputs["customer_orders"].dropna(subset="user_id"), period
    ).select(
        id_to_string("user_id").alias("user_id"),
        F.explode(F.array_compact(confirmed_verticals)).alias("vertical"),
        F.col("order_date").alias("activity_date"),
        "order_id",
        F.lit(False).alias("is_payment"),
    )
    daily_counts = (
        payments.unionByName(purchases, allowMissingColumns=True)
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count_if("is_payment").alias("n_sessions"),
            F.count_if(~F.col("is_payment")).alias("n_orders"),
        )
    )
    # There is one row per user, vertical and day, so very active users do not skew the window.
    day_window = Window.partitionBy("user_id", "vertical").orderBy(
        F.unix_date("activity_date")
    )

    def is_zero_within_one_day(count_column: str) -> Column:
        return F.max(count_column).over(day_window.rangeBetween(-1, 1)) == 0

    outcome = (
        F.when(F.least("n_sessions", "n_orders") > 0, "same_day")
        .when(is_zero_within_one_day("n_orders"), "funnel_only")
        .when(is_zero_within_one_day("n_sessions"), "orders_only")
        .otherwise("adjacent_day")
    )
    return daily_counts.withColumn("outcome", outcome)

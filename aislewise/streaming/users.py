"""Streaming jobs that maintain per-user tables: funnel flags, segments and purchase gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import USER_BASE_KEY, FUNNEL_STEPS
from aislewise.functions.times import to_calendar_date
from aislewise.operators.funnel import browsing_rows, max_aggregates
from aislewise.operators.joins import lookup_join, null_safe_anti_join
from aislewise.operators.orders import (
    ORDER_KEY,
    daily_order_summary,
    orders_in_period,
    purchase_gaps,
    user_segments,
)
from aislewise.period import STUDY_PERIOD, Period
from aislewise.streaming.runner import (
    StreamJob,
    append_batch_idempotently,
    get_distinct_days,
)


def stream_funnel_flags(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update funnel flags and the last active day of users browsing groceries."""
    job = StreamJob(
        spark, data_dir, store_dir, f"funnel_flags/{period.label}", files_per_batch
    )
    flags = (
        browsing_rows(job.source("funnel_sessions"), period)
        .groupBy(*USER_BASE_KEY)
        .agg(*max_aggregates(FUNNEL_STEPS), F.max("session_date").alias("last_day"))
    )
    return job.keep_current(flags, USER_BASE_KEY)


def stream_user_segments(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each user's segment as orders arrive, so campaigns can exclude converted users."""
    job = StreamJob(
        spark, data_dir, store_dir, f"user_segments/{period.label}", files_per_batch
    )
    return job.keep_current(
        user_segments(job.source("customer_orders"), period), ["user_id"]
    )


def stream_purchase_latency(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each user's order count and purchase gaps, handling duplicate and late orders.

    A late order can split any earlier gap, so each user's row also stores their daily order
    summaries. Each batch recomputes only the affected days from the stored, deduplicated orders.
    """
    job = StreamJob(
        spark, data_dir, store_dir, f"purchase_latency/{period.label}", files_per_batch
    )
    seen = job.daily_table("seen", "day")
    target = job.keyed_table("current", ["user_id"])

    def update_users(batch_df: DataFrame, batch_id: int) -> None:
        days = get_distinct_days(batch_df, "day")
        new_orders = batch_df.distinct()
        if seen.exists():
            new_orders = null_safe_anti_join(
                new_orders, seen.read_days(days), ORDER_KEY
            )
        append_batch_idempotently(seen, new_orders, batch_id)

        users = batch_df.select("user_id").distinct()
        summaries = daily_order_summary(seen.read_days(days))
        if target.exists():
            existing_summaries = target.read().select("user_id", F.inline("days"))
            summaries = summaries.unionByName(
                existing_summaries.filter(~F.col("day").isin(*days))
            )
        target.upsert(
            purchase_gaps(lookup_join(summaries, users, ["user_id"], "left_semi"))
        )

    orders = (
        orders_in_period(job.source("customer_orders"), period)
        .select(*ORDER_KEY)
        .dropna()
    )
    job.for_each_batch(
        orders.withColumn("day", to_calendar_date("ordered_at")), update_users
    )
    return target.read().drop("days")

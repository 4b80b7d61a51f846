"""Intermediate steps from the raw funnel rows to the user base and its non-converters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.rules import is_known_user, is_non_converting
from aislewise.operators import funnel
from aislewise.operators.cohorts import with_accounts, with_interaction
from aislewise.operators.orders import user_segments
from aislewise.operators.searches import searched_vertical_visits
from aislewise.period import STUDY_PERIOD, Period
from aislewise.plans.study import Study
from aislewise.sources.inputs import InputTables


def known_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel rows whose user id is not a placeholder."""
    return InputTables(spark, data_dir)["funnel_sessions"].filter(is_known_user())


def active_grocery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grocery funnel rows that reached at least one funnel step."""
    return funnel.active_rows(InputTables(spark, data_dir)["funnel_sessions"])


def flagged_browsing_rows(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the period's browsing rows, flagged if the visit had a search in that vertical."""
    inputs = InputTables(spark, data_dir)
    browsing_df = funnel.browsing_rows(inputs["funnel_sessions"], period)
    flagged_df = funnel.with_searched(
        browsing_df, searched_vertical_visits(inputs, period)
    )
    return flagged_df.select(*browsing_df.columns, "searched")


def browser_behaviour(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the maximum of each flag per user, country and vertical, before joining orders."""
    return funnel.browsing_behaviour(InputTables(spark, data_dir), period)


def browser_counts(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count distinct browsing users per country and vertical (expected user base row counts)."""
    browsing_df = funnel.browsing_rows(
        InputTables(spark, data_dir)["funnel_sessions"], period
    )
    return browsing_df.groupBy("country", "vertical").agg(
        F.count_distinct("user_id").alias("n_users")
    )


def browser_segments(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return one row per browsing user, with their order flags and segment."""
    inputs = InputTables(spark, data_dir)
    users = funnel.browsing_users(inputs["funnel_sessions"], period)
    return funnel.with_segments(users, user_segments(inputs["customer_orders"], period))


def browser_accounts(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Join each browsing user to the active accounts that match their logged id."""
    inputs = InputTables(spark, data_dir)
    users = funnel.browsing_users(inputs["funnel_sessions"], period)
    return with_accounts(users, inputs["app_users"])


def user_base_rows(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the user base that the reports use, without writing to the store."""
    return Study(InputTables(spark, data_dir), period, store_dir).base()


def non_converting_rows(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the user base rows with no QC order and no cart activity."""
    return user_base_rows(spark, data_dir, period, store_dir).filter(
        is_non_converting()
    )


def product_interactions(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the user base, flagging rows where the user searched for or opened a product."""
    return with_interaction(user_base_rows(spark, data_dir, period, store_dir))

"""User cohorts selected from the user base, and their searches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.domain import ORDER_FLAGS, PLATFORM_BY_EXPORT
from aislewise.functions.rules import (
    as_flag,
    id_to_string,
    is_engaged,
    is_non_converting,
    has_product_interaction,
)
from aislewise.operators.joins import lookup_join
from aislewise.operators.searches import search_log, session_countries, with_country
from aislewise.period import Period
from aislewise.sources.inputs import Tables


def with_interaction(user_base: DataFrame) -> DataFrame:
    """Add the `product_interaction` flag: whether the row records a product search or click."""
    return user_base.withColumn(
        "product_interaction", as_flag(has_product_interaction())
    )


def non_converter_counts(user_base: DataFrame) -> DataFrame:
    """Count distinct users with a non-converting row, by segment and product interaction.

    Rows are evaluated independently, so a user can be counted under both interaction values.
    """
    return (
        with_interaction(user_base.filter(is_non_converting()))
        .groupBy("segment", "product_interaction")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )


def engaged_users(user_base: DataFrame) -> DataFrame:
    """Return users with no QC order who had a product interaction but no cart in some vertical."""
    return user_base.filter(is_engaged()).select("user_id").distinct()


def browser_profiles(user_base: DataFrame) -> DataFrame:
    """Return one row per user, with their order flags, segment and `is_engaged`."""
    return user_base.groupBy("user_id", *ORDER_FLAGS, "segment").agg(
        F.bool_or(is_engaged()).alias("is_engaged")
    )


def filter_by_users(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Return the searches whose `user_id` is in `users`, which should be deduplicated."""
    user_searches = lookup_join(
        searches, users, ["user_id"], "left_semi", send_hash=False
    )
    return user_searches.select(*searches.columns)


def searches_of(
    users: DataFrame,
    tables: Tables,
    period: Period,
    platforms: Mapping[str, str] = PLATFORM_BY_EXPORT,
    log: DataFrame | None = None,
) -> DataFrame:
    """Return the user, country, vertical and text of every search by `users`, in any vertical.

    Pass `log` to reuse the period's search log if it is already materialized from the same `tables`.
    """
    searches = filter_by_users(
        search_log(tables, period) if log is None else log, users
    )
    countries = session_countries(tables["web_sessions"], period, platforms)
    return with_country(searches, countries).select(
        "user_id", "country", "vertical", "search_text"
    )


def non_deleted_accounts(app_users: DataFrame) -> DataFrame:
    """Return the distinct accounts where `is_deleted` is false, excluding null flags."""
    non_deleted = app_users.filter(~F.col("is_deleted"))
    return non_deleted.select("user_id", "customer_id", "registered_date").distinct()


def deleted_accounts(app_users: DataFrame) -> DataFrame:
    """Return the string ids of accounts with `is_deleted` true in some row and false in none."""
    by_user = app_users.dropna(subset="user_id").groupBy(
        id_to_string("user_id").alias("user_id")
    )
    return (
        by_user.agg(F.bool_and("is_deleted").alias("is_gone"))
        .filter("is_gone")
        .select("user_id")
    )


def with_accounts(df: DataFrame, app_users: DataFrame) -> DataFrame:
    """Left join non-deleted accounts on the string `user_id`, repeating a row for each match."""
    accounts = non_deleted_accounts(app_users).withColumns(
        {"user_id": id_to_string("user_id"), "has_live_account": F.lit(True)}
    )
    return df.join(accounts, "user_id", "left").fillna(False, ["has_live_account"])

"""Funnel aggregation into the user base: one row per grocery visitor, country and vertical."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.domain import (
    USER_BASE_KEY,
    FUNNEL_STEPS,
    GROCERY_TRIBE,
    ORDER_FLAGS,
    SESSION_VERTICAL_KEY,
)
from aislewise.functions.rules import (
    all_not_null,
    any_positive,
    id_to_string,
    is_known_user,
    segment_label,
)
from aislewise.operators.joins import lookup_join
from aislewise.operators.orders import user_segments
from aislewise.operators.searches import SEARCH_TABLES, searched_vertical_visits
from aislewise.period import Period
from aislewise.sources.inputs import Tables

BASE_TABLES = ("funnel_sessions", *SEARCH_TABLES, "customer_orders")

# Search is treated as a funnel step between opening a shop and clicking a product.
BEHAVIOUR_FLAGS = (*FUNNEL_STEPS[:2], "searched", *FUNNEL_STEPS[2:])


def max_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build a `max` aggregate for each column, aliased to the original column name."""
    return [F.max(name).alias(name) for name in columns]


def active_rows(funnel: DataFrame, tribe: str = GROCERY_TRIBE) -> DataFrame:
    """Return a business line's funnel rows that reached at least one step."""
    return funnel.filter((F.col("tribe") == tribe) & any_positive(FUNNEL_STEPS))


def browsing_rows(funnel: DataFrame, period: Period) -> DataFrame:
    """Return the period's funnel rows with grocery activity by a known user."""
    return active_rows(funnel).filter(period.covers("session_date") & is_known_user())


def browsing_users(funnel: DataFrame, period: Period) -> DataFrame:
    """Return the distinct ids of users who browsed groceries during the period."""
    return browsing_rows(funnel, period).select("user_id").distinct()


def browsing_vertical_visits(funnel: DataFrame, period: Period) -> DataFrame:
    """Aggregate browsing rows to the max of each flag per vertical visit, excluding null keys."""
    valid_rows = browsing_rows(funnel, period).filter(
        all_not_null(SESSION_VERTICAL_KEY)
    )
    return valid_rows.groupBy(*SESSION_VERTICAL_KEY).agg(*max_aggregates(FUNNEL_STEPS))


def with_searched(funnel: DataFrame, searched_visits: DataFrame) -> DataFrame:
    """Add the `searched` flag: whether the row's visit is in the distinct `searched_visits`."""
    flagged = searched_visits.withColumn("searched", F.lit(1))
    return lookup_join(
        funnel, flagged, SESSION_VERTICAL_KEY, "left", send_hash=False
    ).fillna(0, ["searched"])


def browsing_behaviour(
    tables: Tables, period: Period, log: DataFrame | None = None
) -> DataFrame:
    """Return the funnel steps each user reached per country and vertical, regardless of order."""
    browsing = browsing_rows(tables["funnel_sessions"], period)
    flagged = with_searched(browsing, searched_vertical_visits(tables, period, log))
    return flagged.groupBy(*USER_BASE_KEY).agg(*max_aggregates(BEHAVIOUR_FLAGS))


def with_segments(behaviour: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each user's order flags and segment; flags default to 0 for users with no orders."""
    flags = segments.select(id_to_string("user_id").alias("user_id"), *ORDER_FLAGS)
    return (
        behaviour.join(flags, "user_id", "left")
        .fillna(0, ORDER_FLAGS)
        .withColumn("segment", segment_label())
    )


def user_base(
    tables: Tables, period: Period, log: DataFrame | None = None
) -> DataFrame:
    """Return behaviour flags, order flags and segment per grocery visitor, country and vertical.

    Searches are deduplicated by vertical visit and orders are aggregated per user before joining,
    so no join fans out, and partial aggregation reduces a high-volume account to a few rows per task.
    Pass `log` to reuse the period's search log if it is already materialized from the same `tables`.
    """
    segments = user_segments(tables["customer_orders"], period)
    return with_segments(browsing_behaviour(tables, period, log), segments)

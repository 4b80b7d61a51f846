"""The two search logs, enriched with verticals from shop snapshots and users from sessions.

A *menu* search is made inside one shop and takes its vertical from that day's shop snapshot. A
*nested* search runs across a vertical and takes its user from the web session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.domain import (
    PLATFORM_BY_EXPORT,
    SESSION_KEY,
    SESSION_VERTICAL_KEY,
    VISIT_KEY,
)
from aislewise.functions.rules import funnel_vertical, map_export_to_platform
from aislewise.functions.times import to_calendar_date
from aislewise.operators.joins import lookup_join
from aislewise.period import Period
from aislewise.sources.inputs import Tables

SEARCH_TABLES = (
    "menu_searches",
    "partner_snapshots",
    "nested_searches",
    "web_sessions",
)

SHOP_DAY_KEY = ("shop_id", "search_date")
SEARCH_SESSION_KEY = ("search_date", *VISIT_KEY)
LOG_COLUMNS = (*SEARCH_SESSION_KEY, "user_id", "vertical", "search_text")


def menu_searches_in_period(menu_searches: DataFrame, period: Period) -> DataFrame:
    """Filter in-shop searches to the period and add `search_date`."""
    in_period = menu_searches.filter(period.covers("search_ts"))
    return in_period.withColumn("search_date", to_calendar_date("search_ts"))


def nested_searches_in_period(nested_searches: DataFrame, period: Period) -> DataFrame:
    """Return the period's vertical-wide searches with non-null text, using funnel vertical names."""
    return nested_searches.filter(
        period.covers("search_date") & F.col("search_text").isNotNull()
    ).select(
        *SEARCH_SESSION_KEY,
        funnel_vertical(F.col("vertical")).alias("vertical"),
        "search_text",
    )


def shop_verticals(snapshots: DataFrame) -> DataFrame:
    """Return the vertical of each snapshot row, keyed by shop and date for joining to searches."""
    return snapshots.select(
        "shop_id",
        F.col("snapshot_date").alias("search_date"),
        F.lower("business_name").alias("vertical"),
    )


def daily_shop_verticals(snapshots: DataFrame) -> DataFrame:
    """Return one vertical per shop and day, dropping nulls and taking the max name on conflict."""
    verticals = shop_verticals(snapshots).dropna()
    return verticals.groupBy(*SHOP_DAY_KEY).agg(F.max("vertical").alias("vertical"))


def session_users(web_sessions: DataFrame, period: Period) -> DataFrame:
    """Return the user of each session row in the period, keyed for joining to searches."""
    return web_sessions.filter(period.covers("session_date")).select(
        F.col("session_date").alias("search_date"), *VISIT_KEY, "user_id"
    )


def menu_search_log(tables: Tables, period: Period) -> DataFrame:
    """Left join in-shop searches to snapshots on shop and date.

    Each search yields one row per matching snapshot, or one row with a null vertical if unmatched.
    """
    searches = menu_searches_in_period(tables["menu_searches"], period)
    verticals = shop_verticals(tables["partner_snapshots"]).filter(
        period.covers("search_date")
    )
    return searches.join(verticals, list(SHOP_DAY_KEY), "left").select(*LOG_COLUMNS)


def nested_search_log(tables: Tables, period: Period) -> DataFrame:
    """Join vertical-wide searches to every matching session row, dropping unmatched searches."""
    searches = nested_searches_in_period(tables["nested_searches"], period)
    users = session_users(tables["web_sessions"], period)
    return searches.join(users, list(SEARCH_SESSION_KEY)).select(*LOG_COLUMNS)


def search_log(tables: Tables, period: Period) -> DataFrame:
    """Union both search logs, without deduplicating searches, sessions or snapshots."""
    return menu_search_log(tables, period).unionByName(
        nested_search_log(tables, period)
    )


def searches_by_vertical_visit(
    tables: Tables, period: Period, log: DataFrame | None = None
) -> DataFrame:
    """Return the vertical visits and texts in `search_log`, for duplicate-insensitive queries.

    Sessions and snapshots are deduplicated first to prevent join fan-out.
    If the period's `search_log` is already materialized, pass it as `log` to skip the joins.
    """
    if log is not None:
        return log.drop("user_id").withColumnRenamed("search_date", "session_date")

    verticals = shop_verticals(tables["partner_snapshots"]).filter(
        period.covers("search_date")
    )
    menu = menu_searches_in_period(tables["menu_searches"], period)
    menu = lookup_join(menu, verticals.distinct(), SHOP_DAY_KEY, "left")

    sessions = session_users(tables["web_sessions"], period).select(*SEARCH_SESSION_KEY)
    nested = nested_searches_in_period(tables["nested_searches"], period)
    nested = lookup_join(nested, sessions.distinct(), SEARCH_SESSION_KEY, "left_semi")

    all_searches = nested.unionByName(menu.select(*nested.columns))
    return all_searches.withColumnRenamed("search_date", "session_date")


def searches_by_user(tables: Tables, period: Period) -> DataFrame:
    """Return the users and search texts in `search_log`, for duplicate-insensitive queries."""
    menu = menu_searches_in_period(tables["menu_searches"], period)
    users = session_users(tables["web_sessions"], period).distinct()
    nested = nested_searches_in_period(tables["nested_searches"], period)
    nested = lookup_join(nested.drop("vertical").distinct(), users, SEARCH_SESSION_KEY)
    return menu.select("user_id", "search_text").union(
        nested.select("user_id", "search_text")
    )


def searched_vertical_visits(
    tables: Tables, period: Period, log: DataFrame | None = None
) -> DataFrame:
    """Return the distinct vertical visits with at least one search."""
    return (
        searches_by_vertical_visit(tables, period, log)
        .select(*SESSION_VERTICAL_KEY)
        .distinct()
    )


def session_countries(
    web_sessions: DataFrame,
    period: Period,
    platforms: Mapping[str, str] = PLATFORM_BY_EXPORT,
) -> DataFrame:
    """Return one row per session with its max `country`. `platform` comes from the export feed."""
    return (
        web_sessions.filter(period.covers("session_date"))
        .withColumn("platform", map_export_to_platform(F.col("export_id"), platforms))
        .groupBy(*SESSION_KEY)
        .agg(F.max("country").alias("country"))
    )


def with_country(searches: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country` to each logged search from `session_countries`, or null if unmatched."""
    country_lookup = countries.withColumnRenamed("session_date", "search_date")
    return lookup_join(
        searches, country_lookup, SEARCH_SESSION_KEY, "left", send_hash=False
    )

"""Intermediate steps from the raw search logs to the cohort's searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import PLATFORM_BY_EXPORT, SESSION_KEY
from aislewise.functions.rules import funnel_vertical, map_export_to_platform
from aislewise.functions.times import to_calendar_date
from aislewise.operators import searches
from aislewise.operators.cohorts import filter_by_users
from aislewise.operators.terms import search_texts
from aislewise.period import STUDY_PERIOD, Period
from aislewise.plans.study import Study
from aislewise.sources.inputs import InputTables


def period_menu_searches(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the in-shop searches made during the period."""
    return searches.menu_searches_in_period(
        InputTables(spark, data_dir)["menu_searches"], period
    )


def period_nested_searches(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the period's vertical-wide searches, excluding those with null search text."""
    return searches.nested_searches_in_period(
        InputTables(spark, data_dir)["nested_searches"], period
    )


def search_and_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-shop searches by search date and load date."""
    date_cols = [
        to_calendar_date("search_ts").alias("search_date"),
        to_calendar_date("loaded_at").alias("load_date"),
    ]
    return (
        InputTables(spark, data_dir)["menu_searches"]
        .groupBy(*date_cols)
        .agg(F.count("*").alias("n_rows"))
    )


def snapshot_verticals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop snapshot with its lowercased business name as the vertical."""
    return searches.shop_verticals(InputTables(spark, data_dir)["partner_snapshots"])


def keyed_session_users(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the period's web sessions with columns renamed to match the search log."""
    return searches.session_users(InputTables(spark, data_dir)["web_sessions"], period)


def renamed_verticals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertical-wide search with its raw vertical and the mapped funnel vertical."""
    nested_searches = InputTables(spark, data_dir)["nested_searches"]
    return nested_searches.withColumn(
        "funnel_vertical", funnel_vertical(F.col("vertical"))
    )


def feed_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web session with its raw platform and the one derived from its export feed."""
    feed_platform = map_export_to_platform(
        F.col("export_id"), PLATFORM_BY_EXPORT
    ).alias("feed_platform")
    return InputTables(spark, data_dir)["web_sessions"].select(
        *SESSION_KEY, "export_id", feed_platform
    )


def menu_searches_with_vertical(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the in-shop part of the search log, joined to the snapshots on shop and date."""
    return searches.menu_search_log(InputTables(spark, data_dir), period)


def nested_searches_with_user(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the vertical-wide part of the search log, joined to the web sessions."""
    return searches.nested_search_log(InputTables(spark, data_dir), period)


def all_search_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search texts from both raw logs, including duplicates, before any join."""
    return search_texts(InputTables(spark, data_dir))


def member_searches(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Filter the search log to users in the engaged cohort."""
    study = Study(InputTables(spark, data_dir), period, store_dir)
    return filter_by_users(searches.search_log(study.tables, period), study.cohort())


def searches_with_country(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Enrich the full search log with the country of each search's session."""
    inputs = InputTables(spark, data_dir)
    search_log = searches.search_log(inputs, period)
    return searches.with_country(
        search_log, searches.session_countries(inputs["web_sessions"], period)
    )


def cohort_search_rows(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the cohort searches that the reports use, without writing to the store."""
    return Study(InputTables(spark, data_dir), period, store_dir).cohort_searches()

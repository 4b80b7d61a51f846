"""Jobs over the daily shop snapshots. One row per shop and day keeps window partitions bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.times import to_calendar_date
from aislewise.operators.joins import asof_join, lookup_join
from aislewise.operators.searches import SHOP_DAY_KEY, daily_shop_verticals
from aislewise.sources.inputs import InputTables


def shop_vertical_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily snapshots into an SCD Type 2 history of each shop's vertical."""
    daily_verticals = daily_shop_verticals(
        InputTables(spark, data_dir)["partner_snapshots"]
    )
    day_window = Window.partitionBy("shop_id").orderBy("search_date")
    is_interval_start = ~F.col("vertical").eqNullSafe(
        F.lag("vertical").over(day_window)
    )
    interval_window = Window.partitionBy("shop_id").orderBy("first_day")
    return (
        daily_verticals.withColumn(
            "opening", F.when(is_interval_start, F.col("search_date"))
        )
        .withColumn("first_day", F.max("opening").over(day_window))
        .groupBy("shop_id", "first_day", "vertical")
        .agg(F.max("search_date").alias("last_day"), F.count("*").alias("n_days"))
        .withColumn("next_from", F.lead("first_day").over(interval_window))
        .select("shop_id", "first_day", "last_day", "vertical", "n_days", "next_from")
    )


def menu_search_latest_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each in-shop search with the shop's last known vertical, tolerating snapshot gaps.

    The as-of join runs on distinct shop and day pairs, and is then joined back to the searches.
    """
    inputs = InputTables(spark, data_dir)
    searches = inputs["menu_searches"].withColumn(
        "search_date", to_calendar_date("search_ts")
    )
    daily_verticals = daily_shop_verticals(inputs["partner_snapshots"])
    vertical_lookup = asof_join(
        searches.select(*SHOP_DAY_KEY).dropna().distinct(),
        daily_verticals.withColumnRenamed("search_date", "snapshot_date"),
        keys=["shop_id"],
        event_time="search_date",
        history_time="snapshot_date",
    )
    return lookup_join(searches, vertical_lookup, SHOP_DAY_KEY, "left").select(
        "search_ts", "visitor_id", "shop_id", "search_text", "latest.*"
    )

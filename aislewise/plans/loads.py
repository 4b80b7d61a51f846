"""Jobs that incrementally update stored tables from the hourly loads and monitor data quality."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.domain import USER_BASE_KEY, FUNNEL_STEPS, ORDER_FLAGS, SESSION_KEY
from aislewise.functions.rules import (
    all_not_null,
    any_positive,
    id_to_string,
    is_known_user,
)
from aislewise.functions.times import to_calendar_date
from aislewise.operators.funnel import (
    BEHAVIOUR_FLAGS,
    browsing_behaviour,
    max_aggregates,
    with_segments,
)
from aislewise.operators.joins import null_safe_anti_join
from aislewise.operators.orders import user_segments
from aislewise.operators.rows import repeat_rows
from aislewise.operators.searches import (
    SEARCH_SESSION_KEY,
    SEARCH_TABLES,
    SHOP_DAY_KEY,
    menu_searches_in_period,
    search_log,
    session_users,
    shop_verticals,
)
from aislewise.period import STUDY_PERIOD, Period
from aislewise.plans.study import Study, watermark_metadata, merged_until
from aislewise.sources.inputs import (
    InputTables,
    Tables,
    get_latest_load_time,
    filter_by_load_time,
)
from aislewise.sources.scratch import materialize, scratch_scope, resolve_store_folder
from aislewise.sources.tables import DailyTable, KeyedTable, StoredTable

# Event date or timestamp column of each daily table. Joins never match rows across days, so a
# late-arriving row only affects the results for its own day.
DAY_COLUMNS = {
    "funnel_sessions": "session_date",
    "web_sessions": "session_date",
    "menu_searches": "search_ts",
    "nested_searches": "search_date",
    "partner_snapshots": "snapshot_date",
}

# Default load-time boundaries between consecutive batches.
LOAD_CUTOFFS = (datetime(2022, 10, 1), datetime(2022, 11, 1))
BACKFILL_CUTOFF = datetime(2022, 10, 15)


def find_affected_days(batch_tables: Tables, period: Period) -> list[date]:
    """Return the days in the period that have newly loaded sessions or searches."""
    day_dfs = [
        batch_tables[name]
        .filter(period.covers(column))
        .select(to_calendar_date(column).alias("day"))
        for name, column in DAY_COLUMNS.items()
        if name in batch_tables and "loaded_at" in batch_tables[name].columns
    ]
    return sorted(
        row.day for row in reduce(DataFrame.union, day_dfs).distinct().collect()
    )


def filter_by_days(tables: Tables, days: Sequence[date]) -> dict[str, DataFrame]:
    """Filter the daily tables to the given days, leaving other tables unchanged."""

    def build_day_filter(column: str) -> Column:
        if not days:
            return F.lit(False)
        # Unlike the IN filter, the range predicate is also pushed down for timestamp columns.
        return Period(min(days), max(days)).covers(column) & to_calendar_date(
            column
        ).isin(*days)

    return {
        name: (
            table.filter(build_day_filter(DAY_COLUMNS[name]))
            if name in DAY_COLUMNS
            else table
        )
        for name, table in tables.items()
    }


def _merge_order_flags(
    study: Study, until: datetime | None, new_watermark: datetime | None
) -> DataFrame:
    """Update the order flags table from its own watermark, and return the flags of all buyers."""
    table = KeyedTable(study.spark, study.path("order_flags"), ["user_id"])
    watermark = merged_until(table)
    buyers = _buyer_flags(
        filter_by_load_time(study.tables, watermark, until), study.period
    )
    if table.exists():
        existing = table.read().join(buyers, "user_id", "left_semi")
        buyers = (
            existing.unionByName(buyers)
            .groupBy("user_id")
            .agg(*max_aggregates(ORDER_FLAGS))
        )
    table.upsert(buyers, **watermark_metadata(_max_timestamp(watermark, new_watermark)))
    table.expire()
    return table.read()


def _buyer_flags(tables: Tables, period: Period) -> DataFrame:
    segments = user_segments(tables["customer_orders"], period)
    return segments.filter(any_positive(ORDER_FLAGS)).select("user_id", *ORDER_FLAGS)


def _max_timestamp(*timestamps: datetime | None) -> datetime | None:
    return max(filter(None, timestamps), default=None)


def merge_delivery(
    study: Study, since: datetime | None, until: datetime | None
) -> None:
    """Merge the batch of rows loaded in [`since`, `until`) into the stored user base.

    Flags never decrease, so they can be merged with max and the merge is idempotent. Only the days
    affected by the batch are reprocessed, which lets late-arriving searches and sessions join to
    funnel rows from earlier batches. Order flags for all buyers are stored in a separate table,
    since a buyer may start browsing later.
    """
    base = study.base_table()
    watermark = merged_until(base)
    if since is not None and (watermark is None or watermark < since):
        raise ValueError(f"the rows loaded before {since} have not all been merged yet")
    batch_tables = filter_by_load_time(study.tables, since, until)
    # The last load of an open-ended batch may be incomplete, so the next run reprocesses it.
    new_watermark = _max_timestamp(
        watermark, until or get_latest_load_time(batch_tables)
    )
    # Order flags must catch up to the user base's watermark, even when replaying an old batch.
    order_flags = _merge_order_flags(
        study, new_watermark if until else None, new_watermark
    )

    cumulative_tables = filter_by_load_time(study.tables, None, until)
    affected_days = find_affected_days(batch_tables, study.period)
    behaviour = browsing_behaviour(
        filter_by_days(cumulative_tables, affected_days), study.period
    )
    if not base.exists():
        base.replace(
            with_segments(behaviour, order_flags), **watermark_metadata(new_watermark)
        )
        return

    with scratch_scope():
        behaviour = materialize(behaviour, "delivery")
        buyers = _buyer_flags(batch_tables, study.period).select(
            id_to_string("user_id")
        )
        existing = base.read().join(
            behaviour.select("user_id").union(buyers), "user_id", "left_semi"
        )
        merged = (
            behaviour.unionByName(existing.select(*behaviour.columns))
            .groupBy(*USER_BASE_KEY)
            .agg(*max_aggregates(BEHAVIOUR_FLAGS))
        )
        updated = with_segments(merged, order_flags)
        base.upsert(
            null_safe_anti_join(updated, existing, updated.columns),
            **watermark_metadata(new_watermark),
        )
    base.expire()


def user_base_merge(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Update the stored user base incrementally by merging new batches.

    `cuts` are the load-time boundaries between batches. Both full builds and merges store a
    watermark with the table, and the next run resumes from it.
    """
    study = Study(InputTables(spark, data_dir), period, store_dir)
    since = merged_until(study.base_table())
    for until in [
        *sorted(cutoff for cutoff in cuts if since is None or cutoff > since),
        None,
    ]:
        merge_delivery(study, since, until)
        since = until
    return study.base()


def search_log_table(spark: SparkSession, store_dir: str, period: Period) -> DailyTable:
    """Return the search log table for a period."""
    return DailyTable(spark, f"{store_dir}/search_log/{period.label}", "search_date")


def search_log_backfill(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
    since: datetime = BACKFILL_CUTOFF,
) -> DataFrame:
    """Overwrite only the daily search log partitions affected by rows loaded at or after `since`.

    If the log does not exist, it is first built from the rows loaded before `since`. Returns the
    row count per day before and after the backfill.
    """
    tables = InputTables(spark, data_dir).open(*SEARCH_TABLES)
    log_table = search_log_table(spark, resolve_store_folder(spark, store_dir), period)
    if not log_table.exists():
        log_table.replace(search_log(filter_by_load_time(tables, None, since), period))

    before = log_table.read()
    affected_days = find_affected_days(filter_by_load_time(tables, since, None), period)
    log_table.replace_days(
        search_log(filter_by_days(tables, affected_days), period), affected_days
    )

    stages = {
        "before": before,
        "after": log_table.read(),
        "touched": spark.range(1).select(
            F.explode(F.lit(affected_days).cast("array<date>")).alias("search_date")
        ),
    }
    tagged_dfs = [
        df.select("search_date", F.lit(tag).alias("stage"))
        for tag, df in stages.items()
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("search_date")
        .agg(
            F.count_if(F.col("stage") == "before").alias("n_before"),
            F.count_if(F.col("stage") == "after").alias("n_after"),
            F.bool_or(F.col("stage") == "touched").alias("is_rewritten"),
        )
    )


def funnel_outcomes(funnel: DataFrame) -> DataFrame:
    """Return each distinct funnel row per validation `outcome`, with its count in `n_rows`.

    Among valid rows that are identical apart from `loaded_at`, the earliest is 'accepted' and the
    rest are 'repeat'. Exact duplicates are aggregated first, so each window partition has one row
    per load.
    """
    has_valid_flags = all_not_null(FUNNEL_STEPS) & reduce(
        operator.and_, (F.col(step).isin(0, 1) for step in FUNNEL_STEPS)
    )
    rejection_reason = (
        F.when(~all_not_null(SESSION_KEY), "no_session_key")
        .when(~is_known_user(), "unknown_user")
        .when(~has_valid_flags, "bad_flag")
        .when(~any_positive(FUNNEL_STEPS), "inactive")
    )
    dedup_keys = [name for name in funnel.columns if name != "loaded_at"]
    is_first_load = (
        F.row_number().over(Window.partitionBy(*dedup_keys).orderBy("loaded_at")) == 1
    )
    outcomes = F.arrays_zip(
        F.array(F.lit("accepted"), F.coalesce(rejection_reason, F.lit("repeat"))),
        F.array("n_accepted", F.col("count") - F.col("n_accepted")),
    )
    return (
        funnel.groupBy(*funnel.columns)
        .count()
        .withColumn(
            "n_accepted", (rejection_reason.isNull() & is_first_load).cast("long")
        )
        .select(*funnel.columns, F.inline(outcomes).alias("outcome", "n_rows"))
        .filter(F.col("n_rows") > 0)
    )


def funnel_load_validated(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write accepted funnel rows by day, quarantine the rest with a reason, and return the counts."""
    funnel = InputTables(spark, data_dir)["funnel_sessions"]
    outcomes = materialize(funnel_outcomes(funnel), "funnel-outcomes")
    output_dir = f"{resolve_store_folder(spark, store_dir)}/funnel"
    is_accepted = F.col("outcome") == "accepted"
    accepted = outcomes.filter(is_accepted).select(*funnel.columns)
    DailyTable(spark, f"{output_dir}/accepted", "session_date").replace(accepted)
    rejected = repeat_rows(outcomes.filter(~is_accepted), "n_rows")
    StoredTable(spark, f"{output_dir}/quarantine").replace(rejected)
    return outcomes.groupBy("session_date", "outcome").agg(
        F.sum("n_rows").alias("n_rows")
    )


def search_join_audit(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count the searches per day that are dropped, unmatched or fanned out in the unified log.

    Both sides are pre-aggregated by join key, so the fan-out is never materialized.
    """
    inputs = InputTables(spark, data_dir)
    menu_audit = _audit_join(
        "menu_searches",
        menu_searches_in_period(inputs["menu_searches"], period),
        shop_verticals(inputs["partner_snapshots"]).filter(
            period.covers("search_date")
        ),
        SHOP_DAY_KEY,
        is_kept=F.lit(True),
        rows_if_unmatched=1,
    )
    nested_audit = _audit_join(
        "nested_searches",
        inputs["nested_searches"].filter(period.covers("search_date")),
        session_users(inputs["web_sessions"], period),
        SEARCH_SESSION_KEY,
        is_kept=F.col("search_text").isNotNull(),
        rows_if_unmatched=0,
    )
    return menu_audit.unionByName(nested_audit)


def _audit_join(
    source_table: str,
    searches: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_kept: Column,
    rows_if_unmatched: int,
) -> DataFrame:
    search_counts = searches.groupBy(*keys).agg(
        F.count("*").alias("n_raw"), F.count_if(is_kept).alias("n_kept")
    )
    match_counts = lookup.groupBy(*keys).agg(F.count("*").alias("n_matches"))
    n_matches = F.zeroifnull("n_matches")

    def count_kept_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_kept")).otherwise(0))

    return (
        search_counts.join(match_counts, list(keys), "left")
        .groupBy(F.lit(source_table).alias("source_table"), "search_date")
        .agg(
            F.sum("n_raw").alias("n_raw"),
            F.sum(F.col("n_raw") - F.col("n_kept")).alias("n_dropped_text"),
            count_kept_if(n_matches == 0).alias("n_unmatched"),
            count_kept_if(n_matches == 1).alias("n_single"),
            count_kept_if(n_matches > 1).alias("n_multiplied"),
            F.sum(
                F.col("n_kept") * F.greatest(n_matches, F.lit(rows_if_unmatched))
            ).alias("n_output"),
        )
    )

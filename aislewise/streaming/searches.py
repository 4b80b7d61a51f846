"""Streaming jobs for search events: hourly counts, users, abandoned sessions and product matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import CART_STEPS, GROCERY_TRIBE, HOME_COUNTRY_ID, SESSION_KEY
from aislewise.functions.rules import all_not_null, any_positive, as_flag, is_known_user
from aislewise.functions.times import to_calendar_date, hour_start
from aislewise.operators.funnel import max_aggregates
from aislewise.operators.joins import lookup_join, null_safe_anti_join
from aislewise.operators.searches import (
    LOG_COLUMNS,
    SEARCH_SESSION_KEY,
    SHOP_DAY_KEY,
    nested_searches_in_period,
    daily_shop_verticals,
    session_users,
)
from aislewise.operators.terms import with_term
from aislewise.period import STUDY_PERIOD, Period
from aislewise.plans.index import Catalog
from aislewise.sources.scratch import materialize
from aislewise.streaming.runner import (
    StreamJob,
    append_batch_idempotently,
    get_distinct_days,
    with_batch_id,
)


def stream_menu_search_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count in-shop searches per hour and vertical, deduplicating redelivered events.

    New searches are stored with their batch ID, then the counts are incremented from the rows
    stored under that ID. On replay, each step is skipped if it was already committed.
    """
    job = StreamJob(spark, data_dir, store_dir, "menu_search_counts", files_per_batch)
    snapshots = job.inputs["partner_snapshots"]
    seen = job.daily_table("seen", "search_date")
    counts = job.keyed_table("current", ["hour_start", "vertical"])

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if counts.notes.get("batch") == batch_id:
            return
        days = get_distinct_days(batch_df, "search_date")
        new_searches = batch_df.distinct()
        if seen.exists():
            new_searches = null_safe_anti_join(
                new_searches, seen.read_days(days), batch_df.columns
            )
        append_batch_idempotently(seen, with_batch_id(new_searches, batch_id), batch_id)

        new_searches = seen.read_days(days).filter(F.col("batch") == batch_id)
        verticals = daily_shop_verticals(
            snapshots.filter(F.col("snapshot_date").isin(*days))
        )
        updates = count_hourly_searches(
            lookup_join(new_searches, verticals, SHOP_DAY_KEY, "left")
        )
        if counts.exists():
            existing_counts = counts.read().filter(
                to_calendar_date("hour_start").isin(*days)
            )
            totals = [
                F.sum(name).alias(name) for name in ("n_searches", "n_without_text")
            ]
            updates = (
                updates.unionByName(existing_counts).groupBy(*counts.keys).agg(*totals)
            )
        counts.upsert(updates, batch=batch_id)

    searches = job.source("menu_searches").filter(F.col("search_ts").isNotNull())
    job.for_each_batch(
        searches.drop("loaded_at").withColumn(
            "search_date", to_calendar_date("search_ts")
        ),
        update_counts,
    )
    return counts.read()


def count_hourly_searches(searches: DataFrame) -> DataFrame:
    """Count all searches and those with null or empty text, per hour and vertical."""
    lacks_text = F.col("search_text").isNull() | (F.col("search_text") == "")
    return searches.groupBy(
        hour_start("search_ts").alias("hour_start"), "vertical"
    ).agg(
        F.count("*").alias("n_searches"), F.count_if(lacks_text).alias("n_without_text")
    )


def stream_nested_search_users(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log each vertical-wide search with its session's user, regardless of arrival order.

    Both sides of the join are stored by date with their batch ID. A match is emitted by the batch
    in which its second side arrives. Each batch reads only the affected partitions, and the
    streaming query itself is stateless.
    """
    job = StreamJob(
        spark, data_dir, store_dir, f"nested_searches/{period.label}", files_per_batch
    )
    seen = job.daily_table("seen", "search_date")
    log = job.daily_table("log", "search_date")

    def log_new_matches(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(seen, with_batch_id(batch_df, batch_id), batch_id)
        stored = seen.read_days(get_distinct_days(batch_df, "search_date"))
        is_new = F.col("batch") == batch_id
        new = stored.filter(is_new)
        old = stored.filter(~is_new)
        append_batch_idempotently(
            log,
            _join_searches_to_sessions(new, stored).union(
                _join_searches_to_sessions(old, new)
            ),
            batch_id,
        )

    searches = nested_searches_in_period(job.source("nested_searches"), period)
    sessions = session_users(job.source("web_sessions"), period)
    events = searches.unionByName(sessions, allowMissingColumns=True)
    job.for_each_batch(events.filter(all_not_null(SEARCH_SESSION_KEY)), log_new_matches)
    return log.read()


def _join_searches_to_sessions(
    search_side: DataFrame, session_side: DataFrame
) -> DataFrame:
    """Join searches in `search_side` to sessions (null `search_text`) in `session_side`."""
    is_search = F.col("search_text").isNotNull()
    searches = search_side.filter(is_search).drop("user_id")
    sessions = session_side.filter(~is_search).select(*SEARCH_SESSION_KEY, "user_id")
    return searches.join(sessions, list(SEARCH_SESSION_KEY)).select(*LOG_COLUMNS)


def stream_abandoned_searches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track grocery sessions with an in-shop search by a known user but no cart activity.

    Each batch appends its session summaries to a date-partitioned table, then recomputes the
    affected sessions from all their summaries. A late cart event therefore retracts the session.
    """
    job = StreamJob(spark, data_dir, store_dir, "abandoned_searches", files_per_batch)
    summaries = job.daily_table("summaries", "session_date")
    target = job.daily_table("current", "session_date")

    def update_abandoned_sessions(batch_df: DataFrame, batch_id: int) -> None:
        days = get_distinct_days(batch_df, "session_date")
        append_batch_idempotently(
            summaries,
            with_batch_id(summarize_session_events(batch_df), batch_id),
            batch_id,
        )

        stored = summaries.read_days(days)
        affected_keys = (
            stored.filter(F.col("batch") == batch_id).select(*SESSION_KEY).distinct()
        )
        result = abandoned(lookup_join(stored, affected_keys, SESSION_KEY, "left_semi"))
        if target.exists():
            result = result.unionByName(
                lookup_join(
                    target.read_days(days), affected_keys, SESSION_KEY, "left_anti"
                )
            )
        target.replace_days(result, days)

    events = build_session_events(
        job.source("menu_searches"), job.source("funnel_sessions")
    )
    job.for_each_batch(events, update_abandoned_sessions)
    return target.read()


def build_session_events(menu_searches: DataFrame, funnel: DataFrame) -> DataFrame:
    """Union known users' `search` events with grocery funnel `carted` flags, keyed by session."""
    searches = (
        menu_searches.filter(F.col("search_text").isNotNull() & is_known_user())
        .withColumn("session_date", to_calendar_date("search_ts"))
        .select(
            *SESSION_KEY,
            "user_id",
            F.struct("search_ts", "search_text").alias("search"),
        )
    )
    visits = funnel.filter(F.col("tribe") == GROCERY_TRIBE).select(
        *SESSION_KEY, as_flag(any_positive(CART_STEPS)).alias("carted")
    )
    return searches.unionByName(visits, allowMissingColumns=True).filter(
        all_not_null(SESSION_KEY)
    )


def summarize_session_events(events: DataFrame) -> DataFrame:
    """Aggregate `build_session_events` output to the latest search per session and user.

    Each session's cart flag is aggregated into a separate row with a null `user_id`.
    """
    return events.groupBy(*SESSION_KEY, "user_id").agg(
        *max_aggregates(["search", "carted"])
    )


def abandoned(events: DataFrame) -> DataFrame:
    """Return each user's latest search in sessions with grocery funnel rows but no cart event."""
    no_cart_sessions = (
        events.groupBy(*SESSION_KEY)
        .agg(*max_aggregates(["carted"]))
        .filter(F.col("carted") == 0)
    )
    searches = summarize_session_events(events.filter(F.col("user_id").isNotNull()))
    return lookup_join(searches, no_cart_sessions.drop("carted"), SESSION_KEY).select(
        *SESSION_KEY,
        "user_id",
        F.col("search.search_ts").alias("last_search_ts"),
        F.col("search.search_text").alias("last_search_text"),
    )


def stream_search_matches(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Log each incoming in-shop search with its nearest-neighbor product from the stored index.

    Terms are deduplicated so that each is looked up only once per batch.
    """
    job = StreamJob(
        spark, data_dir, store_dir, f"search_matches/{country_id}", files_per_batch
    )
    catalog = Catalog(job.inputs, country_id, store_dir, model_dir)
    index = catalog.index()
    log = job.daily_table("log", "search_date")

    def match_products(batch_df: DataFrame, batch_id: int) -> None:
        texts = materialize(
            with_term(batch_df.select("search_text").distinct()), "spellings"
        )
        terms = catalog.as_queries(texts.select("term").distinct())
        matches = index.search_texts(terms, "term", 1).select(
            "term", "product_id", "cosine"
        )
        matches_by_text = lookup_join(texts, matches, ["term"], "left")
        append_batch_idempotently(
            log,
            lookup_join(batch_df, matches_by_text, ["search_text"], "left"),
            batch_id,
        )

    searches = job.source("menu_searches").select("search_ts", "user_id", "search_text")
    job.for_each_batch(
        searches.withColumn("search_date", to_calendar_date("search_ts")),
        match_products,
    )
    return log.read().select(*searches.columns, "term", "product_id", "cosine")

"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.sources.scratch import materialize

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Evaluate a narrow lookup table, broadcasting it if small and materializing it otherwise."""
    collected = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(collected) > MAX_BROADCAST_ROWS:
        return materialize(lookup, "lookup")
    return F.broadcast(lookup.sparkSession.createDataFrame(collected, lookup.schema))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    send_hash: bool = True,
) -> DataFrame:
    """Equi-join a skewed DataFrame to a lookup with few rows per key; null keys never match.

    Adaptive query execution (AQE) splits a skewed join partition only if the join does not share
    its partitioning with an upstream or downstream aggregation. Spark reuses partitioning whenever
    the keys allow, which leaves a hot key in one task. Adding the key hash to the join condition
    does not change the result, but forces dedicated shuffles so skewed partitions can be split.

    The hash adds eight incompressible bytes to every shuffled row. With `send_hash=False` it is
    recomputed after the shuffle instead. That mode is intended for inner and left joins, since the
    output key columns then come from `df`.
    """
    for key in keys:
        if (
            df.schema[key].dataType.simpleString()
            != lookup.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"the join key {key} has another type in the lookup")
    key_hash = F.xxhash64(*keys)
    if not send_hash:
        key_aliases = {key: f"_other_{key}" for key in keys}
        hash_condition = key_hash == F.xxhash64(*key_aliases.values())
        key_conditions = [
            F.col(key) == F.col(alias) for key, alias in key_aliases.items()
        ]
        joined = df.join(
            lookup.withColumnsRenamed(key_aliases),
            [hash_condition, *key_conditions],
            how,
        )
        return joined.select(*keys, *joined.drop(*keys, *key_aliases.values()).columns)
    hashed_df = df.withColumn("_key_hash", key_hash)
    hashed_lookup = lookup.withColumn("_key_hash", key_hash)
    return hashed_df.join(hashed_lookup, ["_key_hash", *keys], how).drop("_key_hash")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`, using null-safe equality."""
    right_keys = right.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    key_conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return left.join(right_keys, key_conditions, "left_anti")


def asof_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    event_time: str,
    history_time: str,
    time_bucket_fn: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Add the struct `latest`: the key's most recent history row at or before each event's time.

    `history` must have one row per key and time, none of them null. `latest` is null for events
    with no match. Both sides are unioned into one sorted timeline, which avoids join fan-out.

    If a key can have too many rows to sort in one task, pass `time_bucket_fn` to map a time column
    to a coarser bucket, such as its hour. Buckets are then sorted independently, each seeded with
    the last history row from earlier buckets.
    """
    value_columns = [
        name for name in history.columns if name not in (*keys, history_time)
    ]
    history_records = history.select(
        *keys,
        F.col(history_time).alias("_time"),
        F.struct(history_time, *value_columns).alias("_mark"),
    )
    timeline = events.withColumn("_time", F.col(event_time)).unionByName(
        history_records, allowMissingColumns=True
    )
    partition_columns = list(keys)
    if time_bucket_fn is not None:
        timeline = timeline.withColumn("_slice", time_bucket_fn("_time"))
        timeline = timeline.unionByName(
            _carry_forward_history(timeline, keys), allowMissingColumns=True
        )
        partition_columns.append("_slice")

    is_event = F.col("_mark").isNull()
    running_window = (
        Window.partitionBy(*partition_columns)
        .orderBy("_time", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "latest", F.last("_mark", ignorenulls=True).over(running_window)
        )
        .filter(is_event)
        .select(*events.columns, "latest")
    )


def _carry_forward_history(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last history row before each bucket with events; it has no time, so sorts first."""
    buckets = timeline.groupBy(*keys, "_slice").agg(
        F.max("_mark").alias("_closing"),
        F.bool_or(F.col("_mark").isNull()).alias("_has_events"),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_mark", F.last("_closing", ignorenulls=True).over(preceding_window)
        )
        .filter(F.col("_has_events") & F.col("_mark").isNotNull())
        .select(*keys, "_slice", "_mark")
    )

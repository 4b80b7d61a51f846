"""Ranking and sequencing within groups, without sorting an entire skewed group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.joins import lookup_join, broadcast_if_small

# Groups of up to this many rows are sorted in a single task.
LARGEST_WHOLE_GROUP = 200_000


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank_no`.

    Spark applies rank limits of up to 1,000 within each task before the shuffle, so a skewed
    group shuffles only `k` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= k
    )


def with_position_and_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    carry: str,
) -> DataFrame:
    """Add each row's 1-based `position` in its group and the lagged `carry` value as `previous`.

    This is a skew-safe `row_number` and `lag`. `slice_of` splits a group into contiguous slices and
    must be non-decreasing in `order`, like a timestamp truncated to the hour. Slices of a large
    group are sorted independently, and only one summary row per slice is sorted across the group.
    Other groups form a single slice and need no summary. Null keys form their own group.
    """
    keyed = df.withColumn("_group", F.xxhash64(*keys))
    large_groups = keyed.groupBy("_group").agg(F.count("*").alias("_n_rows"))
    large_groups = broadcast_if_small(
        large_groups.filter(F.col("_n_rows") > LARGEST_WHOLE_GROUP)
    )
    is_large = F.col("_n_rows").isNotNull()
    sliced = lookup_join(keyed, large_groups, ["_group"], "left").withColumn(
        "_slice", F.struct(*keys, F.when(is_large, slice_of).alias("_step"))
    )
    summaries = (
        sliced.filter(is_large)
        .groupBy("_slice")
        .agg(
            F.count("*").alias("_size"),
            F.max_by(carry, F.struct(*order)).alias("_last"),
        )
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._step"
    )
    slice_boundaries = summaries.select(
        "_slice",
        F.sum("_size")
        .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
        F.lag("_last").over(group_window).alias("_handed"),
    ).filter(F.col("_before").isNotNull())

    slice_window = Window.partitionBy("_slice").orderBy(*order)
    numbered = sliced.withColumns(
        {
            "_place": F.row_number().over(slice_window),
            "_lagged": F.lag(carry).over(slice_window),
        }
    )
    is_first_in_slice = F.col("_place") == 1
    return numbered.join(slice_boundaries, "_slice", "left").select(
        *df.columns,
        (F.coalesce("_before", F.lit(0)) + F.col("_place")).alias("position"),
        F.when(is_first_in_slice, F.col("_handed"))
        .otherwise(F.col("_lagged"))
        .alias("previous"),
    )


def share_of_group(count_col: str, *keys: str) -> Column:
    """Return `count_col` as a fraction of its group total. Meant for reports with small groups."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))

"""Generic row-level operations: sampling, profiling, repartitioning and replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of copies of a row that `repeat_rows` generates per chunk.
MAX_COPIES_PER_CHUNK = 10_000


def hashed_fraction(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample exactly `n` rows without replacement, or return all rows if there are fewer.

    Each row gets a pseudo-random, exponentially distributed arrival time, and the earliest `n` are
    kept. Times depend only on the seed and row values, not on row order or partitioning. Duplicate
    rows are sampled independently without expanding every copy: with `m` copies remaining, the next
    inter-arrival time is an exponential draw divided by `m`.
    """
    # The hash skips nulls, so include null flags to distinguish their positions.
    null_flags = [F.col(name).isNull() for name in df.columns]
    row_counts = df.groupBy(*df.columns).agg(
        F.count("*").alias("_copies"),
        F.xxhash64(F.lit(seed), *df.columns, *null_flags).alias("_lot"),
    )

    def interarrival_time(copy_no: Column) -> Column:
        return -F.log1p(-hashed_fraction("_lot", copy_no)) / (
            F.col("_copies") - copy_no + 1
        )

    def arrival_time(copy_no: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), copy_no),
            F.lit(0.0),
            lambda acc, i: acc + interarrival_time(i),
        )

    copy_numbers = F.sequence(F.lit(1), F.least("_copies", F.lit(max(n, 1))))
    candidates = row_counts.select(
        *df.columns, F.explode(F.transform(copy_numbers, arrival_time)).alias("_wait")
    )
    return candidates.orderBy("_wait", *df.columns).limit(n).drop("_wait")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and its total, non-null and empty-string counts in one scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_non_null"),
            F.count_if(F.col(name) == "" if dtype == "string" else F.lit(False)).alias(
                "n_empty"
            ),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Distribute distinct rows evenly across partitions before an expensive or high-fan-out step.

    The partition count is explicit, since AQE would coalesce partitions based on the small input.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    # Use a hash: a shuffle on the raw columns would be optimized away after grouping by them.
    return df.repartition(n_partitions, F.xxhash64(*df.columns))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column.

    Large counts are split into chunks, which are distributed across tasks before being exploded.
    """
    chunk_offset = F.explode(
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(MAX_COPIES_PER_CHUNK))
    )
    chunks = df.filter(F.col(count_col) > 0).withColumn("_done", chunk_offset)
    chunk_size = F.least(F.col(count_col) - F.col("_done"), F.lit(MAX_COPIES_PER_CHUNK))
    return (
        repartition_evenly(chunks)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "_done", "_copy")
    )

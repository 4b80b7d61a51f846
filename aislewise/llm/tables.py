"""Helpers for reading corpus tables and collecting small summaries to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `pages` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of `df`, raising instead of truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows

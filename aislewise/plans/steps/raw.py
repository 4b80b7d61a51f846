"""Profiling and sampling jobs for exploring raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.rows import profile_columns, sample_rows
from aislewise.sources.inputs import InputTables


def table_profile(
    spark: SparkSession, data_dir: str, table: str = "funnel_sessions"
) -> DataFrame:
    """Return the data type and counts of populated and empty values for each raw table column."""
    return profile_columns(InputTables(spark, data_dir)[table])


def table_sample(
    spark: SparkSession,
    data_dir: str,
    table: str = "menu_searches",
    n: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return a random sample of exactly `n` rows from a raw table."""
    return sample_rows(InputTables(spark, data_dir)[table], n, seed)

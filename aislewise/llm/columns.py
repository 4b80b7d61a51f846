"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regexes, whitespace is ASCII only: the space character and code points 9 to 13.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern` in order; null text gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace; 0 for null text."""
    return F.size(extract_words(text)).cast("long")


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression referenced inside a higher-order function for every array
    element, which takes quadratic time on long texts.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, schema: str) -> Column:
    """Build a single literal column from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a key that identifies and orders documents even when IDs are null or duplicated.

    Keys sort by ID, nulls last, and then by text hash. Rows with the same ID and text share a key
    and are treated as duplicates of one document.
    """
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def wrap_rows(df: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct so temporary columns cannot collide with the caller's."""
    return df.select(F.struct("*").alias("row"))


def unwrap_rows(wrapped_df: DataFrame, /, **results: Column) -> DataFrame:
    """Undo `wrap_rows`. Each result replaces the column of the same name, or is appended."""
    results = dict(results)
    columns = [
        (
            results.pop(name.lower()).alias(name.lower())
            if name.lower() in results
            else F.col("row")[name].alias(name)
        )
        for name in wrapped_df.schema["row"].dataType.names
    ]
    return wrapped_df.select(
        *columns, *(value.alias(name) for name, value in results.items())
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that later filters and projections cannot re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(value)))

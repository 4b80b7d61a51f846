"""Helpers for building and checking small synthetic test corpora."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import read_table

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Intermediate and output column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "lines",
    "count",
    "node",
    "words",
    "score",
    "range",
    "a.b c",
)


def make_df(spark, rows, columns=COLUMNS):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(3)


def with_conflicting_columns(df):
    """Add extra columns that expose name collisions and quoting bugs."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate `n_words` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with nulls in every column, empty, blank and long texts, and duplicate rows and IDs."""
    rng = random.Random(7)
    duplicate_row = (first_id + 5, random_text(rng, 30), "en", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "en", "web"),
        (first_id + 2, " \t\r\n\x0b\x0c", "en", None),
        (
            first_id + 3,
            "\n".join(random_text(rng, 20) for _ in range(3000)),
            None,
            "web",
        ),
        (first_id + 4, "É é  İK 😀\x00 " + "x" * 300, "fr", "Émile"),
        duplicate_row,
        duplicate_row,
        (first_id + 5, random_text(rng, 12), "en", "web"),
        (None, random_text(rng, 25), "en", "web"),
        (None, None, None, None),
    ]


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.from_arrow(read_table(data_dir, name)).create(name)
        return connection.sql(sql).to_arrow_table()


def assert_native_plan(df):
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)

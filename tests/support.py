"""Test helpers for building input tables, comparing results and inspecting query plans."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from aislewise.sources.inputs import SCHEMAS
from aislewise.sources.versions import VersionStore

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a raw table's schema.

    Omitted flags and counters default to 0, `loaded_at` to 2022-09-01, and other columns to null.
    """
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    defaults = {column: 0 for column, dtype in SCHEMAS[name].items() if dtype == "int"}
    defaults["loaded_at"] = datetime(2022, 9, 1)
    return pa.Table.from_pylist([defaults | row for row in rows], schema)


def append_file(folder: Path | str, name: str, rows: list[dict] | pa.Table) -> None:
    """Append rows to a raw table as a new Parquet file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every raw table, empty unless its rows are given, and return the folder path."""
    for name in SCHEMAS:
        append_file(folder, name, rows_by_table.pop(name, []))
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def read_table(folder: str, name: str) -> pa.Table:
    """Read a raw table with PyArrow, without using Spark."""
    return pq.read_table(f"{folder}/{name}.parquet")


def copy_loads(source: str, target: Path, since: datetime, until: datetime) -> str:
    """Copy rows loaded in [since, until) as new files. Static tables are copied only once."""
    for name in SCHEMAS:
        table = read_table(source, name)
        if "loaded_at" in table.column_names:
            loaded_at = pc.field("loaded_at")
            append_file(
                target, name, table.filter((loaded_at >= since) & (loaded_at < until))
            )
        elif not (target / f"{name}.parquet").exists():
            append_file(target, name, table)
    return str(target)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(folder, f"{name}.parquet").exists():
                connection.from_arrow(read_table(folder, name)).create(name)
        return connection.sql(sql).to_arrow_table()


@cache
def sql_rows(folder: str, sql: str) -> list[dict]:
    """Return cached `run_sql` results as dictionaries. Use only for folders that don't change."""
    return run_sql(folder, sql).to_pylist()


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values (nulls first), then by their rounded float values."""

    def sort_key(row):
        exact_values = [
            (value is not None, value) for value in row if not _is_inexact(value)
        ]
        return repr(exact_values), repr(
            [np.round(value, 6) for value in row if _is_inexact(value)]
        )

    return sorted(rows, key=sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert _normalize_types(actual) == _normalize_types(expected)
    assert len(actual) == len(expected)
    sorted_tables = [
        sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """Assert that a DataFrame matches the result of a SQL query over the tables in a folder."""
    assert_same_table(df.toArrow(), run_sql(folder, sql))


def to_normalized_matrix(vectors) -> np.ndarray:
    """Stack vectors into a matrix with L2-normalized rows."""
    matrix = np.array(list(vectors), dtype=float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_shuffle_stats(df) -> list[tuple[list[str], int]]:
    """Execute a DataFrame and return the column names and row count of each shuffle."""
    df.collect()
    stats = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((list(node.schema().fieldNames()), n_rows))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return stats


def max_python_workers_per_task(df) -> int:
    """Execute a DataFrame and return the maximum number of Python workers any task needs."""
    ancestors, max_workers = [], 0
    for line in get_executed_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [node for node in ancestors if node[0] < depth]
        n_workers = ancestors[-1][1] if ancestors and "Exchange" not in line else 0
        ancestors.append((depth, n_workers + ("InArrow" in line)))
        max_workers = max(max_workers, ancestors[-1][1])
    return max_workers


def count_scanned_rows(df, folder: str) -> list[int]:
    """Execute a DataFrame and return the row count of each Parquet scan of a folder.

    The plan must not use adaptive query execution.
    """
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return [
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and folder in scan.relation().location().rootPaths().toString()
    ]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at(monkeypatch, table: str, *, once_published: bool):
    """Inject a failure just before or after `table` is published and expect the block to raise."""
    original_publish = VersionStore.publish

    def publish_with_failure(store: VersionStore, record: dict) -> None:
        is_target = store.path.endswith(f"/{table}")
        if once_published or not is_target:
            original_publish(store, record)
        if is_target:
            raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(VersionStore, "publish", publish_with_failure)
        yield


def _normalize_types(table: pa.Table) -> list[str]:
    dtypes = table.schema.types
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in dtypes
    ]


def _is_inexact(value) -> bool:
    return isinstance(value[0] if isinstance(value, list) and value else value, float)


def _is_close(found, wanted) -> bool:
    if _is_inexact(found) and _is_inexact(wanted):
        return np.shape(found) == np.shape(wanted) and np.allclose(
            found, wanted, 1e-9, 1e-12
        )
    return found == wanted

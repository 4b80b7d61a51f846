"""Scratch storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCOPED_FOLDERS: ContextVar[list[files.UniqueFolder]] = ContextVar("scoped_folders")


def _shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _allocate_folder(spark: SparkSession, purpose: str) -> files.UniqueFolder:
    folder = files.UniqueFolder(spark, _shared_folder(spark), f"aislewise-{purpose}-")
    folder.create_until_exit()
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch folders created inside the `with` block when it exits."""
    token = _SCOPED_FOLDERS.set(created_folders := [])
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the application or `scratch_scope` exits."""
    return _allocate_folder(spark, purpose).path


def resolve_store_folder(spark: SparkSession, store_dir: str | None) -> str:
    """Return the root for a job's tables and models: `store_dir`, or a new scratch folder."""
    return (
        str(store_dir).rstrip("/")
        if store_dir
        else create_scratch_folder(spark, "store")
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _materialize(rows, create_scratch_folder(rows.sparkSession, purpose))


class Workspace:
    """Context manager that materializes intermediate results and deletes them on exit.

    Each step's shuffle files are cleaned up as soon as its result is written, so only one step's
    shuffle data is on disk at a time.
    """

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._kept: list[tuple[DataFrame, files.UniqueFolder]] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*(df for df, _ in self._kept))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` until the workspace exits."""
        folder = _allocate_folder(rows.sparkSession, self._purpose)
        with _shuffle_cleanup_enabled(rows.sparkSession):
            materialized = _materialize(rows, folder.path)
        self._kept.append((materialized, folder))
        return materialized

    def keep_bucketed(
        self, rows: DataFrame, n_buckets: int, keys: Sequence[str]
    ) -> DataFrame:
        """Like `keep`, but bucketed so reads match `repartition(n_buckets, *keys)` with no shuffle.

        Each task writes one file per non-empty bucket, so this is best for few, large rows.
        """
        spark = rows.sparkSession
        table_name = f"aislewise_{uuid4().hex}"
        folder = _allocate_folder(spark, self._purpose)
        path = files.qualify_path(spark, f"{folder.path}/rows")
        rows.write.bucketBy(n_buckets, *keys).saveAsTable(
            table_name, "parquet", path=path
        )
        try:
            materialized = spark.table(table_name)
        finally:
            # Spark only gets bucketing metadata from the catalog. The resolved DataFrame stays
            # readable after the catalog entry is dropped.
            spark.sql(f"DROP TABLE {table_name}")
        self._kept.append((materialized, folder))
        return materialized

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` so they remain readable after the workspace exits."""
        with _shuffle_cleanup_enabled(rows.sparkSession):
            return materialize(rows, self._purpose)

    def drop(self, *dfs: DataFrame) -> None:
        """Delete the files backing the given `keep` results, which must not be read again."""
        dropped_ids = set(map(id, dfs))
        for df, folder in self._kept:
            if id(df) in dropped_ids:
                folder.remove()
        self._kept = [
            (df, folder) for df, folder in self._kept if id(df) not in dropped_ids
        ]


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle cleanup; Spark otherwise waits for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")

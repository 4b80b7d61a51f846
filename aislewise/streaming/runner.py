"""Shared utilities for streaming jobs: storage layout, trigger and idempotent writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import scratch_scope, resolve_store_folder
from aislewise.sources.tables import DailyTable, KeyedTable, StoredTable


class StreamJob:
    """Manages a streaming job's sources and its tables under `<store_dir>/streams/<name>/`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        name: str,
        files_per_batch: int | None,
    ) -> None:
        self.spark = spark
        self.inputs = InputTables(spark, data_dir)
        self.folder = f"{resolve_store_folder(spark, store_dir)}/streams/{name}"
        self._files_per_batch = files_per_batch
        self._tables: dict[str, StoredTable] = {}

    def source(self, table_name: str) -> DataFrame:
        """Read a raw table as a stream."""
        return self.inputs.stream(table_name, self._files_per_batch)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Get or register a table with one row per key for this job."""
        return self._tables.setdefault(
            name, KeyedTable(self.spark, f"{self.folder}/{name}", keys)
        )

    def daily_table(self, name: str, day_column: str) -> DailyTable:
        """Get or register a date-partitioned table for this job."""
        table = DailyTable(self.spark, f"{self.folder}/{name}", day_column)
        return self._tables.setdefault(name, table)

    def for_each_batch(
        self, stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Process all available files, passing `batch_fn` each batch's new or updated rows and ID.

        The last batch may be replayed after a restart, so `batch_fn` must be idempotent. Superseded
        table data and scratch folders are deleted before the next batch starts.
        """

        def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_fn(batch_df, batch_id)
            for table in self._tables.values():
                table.expire()

        writer = stream.writeStream.outputMode("update").foreachBatch(
            process_and_clean_up
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def keep_current(self, aggregate: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into a table, and return that table."""
        table = self.keyed_table("current", keys)
        self.for_each_batch(aggregate, lambda batch_df, _: table.upsert(batch_df))
        return table.read()


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch` column containing the micro-batch ID."""
    return df.withColumn("batch", F.lit(batch_id).cast("long"))


def append_batch_idempotently(table: DailyTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch unless the table's commit metadata shows it was already written."""
    if table.notes.get("batch", -1) < batch_id:
        table.append(df, batch=batch_id)


def get_distinct_days(df: DataFrame, day_column: str) -> list[date]:
    """Collect the distinct dates in `day_column` to the driver."""
    return [row[0] for row in df.select(day_column).distinct().collect()]

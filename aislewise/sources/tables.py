"""Versioned storage: Parquet tables, and folders for models and exports.

Every commit is atomic and can include `notes`: JSON metadata, such as the last applied batch ID,
that is committed together with the data. Each instance sees the version that was current when it
was created, plus its own commits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from posixpath import basename
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.operators.joins import null_safe_anti_join
from aislewise.sources import files
from aislewise.sources.versions import VersionStore

# The placeholder Spark uses in folder names for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Compact a date partition once appends have fragmented it across this many folders.
FOLDERS_PER_DAY = 48

# Compact a keyed table's delta into its base once it exceeds this fraction of the base size.
COMPACTION_RATIO = 0.2

# Parquet row group size for clustered tables, which sets the granularity of data skipping.
CLUSTERED_GROUP_BYTES = 2 << 20


class _StoredResult:
    """Base class for versioned tables and folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = VersionStore(spark, path)

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._versions.number

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata stored with the latest commit."""
        return self._versions.record.get("notes", {})

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version > 0

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [
            self._versions.folder(name) for name in self._versions.current()["folders"]
        ]

    def superseded_folders(self) -> list[str]:
        """Return the unreferenced folders left by earlier versions and failed writes."""
        return [self._versions.folder(name) for name in self._versions.superseded()]

    def expire(self) -> None:
        """Delete superseded folders written by this run, invalidating versions that use them."""
        self._versions.expire()


class StoredFolder(_StoredResult):
    """A folder of files in any format, replaced atomically."""

    def replace(self, write_fn: Callable[[str], object], **notes: Any) -> str:
        """Populate a new folder with `write_fn`, commit it and return its path."""
        name = self._versions.new_name()
        write_fn(self._versions.folder(name))
        self._versions.publish({"folders": [name], "notes": notes})
        return self.location()

    def location(self) -> str:
        """Return the folder path of the current version."""
        return self.folders()[0]


class StoredTable(_StoredResult):
    """A Parquet table that is updated by full overwrite."""

    def read(self) -> DataFrame:
        """Read the current snapshot. It stays readable after later commits, until `expire`."""
        return self._scan(self._names())

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Create or overwrite the table, and return the new snapshot."""
        self._publish(self._write(df), df, notes)
        return self.read()

    def _names(self) -> list[str]:
        return self._versions.record.get("folders", [])

    def _write(self, df: DataFrame) -> list[str]:
        name = self._versions.new_name()
        df.write.parquet(self._versions.folder(name))
        return [name]

    def _publish(self, names: list[str], df: DataFrame, notes: dict[str, Any]) -> None:
        schema = df.schema.toNullable().jsonValue()
        self._versions.publish({"folders": names, "schema": schema, "notes": notes})

    def _scan(self, names: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._versions.current()["schema"])
        if not names:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._versions.folder()
        )
        return reader.parquet(*map(self._versions.folder, names)).select(*schema.names)


class DailyTable(StoredTable):
    """A date-partitioned table that supports appends and partition overwrites."""

    def __init__(self, spark: SparkSession, path: str, day_column: str) -> None:
        super().__init__(spark, path)
        self.day_column = day_column

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        """Read the partitions for `days` without listing files in other partitions."""
        return self._scan(self._names_of(days))

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows, creating the table if needed and compacting fragmented partitions."""
        n_folders = Counter(map(basename, self._names()))
        fragmented = [
            name
            for name in self._names()
            if n_folders[basename(name)] >= FOLDERS_PER_DAY
        ]
        if fragmented:
            df = df.unionByName(self._scan(fragmented))
        self._swap(fragmented, df, notes)

    def replace_days(
        self, df: DataFrame, days: Iterable[date | None], **notes: Any
    ) -> None:
        """Overwrite the partitions for `days` with `df`, leaving other files untouched."""
        self._swap(self._names_of(days), df, notes)

    def _swap(
        self, replaced_names: list[str], df: DataFrame, notes: dict[str, Any]
    ) -> None:
        retained_names = sorted(set(self._names()) - set(replaced_names))
        self._publish(retained_names + self._write(df), df, notes)

    def _names_of(self, days: Iterable[date | None]) -> list[str]:
        partitions = {f"{self.day_column}={day or _NULL_PARTITION}" for day in days}
        return [name for name in self._names() if basename(name) in partitions]

    def _write(self, df: DataFrame) -> list[str]:
        name = self._versions.new_name()
        folder = self._versions.folder(name)
        # Rebalance so small partitions get one file and skewed ones are split across tasks.
        df.hint("rebalance", self.day_column).write.partitionBy(
            self.day_column
        ).parquet(folder)
        return [
            f"{name}/{partition}"
            for partition in files.list_subfolders(self.spark, folder)
        ]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key that supports upserts.

    Updates usually span the whole key range, so copy-on-write would rewrite the entire table.
    Instead, upserts go to a small delta folder that overrides matching base rows on read. The
    delta is compacted into the base only once it exceeds `COMPACTION_RATIO` of the base size.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        base, delta = self._names()[:1], self._names()[1:]
        if not delta:
            return self._scan(base)
        return self._overlay(self._scan(base), self._scan(delta))

    def upsert(self, df: DataFrame, **notes: Any) -> None:
        """Upsert `df` (one row per key) using null-safe key matching. `df` is computed once."""
        if not self.exists():
            self.replace(df, **notes)
            return
        base, delta = self._names()[:1], self._names()[1:]
        staged = self._write(df)
        if not delta:
            names = base + staged
        elif self._size(delta) > COMPACTION_RATIO * self._size(base):
            names = self._write(self._overlay(self.read(), self._scan(staged)))
        else:
            names = base + self._write(
                self._overlay(self._scan(delta), self._scan(staged))
            )
        self._publish(names, df, notes)

    def _overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return null_safe_anti_join(existing, updates, self.keys).unionByName(updates)

    def _size(self, names: list[str]) -> int:
        return sum(
            files.get_size_in_bytes(self.spark, self._versions.folder(name))
            for name in names
        )


class ClusteredTable(KeyedTable):
    """A keyed table clustered by one column, so filters on that column can skip row groups."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], column: str
    ) -> None:
        super().__init__(spark, path, keys)
        self.column = column

    def replace_completed(
        self, df: DataFrame, enrich_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the table, applying `enrich_fn` to add wide columns after the sort."""
        enriched = enrich_fn(self._in_order(df))
        self._publish(self._write_in_order(enriched), enriched, {})

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.column).sortWithinPartitions(
            self.column, *self.keys
        )

    def _write(self, df: DataFrame) -> list[str]:
        return self._write_in_order(self._in_order(df))

    def _write_in_order(self, sorted_df: DataFrame) -> list[str]:
        name = self._versions.new_name()
        writer = sorted_df.write.option("parquet.block.size", CLUSTERED_GROUP_BYTES)
        writer.parquet(self._versions.folder(name))
        return [name]

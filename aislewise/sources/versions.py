"""Atomic, versioned commits on a plain file system.

Spark's overwrite mode deletes the old data before the new data exists. Here every write goes to a
new folder and then commits a small numbered manifest listing the active folders. A failed write
commits no manifest, so readers still see the previous version.

A run can only expire superseded folders that it wrote. Those from other runs are only listed.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from aislewise.sources import files

# Data folders allocated by this run, keyed by path.
_OWNED_FOLDERS: dict[str, files.UniqueFolder] = {}


class VersionStore:
    """The commit log of one stored table or folder. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.number = self._latest_number()
        self.record: dict[str, Any] = {}
        if self.number:
            self.record = json.loads(
                files.read_text(spark, self._record_path(self.number))
            )

    def new_name(self) -> str:
        """Allocate a unique name for a data folder."""
        folder = files.UniqueFolder(self.spark, self.folder(), "write=w")
        _OWNED_FOLDERS[folder.path] = folder
        return folder.name

    def folder(self, name: str = "") -> str:
        """Return the full path of a data folder, or the data root if `name` is empty."""
        return f"{self.path}/data/{name}"

    def publish(self, manifest: dict[str, Any]) -> None:
        """Commit `manifest` as the next version. Fails if another writer committed first."""
        files.create_text_file(
            self.spark, self._record_path(self.number + 1), json.dumps(manifest)
        )
        self.number += 1
        self.record = manifest

    def current(self) -> dict[str, Any]:
        """Return the manifest of the current version."""
        if not self.number:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return self.record

    def superseded(self) -> list[str]:
        """Return the names of data folders and partitions not referenced by the current version."""
        if not files.exists(self.spark, self.folder()):
            return []
        active_names = set(self.record.get("folders", []))
        partitioned = {name.partition("/")[0] for name in active_names if "/" in name}
        names = set(files.list_subfolders(self.spark, self.folder())) - partitioned
        for write_folder in partitioned:
            partitions = files.list_subfolders(self.spark, self.folder(write_folder))
            names |= {f"{write_folder}/{partition}" for partition in partitions}
        return sorted(names - active_names)

    def expire(self) -> None:
        """Delete the superseded folders written by this run."""
        if files.exists(self.spark, self._record_path(self.number + 1)):
            raise FileExistsError(f"another writer has changed {self.path}")
        for name in self.superseded():
            write_folder, _, partition = name.partition("/")
            if owned_folder := _OWNED_FOLDERS.get(self.folder(write_folder)):
                owned_folder.remove(partition)
                _OWNED_FOLDERS.pop(self.folder(name), None)

    def _record_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._record_path(version))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1

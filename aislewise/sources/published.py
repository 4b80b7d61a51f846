"""Publish results at fixed paths for downstream consumers that do not use this library.

Each edition (a published version) is written to a staging folder and renamed into place once
complete, so a failed write leaves the previous one readable. This requires a file system that
supports folder renames, such as HDFS. The path is briefly missing between the two renames, and
concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from posixpath import basename, dirname

from pyspark.sql import SparkSession

from aislewise.sources import files

# Records an edition's name and files. Readers ignore files with a leading underscore.
_MANIFEST = "_edition.json"

# Editions written by this run, keyed by name.
_OWN_EDITIONS: dict[str, files.UniqueFolder] = {}


def get_editions_folder(path: str) -> str:
    """Return the folder for staging editions of `path` and archiving those from earlier runs."""
    return f"{dirname(path)}/_editions/{basename(path)}"


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Call `write` with a new staging folder, then move that folder to `path`.

    The previous edition is deleted if this run wrote it, and otherwise archived under
    `get_editions_folder(path)`. Files added to `path` by other writers are preserved.
    """
    staging = files.UniqueFolder(spark, get_editions_folder(path), "edition-")
    try:
        write(staging.path)
        manifest = {
            "name": staging.name,
            "files": [*files.list_names(spark, staging.path), _MANIFEST],
        }
        files.create_text_file(
            spark, f"{staging.path}/{_MANIFEST}", json.dumps(manifest)
        )
        if files.exists(spark, path):
            _replace(spark, path, staging.path)
        else:
            files.rename(spark, staging.path, path)
    finally:
        staging.remove()
    _OWN_EDITIONS[staging.name] = staging


def _replace(spark: SparkSession, path: str, staging_path: str) -> None:
    if not files.exists(spark, f"{path}/{_MANIFEST}"):
        raise FileExistsError(f"{path} exists and is not a published result")
    old_manifest = json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
    archive_path = f"{get_editions_folder(path)}/{basename(old_manifest['name'])}"
    files.rename(spark, path, archive_path)
    try:
        files.rename(spark, staging_path, path)
    except BaseException:
        files.rename(spark, archive_path, path)
        raise
    for name in set(files.list_names(spark, archive_path)) - set(old_manifest["files"]):
        files.rename(spark, f"{archive_path}/{name}", f"{path}/{name}")
    if owned_folder := _OWN_EDITIONS.pop(old_manifest["name"], None):
        owned_folder.remove()

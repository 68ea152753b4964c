"""Versioned Parquet tables that several jobs may write at the same time.

Every write puts its data into a folder of its own, ``v=<name>``, that nobody reads yet. Then
it publishes the next version: a small file ``_versions/000012.json`` that lists the folders
the table consists of, and its schema. Publishing fails if the number is taken, so of two
writers that started from the same version only one gets through. The other one learns of it
by :class:`VersionConflict`, has changed nothing, and can start again from the newer version.
Readers take the highest version, so they see each write whole or not at all, and a writer
that fails half-way leaves the table as it was.

A write may replace only some dates of a table partitioned by date; the new version then goes
on listing the folders of all other dates.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.sources.workspace import (
    list_dir_names,
    publish_text,
    read_text,
    remove_own_dir,
    write_text,
)

_DATA_PREFIX = "v="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

#: Data folders that this process wrote, by table folder.
_own_folders: dict[str, set[str]] = {}


class VersionConflict(RuntimeError):
    """Another writer published a version that this write does not build on."""


def _version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/_versions/{version:06d}.json"


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    names = list_dir_names(spark, f"{table_dir.rstrip('/')}/_versions")
    stems = (name.removesuffix(".json") for name in names)
    return sorted(int(stem) for stem in stems if stem.isdigit())


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    """The highest published version, or None for a missing or empty table."""
    return max(_versions(spark, table_dir), default=None)


def _content(spark: SparkSession, table_dir: str, version: int) -> dict:
    return json.loads(read_text(spark, _version_path(table_dir, version)))


def table_folders(spark: SparkSession, table_dir: str, version: int) -> list[str]:
    """Data folders that make up a version, relative to the table's folder."""
    return _content(spark, table_dir, version)["folders"]


def read_version(spark: SparkSession, table_dir: str, version: int | None) -> DataFrame | None:
    """The table as of a version; None for no version."""
    if version is None:
        return None
    content = _content(spark, table_dir, version)
    schema = StructType.fromJson(content["schema"])
    if not content["folders"]:
        return spark.createDataFrame([], schema)
    root = table_dir.rstrip("/")
    folders = [f"{root}/{name}" for name in content["folders"]]
    reader = spark.read.schema(schema)
    if content["partitioned"]:
        reader = reader.option("basePath", root)
    return reader.parquet(*folders).select(*schema.names)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return read_version(spark, table_dir, current_version(spark, table_dir))


def _write_data(
    df: DataFrame,
    table_dir: str,
    partition_by: list[str] | None,
    replaced: Sequence[dt.date | None] | None,
    base: int | None,
    grouped: bool,
) -> tuple[str, str]:
    """Write the data of a version that builds on ``base``; its folder and description."""
    spark = df.sparkSession
    root = table_dir.rstrip("/")
    folder = f"{_DATA_PREFIX}{uuid.uuid4().hex[:16]}"
    _own_folders.setdefault(root, set()).add(folder)
    if partition_by:
        # few files for each partition; adaptive execution splits those that are too large
        rows = df if grouped else df.hint("rebalance", *partition_by)
        writer = rows.write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer.parquet(f"{root}/{folder}")
    folders = [folder]
    if partition_by:
        names = list_dir_names(spark, f"{root}/{folder}")
        folders = [f"{folder}/{name}" for name in sorted(names) if "=" in name]
        if replaced is not None and base is not None:
            gone = {f"{partition_by[0]}={_NULL_PARTITION if d is None else d}" for d in replaced}
            before = table_folders(spark, table_dir, base)
            folders = [name for name in before if name.split("/")[1] not in gone] + folders
    # a column may be required only until it is written
    schema = StructType.fromJson(json.loads(df.schema.json()))
    for field in schema.fields:
        field.nullable = True
    content = {
        "schema": schema.jsonValue(), "folders": folders, "partitioned": bool(partition_by)
    }
    return f"{root}/{folder}", json.dumps(content)


_LATEST = object()


def write_next(
    df: DataFrame,
    table_dir: str,
    partition_by: list[str] | None = None,
    replaced: Sequence[dt.date | None] | None = None,
    base: int | None | object = _LATEST,
    grouped: bool = False,
) -> int:
    """Publish ``df`` as the version after ``base`` and return its number.

    ``base`` is the version that ``df`` was computed from, None for no table yet; by default
    the current one. With ``replaced``, ``df`` holds the new content of those dates only, and
    all other partitions of ``base`` stay. ``grouped`` tells that the rows of a partition lie
    together already, as when read from such a table, so they are written without a shuffle.
    Raises :class:`VersionConflict`, and changes nothing, if another writer published a version
    after ``base``.
    """
    spark = df.sparkSession
    if base is _LATEST:
        base = current_version(spark, table_dir)
    folder, content = _write_data(df, table_dir, partition_by, replaced, base, grouped)
    version = (base or 0) + 1
    if not publish_text(spark, _version_path(table_dir, version), content):
        remove_own_dir(spark, folder)
        raise VersionConflict(f"{table_dir}: version {version} was published by another writer")
    return version


def read_version_at_most(spark: SparkSession, table_dir: str, version: int) -> DataFrame | None:
    """The newest version numbered at most ``version``, or None."""
    found = [v for v in _versions(spark, table_dir) if v <= version]
    return read_version(spark, table_dir, max(found, default=None))


def write_version(
    df: DataFrame,
    table_dir: str,
    version: int,
    partition_by: list[str] | None = None,
    replaced: Sequence[dt.date | None] | None = None,
    grouped: bool = False,
) -> None:
    """Publish ``df`` as ``version``, in place of an earlier attempt at it.

    For a table with one writer that numbers its versions itself, such as a stream's
    micro-batches: running one again publishes the same version again. ``replaced`` and
    ``grouped`` are as in :func:`write_next`.
    """
    spark = df.sparkSession
    base = max((v for v in _versions(spark, table_dir) if v < version), default=None)
    _, content = _write_data(df, table_dir, partition_by, replaced, base, grouped)
    write_text(spark, _version_path(table_dir, version), content)


def drop_superseded(spark: SparkSession, table_dir: str) -> list[str]:
    """Delete the data that the current version no longer uses, for good.

    Only folders that this process wrote are deleted. Those of other runs are returned, for
    the table's owner to delete. Readers of the current version are not disturbed; older
    versions can't be read any more.
    """
    root = table_dir.rstrip("/")
    version = current_version(spark, table_dir)
    used = set() if version is None else set(table_folders(spark, table_dir, version))
    left = []
    for folder in list_dir_names(spark, root):
        if not folder.startswith(_DATA_PREFIX) or folder in used:
            continue
        names = [n for n in list_dir_names(spark, f"{root}/{folder}") if "=" in n]
        parts = [f"{folder}/{name}" for name in names] or [folder]
        unused = [part for part in parts if part not in used]
        if folder not in _own_folders.get(root, ()):
            left += unused
            continue
        for part in [folder] if len(unused) == len(parts) else unused:
            remove_own_dir(spark, f"{root}/{part}")
    return left

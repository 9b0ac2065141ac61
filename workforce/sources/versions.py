"""Tables that change all at once.

A set of tables lives in a folder with one subfolder per version, and the
highest version counts.  New tables are written beside the versions, under a name
that readers skip, and one rename of their folder makes them the next version.
So readers see the old tables or the new ones, never a mixture, and a job that
fails or dies while it writes leaves the old version in force; running it again
is all that is needed.

Older versions stay on disk for readers that still use them.  The rename must
move a folder in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from workforce.session import claim_path, list_names, path_exists, remove_work_dir
from workforce.sources.tables import table_path

_PREFIX = "v"


class VersionConflict(RuntimeError):
    """Another job published its tables first; nothing was changed."""


def _numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n[1:]) for n in list_names(spark, root) if n.startswith(_PREFIX) and n[1:].isdigit())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the version in force, or None before the first."""
    numbers = _numbers(spark, root)
    return f"{root.rstrip('/')}/{_PREFIX}{numbers[-1]:08d}" if numbers else None


def newest_with(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of table ``name`` in the newest version that has it, or None."""
    paths = (table_path(f"{root.rstrip('/')}/{_PREFIX}{n:08d}", name) for n in reversed(_numbers(spark, root)))
    return next((path for path in paths if path_exists(spark, path)), None)


def publish_version(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write all ``tables`` and make them the next version; returns its folder.

    A job that computes its tables from the current version must not undo what
    another one published meanwhile, so of two jobs that start from the same
    version only the first succeeds and the other raises :class:`VersionConflict`.
    """
    root = root.rstrip("/")
    following = (_numbers(spark, root) or [0])[-1] + 1
    version = f"{root}/{_PREFIX}{following:08d}"
    building = f"{root}/_workforce/{uuid.uuid4().hex}"
    published = False
    try:
        for name, df in tables.items():
            df.write.parquet(table_path(building, name))
        published = claim_path(spark, building, version)
    finally:
        if not published:
            remove_work_dir(spark, building)
    if not published:
        raise VersionConflict(f"{version} was published by another job")
    return version

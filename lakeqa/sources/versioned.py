"""Tables replaced as a whole by committing a new version.

A new version is written to ``<root>/v-<version>`` and then marked as committed with one
small file. Readers take the newest marked version, so a write that fails part-way never
changes what they see, on object stores too, where a folder cannot be renamed at once. Version names sort by
creation time. ``expire`` deletes older versions made in the same run and names the others, which
are the caller's to delete.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeqa.sources import fs

VERSION_PREFIX = "v-"
COMMITTED = "_COMMITTED"
#: Rows in a file of an upserted table, about.
FILE_ROWS = 250_000


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


#: Versions and folders that this process has written; nothing else is ever deleted.
_made: set[str] = set()


def note_written(path: str) -> None:
    """Remember a folder that this run has written, so that its outdated files may be deleted."""
    _made.add(path)


def made_here(path: str) -> bool:
    return path in _made


def commit_version(
    df: DataFrame, root: str, fmt: str = "parquet", partition_by: list[str] | None = None, prefix: str = VERSION_PREFIX
) -> str:
    """Write ``df`` as the newest version of the table at ``root``; returns its path."""
    spark = df.sparkSession
    final = f"{root}/{prefix}{_new_version()}"
    try:
        df.write.format(fmt).mode("errorifexists").partitionBy(*partition_by or []).save(final)
    except Exception:
        fs.remove_own(spark, final)
        raise
    fs.touch(spark, f"{final}/{COMMITTED}")
    _made.add(final)
    return final


def committed(spark: SparkSession, root: str, prefix: str = VERSION_PREFIX) -> list[str]:
    """Paths of all complete versions, oldest first."""
    named = (f"{root}/{d}" for d in fs.child_dirs(spark, root) if d.startswith(prefix))
    return [path for path in named if fs.has_file(spark, path, COMMITTED)]


def expire(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Delete all but the newest ``keep`` committed versions, as far as this run made them.

    Readers of a deleted version fail, so keep the one before the newest while any may be
    reading it. Returns the older versions of other runs, which are left alone.
    """
    complete = committed(spark, root)
    left = []
    for path in complete[: max(0, len(complete) - keep)]:
        if path in _made:
            fs.remove_own(spark, path)
            _made.discard(path)
        else:
            left.append(path)
    return left


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None when there is none."""
    versions = [d for d in fs.child_dirs(spark, root) if d.startswith(VERSION_PREFIX)]
    marked = (f"{root}/{v}" for v in sorted(versions, reverse=True) if fs.has_file(spark, f"{root}/{v}", COMMITTED))
    return next(marked, None)


def read_latest(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def upsert(changes: DataFrame, root: str, keys: list[str], fmt: str = "parquet") -> str:
    """Commit a version equal to the latest one with the rows of ``changes`` replaced by key.

    Keys compare null-safely, so a null key (an unknown date) is a key like any other.
    Rows of the latest version whose key is absent from ``changes`` stay unchanged. The number of
    files follows the rows, not the partitions of ``changes``, of which a stateful stream has many.
    """
    spark = changes.sparkSession
    previous = read_latest(spark, root, changes.schema, fmt)
    changes = changes.persist()  # both sides of the merge read it, and a micro-batch may hold a stateful stage
    try:
        rows, merged = changes.count(), changes
        if previous is not None:
            cond = [previous[k].eqNullSafe(changes[k]) for k in keys]
            merged = previous.join(changes.select(*keys), cond, "left_anti").unionByName(changes)
            rows += previous.count()
        path = commit_version(merged.coalesce(max(1, math.ceil(rows / FILE_ROWS))), root, fmt)
    finally:
        changes.unpersist()
    expire(spark, root)
    return path

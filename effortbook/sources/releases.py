"""Versioned outputs that a rerun supersedes without deleting anything.

Every write goes to a new versioned folder under the output path, and is committed once it contains Spark's
`_SUCCESS` marker. The current release is the one with the highest version. A failed run therefore leaves the
previous release current, and its readers are unaffected by a new one. Related tables share
one release and one marker, so they are replaced atomically.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from effortbook.sources import files

SUCCESS_MARKER = "_SUCCESS"

_log = logging.getLogger(__name__)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the success marker even if the cluster has disabled it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def new_attempt_folder(path: str, kind: str, version: int) -> str:
    """Return a unique folder path for a write attempt, isolating it from the partial output of failed attempts."""
    return f"{path}/{kind}-{version:09d}-{uuid.uuid4().hex[:8]}"


def _find_committed(spark: SparkSession, pattern: str, kind: str) -> list[str]:
    return [
        posixpath.dirname(marker)
        for marker in files.find(spark, f"{pattern}/{kind}-*/{SUCCESS_MARKER}")
    ]


def list_committed_folders(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """Return the committed folders of the given kind, keyed by version in ascending order."""
    return {
        int(folder.rsplit("-", 2)[1]): folder
        for folder in _find_committed(spark, path, kind)
    }


def publish_release(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Publish the next release at `path` and return its folder. `write_fn` writes the data and the success marker."""
    folder = new_attempt_folder(
        path,
        "release",
        max(list_committed_folders(spark, path, "release"), default=0) + 1,
    )
    write_fn(folder)
    _log.info("Wrote %s", folder)
    return folder


def _releases_by_output(spark: SparkSession, pattern: str) -> list[list[str]]:
    folders = _find_committed(spark, pattern, "release")
    return [list(releases) for _, releases in groupby(folders, key=posixpath.dirname)]


def current_releases(spark: SparkSession, pattern: str) -> list[str]:
    """Return the current release folder of each output whose path matches a glob pattern."""
    return [releases[-1] for releases in _releases_by_output(spark, pattern)]


def current_release(spark: SparkSession, path: str) -> str:
    """Return the current folder of the output at `path`, which may be one table of a multi-table release."""
    parent, name = posixpath.split(path)
    candidates = current_releases(spark, path) or [
        f"{folder}/{name}"
        for folder in current_releases(spark, parent)
        if files.exists(spark, f"{folder}/{name}")
    ]
    if not candidates:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return candidates[0]


def superseded_releases(spark: SparkSession, pattern: str) -> list[str]:
    """List the older releases of the outputs that match a glob pattern, for a retention job to delete."""
    return [
        folder
        for releases in _releases_by_output(spark, pattern)
        for folder in releases[:-1]
    ]

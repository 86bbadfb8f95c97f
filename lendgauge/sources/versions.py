"""Versioned storage for atomically replacing a table or model without deleting data.

Every write goes to a new numbered directory, such as ``v000002-9f3c01ab``, and is committed only
once its ``_SUCCESS`` marker exists. Readers therefore see either the old or the new version, never
a mix, and an interrupted write leaves the old version in place.
"""

import re
import uuid

from pyspark.sql import SparkSession

from lendgauge.sources import files

SUCCESS_MARKER = "_SUCCESS"
# Write options that force Spark to create the marker even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_COMMITTED_VERSION_PATTERN = re.compile(rf"(.*/v(\d+)-\w+)/{SUCCESS_MARKER}")


def current(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version under ``path``, if any."""
    committed = _list_committed_versions(spark, path)
    return committed[max(committed)] if committed else None


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the current version's directory, or ``path`` itself if no version is committed."""
    return current(spark, path) or str(path)


def get_next_version_path(spark: SparkSession, path: str) -> str:
    """Return a unique directory path for the next version."""
    next_version = max(_list_committed_versions(spark, path), default=0) + 1
    return files.join_path(path, f"v{next_version:06d}-{uuid.uuid4().hex[:8]}")


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List superseded version directories, oldest first. A retention job may delete them."""
    return [
        version_dir
        for _, version_dir in sorted(_list_committed_versions(spark, path).items())
    ][:-1]


def _list_committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    markers = files.glob_paths(spark, files.join_path(path, "v*-*", SUCCESS_MARKER))
    return {
        int(match[2]): match[1]
        for match in map(_COMMITTED_VERSION_PATTERN.fullmatch, markers)
        if match
    }

"""Atomic directory overwrites: write a new version alongside the old one, then commit it."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from draftroom.sources.locations import Location


class CommitLog:
    """Commit log stored as sequentially numbered JSON files in `<path>/_commits`.

    The latest commit describes the directory's current contents.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/_commits"

    def last(self) -> dict | None:
        count = self._count()
        return json.loads(self._entry(count).read_text()) if count else None

    def add(self, commit: dict) -> None:
        self._entry(self._count() + 1).publish_text(json.dumps(commit))

    def _count(self) -> int:
        """Count the commits.

        Commit IDs are contiguous, so an exponential search avoids a full directory listing.
        """
        count, step = 0, 1
        while step:
            if self._entry(count + step).exists():
                count += step
                step *= 2
            else:
                step //= 2
        return count

    def _entry(self, commit_id: int) -> Location:
        return Location(self._spark, f"{self._folder}/{commit_id:08d}.json")


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory under `path` and commit it if the block succeeds."""
    version = f"version-{uuid.uuid4().hex}"
    yield f"{path}/{version}"
    CommitLog(spark, path).add({"version": version})


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version of `path`."""
    latest_commit = CommitLog(spark, path).last()
    if latest_commit is None:
        raise FileNotFoundError(f"nothing is saved at {path}")
    return f"{path}/{latest_commit['version']}"

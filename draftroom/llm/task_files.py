"""Helpers for custom-format files that tasks write directly to shared storage.

Each task attempt writes to a unique file name and reports that name in its output rows. Spark keeps
the output of only one attempt, and readers locate files through those rows, so orphaned files from
failed or speculative attempts are never read.
"""

import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from draftroom.sources.locations import Location


class SharedFolder:
    """A picklable handle that lets tasks use a folder on a mounted disk, HDFS or object store."""

    def __init__(self, spark: SparkSession, path: str):
        location = Location(spark, path)
        uri = (
            location.file_system.makeQualified(location.hadoop_path)
            .toUri()
            .toASCIIString()
        )
        self._uri = re.sub("^s3[an]:", "s3:", uri)

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(folder)
        return filesystem.open_output_stream(f"{folder}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access, using a memory map if local and range reads otherwise."""
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            return pa.memory_map(f"{folder}/{name}")
        return filesystem.open_input_file(f"{folder}/{name}")


def task_attempt_stem() -> str:
    """Return a file stem that is unique to the current task attempt and sorts by partition id."""
    return f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}"


def read_array(file: pa.NativeFile, dtype: str, start: int, count: int) -> np.ndarray:
    """Read `count` elements starting at index `start`. Zero-copy for memory-mapped files."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(int(start) * itemsize)
    return np.frombuffer(file.read_buffer(int(count) * itemsize), dtype, int(count))


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail fast with `FileExistsError` if the output path already exists."""
    if Location(spark, path).exists():
        raise FileExistsError(path)

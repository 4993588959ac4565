"""File utilities for any Hadoop-compatible file system that Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Fails if it already exists."""
        temp_path = self.hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(temp_path, self.hadoop_path):
            raise FileExistsError(self.path)

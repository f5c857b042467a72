"""Hadoop FileSystem operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import DataFrameWriter, SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        entries = self._entries(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_whole(self, writer: DataFrameWriter) -> None:
        """Save the output of `writer` to this directory, which must not exist.

        Files are written to a hidden sibling staging directory that is renamed on success, so an interrupted write
        never appears complete or blocks a retry.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        parent, _, name = self.uri().rpartition("/")
        staging_dir = Location(self.spark, f"{parent}/_{name}.{uuid.uuid4().hex}.draft")
        writer.save(staging_dir.path)
        staging_dir.publish_as(self)

    def publish_as(self, target: "Location") -> None:
        """Rename a fully written file or directory to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove_at_exit(self) -> None:
        """Mark a temporary directory created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._hadoop_path)

    def _entries(self, pattern: str):
        return self._system.globStatus((self / pattern)._hadoop_path) or []

"""File system utilities for any storage accessible to Spark."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedFolder(Location):
    """A newly created directory with a random name. This is the only kind of directory the library deletes.

    `seal` commits it by writing a marker file. `remove` deletes the marker first, so an interrupted
    delete never leaves a partial directory that appears committed.
    """

    SEAL = "_SEALED"

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)

    def seal(self) -> None:
        (self / self.SEAL).write_text("")

    def remove(self) -> None:
        self._file_system.delete((self / self.SEAL)._hadoop_path, False)
        self._file_system.delete(self._hadoop_path, True)


def list_committed_folders(parent: Location) -> list[Location]:
    """List the subdirectories of `parent` that have a commit marker, regardless of which run created them."""
    folders = (parent / name for name in parent.names())
    return [folder for folder in folders if (folder / ManagedFolder.SEAL).exists()]

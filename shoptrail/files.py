"""File operations for sources and sinks, on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on shared storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Spark's default file system."""
        return (
            self._files.makeQualified(self._path_class(self.path))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._at(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(content)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or subdirectory to its final name, which must not already exist."""
        if self.exists(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(
                f"cannot publish {self.path}/{name}; is another writer at work?"
            )

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, via a temporary file hidden by a leading underscore."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.publish(temp_name, name)

    def discard(self, name: str) -> None:
        """Delete a file or subdirectory that the caller wrote in this run."""
        self._files.delete(self._at(name), True)

"""File system operations missing from the DataFrame API, for any Hadoop URI."""

import copy
import uuid

from pyspark.sql import SparkSession

from cardsift.sources.object_store import configure_object_store


class Path:
    """A file or folder on a Hadoop-compatible file system. Configures object store access if the URI requires it."""

    def __init__(self, spark: SparkSession, location: str):
        configure_object_store(spark, location)
        self.location = location.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(self.location)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Path":
        return self._at(f"{self.location}/{name}")

    def _at(self, location: str) -> "Path":
        """Return a path for another location on the same file system."""
        other = copy.copy(self)
        other.location, other._path = location, self._hadoop_path(location)
        return other

    def qualified(self) -> str:
        """Return the fully qualified URI, with scheme and absolute path."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this folder."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create the file with the given text; fail if it already exists."""
        folder, _, name = self.location.rpartition("/")
        temp_path = self._at(f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "Path") -> None:
        """Rename this file or folder; fail if ``target`` already exists.

        Check-and-rename is not atomic on object stores, so concurrent writers must not use the same target.
        """
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"another writer has created {target.location}")


def require(spark: SparkSession, location: str, description: str) -> Path:
    """Return the path of a required input, raising ``FileNotFoundError`` if it is missing."""
    path = Path(spark, location)
    if not path.exists():
        raise FileNotFoundError(f"no {description} at {location}")
    return path


def validate_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if a job's input and output paths are equal or one contains the other."""
    source_uri, target_uri = (
        f"{Path(spark, location).qualified()}/" for location in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"the output {target} must lie apart from the input {source}")

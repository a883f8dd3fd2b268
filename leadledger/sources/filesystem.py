"""File utilities for any file system available through the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with a scheme and an absolute path."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
    fs, temp_path = _get_filesystem_and_path(
        spark, f"{directory}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, target_path = _get_filesystem_and_path(spark, f"{directory}/{name}")
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{directory}/{name}")


class TemporaryFolder:
    """A uniquely named directory created under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent}/transient-{uuid.uuid4().hex}"
        self._files, self._path = _get_filesystem_and_path(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

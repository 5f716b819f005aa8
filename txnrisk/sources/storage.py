"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SMALL_FILE_BYTES = 256 * 1024 * 1024


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    # Looking up the fully qualified class name takes one Py4J call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_partition_values(
    spark: SparkSession, base_path: str, column: str
) -> list[str]:
    """Return the sorted partition values of the ``column=value`` subfolders."""
    fs, pattern = _get_filesystem_and_path(spark, f"{base_path}/{column}=*")
    return sorted(
        status.getPath().getName().partition("=")[2]
        for status in fs.globStatus(pattern) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Like ``write_text``, but write to a temporary file and rename it, so readers never see a partial file."""
    (fs, hadoop_path), temp_path = (
        _get_filesystem_and_path(spark, path),
        f"{path}.{uuid.uuid4().hex}.draft",
    )
    write_text(spark, temp_path, text)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into memory. Raises ``ValueError`` if it exceeds ``SMALL_FILE_BYTES``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > SMALL_FILE_BYTES:
        raise ValueError(f"{path} is larger than {SMALL_FILE_BYTES} bytes.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named folder, created on construction and deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self.path = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

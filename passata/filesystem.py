"""Small-file operations on any file system Spark supports: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def decode_uri(uri: str) -> str:
    """Convert a percent-encoded file URI, as reported by Spark, to a path that Spark's readers accept."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


class FileSystem:
    """Wrapper around the session's Hadoop file systems that takes paths as strings."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, in the format of :func:`decode_uri`."""
        fs, hadoop_path = self._locate(path)
        return decode_uri(fs.makeQualified(hadoop_path).toUri().toString())

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """The names of a folder's entries; none if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def empty_files(self, directory: str) -> Iterator[tuple[str, int]]:
        """Yield the URI and modification time in milliseconds of each zero-byte file under a directory."""
        fs, hadoop_path = self._locate(directory)
        statuses = list(fs.globStatus(hadoop_path) or ())
        while statuses:
            status = statuses.pop()
            if status.isDirectory():
                statuses.extend(fs.listStatus(status.getPath()))
            elif not status.getLen():
                yield status.getPath().toUri().toString(), status.getModificationTime()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, overwrite)) as stream:
            stream.write(text.encode())

    def rename_if_absent(self, source: str, target: str) -> bool:
        """Rename a file unless the target exists. Return whether it was renamed."""
        fs, target_path = self._locate(target)
        return not fs.exists(target_path) and fs.rename(self._path(source), target_path)

    def folder_until_exit(self, parent: str) -> str:
        """Create a uniquely named temporary directory that is deleted when the application exits."""
        temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return temp_dir

    @contextmanager
    def folder_for_block(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary directory that is deleted when the ``with`` block exits."""
        temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

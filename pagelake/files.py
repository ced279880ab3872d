"""Directory utilities for local file systems, HDFS and object stores."""

from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._path = _locate(spark, path)

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters escaped."""
        return self._system.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._system.exists(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file; fails if it already exists."""
        self._system.create(self._child(name), False).close()

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._system.mkdirs(self._path)

    def rename(self, destination: "Folder") -> None:
        """Rename the whole directory in one file system call. The destination must not exist."""
        destination_exists = self._system.exists(destination._path)
        if destination_exists or not self._system.rename(self._path, destination._path):
            raise OSError(f"Could not rename {self._path} to {destination._path}")

    def delete(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Qualify a path as Spark's readers and writers do, unless it already has a scheme."""
    if urlsplit(path).scheme:
        return path.rstrip("/")
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def input_file_sizes(df: DataFrame, most: int) -> list[int] | None:
    """Return the size in bytes of each input file, or None if there are more than ``most``."""
    # The public inputFiles() copies every path into Python, which takes minutes for a large table.
    uris = df._jdf.inputFiles()
    if len(uris) > most:
        return None
    files = (_locate(df.sparkSession, unquote(uri)) for uri in uris)
    return [fs.getFileStatus(path).getLen() for fs, path in files]


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path

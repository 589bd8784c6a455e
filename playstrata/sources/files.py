"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the cluster can access. None of
them delete or rename files.
"""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

PARQUET_MAGIC = b"PAR1"


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file at a file, directory or glob path is Parquet.

    Raises ``FileNotFoundError`` if nothing matches the path.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"no input at {path}")
    first_file = next(_iter_data_files(fs, matches), None)
    if first_file is None:
        return False
    with closing(fs.open(first_file)) as stream:
        return stream.readNBytes(len(PARQUET_MAGIC)) == PARQUET_MAGIC


def _iter_data_files(fs, statuses) -> Iterator:
    """Yield the non-empty files that Spark would read, in depth-first order."""
    for status in statuses:
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            visible = (
                s for s in children if not s.getPath().getName().startswith(("_", "."))
            )
            yield from _iter_data_files(fs, visible)
        elif status.getLen():
            yield status.getPath()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

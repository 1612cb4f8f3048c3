"""File system helpers that use the session's Hadoop config, so paths resolve as in Spark."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and host, so tasks on other machines can resolve it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_disk_usage(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the total size in bytes and the number of files under `directory`."""
    fs, hadoop_path = _resolve_path(spark, directory)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def delete_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created."""
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.delete(hadoop_path, True)


def get_path_signature(spark: SparkSession, path: str) -> tuple:
    """Return (latest mtime, total bytes, file count), used to detect changes at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    mtimes = (status.getModificationTime() for status in fs.listStatus(hadoop_path))
    return max(mtimes, default=0), *get_disk_usage(spark, path)

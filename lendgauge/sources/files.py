"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_path`` with forward slashes."""
    return "/".join((str(base_path).rstrip("/"), *parts))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of the existing paths that match a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, pattern: str) -> str:
    """Return ``pattern``, or raise ``FileNotFoundError`` if nothing matches it."""
    if not exists(spark, pattern):
        raise FileNotFoundError(f"no such file or folder: {pattern}")
    return str(pattern)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 document as a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy the file ``source`` to ``target``, overwriting any existing file."""
    delete_source = False
    hadoop_conf = spark._jsc.hadoopConfiguration()
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        delete_source,
        hadoop_conf,
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

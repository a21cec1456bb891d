"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a Hadoop glob, in ascending order."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or Hadoop glob."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory or glob."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def contains(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` equals or is under ``directory``, comparing fully qualified paths."""
    qualified_dir, qualified_path = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in (
            resolve_path(spark, directory),
            resolve_path(spark, path),
        )
    )
    return qualified_path.startswith(qualified_dir)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the base directory of a path or glob, measured from the file system root."""
    fs, hadoop_path = resolve_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while any(char in hadoop_path.toString() for char in "*?[{") or fs.isFile(
        hadoop_path
    ):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.depth()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another job has written {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()

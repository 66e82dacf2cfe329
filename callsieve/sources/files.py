"""Path utilities and small-file I/O for any Hadoop-compatible file system."""

import re
from contextlib import closing
from os import PathLike

from pyspark.sql import SparkSession

Location = str | PathLike


def join_path(base_dir: Location, name: str) -> str:
    """Return the path of ``name`` under ``base_dir``."""
    return f"{str(base_dir).rstrip('/')}/{name}"


def literal(path: Location) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def resolve_hadoop_path(spark: SparkSession, path: Location):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: Location) -> str:
    """Return the fully qualified path (absolute, with scheme), as it appears in file listings."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: Location) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: Location) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def total_bytes(spark: SparkSession, path: Location) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def find_paths(spark: SparkSession, base_dir: Location, pattern: str) -> list[str]:
    """Return the full paths matching a glob under ``base_dir``, fetched as one string to avoid per-path Py4J calls."""
    file_system, glob_path = resolve_hadoop_path(
        spark, join_path(literal(base_dir), pattern)
    )
    statuses = file_system.globStatus(glob_path)
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def copy_file(spark: SparkSession, source: Location, target: Location) -> None:
    src = resolve_hadoop_path(spark, source)
    dst = resolve_hadoop_path(spark, target)
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *src, *dst, False, src[0].getConf()
    )


def write_bytes(spark: SparkSession, path: Location, content: bytes) -> None:
    """Write a single small file at exactly ``path``, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: Location) -> bytes:
    """Read the contents of a small file into memory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_text(spark: SparkSession, path: Location, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: Location) -> str:
    return read_bytes(spark, path).decode()

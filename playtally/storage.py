"""Path utilities for any file system that Spark is configured to use."""

import re
from collections.abc import Iterable
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from playtally.errors import InputError

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def join(folder: str, *names: str) -> str:
    """Append names to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the `names` that exist directly under `folder`, without listing the folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return [
        join(folder, name)
        for name in names
        if file_system.exists(hadoop_path.suffix(f"/{name}"))
    ]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return its path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves the same way on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_file_system_root(spark: SparkSession, path: str) -> str:
    """Return the root URI of the file system or bucket that contains `path`."""
    file_system, _ = resolve_hadoop_path(spark, path)
    return file_system.getUri().resolve("/").toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` contains anything but Spark output, so a mistyped path cannot overwrite unrelated files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return
    _, spark_output_glob = resolve_hadoop_path(
        spark, join(escape_glob(folder), "{part-*,_*,.*.crc}")
    )
    if len(file_system.listStatus(hadoop_path)) > len(
        file_system.globStatus(spark_output_glob) or ()
    ):
        raise InputError(
            f"{folder} holds files that no earlier run wrote; choose another folder"
        )


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small marker file, or None if it is missing or fails its checksum."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())

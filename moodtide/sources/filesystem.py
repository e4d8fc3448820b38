"""File system operations that DataFrame readers and writers lack, using the session's Hadoop configuration."""

import re

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark resolves it to."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob, or an empty list if the folder does not exist."""
    escaped_folder = re.sub(r"([\[\]{}*?\\])", r"\\\1", folder)
    file_system, path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_within_folder(spark: SparkSession, location: str, folder: str) -> bool:
    """Return whether ``location`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, location)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)


def is_missing_or_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether the path does not exist or is an empty folder."""
    file_system, path = _get_fs_and_path(spark, folder)
    return not file_system.exists(path) or len(file_system.listStatus(path)) == 0


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    file_system, path = _get_fs_and_path(spark, source)
    if not file_system.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Cannot move {source} to {target}.")


def remove_tree(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Callers must only pass folders they wrote during the current run."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.delete(path, True)


def make_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Callers must only pass a path they generated."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

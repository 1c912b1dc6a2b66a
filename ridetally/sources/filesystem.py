"""Helpers for folder listings and marker files, using the session's Hadoop FileSystem API."""

from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    file_name: str
    path: str
    size_bytes: int


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def split(path: str) -> tuple[str, str]:
    """Split ``path`` into its parent folder and base name."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder or ("/" if path.startswith("/") else "."), name


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for ``path``, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so it resolves the same way on every node."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly in ``folder``. A missing folder gives an empty list."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder)
    )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[FileEntry]:
    """List the files directly in ``folder`` whose names match ``pattern``, including empty files."""
    entries = []
    for status in _list_statuses(spark, folder):
        path = status.getPath().toString()
        name = split(path)[1]
        if fnmatchcase(name, pattern) and status.isFile():
            entries.append(FileEntry(name, path, status.getLen()))
    return sorted(entries)


def list_paths(spark: SparkSession, folder: str, pattern: str) -> dict[str, bool]:
    """Return ``{path: is_file}`` for the entries in ``folder`` whose names match ``pattern``."""
    status_by_path = {
        status.getPath().toString(): status for status in _list_statuses(spark, folder)
    }
    matching_paths = sorted(
        path for path in status_by_path if fnmatchcase(split(path)[1], pattern)
    )
    return {path: status_by_path[path].isFile() for path in matching_paths}


def _list_statuses(spark: SparkSession, folder: str) -> list:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

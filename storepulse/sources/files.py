"""File utilities that work on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def write(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a small new file and return its fully qualified path."""
    file_system, path = get_fs_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, path = get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return []
    # Fetch all names in one Py4J call; a call per name takes seconds in a folder with an entry per batch.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return [
        entry.rpartition("/")[2]
        for entry in listing.split(f",{file_system.getUri().getScheme()}:")
        if entry
    ]


def label(spark: SparkSession, location: str, default: str) -> str:
    """Return the label stored at a location, first persisting ``default`` if there is none."""
    if not list_names(spark, location):
        make_folder(spark, f"{location}/{default}")
    return min(list_names(spark, location))


def reserve_sink_folder(spark: SparkSession, folder: str, owner: str) -> None:
    """Reserve the folder of a streaming file sink for one owner.

    A file sink skips batch ids that it has already committed. A second checkpoint restarts
    batch ids from zero, so the sink would silently drop data.
    """
    if label(spark, f"{folder}/_owner", owner) != owner:
        raise ValueError(
            f"{folder} is written by another job, or under another checkpoint. Choose a new folder."
        )


def get_file_count_and_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the number of files at a location and their total size in bytes."""
    file_system, path = get_fs_and_path(spark, location)
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a folder, failing if the destination already exists."""
    file_system, new_path = get_fs_and_path(spark, new_location)
    if file_system.exists(new_path) or not file_system.rename(
        get_fs_and_path(spark, location)[1], new_path
    ):
        raise OSError(f"Could not rename {location} to {new_location}.")


@contextmanager
def draft_of(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a hidden temporary path and rename it to ``location`` on success, so readers never see a partial write."""
    parent, _, name = location.rpartition("/")
    temp_path = f"{parent}/_{name}-{uuid.uuid4().hex}"
    yield temp_path
    rename(spark, temp_path, location)


@contextmanager
def staging_in(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging path under ``parent`` and delete it on exit."""
    staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        file_system, path = get_fs_and_path(spark, staging_path)
        file_system.delete(path, True)

"""File listing and small marker file utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path of a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as it appears in Spark's file listings."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = resolve(spark, folder)
    file_system.mkdirs(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(child.getPath().getName() for child in file_system.listStatus(path))


def without_wildcards(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_files(
    spark: SparkSession, locations: Iterable[str], pattern: str = "*"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of non-empty, non-hidden files without opening them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load([without_wildcards(location) for location in locations]).select(
        "path", "length"
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file using ``write_bytes_atomically``."""
    write_bytes_atomically(spark, location, text.encode())


def write_bytes_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file. An existing file is never overwritten."""
    file_system, target_path = resolve(spark, location)
    _, temp_path = resolve(
        spark, f"{location.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{location} was already written by another job.")

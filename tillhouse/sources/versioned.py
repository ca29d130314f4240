"""Versioned Parquet tables with atomic commits.

Spark can neither overwrite a Parquet folder that it is reading nor roll back a partial overwrite. Each write
therefore goes to a new folder, and a small numbered commit file, written last, lists the folders in the new version.
An incomplete write is never visible to readers. Each table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.names import quoted
from tillhouse.runtime import parquet_codec
from tillhouse.sources import files

_PARTITION = "part"


class CommitLog:
    """An append-only log of JSON records, numbered from 1 and each written atomically to its own file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the log is empty.

        Numbers are contiguous, so an exponential search finds it without listing a streaming job's long log.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def read(self, number: int) -> dict[str, Any]:
        """Read one record."""
        return json.loads(files.read_text(self.spark, self._file(number)))

    def add(self, number: int, record: Mapping[str, Any]) -> None:
        """Write a record. Raise ``FileExistsError`` if another writer already committed this number."""
        files.write_text_atomically(self.spark, self._file(number), json.dumps(record))

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the folder of each partition, and commit metadata (``notes``) for the next writer."""

    number: int
    schema: dict[str, Any]
    parts: dict[str, str]
    notes: dict[str, Any]


class VersionedTable:
    """A table of named partitions, such as months, where each commit replaces some and retains the rest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = CommitLog(spark, f"{root}/commits")

    def latest(self) -> TableVersion | None:
        """Return the current version, or None before the first commit."""
        number = self.log.last_number()
        return self.version(number) if number else None

    def current(self) -> TableVersion:
        """Return the current version, or raise ``FileNotFoundError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"No table has been stored in {self.root} yet.")
        return latest

    def version(self, number: int) -> TableVersion:
        """Return the version with the given number."""
        return TableVersion(**self.log.read(number))

    def read(
        self, version: TableVersion | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version, by default the current one. With ``parts``, other partitions are pruned before listing."""
        version = version or self.current()
        folders = [
            f"{self.root}/{folder}"
            for name, folder in version.parts.items()
            if parts is None or name in parts
        ]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *folders
        )

    def query(self, version: TableVersion | None = None) -> str:
        """Return SQL for a catalog view of a version, by default the current one. Later commits are not reflected."""
        version = version or self.current()
        if version.parts:
            path_glob = self.root + "/{" + ",".join(version.parts.values()) + "}"
            return f"SELECT * FROM parquet.{quoted(path_glob)}"
        schema = StructType.fromJson(version.schema)
        null_cols = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
        return f"SELECT {null_cols} LIMIT 0"

    def commit(
        self,
        base_version: TableVersion | None,
        df: DataFrame,
        partition: Column | str = "all",
        replacing: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
        gather_parts: bool = False,
    ) -> TableVersion:
        """Commit ``df`` on top of ``base_version``, replacing the partitions in ``replacing`` (by default all).

        ``partition`` gives each row's partition name, using letters, digits, dots and hyphens. A replaced partition
        that receives no rows is dropped. ``gather_parts`` rebalances the rows first, so that a small partition gets
        one file and a large one is still written by many tasks.
        """
        number = base_version.number + 1 if base_version else 1
        retained_partitions = {}
        if base_version and replacing is not None:
            retained_partitions = {
                name: folder
                for name, folder in base_version.parts.items()
                if name not in replacing
            }
        partitioned_df = df.withColumn(_PARTITION, F.lit(partition))
        if gather_parts:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION)
        written_partitions = self._write(
            partitioned_df, f"data/{number}-{uuid.uuid4().hex}"
        )
        if conflicts := sorted(retained_partitions.keys() & written_partitions.keys()):
            raise ValueError(
                f"Rows were written to parts that are not being replaced: {conflicts}"
            )
        version = TableVersion(
            number,
            df.schema.jsonValue(),
            retained_partitions | written_partitions,
            dict(notes or {}),
        )
        self.log.add(number, asdict(version))
        return version

    def obsolete_folders(self) -> list[str]:
        """List the data folders that the current version does not reference, for a retention policy to expire."""
        version = self.current()
        write_ids = files.list_child_names(self.spark, f"{self.root}/data")
        finished_writes = [
            f"data/{write_id}"
            for write_id in write_ids
            if int(write_id.partition("-")[0]) <= version.number
        ]
        partition_folders = [
            folder
            for write in finished_writes
            for folder in self._parts_in(write).values()
        ]
        return [
            f"{self.root}/{folder}"
            for folder in partition_folders
            if folder not in version.parts.values()
        ]

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        df.write.partitionBy(_PARTITION).parquet(
            f"{self.root}/{folder}", compression=parquet_codec(self.spark)
        )
        return self._parts_in(folder)

    def _parts_in(self, folder: str) -> dict[str, str]:
        prefix = f"{_PARTITION}="
        children = files.list_child_names(self.spark, f"{self.root}/{folder}")
        return {
            child.removeprefix(prefix): f"{folder}/{child}"
            for child in children
            if child.startswith(prefix)
        }

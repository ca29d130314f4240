"""The warehouse build log, which records the table folders in each snapshot of the star schema."""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.days import DateRange
from tillhouse.runtime import parquet_codec
from tillhouse.sources import files
from tillhouse.sources.versioned import CommitLog

# Month partition values are yyyymm; rows without a purchase time use this value.
UNKNOWN_MONTH = "unknown"

_MONTH = "purchase_month"


def month_label(day_key: Column) -> Column:
    """Convert a yyyymmdd date key to a yyyymm label, or ``UNKNOWN_MONTH`` if it is null."""
    return F.coalesce(F.floor(day_key / 100).cast("string"), F.lit(UNKNOWN_MONTH))


@dataclass(frozen=True)
class StoredTable:
    """A dimension or fact table written by one build. Its folder is immutable."""

    folder: str
    schema: StructType

    def read(
        self, spark: SparkSession, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table. For a fact table, ``months`` limits both file listing and reading to those partitions."""
        folders = [self.folder]
        if months is not None:
            partitions = {f"{_MONTH}={month}" for month in months}.intersection(
                files.list_child_names(spark, self.folder)
            )
            folders = [f"{self.folder}/{partition}" for partition in sorted(partitions)]
        return spark.read.schema(self.schema).parquet(
            *map(files.without_wildcards, folders), recursiveFileLookup=True
        )


@dataclass(frozen=True)
class Build:
    """A completed build: the timestamp of the latest history run it read, its date range and its tables."""

    number: int
    run_ts: datetime
    calendar: DateRange
    tables: Mapping[str, StoredTable]


class Builds:
    """Storage for builds. Each table is written to a new folder, and a single log entry commits the build."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables_root = f"{root}/tables"
        self.log = CommitLog(spark, f"{root}/builds")

    def latest(self) -> Build | None:
        """Return the latest build, or None if there are no builds."""
        build_number = self.log.last_number()
        return self.numbered(build_number) if build_number else None

    def current(self) -> Build:
        """Return the latest build. Raises ``FileNotFoundError`` if there are no builds."""
        if build := self.latest():
            return build
        raise FileNotFoundError(f"No build has been recorded in {self.log.folder} yet.")

    def numbered(self, build_number: int) -> Build:
        """Load a build by its 1-based number."""
        record = self.log.read(build_number)
        tables = {
            name: StoredTable(
                f"{self.tables_root}/{table['folder']}",
                StructType.fromJson(table["schema"]),
            )
            for name, table in record["tables"].items()
        }
        date_range = tuple(map(date.fromisoformat, record["calendar"]))
        return Build(
            build_number, datetime.fromisoformat(record["run_ts"]), date_range, tables
        )

    def write_table(
        self, build_number: int, name: str, df: DataFrame, day_key: str | None = None
    ) -> StoredTable:
        """Write a table for an uncommitted build. If ``day_key`` is given, partition by month and sort by that key.

        Each task writes its own file per month, since repartitioning by month would shuffle the full-width rows.
        """
        table = StoredTable(
            f"{self.tables_root}/{build_number}-{name}-{uuid.uuid4().hex}",
            df.schema.toNullable(),
        )
        if day_key:
            sorted_df = df.withColumn(
                _MONTH, month_label(F.col(day_key))
            ).sortWithinPartitions(_MONTH, day_key)
            sorted_df.write.parquet(
                table.folder, partitionBy=_MONTH, compression=parquet_codec(self.spark)
            )
        else:
            df.write.parquet(table.folder, compression=parquet_codec(self.spark))
        return table

    def add(self, build: Build) -> None:
        """Commit a build as the latest. Raises ``FileExistsError`` if another writer already committed its number."""
        tables = {
            name: {
                "folder": table.folder.removeprefix(f"{self.tables_root}/"),
                "schema": table.schema.jsonValue(),
            }
            for name, table in build.tables.items()
        }
        date_range = [day.isoformat() for day in build.calendar]
        self.log.add(
            build.number,
            {
                "run_ts": build.run_ts.isoformat(),
                "calendar": date_range,
                "tables": tables,
            },
        )

    def obsolete_folders(self) -> list[str]:
        """List folders from earlier builds that the latest does not reference, for a retention policy to expire."""
        build = self.current()
        names = files.list_child_names(self.spark, self.tables_root)
        candidates = {
            f"{self.tables_root}/{name}"
            for name in names
            if int(name.partition("-")[0]) <= build.number
        }
        return sorted(candidates - {table.folder for table in build.tables.values()})

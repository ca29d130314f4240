"""Read folders of CSV files as string columns, using each file's own header.

Spark's reader applies the first file's header to all files, which silently misaligns values when their
schemas differ. Here tasks read each header first, and files with the same header are read in one scan. A typical
folder has one header and so needs one scan. Only the distinct headers and the paths are collected to the driver,
which is about the size of the file listing that Spark holds for any scan.
"""

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.names import normalize_name, quoted
from tillhouse.operators.columns import union_all
from tillhouse.operators.specs import SOURCE_FILE
from tillhouse.runtime import create_local_dataframe, materialize
from tillhouse.sources import files
from tillhouse.sources.byte_tasks import read_header_lines
from tillhouse.sources.csv_lines import (
    BLOCK_LINES,
    extract_headers,
    read_records,
    parse_block_records,
)

# Landing splits a large file into numbered part files under ``pieces_of=<name>``. Only the first has the header.
PIECES_OF = "pieces_of"
_SPLIT_PATH_PATTERN = rf"^(.*/{PIECES_OF}=[^/]+)/part-(\d+)[^/]*$"
_HEADERS_PER_TASK = 100


class _CsvLayout(NamedTuple):
    """Column names and header presence. Files with the same layout are read in one scan."""

    names: tuple[str, ...]
    starts_with_header: bool


class CsvFolders:
    """Reader for CSV folders that discovers all headers in one job. Errors are deferred until their folder is read.

    Quotes are escaped by doubling. Empty fields are null, short rows are padded and long rows are truncated. Columns
    missing from a file are null, and duplicate column names resolve to the first. ``multi_line`` allows line breaks
    in quoted fields, at the cost of a shuffle. In both modes, large files are read in parallel.
    """

    def __init__(
        self, spark: SparkSession, folders: Sequence[str], multi_line: bool = False
    ):
        self.spark = spark
        self.folders = folders
        self.multi_line = multi_line

    def read(self, folder: str, columns_if_empty: Sequence[str] = ()) -> DataFrame:
        """Read every file under one of the folders, with trimmed, lowercase column names and ``source_file_name``."""
        if not files.exists(self.spark, folder):
            raise FileNotFoundError(f"{folder} does not exist.")
        df = (
            self._read_by_blocks(folder)
            if self.multi_line
            else self._read_by_lines(folder)
        )
        if df is None:
            return create_local_dataframe(
                self.spark,
                [],
                ", ".join(
                    f"{name} string" for name in (*columns_if_empty, SOURCE_FILE)
                ),
            )
        return df

    def _read_by_lines(self, folder: str) -> DataFrame | None:
        paths_by_layout = defaultdict(list)
        folder_prefix = files.qualify_path(self.spark, folder).rstrip("/") + "/"
        for group in self._files_by_header:
            if paths := [
                path for path in group.paths if f"{path}/".startswith(folder_prefix)
            ]:
                if group.error:
                    raise OSError(
                        f"Cannot read the header of {paths[0]}: {group.error}"
                    )
                column_names = tuple(
                    map(normalize_name, next(csv.reader([group.header])))
                )
                paths_by_layout[
                    _CsvLayout(column_names, group.starts_with_header)
                ] += paths
        scans = [self._scan(paths, layout) for layout, paths in paths_by_layout.items()]
        return union_all(scans, fill_missing=True) if scans else None

    @cached_property
    def _files_by_header(self) -> list[Row]:
        listing = files.list_files(
            self.spark,
            [folder for folder in self.folders if files.exists(self.spark, folder)],
        )
        # Spark would partition by file size, but each task reads only one line per file.
        coalesced_listing = listing.coalesce(
            len(listing.inputFiles()) // _HEADERS_PER_TASK + 1
        )
        first_lines = coalesced_listing.mapInArrow(
            read_header_lines, "path string, line string, error string"
        )
        file_path, part_number = _parse_split_path(F.col("path"))
        file_window = Window.partitionBy(file_path).orderBy(part_number)
        with_headers = first_lines.dropna("all", subset=["line", "error"]).withColumns(
            {
                "header": F.first("line").over(file_window),
                "starts_with_header": F.row_number().over(file_window) == 1,
            }
        )
        paths = F.sort_array(F.collect_list("path")).alias("paths")
        groups = with_headers.groupBy("header", "starts_with_header", "error").agg(
            paths
        )
        return sorted(groups.collect(), key=lambda group: group.paths)

    def _scan(self, paths: list[str], layout: _CsvLayout) -> DataFrame:
        cols_by_index = {
            layout.names.index(name): quoted(name) for name in layout.names if name
        }
        schema = ", ".join(
            f"{cols_by_index.get(index, f'_unused_{index}')} string"
            for index in range(len(layout.names))
        )
        reader = self.spark.read.schema(schema).options(
            header=layout.starts_with_header, escape='"'
        )
        df = reader.csv([files.without_wildcards(path) for path in paths])
        return df.select(*cols_by_index.values()).withColumn(
            SOURCE_FILE, F.col("_metadata.file_path")
        )

    def _read_by_blocks(self, folder: str) -> DataFrame | None:
        """Read multi-line CSV by numbering the lines within each file split and parsing them in blocks."""
        text_df = self.spark.read.text(
            files.without_wildcards(folder), recursiveFileLookup=True
        )
        file_path, part_number = _parse_split_path(F.col("_metadata.file_path"))
        lines = text_df.select(
            F.lit("").alias("source_dir"),
            file_path.alias("file_name"),
            F.struct(part_number, "_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line_no"),
            F.col("value").alias("line_text"),
        )
        records = parse_block_records(
            lines.withColumn(
                "block", F.struct("split", F.expr(f"line_no div {BLOCK_LINES}"))
            )
        )
        headers = materialize(extract_headers(records), "headers")
        distinct_headers = sorted(
            row.names for row in headers.select("names").distinct().collect()
        )
        column_names = [
            name
            for name in dict.fromkeys(chain(*distinct_headers))
            if name not in ("", SOURCE_FILE)
        ]
        if not column_names:
            return None
        df = read_records(records, column_names, headers).toDF(
            "_source_dir", SOURCE_FILE, *column_names
        )
        return df.select(*map(quoted, column_names), SOURCE_FILE)


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    multi_line: bool = False,
    columns_if_empty: Sequence[str] = (),
) -> DataFrame:
    """Read a single folder using ``CsvFolders``."""
    return CsvFolders(spark, [folder], multi_line).read(folder, columns_if_empty)


def _parse_split_path(path: Column) -> tuple[Column, Column]:
    """Return the logical file path and the part number, which is 0 for an unsplit file."""
    part_number = F.regexp_extract(path, _SPLIT_PATH_PATTERN, 2).try_cast("long")
    return F.regexp_replace(path, _SPLIT_PATH_PATTERN, "$1"), F.coalesce(
        part_number, F.lit(0)
    )

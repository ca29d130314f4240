"""Check deliveries for their expected files and copy the usable ones, byte for byte, into the bronze layer.

Copies are stored under ``<bronze root>/<table>/delivery=<name>``, and landing a delivery again overwrites it. A large
file is stored in a ``pieces_of=<name>`` folder as numbered splits that end at line feeds, so no single task has to copy
all of it; concatenating the splits in order reproduces the file. Both landing functions return one row per delivery
and table, with a ``status`` of 'landed', 'missing' or 'empty' and the size of the copy.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.specs import TableSpec
from tillhouse.runtime import (
    create_local_dataframe,
    materialize,
    map_concurrently,
    task_count,
)
from tillhouse.sources import files
from tillhouse.sources.byte_tasks import copy_ranges
from tillhouse.sources.csv_files import PIECES_OF
from tillhouse.sources.csv_lines import FILE_KEY
from tillhouse.tables import SOURCE_TABLES, file_name

LANDED = "landed"
MISSING = "missing"
EMPTY = "empty"
SPLIT_BYTES = 1 << 30

# Target bytes per task and the estimated cost in bytes of opening a split, as in Spark's own file scans.
_TASK_BYTES, _OPENING_BYTES = 128 << 20, 4 << 20
_STATUS_SCHEMA = (
    "source_dir string, table_name string, status string, size_bytes bigint"
)
_PLAIN_NAME = re.compile(r"[A-Za-z0-9_.-]+")
_LANDED_SPLIT_PATTERN = rf"/([^/]+)/delivery=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*)/{PIECES_OF}=[^/]+/[^/]+$"


def delivery_folder(bronze_root: str, table: TableSpec, delivery: str) -> str:
    """Return the bronze folder for one delivery of a table."""
    if not _PLAIN_NAME.fullmatch(delivery):
        raise ValueError(
            f"A delivery's name may hold only letters, digits, '_', '.' and '-': {delivery!r}"
        )
    return f"{bronze_root}/{table.name}/delivery={delivery}"


def land_files(
    spark: SparkSession,
    source_dir: str,
    bronze_root: str,
    delivery: str,
    tables: Sequence[TableSpec] = SOURCE_TABLES,
    piece_bytes: int | None = SPLIT_BYTES,
) -> DataFrame:
    """Land the delivery in ``source_dir``, where each ``<table>.csv`` is a file or a folder of CSV files.

    Files are copied in splits of ``piece_bytes``; None disables splitting. Compressed files are never split.
    """
    source_root, bronze_root = files.qualify_path(
        spark, source_dir
    ), files.qualify_path(spark, bronze_root)
    delivered_names = set(files.list_child_names(spark, source_root))
    present_tables = [table for table in tables if file_name(table) in delivered_names]

    def prepare_copy(table: TableSpec) -> tuple[DataFrame, float]:
        folder = delivery_folder(bronze_root, table, delivery)
        ranges = _plan_byte_ranges(spark, source_root, table, folder, piece_bytes)
        task_fraction = F.least(
            (F.col("end") - F.col("start") + _OPENING_BYTES) / _TASK_BYTES, F.lit(1)
        )
        estimated_tasks = ranges.agg(F.sum(task_fraction)).first()[0] or 0
        if estimated_tasks:
            _write_delivery_manifest(ranges, folder)
        return ranges, estimated_tasks

    copy_plans = map_concurrently(spark, prepare_copy, present_tables)
    sizes = {}
    if num_tasks := math.ceil(
        sum(estimated_tasks for _, estimated_tasks in copy_plans)
    ):
        partitioned_ranges = union_all(ranges for ranges, _ in copy_plans).repartition(
            min(num_tasks, task_count(spark))
        )
        copy_results = partitioned_ranges.mapInArrow(
            copy_ranges, "table_name string, size_bytes bigint"
        )
        sizes = dict(copy_results.groupBy("table_name").sum("size_bytes").collect())

    def get_status(table: TableSpec) -> str:
        if table not in present_tables:
            return MISSING
        return LANDED if table.name in sizes else EMPTY

    rows = [
        (source_dir, table.name, get_status(table), sizes.get(table.name))
        for table in tables
    ]
    return create_local_dataframe(spark, rows, _STATUS_SCHEMA)


def _write_delivery_manifest(ranges: DataFrame, folder: str) -> None:
    """Overwrite a delivery's folder with a manifest that records the source of each split.

    As with any Spark overwrite, this removes the output of an earlier landing. The manifest is stored in a hidden
    partition, which CSV readers skip.
    """
    ranges.withColumnRenamed("table_name", ".receipt").write.mode(
        "overwrite"
    ).partitionBy(".receipt").json(folder)


def _plan_byte_ranges(
    spark: SparkSession,
    source_root: str,
    table: TableSpec,
    folder: str,
    piece_bytes: int | None,
) -> DataFrame:
    """List the ``source`` file, ``start``, ``end`` and ``target`` file of a table's splits without opening any files."""
    path = F.col("path")
    length = F.col("length")
    start = F.col("start")
    split_size = F.least(
        length, F.when(path.endswith(".csv"), F.lit(piece_bytes).cast("long"))
    )
    start_offsets = F.sequence(F.lit(0).cast("long"), length - 1, split_size)
    relative_path = F.substr(path, F.lit(len(source_root.rstrip("/")) + 1))
    split_folder = F.regexp_replace(relative_path, "[^/]+$", f"{PIECES_OF}=$0")
    split_path = F.format_string(
        "%s/part-%05d.txt", split_folder, (start / split_size).cast("long")
    )
    source_files = files.list_files(spark, [f"{source_root}/{file_name(table)}"])
    return source_files.withColumn("start", F.explode(start_offsets)).select(
        F.lit(table.name).alias("table_name"),
        path.alias("source"),
        start,
        (start + split_size).alias("end"),
        F.concat(
            F.lit(folder),
            F.when(split_size < length, split_path).otherwise(relative_path),
        ).alias("target"),
    )


def check_manifest_from_lines(
    lines: DataFrame, tables: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Report whether each expected file is ``present`` and ``usable`` for every delivery in ``lines``.

    A file whose lines are all empty represents a zero-byte file, which is not usable.
    """
    has_content = F.col("line_text") != ""
    file_checks = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(file_name(table)).alias("file_name"),
            F.bool_or(F.col("file_name") == file_name(table)).alias("present"),
            F.bool_or((F.col("file_name") == file_name(table)) & has_content).alias(
                "usable"
            ),
        )
        for table in tables
    ]
    return (
        lines.groupBy("source_dir")
        .agg(F.array(*file_checks).alias("files"))
        .select("source_dir", F.inline("files"))
    )


def land_lines(
    lines: DataFrame, bronze_root: str, tables: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Land every delivery in ``lines``, writing each file's lines in order, each terminated by a line feed.

    Each table's lines are range-partitioned, so even a file that holds most of them is written in parallel.
    Deliveries that do not appear in ``lines`` are left unchanged.
    """
    spark = lines.sparkSession
    manifest = materialize(check_manifest_from_lines(lines, tables), "manifest")
    usable_files = manifest.filter("usable").select(*FILE_KEY)

    def write_table(table: TableSpec) -> str:
        folder = f"{bronze_root}/{table.name}"
        table_lines = lookup(
            lines.filter(F.col("file_name") == file_name(table)),
            usable_files,
            FILE_KEY,
            "inner",
        )
        sort_cols = ("delivery", PIECES_OF, "line_no")
        df = table_lines.select(
            F.url_encode("source_dir"), "file_name", "line_no", "line_text"
        ).toDF(*sort_cols, "line_text")
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        writer = (
            sorted_df.drop("line_no")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("delivery", PIECES_OF).text(folder, compression="none")
        return folder

    landed_files = files.list_files(
        spark, map_concurrently(spark, write_table, tables), "*.txt"
    )
    # Decode twice: the name was URL-encoded above and escaped again by the writer.
    source_dir = F.url_decode(
        F.url_decode(F.regexp_extract("path", _LANDED_SPLIT_PATTERN, 2))
    ).alias("source_dir")
    table_name = F.regexp_extract("path", _LANDED_SPLIT_PATTERN, 1).alias("table_name")
    sizes = landed_files.groupBy(source_dir, table_name).agg(
        F.sum("length").alias("size_bytes")
    )
    return manifest.join(sizes, ["source_dir", "table_name"], "left").select(
        "source_dir",
        "table_name",
        F.when(F.col("usable"), LANDED)
        .when(F.col("present"), EMPTY)
        .otherwise(MISSING)
        .alias("status"),
        F.when(F.col("usable"), F.col("size_bytes")).alias("size_bytes"),
    )

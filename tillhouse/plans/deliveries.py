"""Ingestion jobs for CSV deliveries that arrive as a table of raw lines, with headers that vary between files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero
from tillhouse.operators.profile import labelled, count_row_nulls
from tillhouse.operators.specs import SOURCE_FILE, TableSpec
from tillhouse.plans.silver import write_silver
from tillhouse.runtime import (
    create_local_dataframe,
    materialize,
    map_concurrently,
    scratch_folder,
)
from tillhouse.sources.csv_lines import (
    FILE_KEY,
    extract_headers,
    parse_single_line_records,
    parse_multi_line_records,
    read_records,
)
from tillhouse.sources.landing import check_manifest_from_lines, land_lines
from tillhouse.sources.shop import Export
from tillhouse.tables import EXPORT_TIME, REVIEWS, SOURCE_TABLES, file_name


def source_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the eight expected files are present and non-empty in each delivery, without landing them."""
    return check_manifest_from_lines(Export(spark, data_dir).source_lines())


def bronze_land(
    spark: SparkSession, data_dir: str, bronze_root: str | None = None
) -> DataFrame:
    """Copy each delivery's usable files unchanged into the bronze layer and report the status of all expected files.

    The status is 'landed' (with the size of the copy), 'missing' or 'empty'. A bad file does not block the
    others, unexpected files are ignored, and a rerun overwrites the existing copies.
    """
    return land_lines(
        Export(spark, data_dir).source_lines(),
        bronze_root or scratch_folder(spark, "bronze"),
    )


def csv_scan(
    spark: SparkSession, data_dir: str, table: TableSpec = REVIEWS
) -> DataFrame:
    """Read a table's CSV files as untrimmed strings, one record per line.

    Columns are resolved by name from each file's header, so deliveries may reorder or omit columns.
    """
    return read_records(
        parse_single_line_records(_read_source_lines(spark, data_dir, table)),
        table.columns,
    ).drop("file_name")


def csv_scan_multiline(
    spark: SparkSession, data_dir: str, table: TableSpec = REVIEWS
) -> DataFrame:
    """Read a table's CSV files as untrimmed strings, supporting quoted values that span multiple lines."""
    return read_records(
        parse_multi_line_records(_read_source_lines(spark, data_dir, table)),
        table.columns,
    ).drop("file_name")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with its table schema to catch renamed columns before they load as null.

    Column names are trimmed and lowercased. Each is 'expected', 'unexpected' or 'missing', with its first position.
    """
    expected = create_local_dataframe(
        spark,
        [(file_name(table), table.name, table.columns) for table in SOURCE_TABLES],
        "file_name string, table_name string, expected array<string>",
    )
    headers = extract_headers(
        parse_single_line_records(_read_source_lines(spark, data_dir, *SOURCE_TABLES))
    ).join(expected, "file_name")
    columns_df = headers.withColumn(
        "column_name", F.explode(F.array_union("names", "expected"))
    )
    position = F.nullif(F.array_position("names", F.col("column_name")), F.lit(0)).cast(
        "int"
    )
    status = (
        F.when(position.isNull(), "missing")
        .when(F.array_contains("expected", F.col("column_name")), "expected")
        .otherwise("unexpected")
    )
    return columns_df.select(
        "source_dir",
        "table_name",
        "column_name",
        position.alias("position"),
        status.alias("status"),
    )


def refresh_silver_mixed_files(
    spark: SparkSession,
    data_dir: str,
    silver_root: str | None = None,
    run_ts: datetime = EXPORT_TIME,
) -> DataFrame:
    """Build the silver tables from all deliveries and return raw row, clean row and null counts per table.

    Rows are deduplicated by key across deliveries. Each retained row's lineage records its delivery and file.
    """
    silver_root = silver_root or scratch_folder(spark, "silver")
    headers = materialize(
        extract_headers(
            parse_single_line_records(
                _read_source_lines(spark, data_dir, *SOURCE_TABLES)
            )
        ),
        "headers",
    )

    def refresh_table(table: TableSpec) -> tuple[str, DataFrame]:
        records = read_records(
            parse_single_line_records(_read_source_lines(spark, data_dir, table)),
            table.columns,
            headers,
        )
        raw_df = records.select(
            *table.columns, F.concat_ws("/", *FILE_KEY).alias(SOURCE_FILE)
        )
        silver_df, raw_count, _ = write_silver(raw_df, table, silver_root, run_ts)
        return table.name, silver_df.agg(
            F.lit(raw_count).cast("long").alias("raw_rows"),
            F.count("*").alias("clean_rows"),
            coalesce_zero(F.sum(count_row_nulls(silver_df))).alias("null_values"),
        )

    return labelled(dict(map_concurrently(spark, refresh_table, SOURCE_TABLES)))


def _read_source_lines(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> DataFrame:
    return (
        Export(spark, data_dir)
        .source_lines()
        .filter(F.col("file_name").isin(*map(file_name, tables)))
    )

"""The silver layer: clean, cast and deterministically deduplicate each source table by key.

Strings are trimmed of spaces, and unparseable numbers and timestamps become null. Deduplication keeps the row that
sorts first, comparing columns from left to right, so the result never depends on input order.
Each table's rules are declared in :mod:`tillhouse.tables`.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import add_lineage, clean
from tillhouse.operators.specs import TableSpec
from tillhouse.runtime import create_local_dataframe, overwrite_parquet, run_ahead
from tillhouse.sources.csv_files import CsvFolders
from tillhouse.sources.landing import delivery_folder
from tillhouse.sources.shop import Export
from tillhouse.tables import (
    CUSTOMERS,
    EXPORT_TIME,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SOURCE_TABLES,
    TRANSLATIONS,
)

logger = logging.getLogger(__name__)


class WrittenTable(NamedTuple):
    """A stored silver table with its row counts before and after cleaning."""

    stored: DataFrame
    raw_rows: int
    clean_rows: int


class _CleaningPlan:
    """A lazy cleaning plan for one table, executed by :meth:`write`."""

    def __init__(
        self, raw_df: DataFrame, table: TableSpec, run_ts: datetime, sift: bool = False
    ):
        self.raw, self.table = raw_df, table
        self.read = Observation()
        self.kept = Observation()
        cleaned_df = add_lineage(clean(raw_df, table, self.read, sift), run_ts)
        self.cleaned = cleaned_df.observe(self.kept, F.count("*").alias("clean_rows"))

    def write(self, silver_root: str) -> WrittenTable:
        silver_df = overwrite_parquet(self.cleaned, f"{silver_root}/{self.table.name}")
        # Spark reports no observed metrics when it detects an empty input, in which case count() is cheap.
        raw_count = self.read.get.get("raw_rows") or self.raw.count()
        return WrittenTable(
            silver_df, raw_count, self.kept.get.get("clean_rows") or silver_df.count()
        )


def write_silver(
    raw_df: DataFrame, table: TableSpec, silver_root: str, run_ts: datetime
) -> WrittenTable:
    """Clean a table, overwrite its Parquet folder and count its rows in a single pass."""
    return _CleaningPlan(raw_df, table, run_ts).write(silver_root)


def refresh_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    run_ts: datetime,
    delivery: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Clean each table's bronze CSV data, write it to silver, and return the raw and clean row counts.

    All deliveries are read unless ``delivery`` is given. Tables are written sequentially: the first failure is
    raised, and earlier writes are not rolled back. File listing and planning for later tables overlap with writes.
    """
    folders = {
        table: (
            delivery_folder(bronze_root, table, delivery)
            if delivery
            else f"{bronze_root}/{table.name}"
        )
        for table in SOURCE_TABLES
    }
    bronze = CsvFolders(spark, list(folders.values()), multi_line)
    row_counts = []

    def build_plan(table: TableSpec) -> _CleaningPlan:
        raw_df = bronze.read(folders[table], columns_if_empty=table.columns)
        # Reading multiline records requires a shuffle, so scan them only once.
        return _CleaningPlan(raw_df, table, run_ts, sift=not multi_line)

    with run_ahead(spark, build_plan, SOURCE_TABLES) as plans:
        for plan in plans:
            result = plan.write(silver_root)
            row_counts.append((plan.table.name, result.raw_rows, result.clean_rows))
            logger.info("%s: %d records read, %d rows kept", *row_counts[-1])
    return create_local_dataframe(
        spark, row_counts, "table_name string, raw_rows bigint, clean_rows bigint"
    )


def silver_customers(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Return one row per account that has a unique customer ID, normalizing city whitespace and state case."""
    return Export(spark, data_dir, run_ts).silver(CUSTOMERS)


def silver_orders(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Return one row per order that has a customer ID, with a lowercase status and five parsed timestamps."""
    return Export(spark, data_dir, run_ts).silver(ORDERS)


def silver_order_items(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Return one row per order, item number, product and seller, filtering out negative but not null amounts."""
    return Export(spark, data_dir, run_ts).silver(ITEMS)


def silver_order_payments(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Return one row per order and payment sequence number, dropping rows with negative values or installments."""
    return Export(spark, data_dir, run_ts).silver(PAYMENTS)


def silver_order_reviews(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Return one row per review with a score from 1 to 5, even if the review references multiple orders."""
    return Export(spark, data_dir, run_ts).silver(REVIEWS)


def silver_products(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Return one row per product, dropping products whose deduplicated row has a negative numeric attribute.

    Unlike in other tables, range checks run after deduplication, so a product can be dropped despite a valid duplicate.
    """
    return Export(spark, data_dir, run_ts).silver(PRODUCTS)


def silver_sellers(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Return one row per seller, with the same address normalization as customers."""
    return Export(spark, data_dir, run_ts).silver(SELLERS)


def silver_category_translation(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Return one row per product category with its English name, which may be null."""
    return Export(spark, data_dir, run_ts).silver(TRANSLATIONS)

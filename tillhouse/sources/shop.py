"""Access to a shop's cleaned tables, either cleaned on the fly from an export or read from a warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import time_literal
from tillhouse.operators.cleaning import (
    add_lineage,
    get_dedup_candidates,
    clean,
    clean_columns,
    split_possible_duplicates,
)
from tillhouse.operators.days import DateRange
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.history import RUN_TS, number_runs, build_history
from tillhouse.operators.joins import lookup
from tillhouse.operators.specs import INGESTION_TIMESTAMP, SOURCE_FILE, TableSpec
from tillhouse.runtime import create_local_dataframe, map_concurrently
from tillhouse.sources import files
from tillhouse.sources.builds import Build
from tillhouse.sources.csv_files import read_csv_folder
from tillhouse.sources.live import LiveSales
from tillhouse.sources.versioned import VersionedTable
from tillhouse.sources.warehouse import LIVE_FOLDER, Warehouse
from tillhouse.tables import (
    CALENDAR_DATE_RANGE,
    CATEGORY_COL,
    CHECKOUT_VISITS_SCHEMA,
    CUSTOMER_EXTRACTS_SCHEMA,
    CUSTOMER_HISTORY,
    CUSTOMERS,
    EXPORT_TIME,
    ORDER_CHANGES_SCHEMA,
    ORDERS,
    PRODUCTS,
    SOURCE_LINES_SCHEMA,
    SOURCE_TABLES,
    TRANSLATIONS,
    file_name,
    raw_name,
)


class ShopSource(ABC):
    """Interface through which models and reports read the cleaned tables and the customer history."""

    spark: SparkSession

    @abstractmethod
    def silver(self, table: TableSpec, *columns: str) -> DataFrame:
        """Return the given columns of a cleaned table, or all columns including lineage if none are given."""

    @abstractmethod
    def customer_versions(self) -> DataFrame:
        """Return all customer versions with their validity intervals, without lineage columns."""

    def silver_to_store(self, table: TableSpec) -> DataFrame:
        """Return a full cleaned table with lineage, using a plan that minimizes disk usage when it is written."""
        return self.silver(table)

    def calendar(self) -> DateRange:
        """Return the date range of the shop's date dimension."""
        return CALENDAR_DATE_RANGE

    def stored_model(
        self, name: str, months: Collection[str] | None = None
    ) -> DataFrame | None:
        """Return a stored, up-to-date dimension or fact, or None. Facts are limited to purchase ``months`` if given."""
        return None

    def product_categories(self) -> DataFrame:
        """Return each product's ID and English category, which is null if there is no translation."""
        products = self.silver(PRODUCTS, "product_id", CATEGORY_COL)
        return lookup(
            products, self.silver(TRANSLATIONS, *TRANSLATIONS.columns), CATEGORY_COL
        ).drop(CATEGORY_COL)

    def with_customer(self, df: DataFrame, column: str, how: str = "left") -> DataFrame:
        """Join one column from the current customer record. ``how="inner"`` drops rows with no matching customer."""
        return lookup(
            df, self.silver(CUSTOMERS, "customer_id", column), "customer_id", how
        )


class Export(ShopSource):
    """A folder of raw tables, each stored as ``<name>.parquet`` with the exported values as strings."""

    def __init__(
        self, spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_ts = run_ts

    def raw(self, table: TableSpec) -> DataFrame:
        """Read a raw table as exported."""
        return self._read(raw_name(table), table.text_schema)

    def raw_with_source(self, table: TableSpec) -> DataFrame:
        """Read a raw table and add each row's source file name."""
        return self.raw(table).withColumn(SOURCE_FILE, F.col("_metadata.file_name"))

    def customer_extracts(self) -> DataFrame:
        """Read the full customer extracts from earlier runs."""
        return self._read("customer_extracts", CUSTOMER_EXTRACTS_SCHEMA)

    def order_changes(self) -> DataFrame:
        """Read the order change feed."""
        return self._read("order_changes", ORDER_CHANGES_SCHEMA)

    def checkout_visits(self) -> DataFrame:
        """Read the checkout page visits, with the plans offered and the resulting order."""
        return self._read("checkout_visits", CHECKOUT_VISITS_SCHEMA)

    def source_lines(self) -> DataFrame:
        """Read the contents of the delivered CSV files, one row per line."""
        return self._read("source_lines", SOURCE_LINES_SCHEMA)

    def silver(self, table: TableSpec, *columns: str) -> DataFrame:
        if columns:
            return clean_columns(self.raw(table), table, columns)
        return add_lineage(clean(self.raw_with_source(table), table), self.run_ts)

    def silver_to_store(self, table: TableSpec) -> DataFrame:
        return add_lineage(
            clean(self.raw_with_source(table), table, sift=True), self.run_ts
        )

    def earlier_extracts(self) -> DataFrame:
        """Return the customer extracts ingested before this export."""
        return self.customer_extracts().filter(
            F.col(INGESTION_TIMESTAMP) < time_literal(self.run_ts)
        )

    def all_extracts(self) -> DataFrame:
        """Return the raw customer rows from earlier runs and the current run, with lineage columns."""
        return self.earlier_extracts().unionByName(
            add_lineage(self.raw_with_source(CUSTOMERS), self.run_ts)
        )

    def all_run_times(self) -> DataFrame:
        """Return the timestamps of earlier runs and the current run, which is included even if it has no customers."""
        current_run_df = create_local_dataframe(
            self.spark, [(self.run_ts,)], f"{RUN_TS} timestamp_ntz"
        )
        return get_run_timestamps(self.earlier_extracts()).union(current_run_df)

    def customer_versions(self) -> DataFrame:
        # The file name only breaks ties between otherwise identical rows, so drop it before the shuffles.
        extracts = clean_extracts(self.all_extracts().drop(SOURCE_FILE)).drop(
            INGESTION_TIMESTAMP
        )
        return build_history(
            extracts, number_runs(self.all_run_times()), CUSTOMER_HISTORY
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")


class Loaded(ShopSource):
    """A source that reads a warehouse's typed tables, stored history and latest build without cleaning them again."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse

    def silver(self, table: TableSpec, *columns: str) -> DataFrame:
        df = self.spark.read.schema(table.stored_schema).parquet(
            self.warehouse.typed_folder(table)
        )
        return df.select(*columns) if columns else df

    def customer_versions(self) -> DataFrame:
        return self.warehouse.history.read().drop(INGESTION_TIMESTAMP, SOURCE_FILE)

    def calendar(self) -> DateRange:
        return self._build.calendar if self._build else CALENDAR_DATE_RANGE

    def stored_model(
        self, name: str, months: Collection[str] | None = None
    ) -> DataFrame | None:
        return (
            self._build.tables[name].read(self.spark, months) if self._build else None
        )

    @cached_property
    def _build(self) -> Build | None:
        return self.warehouse.builds.latest()


class LiveWarehouseSource(Loaded):
    """A warehouse source with the change feed applied to its orders and sales fact table."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.orders = VersionedTable(self.spark, warehouse.live_orders_root)
        self.sales = LiveSales(self.spark, warehouse.live_sales_root)

    def is_current(self) -> bool:
        """Return whether changes have been merged since the latest build."""
        orders_version = self.orders.latest()
        return bool(
            orders_version
            and self._build
            and orders_version.notes["build"] == self._build.number
        )

    def silver(self, table: TableSpec, *columns: str) -> DataFrame:
        if table is not ORDERS:
            return super().silver(table, *columns)
        as_of = F.coalesce("changed_at", time_literal(self._build.run_ts))
        orders = self.orders.read().withColumns(
            {INGESTION_TIMESTAMP: as_of, SOURCE_FILE: F.lit(None).cast("string")}
        )
        return orders.select(*(columns or table.stored_columns))

    def stored_model(
        self, name: str, months: Collection[str] | None = None
    ) -> DataFrame | None:
        match name:
            case "fct_order_items":
                return self.sales.table.read(parts=months)
            case "dim_order_status":
                return self.sales.statuses()
            case "fct_order_payments" | "fct_order_reviews":
                return None
            case _:
                return super().stored_model(name)


def open_shop(spark: SparkSession, data_dir: str) -> ShopSource:
    """Open a warehouse root, its ``live`` folder (which includes merged changes), or a folder of raw tables."""
    warehouse = Warehouse(spark, str(data_dir))
    if files.exists(spark, warehouse.staging_root):
        return Loaded(warehouse)
    parent = Warehouse(spark, warehouse.root.removesuffix(f"/{LIVE_FOLDER}"))
    if files.exists(spark, parent.staging_root):
        live_source = LiveWarehouseSource(parent)
        return live_source if live_source.is_current() else Loaded(parent)
    return Export(spark, data_dir)


def export_from_csv(
    spark: SparkSession, source_dir: str, data_dir: str, multi_line: bool = False
) -> Export:
    """Convert source CSV files, values unchanged, to the raw Parquet tables of a new export with no earlier runs.

    The CSV is parsed once, so subsequent audits and trial builds read only the columns they need.
    """

    def write_raw_table(table: TableSpec) -> None:
        df = read_csv_folder(
            spark,
            f"{source_dir}/{file_name(table)}",
            multi_line,
            columns_if_empty=table.columns,
        )
        df.drop(SOURCE_FILE).write.parquet(f"{data_dir}/{raw_name(table)}.parquet")

    map_concurrently(spark, write_raw_table, SOURCE_TABLES)
    create_local_dataframe(spark, [], CUSTOMER_EXTRACTS_SCHEMA).write.parquet(
        f"{data_dir}/customer_extracts.parquet"
    )
    return Export(spark, data_dir)


def clean_extracts(extracts: DataFrame, sift: bool = False) -> DataFrame:
    """Clean and deduplicate raw customer extracts within each run, and add a ``run_ts`` column.

    Use ``sift`` for stored extracts: it scans them three times but shuffles only possible duplicates within a run.
    """
    dedup_key = [*CUSTOMERS.key, INGESTION_TIMESTAMP]
    if sift:
        unique_df, possible_duplicates = split_possible_duplicates(
            extracts, CUSTOMERS, INGESTION_TIMESTAMP
        )
        df = get_dedup_candidates(unique_df, CUSTOMERS).union(
            deduplicate_by_min(
                get_dedup_candidates(possible_duplicates, CUSTOMERS), dedup_key
            )
        )
    else:
        df = deduplicate_by_min(get_dedup_candidates(extracts, CUSTOMERS), dedup_key)
    return df.withColumn(RUN_TS, F.col(INGESTION_TIMESTAMP))


def get_run_timestamps(extracts: DataFrame) -> DataFrame:
    """Return the run timestamps of raw customer extracts, including runs whose rows are all dropped by cleaning."""
    return extracts.select(F.col(INGESTION_TIMESTAMP).alias(RUN_TS))

"""Storage layout and Spark catalog names for the warehouse layers."""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.names import quoted, sql_string_literal
from tillhouse.operators.specs import Field, TableSpec
from tillhouse.runtime import (
    overwrite_parquet,
    parquet_codec,
    map_concurrently,
    scratch_folder,
)
from tillhouse.sources import files
from tillhouse.sources.builds import Builds
from tillhouse.sources.history_store import HistoryStore
from tillhouse.tables import CUSTOMER_HISTORY, get_typed_table_name

LIVE_FOLDER = "live"


class TableOwnedByBuildError(RuntimeError):
    """Raised on an attempt to overwrite a build's table without rebuilding its dependents."""


class TableNameConflictError(RuntimeError):
    """Raised when the catalog already has a table with the same name at a different location."""


class Warehouse:
    """A warehouse root folder and its catalog namespaces.

    ``staging`` holds the typed tables, ``snapshots`` the customer history, and ``analytics`` the models. Every
    table is external and stored under the root, so the catalog can be restored from storage alone.
    ``prefix`` is prepended to the namespace names so that several warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.bronze_root = f"{self.root}/bronze"
        self.silver_root = f"{self.root}/silver"
        self.staging_root = f"{self.root}/staging"
        self.analytics_root = f"{self.root}/analytics"
        self.load_errors_root = f"{self.root}/load_errors"
        self.runs_root = f"{self.root}/runs"
        self.live_root = f"{self.root}/{LIVE_FOLDER}"
        self.live_orders_root = f"{self.live_root}/orders"
        self.live_sales_root = f"{self.live_root}/sales"
        self.builds = Builds(spark, self.analytics_root)
        self.history = HistoryStore(
            spark, f"{self.root}/history/customers", CUSTOMER_HISTORY
        )
        self.staging = quoted(f"{prefix}staging")
        self.snapshots = quoted(f"{prefix}snapshots")
        self.analytics = quoted(f"{prefix}analytics")

    @classmethod
    def scratch(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return a warehouse with unique namespaces, in an empty scratch folder unless ``root`` is given."""
        return cls(
            spark,
            root or scratch_folder(spark, "warehouse"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def create_namespaces(self) -> None:
        """Create the staging and analytics namespaces if they do not exist."""
        self._create_namespace(self.staging, self.staging_root)
        self._create_namespace(self.analytics, self.analytics_root)

    def create_typed_tables(
        self, tables: Iterable[TableSpec], limit_widths: bool = True
    ) -> None:
        """Create the namespaces and the typed tables if they do not exist.

        A table with the same name at another location is rejected, since the next load would overwrite its data.
        """

        def create_typed_table(table: TableSpec) -> None:
            name = self.typed_table(table)
            folder = self.typed_folder(table)
            if self.spark.catalog.tableExists(name) and not self._lies_in(name, folder):
                raise TableNameConflictError(
                    f"{name} does not lie in {folder}. Give this warehouse a prefix of its own."
                )
            columns_ddl = ", ".join(
                f"{field.name} {_column_type(field, limit_widths)}"
                for field in table.stored_fields
            )
            files.make_folder(self.spark, folder)
            self._create_table(
                name,
                columns_ddl,
                folder,
                f"OPTIONS (compression {sql_string_literal(parquet_codec(self.spark))})",
            )

        self.create_namespaces()
        map_concurrently(self.spark, create_typed_table, tables)

    def typed_table(self, table: TableSpec) -> str:
        """Return the qualified name of a typed table."""
        return f"{self.staging}.{get_typed_table_name(table)}"

    def typed_folder(self, table: TableSpec) -> str:
        """Return the storage location of a typed table."""
        return f"{self.staging_root}/{get_typed_table_name(table)}"

    def model_name(self, model: str) -> str:
        """Return the qualified name of a view, dimension or fact table."""
        return f"{self.analytics}.{model}"

    def model(self, model: str) -> DataFrame:
        """Read a published view, dimension or fact table."""
        return self.spark.table(self.model_name(model))

    def publish_view(self, model: str, query: str) -> None:
        """Publish a model as a view, which stores no data and always reflects its current sources."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.model_name(model)} AS {query}")

    def publish_history(self) -> None:
        """Show the history as it now stands, if there is one, in the view ``snapshots.customers_snapshot``."""
        if self.history.last_run():
            # Use a dedicated folder, because dropping a namespace deletes its folder.
            self._create_namespace(self.snapshots, f"{self.root}/snapshots")
            view = f"{self.snapshots}.customers_snapshot"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {self.history.table.query()}"
            )

    def publish_table(self, model: str, folder: str, schema: StructType) -> None:
        """Register a fully written Parquet folder as the model's external table."""
        name = self.model_name(model)
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).schema.simpleString() == schema.simpleString():
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {sql_string_literal(folder)}"
                )
                return
            self.spark.sql(f"DROP TABLE {name}")
        # Read recursively: fact tables are stored in monthly folders, but the month is not a table column.
        self._create_table(
            name,
            schema.toNullable().toDDL(),
            folder,
            "OPTIONS (recursiveFileLookup true)",
        )

    def store_table(self, model: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a model's table and read it back. Tables owned by a build are rejected."""
        if (build := self.builds.latest()) and model in build.tables:
            raise TableOwnedByBuildError(
                f"{model} belongs to build {build.number}. Rebuild it together with its dependents."
            )
        folder = f"{self.analytics_root}/{model}"
        self.create_namespaces()
        self.publish_table(model, folder, overwrite_parquet(df, folder).schema)
        return self.model(model)

    def _lies_in(self, table: str, folder: str) -> bool:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        return folder in (
            files.qualify_path(self.spark, path)
            for path in (location, unquote(location))
        )

    def _create_namespace(self, name: str, folder: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {sql_string_literal(folder)}"
        )

    def _create_table(
        self, name: str, columns_ddl: str, folder: str, options: str = ""
    ) -> None:
        storage_clause = (
            f"USING parquet {options} LOCATION {sql_string_literal(folder)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) {storage_clause}"
        )


def _column_type(field: Field, limit_widths: bool) -> str:
    return (
        f"varchar({field.width})"
        if field.width and limit_widths
        else field.kind.sql_type
    )

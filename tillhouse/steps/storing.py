"""Standalone write steps. Each overwrites any previous output and reads the result back."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.star import Models
from tillhouse.plans.views import publish_views
from tillhouse.runtime import overwrite_parquet, scratch_folder
from tillhouse.sources.shop import Export, open_shop
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import ORDERS, PAYMENTS, SOURCE_TABLES


def payments_as_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a Parquet directory with the cleaned payments."""
    return overwrite_parquet(
        Export(spark, data_dir).silver(PAYMENTS),
        output_dir or scratch_folder(spark, "payments"),
    )


def orders_through_view(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the views, reload the underlying orders table, and read the orders through their view."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.create_typed_tables(SOURCE_TABLES, limit_widths=False)
    publish_views(warehouse)
    Export(spark, data_dir).silver(ORDERS).write.insertInto(
        warehouse.typed_table(ORDERS), overwrite=True
    )
    return warehouse.model("int_orders_enriched")


def model_as_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_name: str = "dim_products",
) -> DataFrame:
    """Materialize any model, even a view, as the catalog table ``<model_name>_copy``, unaffected by later builds."""
    model_df = Models(open_shop(spark, data_dir))[model_name]
    return (warehouse or Warehouse.scratch(spark)).store_table(
        f"{model_name}_copy", model_df
    )

"""Staging and intermediate models, defined as non-materialized views.

They are written in SQL because the catalog can only persist views as SQL text for other sessions and BI tools to use.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.keys import attribute_hash_sql
from tillhouse.operators.profile import labelled, profile_columns
from tillhouse.operators.specs import TableSpec
from tillhouse.runtime import map_concurrently
from tillhouse.sources.shop import Export, ShopSource
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CUSTOMER_HISTORY, SOURCE_TABLES, get_staging_view_name


class View(NamedTuple):
    """A view's SQL template and its upstream models, which the template references as ``{model}`` placeholders."""

    reads: tuple[str, ...]
    query: str


_CUSTOMERS_DEDUPED_SQL = f"""
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
           ingestion_timestamp, to_date(ingestion_timestamp) AS record_effective_date, source_file_name,
           {attribute_hash_sql(*CUSTOMER_HISTORY.tracked)} AS customer_attr_hash
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, ingestion_timestamp
            ORDER BY source_file_name DESC NULLS FIRST, customer_unique_id NULLS LAST,
                     customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST
        ) AS preference
        FROM {{stg_customers}}
    )
    WHERE preference = 1
"""

_PRODUCTS_ENRICHED_SQL = """
    SELECT product_id, product_category_name, product_category_name_english,
           product_name_lenght, product_description_lenght, product_photos_qty,
           product_weight_g, product_length_cm, product_height_cm, product_width_cm,
           product.ingestion_timestamp, product.source_file_name
    FROM {stg_products} AS product
    LEFT JOIN {stg_product_category_translation} USING (product_category_name)
"""

# Orders add the most columns, so join them last to avoid shuffling the widest rows.
_ITEMS_ENRICHED_SQL = """
    SELECT order_id, order_item_id, customer_id, order_status,
           order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date,
           product_id, product_category_name, product_category_name_english,
           seller_id, seller_zip_code_prefix, seller_city, seller_state,
           shipping_limit_date, price, freight_value, price + freight_value AS total_item_value,
           item.ingestion_timestamp, item.source_file_name
    FROM {stg_order_items} AS item
    LEFT JOIN {int_products_enriched} USING (product_id)
    LEFT JOIN {stg_sellers} USING (seller_id)
    LEFT JOIN {int_orders_enriched} USING (order_id)
"""

# Maps each pass-through staging view to its source table.
STAGING = {get_staging_view_name(table): table for table in SOURCE_TABLES}

# Views must be listed in dependency order.
INTERMEDIATE = {
    "int_customers_deduped": View(("stg_customers",), _CUSTOMERS_DEDUPED_SQL),
    "int_orders_enriched": View(("stg_orders",), "SELECT * FROM {stg_orders}"),
    "int_products_enriched": View(
        ("stg_products", "stg_product_category_translation"), _PRODUCTS_ENRICHED_SQL
    ),
    "int_order_items_enriched": View(
        (
            "stg_order_items",
            "int_products_enriched",
            "stg_sellers",
            "int_orders_enriched",
        ),
        _ITEMS_ENRICHED_SQL,
    ),
}


def publish_views(warehouse: Warehouse) -> None:
    """Publish all twelve views over the warehouse's typed tables, which must already exist."""
    for name, table in STAGING.items():
        warehouse.publish_view(
            name,
            f"SELECT {', '.join(table.stored_columns)} FROM {warehouse.typed_table(table)}",
        )
    for name, view in INTERMEDIATE.items():
        catalog_names = {model: warehouse.model_name(model) for model in view.reads}
        warehouse.publish_view(name, view.query.format(**catalog_names))


def load_typed_tables(warehouse: Warehouse, shop: ShopSource) -> None:
    """Overwrite the typed tables with a shop's silver data. The tables must have no column width limits."""

    def load_table(table: TableSpec) -> None:
        shop.silver_to_store(table).write.insertInto(
            warehouse.typed_table(table), overwrite=True
        )

    map_concurrently(warehouse.spark, load_table, SOURCE_TABLES)


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views over empty tables, load the tables, and profile each pass-through view.

    Returns one row per view and column, with the view's row count and the column's non-null count. The views are
    not republished after the load, so the counts confirm that they reflect changes to the underlying tables.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.create_typed_tables(SOURCE_TABLES, limit_widths=False)
    publish_views(warehouse)
    load_typed_tables(warehouse, Export(spark, data_dir))
    metrics = {"row_count": "count(*)", "filled_count": "count({column})"}
    views = (*STAGING, "int_orders_enriched")
    return labelled(
        {view: profile_columns(warehouse.model(view), metrics) for view in views},
        "view_name",
    )

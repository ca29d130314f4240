"""Build individual models, to test a change or serve a single table.

``data_dir`` is a folder of raw tables or a warehouse root. Dimensions and facts are written to ``warehouse``
(a scratch warehouse by default), overwriting any table of the same name, and are then read back.
Once a warehouse has been built, its tables change only through :func:`tillhouse.plans.marts.rebuild_dependents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import day_of
from tillhouse.operators.cleaning import get_dedup_candidates
from tillhouse.operators.columns import union_all
from tillhouse.operators.days import DAY, date_spine
from tillhouse.operators.dedup import distinct_values
from tillhouse.operators.specs import TIMESTAMP, TableSpec
from tillhouse.plans.dimensions import build_date_dimension
from tillhouse.plans.star import Models
from tillhouse.sources.shop import Export, open_shop
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CUSTOMERS, ITEMS, ORDERS, REVIEWS


def _build_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Models(open_shop(spark, data_dir))[name]


def _build_and_store_model(
    spark: SparkSession, data_dir: str, name: str, warehouse: Warehouse | None
) -> DataFrame:
    df = Models(open_shop(spark, data_dir)).for_storage(name)
    return (warehouse or Warehouse.scratch(spark)).store_table(name, df)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged customer accounts with their unique customer ID and address."""
    return _build_model(spark, data_dir, "stg_customers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with their status and five timestamps."""
    return _build_model(spark, data_dir, "stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged order items with their product, seller, shipping limit date, price and freight value."""
    return _build_model(spark, data_dir, "stg_order_items")


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged payments with their type, installments and value."""
    return _build_model(spark, data_dir, "stg_order_payments")


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged reviews with their score, comments and timestamps."""
    return _build_model(spark, data_dir, "stg_order_reviews")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products with their category and seven numeric attributes."""
    return _build_model(spark, data_dir, "stg_products")


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sellers with their address."""
    return _build_model(spark, data_dir, "stg_sellers")


def stg_product_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged product categories with their English name."""
    return _build_model(spark, data_dir, "stg_product_category_translation")


def int_customers_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers to one row per account and retained extract, and add an attribute hash.

    Redelivered rows take precedence: their file names sort later, so rank by file name descending, nulls first.
    Remaining ties go to the row that sorts first. A warehouse retains only its staged extract.
    """
    shop = open_shop(spark, data_dir)
    models = Models(shop)
    if isinstance(shop, Export):
        models["stg_customers"] = get_dedup_candidates(
            shop.customer_extracts(), CUSTOMERS
        )
    return models["int_customers_deduped"]


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate orders model shared by all facts."""
    return _build_model(spark, data_dir, "int_orders_enriched")


def int_products_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their English category name, which is null if there is no translation."""
    return _build_model(spark, data_dir, "int_products_enriched")


def int_order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich items with their order, category names, seller address and total, without dropping or duplicating rows."""
    return _build_model(spark, data_dir, "int_order_items_enriched")


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension: one row per account version, with its validity period."""
    return _build_and_store_model(spark, data_dir, "dim_customers", warehouse)


def dim_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the product dimension, with original and English category names."""
    return _build_and_store_model(spark, data_dir, "dim_products", warehouse)


def dim_sellers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the seller dimension."""
    return _build_and_store_model(spark, data_dir, "dim_sellers", warehouse)


def dim_order_status(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the order status dimension, with sequential surrogate keys."""
    return _build_and_store_model(spark, data_dir, "dim_order_status", warehouse)


def dim_payment_type(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the payment type dimension, with sequential surrogate keys."""
    return _build_and_store_model(spark, data_dir, "dim_payment_type", warehouse)


def dim_date_extended(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a date dimension covering the calendar range plus every other date referenced by a fact.

    The default calendar ends with the export's year, so later deliveries and reviews, as well as placeholder
    dates, would otherwise be dropped from any report that joins the dimension.
    """
    shop = open_shop(spark, data_dir)

    def get_referenced_dates(table: TableSpec) -> DataFrame:
        timestamp_cols = [
            field.name for field in table.fields if field.kind is TIMESTAMP
        ]
        return shop.silver(table, *timestamp_cols).select(
            F.explode(F.array(*map(day_of, timestamp_cols))).alias(DAY)
        )

    dates = union_all(
        [
            date_spine(spark, *shop.calendar()),
            *map(get_referenced_dates, (ORDERS, ITEMS, REVIEWS)),
        ]
    )
    dimension = build_date_dimension(distinct_values(dates, DAY))
    return (warehouse or Warehouse.scratch(spark)).store_table(
        "dim_date_extended", dimension
    )


def fct_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the sales fact: one row per order item, with dimension keys and monetary amounts."""
    return _build_and_store_model(spark, data_dir, "fct_order_items", warehouse)


def fct_order_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the payment fact: one row per payment, with dimension keys."""
    return _build_and_store_model(spark, data_dir, "fct_order_payments", warehouse)


def fct_order_reviews(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the review fact: one row per review, with dimension keys, score and comment flag."""
    return _build_and_store_model(spark, data_dir, "fct_order_reviews", warehouse)

"""Standalone star schema joins. Each preserves all rows from its left side."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import (
    lookup,
    with_current_surrogate_key,
    with_dimension_key,
)
from tillhouse.plans.star import Models
from tillhouse.sources.shop import open_shop
from tillhouse.tables import ITEMS, ORDERS, PAYMENTS, SELLERS


def items_with_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich items with their seller's address."""
    shop = open_shop(spark, data_dir)
    return lookup(
        shop.silver(ITEMS, *ITEMS.key),
        shop.silver(SELLERS, *SELLERS.columns),
        "seller_id",
    )


def payments_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich payments with their order's customer, status and timestamps."""
    shop = open_shop(spark, data_dir)
    return lookup(
        shop.silver(PAYMENTS, *PAYMENTS.columns),
        shop.silver(ORDERS, *ORDERS.columns),
        "order_id",
    )


def orders_with_current_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current customer version's surrogate key to each order. The key is null for deleted customers."""
    shop = open_shop(spark, data_dir)
    orders = shop.silver(ORDERS, "order_id", "customer_id")
    return with_current_surrogate_key(
        orders, Models(shop)["dim_customers"], "customer_id", "customer_key"
    )


def items_with_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each item's product and seller IDs with dimension keys."""
    models = Models(open_shop(spark, data_dir))
    items = models.shop.silver(ITEMS, *ITEMS.key)
    items = with_dimension_key(
        items, models["dim_products"], "product_id", "product_key"
    )
    return with_dimension_key(items, models["dim_sellers"], "seller_id", "seller_key")

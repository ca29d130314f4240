"""Build the three fact tables of the star schema from cleaned source tables and dimensions.

Each fact has exactly one row per source row. If a row's order, customer, product or seller has no match, the foreign
key is null; there is no unknown member. Facts reference the current customer version, not the one at purchase time.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.keys import date_key, surrogate_key
from tillhouse.functions.measures import item_total, unit_measure
from tillhouse.functions.text import has_text
from tillhouse.operators.identifiers import pack_ids, unpack_ids
from tillhouse.operators.joins import (
    lookup,
    with_current_surrogate_key,
    with_dimension_key,
    with_hashed_key,
)
from tillhouse.tables import (
    APPROVED_AT_COL,
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    CARRIER_DELIVERY_COL,
    PURCHASED_AT_COL,
)

# Maps each order-level date key to its source timestamp column.
ORDER_DATE_KEYS = {
    "purchase_date_key": PURCHASED_AT_COL,
    "approved_date_key": APPROVED_AT_COL,
    "delivered_carrier_date_key": CARRIER_DELIVERY_COL,
    "delivered_customer_date_key": DELIVERED,
    "estimated_delivery_date_key": ESTIMATED_DELIVERY_COL,
}


def order_keys(
    orders: DataFrame, customers: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Resolve the customer, status and date keys once per order instead of once per fact row.

    This confines skew from a customer with a large share of the orders to a single join.
    """
    date_keys = [
        date_key(timestamp_col).alias(name)
        for name, timestamp_col in ORDER_DATE_KEYS.items()
    ]
    keyed = orders.select("order_id", "customer_id", "order_status", *date_keys)
    keyed = with_dimension_key(keyed, statuses, "order_status", "order_status_key")
    keyed = pack_ids(keyed, "order_id", "customer_id")
    customers = pack_ids(customers, "customer_id", "customer_key")
    return unpack_ids(
        with_current_surrogate_key(keyed, customers, "customer_id", "customer_key"),
        "order_id",
        "customer_key",
    )


def build_item_fact(
    items: DataFrame,
    keyed_orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    items_materialized: bool = False,
) -> DataFrame:
    """Build the sales fact, one row per order item. The key repeats if an item number has several products or sellers.

    Set ``items_materialized`` when the items are cheap to rescan, to avoid shuffling them by product and by seller.
    """
    with_key = with_hashed_key if items_materialized else with_dimension_key
    items = with_key(items, sellers, "seller_id", "seller_key")
    items = with_key(items, products, "product_id", "product_key")
    items = items.withColumn("shipping_limit_date_key", date_key("shipping_limit_date"))
    # Orders add the most columns, so join them last to avoid shuffling the widest rows.
    return _with_order_keys(items, keyed_orders, "product_key", "seller_key").select(
        surrogate_key("order_id", "order_item_id").alias("order_item_fact_key"),
        "order_id",
        "order_item_id",
        "customer_key",
        "product_key",
        "seller_key",
        "order_status_key",
        "purchase_date_key",
        "approved_date_key",
        "shipping_limit_date_key",
        "delivered_carrier_date_key",
        "delivered_customer_date_key",
        "estimated_delivery_date_key",
        "price",
        "freight_value",
        item_total().alias("total_item_value"),
        unit_measure().alias("item_count"),
    )


def build_payment_fact(
    payments: DataFrame, keyed_orders: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Build the payment fact, one row per payment."""
    payments = with_dimension_key(
        payments, payment_types, "payment_type", "payment_type_key"
    )
    return _with_order_keys(payments, keyed_orders).select(
        surrogate_key("order_id", "payment_sequential").alias("order_payment_fact_key"),
        "order_id",
        "payment_sequential",
        "customer_key",
        "order_status_key",
        "payment_type_key",
        "purchase_date_key",
        "approved_date_key",
        "payment_installments",
        "payment_value",
        unit_measure().alias("payment_count"),
    )


def build_review_fact(reviews: DataFrame, keyed_orders: DataFrame) -> DataFrame:
    """Build the review fact, one row per review. Derive the comment flag and date keys first to reduce shuffle size."""
    enriched_reviews = reviews.withColumns(
        {
            "has_review_comment": has_text(
                "review_comment_title", "review_comment_message"
            ),
            "review_creation_date_key": date_key("review_creation_date"),
            "review_answer_date_key": date_key("review_answer_timestamp"),
        }
    )
    return _with_order_keys(enriched_reviews, keyed_orders, "review_id").select(
        surrogate_key("review_id", "order_id").alias("order_review_fact_key"),
        "review_id",
        "order_id",
        "customer_key",
        "order_status_key",
        "purchase_date_key",
        "delivered_customer_date_key",
        "review_creation_date_key",
        "review_answer_date_key",
        "review_score",
        "has_review_comment",
    )


def _with_order_keys(
    df: DataFrame, keyed_orders: DataFrame, *extra_id_cols: str
) -> DataFrame:
    """Join the order-level keys onto each row, packing the ID columns on both sides for the shuffle."""
    df = pack_ids(df, "order_id", *extra_id_cols)
    keyed_orders = pack_ids(keyed_orders, "order_id", "customer_key")
    return unpack_ids(
        lookup(df, keyed_orders, "order_id"), "order_id", "customer_key", *extra_id_cols
    )

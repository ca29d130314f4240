"""Build the six dimension tables of the star schema from cleaned data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_attributes, format_timestamp
from tillhouse.functions.keys import date_key, surrogate_key
from tillhouse.operators.days import DAY
from tillhouse.operators.ranking import number_distinct_values
from tillhouse.tables import (
    CATEGORY_COL,
    CUSTOMER_HISTORY,
    CUSTOMERS,
    ENGLISH_CATEGORY_COL,
    PRODUCT_MEASURE_COLS,
    SELLERS,
)


def build_customer_dimension(versions: DataFrame) -> DataFrame:
    """Return one row per customer version, keyed by customer ID and valid-from timestamp at second precision."""
    return versions.select(
        surrogate_key(
            "customer_id", format_timestamp(CUSTOMER_HISTORY.valid_from)
        ).alias("customer_key"),
        *CUSTOMERS.columns,
        F.col(CUSTOMER_HISTORY.valid_from).alias("effective_date"),
        F.col(CUSTOMER_HISTORY.valid_to).alias("end_date"),
        CUSTOMER_HISTORY.is_open().alias("is_current"),
    )


def with_product_key(products: DataFrame) -> DataFrame:
    """Add the product surrogate key as the first column."""
    return products.select(surrogate_key("product_id").alias("product_key"), "*")


def build_product_dimension(translated_products: DataFrame) -> DataFrame:
    """Return one row per product, with its original and English category names."""
    return with_product_key(
        translated_products.select(
            "product_id", CATEGORY_COL, ENGLISH_CATEGORY_COL, *PRODUCT_MEASURE_COLS
        )
    )


def build_seller_dimension(sellers: DataFrame) -> DataFrame:
    """Return one row per seller, including sellers with no sales."""
    return sellers.select(
        surrogate_key("seller_id").alias("seller_key"), *SELLERS.columns
    )


def build_status_dimension(orders: DataFrame) -> DataFrame:
    """Return the distinct order statuses, numbered alphabetically. A new status can shift existing keys."""
    return number_distinct_values(orders, "order_status", "order_status_key")


def build_payment_type_dimension(payments: DataFrame) -> DataFrame:
    """Return the distinct payment types, numbered alphabetically. A new type can shift existing keys."""
    return number_distinct_values(payments, "payment_type", "payment_type_key")


def build_date_dimension(days: DataFrame) -> DataFrame:
    """Return one row per day with calendar attributes. Fact tables derive their date keys without joining to it."""
    return days.select(date_key(DAY).alias("date_key"), DAY).withColumns(
        calendar_attributes(DAY)
    )

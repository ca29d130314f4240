"""Individual cleaning rules, each applied to a raw table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conversions import to_decimal, to_int, to_text, to_time
from tillhouse.functions.text import collapse_whitespace
from tillhouse.operators.cleaning import (
    add_lineage,
    convert,
    convert_columns,
    has_required_values,
    is_within_limits,
    trim_strings,
)
from tillhouse.operators.dedup import top_n_per_group, deduplicate_by_min
from tillhouse.operators.specs import INGESTION_TIMESTAMP, SOURCE_FILE
from tillhouse.sources.shop import Export
from tillhouse.tables import (
    CUSTOMERS,
    EXPORT_TIME,
    ITEMS,
    ORDER_TIMESTAMP_COLS,
    ORDERS,
    PAYMENTS,
    PRODUCT_MEASURE_COLS,
    PRODUCTS,
    REVIEWS,
)


def trimmed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from raw customer values."""
    return trim_strings(Export(spark, data_dir).raw(CUSTOMERS))


def orders_with_lineage(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Add the ingestion timestamp and source file name to raw orders."""
    return add_lineage(Export(spark, data_dir).raw_with_source(ORDERS), run_ts)


def products_with_integer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the measure columns of raw products to integers."""
    return convert_columns(
        Export(spark, data_dir).raw(PRODUCTS), PRODUCT_MEASURE_COLS, to_int
    )


def items_with_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the price and freight of raw items to decimals with two decimal places."""
    return convert_columns(
        Export(spark, data_dir).raw(ITEMS), ["price", "freight_value"], to_decimal
    )


def changes_with_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all ID columns in the order change feed, including the numeric one, to strings."""
    return convert_columns(
        Export(spark, data_dir).order_changes(),
        ["change_id", "order_id", "customer_id"],
        to_text,
    )


def orders_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim raw orders and parse their five timestamp columns."""
    return convert_columns(
        trim_strings(Export(spark, data_dir).raw(ORDERS)), ORDER_TIMESTAMP_COLS, to_time
    )


def payments_in_lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the payment type of raw payments."""
    return convert_columns(
        Export(spark, data_dir).raw(PAYMENTS), ["payment_type"], F.lower
    )


def customers_in_upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the state of raw customers."""
    return convert_columns(
        Export(spark, data_dir).raw(CUSTOMERS), ["customer_state"], F.upper
    )


def single_spaced_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim raw reviews and collapse whitespace in their comments to single spaces."""
    comment_cols = ["review_comment_title", "review_comment_message"]
    return convert_columns(
        trim_strings(Export(spark, data_dir).raw(REVIEWS)),
        comment_cols,
        collapse_whitespace,
    )


def complete_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed items that have all four required IDs."""
    return convert(Export(spark, data_dir).raw(ITEMS), ITEMS).filter(
        has_required_values(ITEMS)
    )


def non_negative_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed payments whose value and installments are non-negative or null."""
    return convert(Export(spark, data_dir).raw(PAYMENTS), PAYMENTS).filter(
        is_within_limits(PAYMENTS)
    )


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed reviews with a non-null score from 1 to 5."""
    return convert(Export(spark, data_dir).raw(REVIEWS), REVIEWS).filter(
        is_within_limits(REVIEWS)
    )


def deduplicated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate typed orders, keeping the minimum row per key and the original row count in ``raw_rows``."""
    return deduplicate_by_min(
        convert(Export(spark, data_dir).raw(ORDERS), ORDERS),
        ORDERS.key,
        count_as="raw_rows",
    )


def last_sent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one raw row per customer and extract, taken from the source file whose name sorts last."""
    sort_order = [
        F.desc_nulls_first(SOURCE_FILE),
        *map(F.asc_nulls_last, CUSTOMERS.columns),
    ]
    return top_n_per_group(
        Export(spark, data_dir).customer_extracts(),
        ["customer_id", INGESTION_TIMESTAMP],
        sort_order,
    ).drop("position")

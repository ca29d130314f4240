"""Standalone steps that each derive a key, flag or measure from its source columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_attributes, day_of
from tillhouse.functions.keys import attribute_hash, date_key, surrogate_key
from tillhouse.functions.measures import item_total, unit_measure
from tillhouse.functions.text import has_text
from tillhouse.operators.days import DAY, date_spine
from tillhouse.operators.dedup import distinct_values
from tillhouse.operators.ranking import number_distinct_values
from tillhouse.runtime import materialize
from tillhouse.sources.shop import open_shop
from tillhouse.tables import (
    CUSTOMER_HISTORY,
    CUSTOMERS,
    ITEMS,
    ORDER_TIMESTAMP_COLS,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT_COL,
    REVIEWS,
)


def products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product IDs in the order items."""
    return distinct_values(
        open_shop(spark, data_dir).silver(ITEMS, "product_id"), "product_id"
    )


def numbered_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential keys to customer cities in alphabetical order, as for statuses and payment types."""
    return number_distinct_values(
        open_shop(spark, data_dir).silver(CUSTOMERS, "customer_city"),
        "customer_city",
        "city_key",
    )


def item_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each item's fact table surrogate key, hashed from its order ID and item number."""
    items = open_shop(spark, data_dir).silver(ITEMS, *ITEMS.key)
    return items.withColumn(
        "order_item_fact_key", surrogate_key("order_id", "order_item_id")
    )


def customer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a hash of the tracked attributes to each customer."""
    customers = open_shop(spark, data_dir).silver(CUSTOMERS, *CUSTOMERS.columns)
    return customers.withColumn(
        "customer_attr_hash", attribute_hash(*CUSTOMER_HISTORY.tracked)
    )


def order_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order's five timestamps to date dimension keys."""
    orders = open_shop(spark, data_dir).silver(
        ORDERS, "order_id", *ORDER_TIMESTAMP_COLS
    )
    return orders.select(
        "order_id",
        *(date_key(name).alias(f"{name}_key") for name in ORDER_TIMESTAMP_COLS),
    )


def purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase date of each order."""
    orders = open_shop(spark, data_dir).silver(ORDERS, "order_id", PURCHASED_AT_COL)
    return orders.select("order_id", day_of(PURCHASED_AT_COL).alias(DAY))


def purchase_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders for every date from the first purchase to the last, the range a date dimension must cover."""
    daily_counts = materialize(
        purchase_days(spark, data_dir)
        .dropna()
        .groupBy(DAY)
        .agg(F.count("*").alias("orders")),
        "days",
    )
    min_date, max_date = daily_counts.select(F.min(DAY), F.max(DAY)).first()
    if min_date is None:
        return daily_counts
    missing_dates = date_spine(spark, min_date, max_date).join(
        daily_counts, DAY, "left_anti"
    )
    return daily_counts.union(missing_dates.withColumn("orders", F.lit(0)))


def purchase_day_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day, weekday, week, month, quarter and year from each order's purchase date."""
    date_parts = (
        "day_of_month",
        "day_of_week",
        "week_of_year",
        "month_number",
        "quarter_number",
        "year_number",
    )
    return _with_purchase_day_attributes(spark, data_dir, *date_parts)


def purchase_day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the English weekday and month names of each order's purchase date."""
    return _with_purchase_day_attributes(spark, data_dir, "day_name", "month_name")


def weekend_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders purchased on a weekend."""
    return _with_purchase_day_attributes(spark, data_dir, "is_weekend")


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each item's total value (price plus freight)."""
    items = open_shop(spark, data_dir).silver(
        ITEMS, *ITEMS.key, "price", "freight_value"
    )
    return items.withColumn("total_item_value", item_total())


def commented_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviews that have a title or a message."""
    comment_cols = ("review_comment_title", "review_comment_message")
    reviews = open_shop(spark, data_dir).silver(REVIEWS, "review_id", *comment_cols)
    return reviews.withColumn("has_review_comment", has_text(*comment_cols))


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the current versions in the customer history."""
    history_spec = CUSTOMER_HISTORY
    versions = open_shop(spark, data_dir).customer_versions()
    return versions.select(
        history_spec.key,
        history_spec.valid_from,
        history_spec.valid_to,
        history_spec.is_open().alias("is_current"),
    )


def countable_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant measure that can be summed to count payments."""
    return (
        open_shop(spark, data_dir)
        .silver(PAYMENTS, *PAYMENTS.key)
        .withColumn("payment_count", unit_measure())
    )


def _with_purchase_day_attributes(
    spark: SparkSession, data_dir: str, *attribute_names: str
) -> DataFrame:
    attributes = calendar_attributes(DAY)
    return purchase_days(spark, data_dir).withColumns(
        {name: attributes[name] for name in attribute_names}
    )

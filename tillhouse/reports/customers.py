"""Customer reports. A customer is identified by ``customer_unique_id`` and may have several accounts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import day_of, month_start
from tillhouse.functions.measures import WIDE_MONEY_TOTAL, item_total, money_sum, ratio
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import count_preceding_rows
from tillhouse.runtime import materialize, overwrite_parquet, scratch_folder
from tillhouse.sources.shop import ShopSource, open_shop
from tillhouse.tables import (
    ENGLISH_CATEGORY_COL,
    EXPORT_TIME,
    ITEMS,
    ORDERS,
    PURCHASED_AT_COL,
)

PERSON_ID = "customer_unique_id"
SCORE_LEVELS = 5

# 2^14 registers: at most 16 KB per sketch, and a standard error below 1%.
SKETCH_BITS = 14


def customer_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend including freight, and first and last purchase dates.

    Includes orders of any status that have items, across all of a customer's current accounts. Items that reference
    an unknown order or a deleted account are excluded. A repeat buyer has more than one order.
    """
    return _aggregate_buyers(open_shop(spark, data_dir)).withColumn(
        "is_repeat_buyer", F.col("orders") > 1
    )


def compute_rfm_metrics(
    shop: ShopSource, as_of_date: date = EXPORT_TIME.date()
) -> DataFrame:
    """Compute recency in days, order count and spend per customer, dropping rows where any of them is null."""
    recency = F.datediff(F.lit(as_of_date), "last_purchase_date").alias("recency_days")
    return (
        _aggregate_buyers(shop).select(PERSON_ID, recency, "orders", "spend").dropna()
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of_date: date = EXPORT_TIME.date()
) -> DataFrame:
    """Assign each buyer a quintile score from 1 (worst) to 5 (best) for recency, frequency and monetary value.

    Quintiles are based on the share of buyers ranked strictly lower, so ties get the same score. A score is one plus
    the number of quintile boundaries at or below the buyer's value, which avoids a global sort of the buyers.
    """
    buyers = materialize(
        compute_rfm_metrics(open_shop(spark, data_dir), as_of_date), "buyers"
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.col("spend"),
    }
    boundaries = _compute_quintile_boundaries(
        buyers.withColumns(metrics).select(*metrics)
    )
    scores = {
        name: sum(
            ((metric >= boundary).cast("int") for boundary in boundaries.get(name, [])),
            start=F.lit(1),
        )
        for name, metric in metrics.items()
    }
    return buyers.withColumns(scores)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Uses calendar months and includes orders without items. Every customer is active in their first month, so cohort
    size is the maximum active count. Orders are aggregated by customer and month before any window is applied.
    """
    shop = open_shop(spark, data_dir)
    orders = shop.silver(ORDERS, "customer_id", PURCHASED_AT_COL).dropna()
    active_months = (
        shop.with_customer(orders, PERSON_ID, "inner")
        .groupBy(PERSON_ID, month_start(PURCHASED_AT_COL).alias("month"))
        .count()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID)))
    )
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("count").alias("orders"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", ratio(F.col("active_customers"), F.col("cohort_size")))
    )


def build_monthly_buyer_sketches(shop: ShopSource) -> DataFrame:
    """Return the item count and a HyperLogLog sketch of buyers for each category and month."""
    orders = shop.with_customer(
        shop.silver(ORDERS, "order_id", "customer_id", PURCHASED_AT_COL).dropna(),
        PERSON_ID,
        "inner",
    )
    # Hash the ID because HLL sketches ignore '', which is a valid customer ID. This also keeps the joined rows small.
    orders = orders.select(
        "order_id",
        month_start(PURCHASED_AT_COL).alias("month"),
        F.xxhash64(PERSON_ID).alias("buyer"),
    )
    items = lookup(
        shop.silver(ITEMS, "order_id", "product_id"), orders, "order_id", "inner"
    )
    return (
        lookup(items, shop.product_categories(), "product_id")
        .groupBy(ENGLISH_CATEGORY_COL, "month")
        .agg(
            F.count("*").alias("items"),
            F.hll_sketch_agg("buyer", SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into monthly, yearly and all-time buyer estimates without rescanning the sales data."""
    with_period_starts = sketches.withColumns(
        {"year": F.trunc("month", "year"), "all": F.lit(None).cast("date")}
    )
    id_cols = [ENGLISH_CATEGORY_COL, "items", "buyers"]
    periods = with_period_starts.unpivot(
        id_cols, ["month", "year", "all"], "time_level", "period_start"
    )
    return periods.groupBy(ENGLISH_CATEGORY_COL, "time_level", "period_start").agg(
        F.sum("items").alias("items"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches to Parquet and use them to estimate distinct buyers per category and period.

    Distinct counts are not additive across months, but sketches are mergeable. A customer who buys in several months
    is counted once per year, and estimates are accurate to within a few percent. ``items`` is exact.
    """
    sketches = build_monthly_buyer_sketches(open_shop(spark, data_dir))
    return estimate_buyers_by_period(
        overwrite_parquet(
            sketches, sketch_dir or scratch_folder(spark, "buyer-sketches")
        )
    )


def _aggregate_buyers(shop: ShopSource) -> DataFrame:
    """Aggregate purchases per customer, pre-aggregating items by order to avoid a distinct count of orders."""
    items = shop.silver(ITEMS, "order_id", "price", "freight_value")
    order_totals = items.groupBy("order_id").agg(F.sum(item_total()).alias("billed"))
    orders = order_totals.join(
        shop.silver(ORDERS, "order_id", "customer_id", PURCHASED_AT_COL), "order_id"
    )
    return (
        shop.with_customer(orders, PERSON_ID, "inner")
        .groupBy(PERSON_ID)
        .agg(
            F.count("*").alias("orders"),
            money_sum("billed", WIDE_MONEY_TOTAL).alias("spend"),
            F.min(day_of(PURCHASED_AT_COL)).alias("first_purchase_date"),
            F.max(day_of(PURCHASED_AT_COL)).alias("last_purchase_date"),
        )
    )


def _compute_quintile_boundaries(metrics: DataFrame) -> dict[str, list[Decimal]]:
    """Return each column's smallest values with at least 20%, 40%, 60% and 80% of rows strictly below them.

    The boundaries are exact, computed from a distributed running count over the column's distinct values.
    """
    row_count = metrics.count()
    ranked = count_preceding_rows(
        metrics.unpivot([], metrics.columns, "name", "merit"), "merit", within=["name"]
    )
    boundaries = [
        F.min(
            F.when(F.col("ahead") * SCORE_LEVELS >= level * row_count, F.col("merit"))
        )
        for level in range(1, SCORE_LEVELS)
    ]
    return dict(
        ranked.groupBy("name").agg(F.array_compact(F.array(*boundaries))).collect()
    )

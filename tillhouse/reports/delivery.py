"""Reports on delivery times and how late deliveries relate to review scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import days_between, seconds_between
from tillhouse.functions.measures import ratio
from tillhouse.operators.joins import lookup
from tillhouse.sources.shop import ShopSource, open_shop
from tillhouse.tables import (
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    ITEMS,
    LOW_SCORE_THRESHOLD,
    ORDERS,
    PURCHASED_AT_COL,
    REVIEWS,
    SELLERS,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def delivery_outcome() -> Column:
    """Classify an order by comparing its actual and estimated delivery dates."""
    days_late = days_between(ESTIMATED_DELIVERY_COL, DELIVERED)
    return (
        F.when(F.col(DELIVERED).isNull(), "undelivered")
        .when(F.col(ESTIMATED_DELIVERY_COL).isNull(), "no_estimate")
        .when(days_late < 0, "early")
        .when(days_late == 0, "on_day")
        .otherwise("late")
    )


def delivery_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean score and share of low scores per delivery outcome.

    The outcomes are 'early', 'on_day' and 'late', or 'undelivered', 'no_estimate' and 'unknown_order' when the actual
    and estimated dates cannot be compared. A low score is 1 or 2. Each review is counted once.
    """
    shop = open_shop(spark, data_dir)
    score = F.col("review_score")
    orders = shop.silver(
        ORDERS, "order_id", DELIVERED, ESTIMATED_DELIVERY_COL
    ).withColumn("outcome", delivery_outcome())
    return (
        lookup(shop.silver(REVIEWS, "order_id", "review_score"), orders, "order_id")
        .groupBy(
            F.coalesce("outcome", F.lit("unknown_order")).alias("delivery_outcome")
        )
        .agg(
            F.count("*").alias("reviews"),
            F.avg(score).alias("mean_score"),
            F.avg((score <= LOW_SCORE_THRESHOLD).cast("int")).alias("low_share"),
        )
    )


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times in days and the late delivery rate per lane (seller state to customer state).

    A shipment is a distinct order and seller pair. Percentiles are exact: they are computed from a per-lane
    histogram of delivery days, which stays small regardless of shipment volume.
    """
    shop = open_shop(spark, data_dir)
    lane_cols = ("seller_state", "customer_state")
    orders = _get_delivered_orders(shop, ESTIMATED_DELIVERY_COL).select(
        "order_id",
        "customer_state",
        days_between(PURCHASED_AT_COL, DELIVERED).alias("days"),
        (days_between(ESTIMATED_DELIVERY_COL, DELIVERED) > 0).alias("is_late"),
    )
    shipments = lookup(
        shop.silver(ITEMS, "order_id", "seller_id").distinct(),
        orders,
        "order_id",
        "inner",
    )
    histogram = (
        lookup(
            shipments, shop.silver(SELLERS, "seller_id", "seller_state"), "seller_id"
        )
        .groupBy(*lane_cols, "days")
        .agg(
            F.count("*").alias("count"),
            F.count("is_late").alias("promised"),
            F.count_if("is_late").alias("late"),
        )
        .withColumn(
            "so_far",
            F.sum("count").over(Window.partitionBy(*lane_cols).orderBy("days")),
        )
        .withColumn("in_lane", F.sum("count").over(Window.partitionBy(*lane_cols)))
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_lane") * percent, F.col("days"))
        )

    return histogram.groupBy(*lane_cols).agg(
        F.sum("count").alias("shipments"),
        ratio(F.sum(F.col("count") * F.col("days")), F.sum("count")).alias("mean_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        ratio(F.sum("late"), F.sum("promised")).alias("late_share"),
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times in seconds per customer state, using bounded-size quantile sketches.

    Delivery time is measured from purchase to delivery; orders delivered before their purchase are excluded. Each
    estimate is a value observed in that state, and ``orders`` is exact.
    """
    percents = (50, 90, 99)
    delivery_seconds = seconds_between(PURCHASED_AT_COL, DELIVERED)
    quantiles = F.percentile_approx(
        delivery_seconds, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    estimates = [
        quantiles[index].alias(f"p{percent}_seconds")
        for index, percent in enumerate(percents)
    ]
    orders = _get_delivered_orders(open_shop(spark, data_dir))
    return orders.groupBy("customer_state").agg(
        F.count("*").alias("orders"), *estimates
    )


def _get_delivered_orders(shop: ShopSource, *extra_cols: str) -> DataFrame:
    orders = shop.silver(
        ORDERS, "order_id", "customer_id", PURCHASED_AT_COL, DELIVERED, *extra_cols
    )
    return shop.with_customer(
        orders.filter(F.col(DELIVERED) >= F.col(PURCHASED_AT_COL)), "customer_state"
    )

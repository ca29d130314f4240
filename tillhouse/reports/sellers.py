"""Seller performance reports: sales, on-time shipping and reviews."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import days_between, month_start
from tillhouse.functions.measures import money_sum, coalesce_zero, ratio
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import count_preceding_rows
from tillhouse.runtime import materialize
from tillhouse.sources.shop import ShopSource, open_shop
from tillhouse.tables import (
    CARRIER_DELIVERY_COL,
    ITEMS,
    ORDERS,
    PURCHASED_AT_COL,
    REVIEWS,
    SELLERS,
)


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's sales totals and the share of items delivered to the carrier after the shipping limit date.

    ``handed_items`` counts items with both a shipping limit and a carrier delivery date, and is the denominator of
    ``late_share``. Sellers missing from the sellers table are included with a null state.
    """
    shop = open_shop(spark, data_dir)
    items = shop.silver(ITEMS, "order_id", "seller_id", "shipping_limit_date", "price")
    days_late = days_between("shipping_limit_date", CARRIER_DELIVERY_COL)
    totals = (
        lookup(items, shop.silver(ORDERS, "order_id", CARRIER_DELIVERY_COL), "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("items"),
            F.count_distinct("order_id").alias("orders"),
            money_sum("price").alias("revenue"),
            F.count(days_late).alias("handed_items"),
            F.count_if(days_late > 0).alias("late_items"),
        )
        .withColumn("late_share", ratio(F.col("late_items"), F.col("handed_items")))
    )
    with_state = totals.join(
        shop.silver(SELLERS, "seller_id", "seller_state"), "seller_id", "left"
    )
    return with_state.select("seller_id", "seller_state", *totals.columns[1:])


def seller_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, revenue rank, previous month's revenue and review metrics per seller and month.

    A review counts once for each seller in its order, regardless of item count. Sellers with equal revenue share
    a rank. Ranks are computed over revenue ranges to avoid sorting a whole month in one task.
    """
    monthly_sales = materialize(
        _aggregate_monthly_seller_sales(open_shop(spark, data_dir)), "seller-months"
    )
    ranks = count_preceding_rows(
        monthly_sales, "revenue", descending=True, within=["purchase_month"]
    )

    seller_window = Window.partitionBy("seller_id").orderBy("purchase_month")
    sold_last_month = F.lag("purchase_month").over(seller_window) == F.add_months(
        "purchase_month", -1
    )
    return lookup(monthly_sales, ranks, ["purchase_month", "revenue"]).select(
        "seller_id",
        "purchase_month",
        "orders",
        "revenue",
        (F.col("ahead") + 1).alias("revenue_rank"),
        F.when(sold_last_month, F.lag("revenue").over(seller_window)).alias(
            "previous_revenue"
        ),
        "reviews",
        "mean_score",
    )


def _aggregate_monthly_seller_sales(shop: ShopSource) -> DataFrame:
    reviews = shop.silver(REVIEWS, "order_id", "review_score").groupBy("order_id")
    reviews = reviews.agg(
        F.count("*").alias("reviews"), F.sum("review_score").alias("points")
    )
    orders = (
        shop.silver(ORDERS, "order_id", PURCHASED_AT_COL)
        .dropna()
        .join(reviews, "order_id", "left")
    )
    items = shop.silver(ITEMS, "order_id", "seller_id", "price")
    shipments = items.groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("revenue")
    )
    return (
        lookup(shipments, orders, "order_id", "inner")
        .groupBy("seller_id", month_start(PURCHASED_AT_COL).alias("purchase_month"))
        .agg(
            F.count("*").alias("orders"),
            coalesce_zero(money_sum("revenue")).alias("revenue"),
            coalesce_zero(F.sum("reviews")).alias("reviews"),
            ratio(F.sum("points"), F.sum("reviews")).alias("mean_score"),
        )
    )

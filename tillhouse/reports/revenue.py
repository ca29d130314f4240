"""Revenue reports by category, product, period and region.

All items are included regardless of order status. Revenue is the sum of prices, excluding freight. The date range
defaults to the calendar that the shop's warehouse was built with.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import day_of
from tillhouse.functions.measures import MONEY_TOTAL, money_sum, ratio
from tillhouse.operators.days import (
    DAY,
    DateRange,
    WeightedInterval,
    sum_active_by_day,
    in_date_range,
)
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.runtime import materialize
from tillhouse.sources.shop import ShopSource, open_shop
from tillhouse.tables import ENGLISH_CATEGORY_COL, ITEMS, ORDERS, PURCHASED_AT_COL

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}

_SALES_MEASURES = ("items", "orders", "revenue", "freight")


def revenue_by_category(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> DataFrame:
    """Aggregate items, orders, revenue and freight by English category and purchase year.

    Untranslated categories form a null group, as do purchases whose date is null or outside the date range.
    """
    shop = open_shop(spark, data_dir)
    year = F.when(
        in_date_range(day_of(PURCHASED_AT_COL), date_range or shop.calendar()),
        F.year(PURCHASED_AT_COL),
    )
    orders = shop.silver(ORDERS, "order_id", PURCHASED_AT_COL).select(
        "order_id", year.alias("purchase_year")
    )
    order_sales = (
        _read_items_with_category(shop)
        .groupBy("order_id", ENGLISH_CATEGORY_COL)
        .agg(*_order_sales_aggregates())
    )
    return (
        lookup(order_sales, orders, "order_id")
        .groupBy(ENGLISH_CATEGORY_COL, "purchase_year")
        .agg(*_sales_rollup_aggregates())
    )


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, orders, revenue and freight by product sold, including those not in the products table."""
    shop = open_shop(spark, data_dir)
    order_sales = (
        _read_items(shop)
        .groupBy("product_id", "order_id")
        .agg(*_order_sales_aggregates())
    )
    product_sales = order_sales.groupBy("product_id").agg(*_sales_rollup_aggregates())
    enriched_sales = product_sales.join(shop.product_categories(), "product_id", "left")
    return enriched_sales.select("product_id", ENGLISH_CATEGORY_COL, *_SALES_MEASURES)


def top_products_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top N products in each category, with their share of the category's total revenue.

    Products are ranked by revenue, with ties broken by product ID. Those without an English category are ranked
    together in a null group.
    """
    shop = open_shop(spark, data_dir)
    products = (
        _aggregate_product_revenue(shop)
        .dropna()
        .join(shop.product_categories(), "product_id", "left")
    )
    # Wrap the category in a struct to make the join key null-safe.
    products = materialize(products, "product-revenue").withColumn(
        "group", F.struct(ENGLISH_CATEGORY_COL)
    )
    totals = products.groupBy("group").agg(F.sum("revenue").alias("total"))
    top_products = top_n_per_group(
        products, ["group"], [F.desc("revenue"), "product_id"], top_n
    ).join(totals, "group")
    share = ratio(F.col("revenue"), F.col("total")).alias("category_share")
    return top_products.select(
        ENGLISH_CATEGORY_COL, "position", "product_id", "items", "revenue", share
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products.

    Class A covers the first 80% of revenue, B the next 15% and C the rest; a product that crosses a threshold stays
    in the higher class. Thresholds are compared using exact decimal arithmetic.
    """
    revenue = F.col("revenue")
    products = (
        _aggregate_product_revenue(open_shop(spark, data_dir))
        .filter(revenue > 0)
        .drop("items")
    )
    measures = {"position": F.lit(1), "cumulative_revenue": revenue}
    ranked = with_running_totals(
        products, [revenue.desc(), "product_id"], measures, final_as="all_products"
    )
    cumulative = F.col("cumulative_revenue").cast(MONEY_TOTAL)
    total = F.col("all_products.cumulative_revenue").cast(MONEY_TOTAL)
    classes = [
        F.when((cumulative - revenue) * 100 < total * cutoff, name)
        for name, cutoff in ABC_PERCENTAGES.items()
    ]
    return ranked.select(
        "product_id",
        "revenue",
        "position",
        cumulative.alias("cumulative_revenue"),
        ratio(cumulative, total).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales into twelve grouping sets: month, year or all time, with and without category and customer state.

    An order has one month and one state, so order counts are additive across those dimensions, and only category
    needs both grouping sets at order grain. All other subtotals are derived from the small finest-grain aggregate.
    """
    shop = open_shop(spark, data_dir)
    year = "purchase_year"
    month = "purchase_month"
    state = "customer_state"
    orders = shop.with_customer(
        shop.silver(ORDERS, "order_id", "customer_id", PURCHASED_AT_COL), state
    )
    orders = orders.select(
        "order_id",
        F.year(PURCHASED_AT_COL).alias(year),
        F.month(PURCHASED_AT_COL).alias(month),
        state,
    )
    order_sales = (
        _read_items_with_category(shop)
        .withColumnRenamed(ENGLISH_CATEGORY_COL, "category")
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            (F.grouping("category") == 0).alias("by_category"),
            *_order_sales_aggregates()
        )
    )
    group_cols = ["by_category", "category", year, month, state]
    base_totals = (
        lookup(order_sales, orders, "order_id")
        .groupBy(*group_cols)
        .agg(*_sales_rollup_aggregates())
    )

    grouping_sets = [
        ["by_category", "category", *period_cols, *region_cols]
        for period_cols in ([year, month], [year], [])
        for region_cols in ([state], [])
    ]
    time_level = (
        F.when(F.grouping(month) == 0, "month")
        .when(F.grouping(year) == 0, "year")
        .otherwise("all")
    )
    totals = base_totals.groupingSets(grouping_sets, *group_cols).agg(
        time_level.alias("time_level"),
        (F.grouping(state) == 0).alias("by_state"),
        *_sales_rollup_aggregates()
    )
    return totals.select(
        "time_level",
        "by_category",
        "by_state",
        year,
        month,
        "category",
        state,
        *_SALES_MEASURES
    )


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> DataFrame:
    """Return each day's orders and revenue, rolling 7-day and year-to-date revenue, and rolling 28-day buyers.

    A buyer is active for 28 days from a purchase, or until their next purchase if sooner. A buyer's intervals never
    overlap, so summing them gives an exact distinct count without exploding to one row per buyer and active day.
    """
    shop = open_shop(spark, data_dir)
    day = F.col("day")
    date_range = date_range or shop.calendar()
    order_revenue = (
        shop.silver(ITEMS, "order_id", "price")
        .groupBy("order_id")
        .agg(F.sum("price").alias("revenue"))
    )
    orders = shop.silver(
        ORDERS, "order_id", "customer_id", PURCHASED_AT_COL
    ).withColumn("day", day_of(PURCHASED_AT_COL))
    sales = order_revenue.join(
        orders.filter(in_date_range(day, date_range)), "order_id"
    )
    daily_buyer_sales = (
        shop.with_customer(sales, "customer_unique_id")
        .groupBy("customer_unique_id", "day")
        .agg(F.count("*").alias("orders"), money_sum("revenue").alias("revenue"))
        .withColumn(
            "next_day",
            F.lead(day).over(Window.partitionBy("customer_unique_id").orderBy(day)),
        )
    )
    revenue = F.col("revenue")
    has_customer = F.col("customer_unique_id").isNotNull()
    revenue_intervals = {
        "revenue": WeightedInterval(day, F.date_add(day, 1), revenue),
        "revenue_7d": WeightedInterval(day, F.date_add(day, 7), revenue),
        "revenue_ytd": WeightedInterval(
            day, F.add_months(F.trunc(day, "year"), 12), revenue
        ),
    }
    intervals = {
        "orders": WeightedInterval(day, F.date_add(day, 1), F.col("orders")),
        **revenue_intervals,
        "buyers_28d": WeightedInterval(
            F.when(has_customer, day), F.least(F.date_add(day, 28), "next_day")
        ),
    }
    totals = sum_active_by_day(daily_buyer_sales, intervals, date_range)
    return totals.withColumns(
        {name: F.col(name).cast(MONEY_TOTAL) for name in revenue_intervals}
    ).select(DAY, *intervals)


def _read_items(shop: ShopSource) -> DataFrame:
    return shop.silver(ITEMS, "order_id", "product_id", "price", "freight_value")


def _read_items_with_category(shop: ShopSource) -> DataFrame:
    return lookup(_read_items(shop), shop.product_categories(), "product_id")


def _aggregate_product_revenue(shop: ShopSource) -> DataFrame:
    items = shop.silver(ITEMS, "product_id", "price")
    return items.groupBy("product_id").agg(
        F.count("*").alias("items"), money_sum("price").alias("revenue")
    )


def _order_sales_aggregates() -> list[Column]:
    """Return aggregates for a group within one order. Summing ``orders`` downstream gives a distinct order count."""
    return [
        F.count("*").alias("items"),
        F.lit(1).alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    ]


def _sales_rollup_aggregates() -> list[Column]:
    counts = [F.sum(name).alias(name) for name in ("items", "orders")]
    return [*counts, *(money_sum(name).alias(name) for name in ("revenue", "freight"))]

"""Product reports: market basket analysis and missing category translations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, coalesce_zero
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import lookup
from tillhouse.sources.shop import open_shop
from tillhouse.tables import (
    CATEGORY_COL,
    ENGLISH_CATEGORY_COL,
    ITEMS,
    PRODUCTS,
    TRANSLATIONS,
)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift (observed / expected count).

    Each product is counted once per order, and there is no limit on basket size. ``orders_a`` and ``orders_b`` are
    the total number of orders containing each product.
    """
    baskets = _baskets(spark, data_dir)
    pairs = baskets.repeated_pairs().toDF("product_a", "product_b", "orders_both")
    for suffix in "ab":
        order_counts = baskets.items.select("item", "baskets").toDF(
            f"product_{suffix}", f"orders_{suffix}"
        )
        pairs = lookup(pairs, order_counts, f"product_{suffix}")
    expected_count = F.col("orders_a") / baskets.count() * F.col("orders_b")
    return pairs.withColumn("lift", F.col("orders_both") / expected_count)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every product sold by its centrality in the co-purchase graph.

    The score is PageRank after ten iterations, with edges weighted by the number of orders containing both products.
    ``neighbours`` is the product's degree: the number of other products it shares an order with.
    """
    baskets = _baskets(spark, data_dir)
    return (
        baskets.neighbour_counts()
        .join(baskets.page_rank(), "item")
        .withColumnRenamed("item", "product_id")
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts and sales for categories with no English name, which other reports group under null.

    ``reason`` is 'not_listed' if the category is missing from the translation table, and 'null_translation' if its
    translation is null.
    """
    shop = open_shop(spark, data_dir)
    translations = shop.silver(TRANSLATIONS, *TRANSLATIONS.columns).withColumn(
        "reason", F.lit("null_translation")
    )
    products = lookup(
        shop.silver(PRODUCTS, "product_id", CATEGORY_COL).dropna(),
        translations,
        CATEGORY_COL,
    )
    items = shop.silver(ITEMS, "product_id", "price").groupBy("product_id")
    return (
        products.filter(F.col(ENGLISH_CATEGORY_COL).isNull())
        .join(
            items.agg(F.count("*").alias("items"), F.sum("price").alias("revenue")),
            "product_id",
            "left",
        )
        .groupBy(
            CATEGORY_COL, F.coalesce("reason", F.lit("not_listed")).alias("reason")
        )
        .agg(
            F.count("*").alias("products"),
            coalesce_zero(F.sum("items")).alias("items"),
            money_sum("revenue").alias("revenue"),
        )
    )


def _baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets(
        open_shop(spark, data_dir).silver(ITEMS, "order_id", "product_id"),
        "order_id",
        "product_id",
    )

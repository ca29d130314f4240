"""Recommend the products each customer is most likely to buy next."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.learning.features import TRAINING_END, in_training
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.reports.customers import PERSON_ID
from tillhouse.runtime import materialize, task_count
from tillhouse.sources.shop import open_shop
from tillhouse.tables import CATEGORY_COL, ITEMS, ORDERS, PRODUCTS, PURCHASED_AT_COL

# Number of purchased products at which a customer's own history and global popularity have equal weight.
PRIOR_PURCHASES = 10

# Ranks are generated in chunks of this size to keep arrays small, even if a customer bought the entire catalogue.
_RANKS_PER_ROW = 1024


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    count: int = 10,
) -> DataFrame:
    """Rank the top ``count`` unpurchased products for each customer, based on orders before ``training_end``."""
    shop = open_shop(spark, data_dir)
    orders = shop.silver(ORDERS, "order_id", "customer_id", PURCHASED_AT_COL).filter(
        in_training(training_end)
    )
    customer_orders = shop.with_customer(orders, PERSON_ID, "inner")
    order_items = lookup(
        shop.silver(ITEMS, "order_id", "product_id"),
        customer_orders,
        "order_id",
        "inner",
    )
    purchases = order_items.select(PERSON_ID, "product_id").distinct()
    return recommend(
        lookup(
            purchases, shop.silver(PRODUCTS, "product_id", CATEGORY_COL), "product_id"
        ),
        count,
    )


def recommend(
    purchases: DataFrame, count: int, prior: float = PRIOR_PURCHASES
) -> DataFrame:
    """Rank unpurchased products for each customer, given distinct (customer, product, category) rows.

    The model assumes a customer picks a category from their own history, smoothed towards the global distribution,
    and then a product by its share of that category's buyers. Each product is therefore scored in two groups (the
    ``shelf`` column): its category, weighted by the customer's purchases in it, and a global group, weighted by ``prior``.

    Candidate pruning avoids a cross join of customers and products. In any group, the best unpurchased products rank
    within the top ``count`` plus the number the customer has already bought from it. The score at that cutoff is a
    threshold (the ``bar`` column) that at least ``count`` unpurchased products reach, so candidates below a customer's
    highest threshold are filtered out before the shuffle. The resulting top N is still exact.
    """
    purchases = materialize(purchases, "purchases")
    group_purchases = purchases.select(
        PERSON_ID, "product_id", F.explode(_product_group_keys()).alias("shelf")
    )
    ranked_products = materialize(_rank_products_by_group(group_purchases), "stock")

    # A candidate found only in the global group has no affinity term or ranks below ``count`` others in its category.
    affinity = F.when(
        F.col("shelf.is_category"), F.col("owned") / F.col("whole_shelf.sold")
    ).otherwise(0)
    score = F.col("buyers") * (affinity + prior / max(purchases.count(), 1))

    purchase_counts = group_purchases.groupBy(PERSON_ID, "shelf").agg(
        F.count("*").alias("owned")
    )
    cutoffs = lookup(
        purchase_counts.withColumn("rank", F.col("owned") + count),
        ranked_products,
        ["shelf", "rank"],
    )
    threshold = F.max(score).over(Window.partitionBy(PERSON_ID)).alias("bar")
    candidate_ranks = _explode_ranks(
        cutoffs.select(
            PERSON_ID, "shelf", "owned", F.col("rank").alias("depth"), threshold
        )
    )
    candidates = (
        lookup(candidate_ranks, ranked_products, ["shelf", "rank"])
        .filter(F.coalesce(score >= F.col("bar"), F.lit(True)))
        .groupBy(PERSON_ID, "product_id")
        .agg(F.max(score).alias("score"))
        .dropna(subset="score")
        .join(purchases, [PERSON_ID, "product_id"], "left_anti")
    )
    top_products = top_n_per_group(
        candidates, [PERSON_ID], [F.desc("score"), "product_id"], count
    )
    return top_products.select(PERSON_ID, "position", "product_id")


def _product_group_keys() -> Column:
    """Return a product's category and global group keys. Using structs keeps joins null-safe for null categories."""
    category_key = F.struct(F.lit(True).alias("is_category"), F.col(CATEGORY_COL))
    global_key = F.struct(
        F.lit(False).alias("is_category"),
        F.lit(None).cast("string").alias(CATEGORY_COL),
    )
    return F.array(category_key, global_key)


def _rank_products_by_group(group_purchases: DataFrame) -> DataFrame:
    """Rank the products in each group by their ``buyers`` count, and add the group totals."""
    buyer_counts = group_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    totals = {"rank": F.lit(1), "sold": F.col("buyers")}
    return with_running_totals(
        buyer_counts,
        [F.desc("buyers"), "product_id"],
        totals,
        within=["shelf"],
        final_as="whole_shelf",
    )


def _explode_ranks(cutoffs: DataFrame) -> DataFrame:
    """Explode each row into one per ``rank`` from 1 to ``depth``, repartitioning to avoid skew from heavy buyers."""
    first_rank = F.col("first_rank")
    depth = F.col("depth")
    chunks = cutoffs.withColumn(
        "first_rank", F.explode(F.sequence(F.lit(1), depth, F.lit(_RANKS_PER_ROW)))
    )
    repartitioned = chunks.repartition(
        task_count(cutoffs.sparkSession), PERSON_ID, "shelf", "first_rank"
    )
    return repartitioned.withColumn(
        "rank",
        F.explode(
            F.sequence(first_rank, F.least(first_rank + _RANKS_PER_ROW - 1, depth))
        ),
    )

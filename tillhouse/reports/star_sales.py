"""Slice the sales fact by any attributes of its dimensions, as a BI tool on the star schema would."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum
from tillhouse.operators.days import DAY
from tillhouse.operators.joins import lookup
from tillhouse.plans.marts import load_built_models
from tillhouse.sources.builds import month_label
from tillhouse.sources.shop import open_shop
from tillhouse.tables import CUSTOMERS, ENGLISH_CATEGORY_COL, PRODUCTS, SELLERS

DEFAULT_ATTRIBUTES = ("year_number", "day_name", "order_status", "seller_state")

_DAY_ATTRIBUTES = (
    DAY,
    "day_of_month",
    "day_of_week",
    "day_name",
    "week_of_year",
    "month_number",
    "month_name",
    "quarter_number",
    "year_number",
    "is_weekend",
)


class _DimensionJoin(NamedTuple):
    """Join keys between the sales fact and a dimension, and the attributes that dimension provides."""

    fact_key: str
    dimension: str
    dimension_key: str
    attributes: Sequence[str]


_DIMENSION_JOINS = (
    _DimensionJoin("purchase_date_key", "dim_date", "date_key", _DAY_ATTRIBUTES),
    _DimensionJoin(
        "order_status_key", "dim_order_status", "order_status_key", ["order_status"]
    ),
    _DimensionJoin("seller_key", "dim_sellers", "seller_key", SELLERS.columns),
    _DimensionJoin(
        "product_key",
        "dim_products",
        "product_key",
        [*PRODUCTS.columns, ENGLISH_CATEGORY_COL],
    ),
    _DimensionJoin("customer_key", "dim_customers", "customer_key", CUSTOMERS.columns),
)


def sales_by_attributes(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = DEFAULT_ATTRIBUTES,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate item count, revenue and freight, grouped by the dimension attributes in ``by``.

    Only dimensions with a requested attribute are joined. Date attributes refer to the purchase date. Items with no
    matching dimension row get null attributes, so the totals always match the whole fact table, or the purchase
    ``months`` (yyyymm) if given. When reading from a warehouse, the other months' partitions are pruned.
    """
    if unknown_attributes := set(by).difference(
        *(dim_join.attributes for dim_join in _DIMENSION_JOINS)
    ):
        raise ValueError(
            f"No dimension of the sales fact has {', '.join(sorted(unknown_attributes))}."
        )

    models = load_built_models(open_shop(spark, data_dir))
    sales = models.shop.stored_model("fct_order_items", months)
    if sales is None:
        month_filter = (
            F.lit(True)
            if months is None
            else month_label(F.col("purchase_date_key")).isin(list(months))
        )
        sales = models["fct_order_items"].filter(month_filter)
    for dim_join in _DIMENSION_JOINS:
        if attribute_cols := [name for name in by if name in dim_join.attributes]:
            dim_df = models[dim_join.dimension]
            if "is_current" in dim_df.columns:
                dim_df = dim_df.filter(F.col("is_current"))
            join_key = F.col(dim_join.dimension_key).alias(dim_join.fact_key)
            sales = lookup(
                sales, dim_df.select(join_key, *attribute_cols), dim_join.fact_key
            )
    return sales.groupBy(*by).agg(
        F.sum("item_count").alias("items"),
        money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"),
    )

"""Streaming jobs for order items. Rows may arrive out of order and are never dropped as late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import day_of
from tillhouse.functions.measures import money_sum, coalesce_zero
from tillhouse.operators.cleaning import get_dedup_candidates
from tillhouse.operators.dedup import deduplicate_by_min, nulls_last_struct
from tillhouse.operators.joins import lookup, filter_to_batch_keys
from tillhouse.runtime import materialize, persisted
from tillhouse.sources.shop import ShopSource
from tillhouse.streaming.jobs import StreamJob
from tillhouse.streaming.merge_table import KeyedMergeTable, MergeTable
from tillhouse.tables import ENGLISH_CATEGORY_COL, ITEMS, ORDERS, PURCHASED_AT_COL

_DAY_AND_CATEGORY = ("purchase_date", ENGLISH_CATEGORY_COL)


class SilverItems(StreamJob):
    """Upsert silver items, replacing an existing row only if batch deduplication would prefer the incoming one."""

    input_schemas = (ITEMS.text_schema,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.items = MergeTable(spark, f"{root}/items", _deduplicate_items)

    def transform(self, *streams: DataFrame) -> DataFrame:
        (raw_items,) = streams
        return get_dedup_candidates(raw_items, ITEMS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.items.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.items.read()


class DailyRevenue(SilverItems):
    """Maintain item count, revenue and freight by purchase date and category, along with the underlying items.

    An item that replaces an existing one contributes only the delta, so totals never need a full recompute.
    The shop's orders and products are snapshotted when the job is created.
    """

    def __init__(self, spark: SparkSession, root: str, shop: ShopSource):
        super().__init__(spark, root)
        self.items = KeyedMergeTable(
            spark, f"{root}/items", _deduplicate_items, ITEMS.key
        )
        self.totals = MergeTable(spark, f"{root}/totals", _merge_daily_totals)
        purchase_dates = shop.silver(ORDERS, "order_id", PURCHASED_AT_COL).select(
            "order_id", day_of(PURCHASED_AT_COL).alias("purchase_date")
        )
        self._purchase_days = materialize(purchase_dates, "purchase-days")
        self._categories = materialize(shop.product_categories(), "categories")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(_deduplicate_items(batch_df)) as incoming_items:
            # Write totals first because they depend on the pre-batch items. A replay skips committed writes.
            self.totals.upsert(self._changes_to_totals(incoming_items), batch_id)
            self.items.upsert(incoming_items, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            *_DAY_AND_CATEGORY,
            "items",
            F.when(F.col("known_prices") > 0, F.col("revenue")).alias("revenue"),
            F.when(F.col("known_freights") > 0, F.col("freight")).alias("freight"),
        )

    def _changes_to_totals(self, incoming_items: DataFrame) -> DataFrame:
        values = nulls_last_struct(
            [name for name in ITEMS.columns if name not in ITEMS.key]
        )
        old_values = F.col("old")
        existing_items = self.items.read_matching(incoming_items).select(
            *ITEMS.key, values.alias("old")
        )
        upserts = incoming_items.join(existing_items, list(ITEMS.key), "left").filter(
            old_values.isNull() | (values < old_values)
        )
        upserts = lookup(
            upserts,
            filter_to_batch_keys(self._purchase_days, incoming_items, ["order_id"]),
            "order_id",
        )
        upserts = lookup(
            upserts,
            filter_to_batch_keys(self._categories, incoming_items, ["product_id"]),
            "product_id",
        )

        def amount_delta(name: str) -> Column:
            return coalesce_zero(name) - coalesce_zero(old_values[name])

        # Track non-null counts so that a total becomes null rather than zero when its last amount is retracted.
        def non_null_count_delta(name: str) -> Column:
            return F.col(name).isNotNull().cast("int") - old_values[
                name
            ].isNotNull().cast("int")

        return upserts.select(
            *_DAY_AND_CATEGORY,
            old_values.isNull().cast("int").alias("items"),
            non_null_count_delta("price").alias("known_prices"),
            non_null_count_delta("freight_value").alias("known_freights"),
            amount_delta("price").alias("revenue"),
            amount_delta("freight_value").alias("freight"),
        )


def _deduplicate_items(items: DataFrame) -> DataFrame:
    return deduplicate_by_min(items, ITEMS.key)


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    count_aggs = [
        F.sum(name).alias(name) for name in ("items", "known_prices", "known_freights")
    ]
    amount_aggs = [money_sum(name).alias(name) for name in ("revenue", "freight")]
    return totals.groupBy(*_DAY_AND_CATEGORY).agg(*count_aggs, *amount_aggs)

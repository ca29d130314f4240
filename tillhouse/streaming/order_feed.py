"""Streaming jobs for the order change feed, where events may be late, out of order or duplicated.

Changes are deduplicated using Spark's state store. The output tables hold aggregates that merge by sum, min
and max, so results do not depend on batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import day_of, epoch_seconds
from tillhouse.functions.measures import coalesce_zero
from tillhouse.functions.text import is_blank
from tillhouse.operators.cleaning import get_dedup_candidates, has_required_values
from tillhouse.operators.joins import lookup, filter_to_batch_keys
from tillhouse.operators.specs import INGESTION_TIMESTAMP, TIMESTAMP
from tillhouse.runtime import materialize, persisted
from tillhouse.sources.shop import ShopSource
from tillhouse.streaming.jobs import StreamJob, deduplicate_stream
from tillhouse.streaming.merge_table import MergeTable
from tillhouse.tables import CUSTOMERS, DELIVERED, ORDER_CHANGES_SCHEMA, ORDERS

# A change is late if it is ingested more than this long after its event time.
ALLOWED_LATENESS = "72 hours"

_ORDER_STATE_COLUMNS = ("order_status", DELIVERED)
_LOAD_COUNT_COLUMNS = (
    "received",
    "changes",
    "rejected",
    "unknown_customers",
    "unreadable_times",
    "late",
)


class OrderStatus(StreamJob):
    """Maintain the latest state of each order. A late change is counted but never overwrites a newer one."""

    input_schemas = (ORDER_CHANGES_SCHEMA,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.orders = MergeTable(spark, f"{root}/orders", _aggregate_latest_states)

    def transform(self, *streams: DataFrame) -> DataFrame:
        (raw_changes,) = streams
        changes = deduplicate_stream(
            _clean_changes(raw_changes, *_ORDER_STATE_COLUMNS), "change_id"
        )
        return changes.withColumns(
            {"changes": F.lit(1), "first_changed_at": F.col("changed_at")}
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.orders.read()


class OrderActivity(StreamJob):
    """Count changes by event date and status, excluding those beyond the allowed lateness.

    Loads must arrive in ingestion time order. Duplicates of a change belong to the same load, so a watermark on
    ingestion time lets Spark evict old state. Watermarking ``changed_at`` would be unsafe: a single change dated
    far in the future would make all others appear late.
    """

    input_schemas = (ORDER_CHANGES_SCHEMA,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.days = MergeTable(spark, f"{root}/days", _aggregate_daily_counts)

    def transform(self, *streams: DataFrame) -> DataFrame:
        (raw_changes,) = streams
        on_time_changes = _clean_changes(
            raw_changes.filter(~_is_late()), "order_status", INGESTION_TIMESTAMP
        )
        # Watermarks need a zone-aware timestamp after the Unix epoch. Epoch seconds bypass the session time zone.
        loaded_at = F.timestamp_seconds(
            F.greatest(epoch_seconds(INGESTION_TIMESTAMP), F.lit(1))
        ).alias("loaded_at")
        changes = on_time_changes.select(
            "change_id", "changed_at", "order_status", loaded_at
        )
        return deduplicate_stream(
            changes.withWatermark("loaded_at", ALLOWED_LATENESS),
            "change_id",
            "loaded_at",
        ).select(
            day_of("changed_at").cast("timestamp_ntz").alias("window_start"),
            "order_status",
            F.lit(1).alias("changes"),
            F.col("changed_at").alias("last_changed_at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class FeedMonitor(StreamJob):
    """Count received rows, distinct changes and changes failing each data quality check, per load.

    The checks cover missing IDs, unknown customers, unparseable timestamps and late arrival; a change may fail
    several. The shop's customers are snapshotted when the job is created.
    """

    input_schemas = (ORDER_CHANGES_SCHEMA,)

    def __init__(self, spark: SparkSession, root: str, shop: ShopSource):
        super().__init__(spark, root)
        self.loads = MergeTable(spark, f"{root}/loads", _aggregate_load_counts)
        self._customers = materialize(
            shop.silver(CUSTOMERS, "customer_id"), "customers"
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        (raw_changes,) = streams
        changes = raw_changes.select(
            "change_id",
            INGESTION_TIMESTAMP,
            F.trim("customer_id").alias("customer_id"),
            (~has_required_values(ORDERS)).cast("int").alias("rejected"),
            _has_unparseable_timestamp().cast("int").alias("unreadable_times"),
            _is_late().cast("int").alias("late"),
        )
        distinct_changes = (
            deduplicate_stream(changes, "change_id")
            .drop("change_id")
            .withColumn("changes", F.lit(1))
        )
        received_rows = raw_changes.select(
            INGESTION_TIMESTAMP, F.lit(1).alias("received")
        )
        return distinct_changes.unionByName(received_rows, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by customer to avoid skew on the join key.
        count_aggs = [
            F.sum(name).alias(name)
            for name in _LOAD_COUNT_COLUMNS
            if name in batch_df.columns
        ]
        with persisted(
            batch_df.groupBy(INGESTION_TIMESTAMP, "customer_id").agg(*count_aggs)
        ) as customer_counts:
            # Materialize the cache so Spark knows the batch size and can avoid shuffling the customers table.
            customer_counts.count()
            known_customers = filter_to_batch_keys(
                self._customers, customer_counts, ["customer_id"]
            ).withColumn("is_known", F.lit(True))
            is_unknown = F.col("customer_id").isNotNull() & F.col("is_known").isNull()
            joined_df = lookup(customer_counts, known_customers, "customer_id")
            counts = joined_df.withColumn(
                "unknown_customers", F.when(is_unknown, F.col("changes"))
            )
            self.loads.upsert(
                counts.select(INGESTION_TIMESTAMP, *_LOAD_COUNT_COLUMNS), batch_id
            )

    def result(self) -> DataFrame:
        return self.loads.read()


def _clean_changes(raw_changes: DataFrame, *columns: str) -> DataFrame:
    """Drop changes missing an order or customer ID, and convert only the requested columns."""
    changes = raw_changes.select(
        "change_id", "changed_at", "order_id", "customer_id", *columns
    )
    return get_dedup_candidates(changes, ORDERS).drop("customer_id")


def _is_late() -> Column:
    return F.col(INGESTION_TIMESTAMP) > F.col("changed_at") + F.expr(
        f"INTERVAL {ALLOWED_LATENESS}"
    )


def _has_unparseable_timestamp() -> Column:
    timestamp_fields = [field for field in ORDERS.fields if field.kind is TIMESTAMP]
    return F.greatest(
        *(
            field.cleaned().isNull() & ~is_blank(F.col(field.name))
            for field in timestamp_fields
        )
    )


def _aggregate_latest_states(states: DataFrame) -> DataFrame:
    latest_state = F.max(F.struct("changed_at", "change_id", *_ORDER_STATE_COLUMNS))
    return states.groupBy("order_id").agg(
        *(
            latest_state[name].alias(name)
            for name in (*_ORDER_STATE_COLUMNS, "change_id", "changed_at")
        ),
        F.sum("changes").alias("changes"),
        F.min("first_changed_at").alias("first_changed_at"),
    )


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "order_status").agg(
        F.sum("changes").alias("changes"),
        F.max("last_changed_at").alias("last_changed_at"),
    )


def _aggregate_load_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(INGESTION_TIMESTAMP).agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in _LOAD_COUNT_COLUMNS)
    )

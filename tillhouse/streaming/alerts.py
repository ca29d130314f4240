"""Emit an alert for each low-score review of a late delivery, regardless of which event arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import SECONDS_PER_HOUR, days_between, epoch_seconds
from tillhouse.operators.cleaning import get_dedup_candidates
from tillhouse.runtime import persisted
from tillhouse.streaming.jobs import StreamJob
from tillhouse.streaming.merge_table import KeyedMergeTable, MergeTable
from tillhouse.tables import (
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    LOW_SCORE_THRESHOLD,
    ORDERS,
    REVIEWS,
)

# A review is attributed to a delivery if it is answered within this interval after the delivery.
REVIEW_WINDOW_SECONDS = 720 * SECONDS_PER_HOUR

_REVIEW_COLUMNS = ("review_id", "order_id", "review_score")


class LateDeliveryAlerts(StreamJob):
    """Join the raw order and review streams, and append each distinct alert once.

    Either side may be arbitrarily late, so no watermark could bound the state of a stream-stream join, and such a
    join cannot split a skewed order key. Instead, late deliveries and low-score reviews, a small fraction of both
    feeds, are stored in the ``evidence`` table, and each batch is joined to the stored events for its orders.
    """

    input_schemas = (ORDERS.text_schema, REVIEWS.text_schema)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.evidence = KeyedMergeTable(
            spark, f"{root}/evidence", lambda df: df.distinct(), ["order_id"]
        )
        self.alerts = MergeTable(spark, f"{root}/alerts")

    def transform(self, *streams: DataFrame) -> DataFrame:
        raw_orders, raw_reviews = streams
        return _get_late_deliveries(raw_orders).unionByName(
            _get_low_score_reviews(raw_reviews), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df.distinct()) as incoming_events:
            # Write alerts first because they depend on the pre-batch evidence table. A replay skips committed writes.
            self.alerts.upsert(
                _find_new_alerts(
                    self.evidence.read_matching(incoming_events), incoming_events
                ),
                batch_id,
            )
            self.evidence.upsert(incoming_events, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _get_late_deliveries(raw_orders: DataFrame) -> DataFrame:
    orders = get_dedup_candidates(
        raw_orders.select("order_id", "customer_id", DELIVERED, ESTIMATED_DELIVERY_COL),
        ORDERS,
    )
    days_late = days_between(ESTIMATED_DELIVERY_COL, DELIVERED).alias("days_late")
    return orders.select(
        "order_id", days_late, epoch_seconds(DELIVERED).alias("at")
    ).filter(F.col("days_late") > 0)


def _get_low_score_reviews(raw_reviews: DataFrame) -> DataFrame:
    reviews = get_dedup_candidates(
        raw_reviews.select(*_REVIEW_COLUMNS, "review_answer_timestamp"), REVIEWS
    )
    answered_reviews = reviews.select(
        *_REVIEW_COLUMNS, epoch_seconds("review_answer_timestamp").alias("at")
    ).dropna(subset="at")
    return answered_reviews.filter(F.col("review_score") <= LOW_SCORE_THRESHOLD)


def _find_new_alerts(
    existing_events: DataFrame, incoming_events: DataFrame
) -> DataFrame:
    """Return alerts for the combined events, excluding those the existing events alone already triggered."""
    events = existing_events.withColumn("is_new", F.lit(False)).unionByName(
        incoming_events.withColumn("is_new", F.lit(True))
    )
    events = events.withColumn("period", F.floor(F.col("at") / REVIEW_WINDOW_SECONDS))
    # Review windows of deliveries in the same period overlap, so they can be merged into one interval. A review
    # can only match deliveries from its own period or the previous one.
    deliveries = (
        events.dropna(subset="days_late")
        .groupBy(
            "order_id", "days_late", "period", F.col("is_new").alias("is_new_delivery")
        )
        .agg(
            F.min("at").alias("since"),
            (F.max("at") + REVIEW_WINDOW_SECONDS).alias("until"),
        )
        .withColumn("period", F.explode(F.array("period", F.col("period") + 1)))
    )
    reviews = events.dropna(subset="review_id").drop("days_late")
    return (
        reviews.join(deliveries, ["order_id", "period"])
        .filter(F.col("at").between(F.col("since"), F.col("until")))
        .groupBy(*_REVIEW_COLUMNS, "days_late")
        .agg(F.every(F.col("is_new") | F.col("is_new_delivery")).alias("is_new"))
        .filter(F.col("is_new"))
        .drop("is_new")
    )

"""Reports at order grain.

Items, payments and reviews are each aggregated by order before joining to avoid join fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    SECONDS_PER_HOUR,
    day_of,
    days_between,
    seconds_between,
)
from tillhouse.functions.measures import WIDE_MONEY_TOTAL, item_total, money_sum
from tillhouse.operators.cleaning import get_dedup_candidates
from tillhouse.operators.days import DateRange, WeightedInterval, sum_active_by_day
from tillhouse.operators.ranking import with_previous_row
from tillhouse.sources.shop import Export, open_shop
from tillhouse.tables import (
    ABANDONED_STATUSES,
    APPROVED_AT_COL,
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    CARRIER_DELIVERY_COL,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT_COL,
    REVIEWS,
)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its item, payment and review aggregates and its delivery delay.

    An order without items, payments or reviews has zero counts and null amounts. ``days_late`` is in calendar days
    and negative for an early delivery. Rows that reference unknown orders are excluded.
    """
    shop = open_shop(spark, data_dir)
    items = shop.silver(
        ITEMS, "order_id", "seller_id", "price", "freight_value"
    ).groupBy("order_id")
    payments = shop.silver(PAYMENTS, "order_id", "payment_value").groupBy("order_id")
    reviews = shop.silver(REVIEWS, "order_id", "review_score").groupBy("order_id")
    item_totals = items.agg(
        F.count("*").alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        money_sum(item_total(), WIDE_MONEY_TOTAL).alias("item_value"),
    )
    payment_totals = payments.agg(
        F.count("*").alias("payments"), money_sum("payment_value").alias("paid_value")
    )
    review_totals = reviews.agg(
        F.count("*").alias("reviews"), F.avg("review_score").alias("mean_score")
    )
    return (
        shop.silver(ORDERS, *ORDERS.columns)
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(review_totals, "order_id", "left")
        .fillna(0, ["items", "sellers", "payments", "reviews"])
        .select(
            "order_id",
            "customer_id",
            "order_status",
            day_of(PURCHASED_AT_COL).alias("purchase_date"),
            "items",
            "sellers",
            "item_value",
            "payments",
            "paid_value",
            "reviews",
            "mean_score",
            days_between(ESTIMATED_DELIVERY_COL, DELIVERED).alias("days_late"),
        )
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not exactly match their item prices plus freight, with the mismatch reason.

    ``finding`` is the first match among 'no_items', 'no_payments', 'unknown_amount', 'overpaid' and 'underpaid'.
    """
    shop = open_shop(spark, data_dir)

    def sum_by_order(df: DataFrame, amount: Column, name: str) -> DataFrame:
        return df.groupBy("order_id").agg(
            money_sum(amount, WIDE_MONEY_TOTAL).alias(name),
            F.every(amount.isNotNull()).alias(f"all_{name}_known"),
        )

    billed = sum_by_order(
        shop.silver(ITEMS, "order_id", "price", "freight_value"), item_total(), "billed"
    )
    paid = sum_by_order(
        shop.silver(PAYMENTS, "order_id", "payment_value"),
        F.col("payment_value"),
        "paid",
    )
    difference = (F.col("paid") - F.col("billed")).cast(WIDE_MONEY_TOTAL)
    finding = (
        F.when(F.col("all_billed_known").isNull(), "no_items")
        .when(F.col("all_paid_known").isNull(), "no_payments")
        .when(~F.col("all_billed_known") | ~F.col("all_paid_known"), "unknown_amount")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    mismatches = billed.join(paid, "order_id", "full").filter(finding.isNotNull())
    return mismatches.select(
        "order_id",
        "billed",
        "paid",
        difference.alias("difference"),
        finding.alias("finding"),
    )


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order timestamp that is out of sequence, or missing when the order's status requires it.

    The expected sequence is purchase, approval, carrier handover and delivery. Unparseable timestamps count as
    missing. For an out-of-sequence timestamp, ``gap_seconds`` is how much earlier it is than the previous step.
    """
    status = F.col("order_status")
    has_shipped = status.isin("shipped", "delivered")

    def build_rule(name: str, is_violated: Column, gap: Column) -> Column:
        return F.when(
            is_violated,
            F.struct(F.lit(name).alias("rule"), status, gap.alias("gap_seconds")),
        )

    def check_not_null(name: str, timestamp_col: str, is_required: Column) -> Column:
        return build_rule(
            name, is_required & F.col(timestamp_col).isNull(), F.lit(None)
        )

    def check_sequence(name: str, timestamp_col: str, prev_col: str) -> Column:
        return build_rule(
            name,
            F.col(timestamp_col) < F.col(prev_col),
            seconds_between(timestamp_col, prev_col),
        )

    rules = F.array(
        check_not_null("missing_purchase", PURCHASED_AT_COL, F.lit(True)),
        check_not_null("missing_approved", APPROVED_AT_COL, has_shipped),
        check_not_null("missing_carrier", CARRIER_DELIVERY_COL, has_shipped),
        check_not_null("missing_delivered", DELIVERED, status == "delivered"),
        check_sequence("approved_before_purchase", APPROVED_AT_COL, PURCHASED_AT_COL),
        check_sequence(
            "carrier_before_approved", CARRIER_DELIVERY_COL, APPROVED_AT_COL
        ),
        check_sequence("delivered_before_carrier", DELIVERED, CARRIER_DELIVERY_COL),
    )
    timestamp_cols = (
        PURCHASED_AT_COL,
        APPROVED_AT_COL,
        CARRIER_DELIVERY_COL,
        DELIVERED,
    )
    orders = open_shop(spark, data_dir).silver(
        ORDERS, "order_id", "order_status", *timestamp_cols
    )
    return orders.select("order_id", F.inline(rules)).filter(F.col("rule").isNotNull())


def open_order_backlog(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> DataFrame:
    """Count open, in-transit and overdue orders at the end of each day.

    An order is open from its purchase date through the day before delivery, or indefinitely if undelivered. Canceled
    and unavailable orders are excluded. Returns one row per day in ``date_range`` (default: the shop's calendar).
    """
    shop = open_shop(spark, data_dir)
    orders = shop.silver(
        ORDERS,
        "order_status",
        PURCHASED_AT_COL,
        CARRIER_DELIVERY_COL,
        DELIVERED,
        ESTIMATED_DELIVERY_COL,
    )
    is_abandoned = F.col("order_status").isin(*ABANDONED_STATUSES).eqNullSafe(True)
    purchase_date = day_of(PURCHASED_AT_COL)
    delivery_date = day_of(DELIVERED)

    def build_interval(start_date: Column) -> WeightedInterval:
        return WeightedInterval(
            F.when(start_date.isNotNull(), F.greatest(purchase_date, start_date)),
            delivery_date,
        )

    intervals = {
        "open_orders": build_interval(purchase_date),
        "in_transit": build_interval(day_of(CARRIER_DELIVERY_COL)),
        "overdue": build_interval(F.date_add(day_of(ESTIMATED_DELIVERY_COL), 1)),
    }
    return sum_active_by_day(
        orders.filter(purchase_date.isNotNull() & ~is_abandoned),
        intervals,
        date_range or shop.calendar(),
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions in the change feed, with their mean and maximum duration in hours.

    Change events are deduplicated, and those with a null or unchanged status are skipped. Duration is measured from
    when the order entered ``from_status``. An order may make the same transition more than once.
    """
    feed = Export(spark, data_dir).order_changes()
    changes = get_dedup_candidates(
        feed.select(
            "order_id", "customer_id", "order_status", "changed_at", "change_id"
        ),
        ORDERS,
    )

    def with_previous_event(df: DataFrame) -> DataFrame:
        return with_previous_row(
            df, within=["order_id"], order=["changed_at", "change_id"]
        )

    events = with_previous_event(
        changes.drop("customer_id").dropna(subset="order_status").distinct()
    )
    status_changes = events.filter(
        ~F.col("order_status").eqNullSafe(F.col("previous.order_status"))
    ).drop("previous")
    hours = seconds_between("previous.changed_at", "changed_at") / SECONDS_PER_HOUR
    return (
        with_previous_event(status_changes)
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.order_status").alias("from_status"),
            F.col("order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
        )
    )

"""Predict an order's delivery time from features available at purchase."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import SECONDS_PER_DAY, seconds_between
from tillhouse.functions.measures import clamp, coalesce_zero
from tillhouse.learning.features import TRAINING_END, in_training, with_features
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize
from tillhouse.sources.shop import ShopSource, open_shop
from tillhouse.tables import (
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    ITEMS,
    ORDERS,
    PURCHASED_AT_COL,
    SELLERS,
)

# Actual or estimated delivery times above this limit come from placeholder dates.
MAX_DELIVERY_DAYS = 365

# L2 strength: each state or month coefficient is shrunk as if this many extra orders had shown no effect.
RIDGE_ORDERS = 5

NUMERIC_FEATURES = (
    "log_promised_days",
    "no_promise",
    "log_freight",
    "ships_within_state",
)
CATEGORICAL_FEATURES = ("customer_state", "seller_state", "purchase_month")


def delivery_time_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return actual and predicted delivery days for delivered orders purchased on or after ``training_end``.

    A ridge regression is fitted to the log delivery days of earlier orders, in a single pass using the normal
    equations. The log transform keeps a few very slow deliveries from inflating typical predictions.
    """
    examples = materialize(
        _build_examples(open_shop(spark, data_dir), training_end), "delivery-examples"
    )
    train_df = examples.filter(F.col("in_training")).withColumn(
        "label", F.log1p("actual_days")
    )
    test_df = examples.filter(~F.col("in_training"))

    order_count, min_label, max_label = train_df.select(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label != max_label:
        estimator = LinearRegression(
            solver="normal", regParam=RIDGE_ORDERS / order_count, standardization=False
        )
        model = estimator.fit(
            with_features(train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        )
        predictions = model.transform(
            with_features(test_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        )
    else:
        # If the label is constant, predict it. With no training data, fall back to the estimated delivery time.
        predictions = test_df.withColumn(
            "prediction", F.coalesce(F.lit(min_label), "log_promised_days")
        )
    predicted_days = clamp(F.expm1("prediction"), 0, MAX_DELIVERY_DAYS)
    return predictions.select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )


def _build_examples(shop: ShopSource, training_end: datetime) -> DataFrame:
    """Return the delivery days and purchase-time features of each order with a plausible delivery time."""
    actual_days = seconds_between(PURCHASED_AT_COL, DELIVERED) / SECONDS_PER_DAY
    promised_days = (
        seconds_between(PURCHASED_AT_COL, ESTIMATED_DELIVERY_COL) / SECONDS_PER_DAY
    )
    log_promised_days = F.when(
        promised_days.between(0, MAX_DELIVERY_DAYS), F.log1p(promised_days)
    )

    items = shop.silver(
        ITEMS, "order_id", "order_item_id", "seller_id", "freight_value"
    )
    shipping_features = (
        lookup(items, shop.silver(SELLERS, "seller_id", "seller_state"), "seller_id")
        .groupBy("order_id")
        .agg(
            F.min_by("seller_state", F.struct("order_item_id", "seller_state")).alias(
                "seller_state"
            ),
            F.avg("freight_value").alias("freight"),
        )
    )
    orders = shop.silver(
        ORDERS,
        "order_id",
        "customer_id",
        PURCHASED_AT_COL,
        DELIVERED,
        ESTIMATED_DELIVERY_COL,
    )
    orders = orders.filter(actual_days.between(0, MAX_DELIVERY_DAYS)).join(
        shipping_features, "order_id", "left"
    )
    return shop.with_customer(orders, "customer_state").select(
        "order_id",
        actual_days.alias("actual_days"),
        in_training(training_end).alias("in_training"),
        coalesce_zero(log_promised_days).alias("log_promised_days"),
        log_promised_days.isNull().alias("no_promise"),
        F.log1p(coalesce_zero("freight")).alias("log_freight"),
        (F.col("seller_state") == F.col("customer_state"))
        .eqNullSafe(True)
        .alias("ships_within_state"),
        "customer_state",
        "seller_state",
        F.month(PURCHASED_AT_COL).cast("string").alias("purchase_month"),
    )

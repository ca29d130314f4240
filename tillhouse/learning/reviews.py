"""Predict low review scores from an order's delivery outcome."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import days_between
from tillhouse.functions.measures import clamp, coalesce_zero
from tillhouse.learning.features import TRAINING_END, in_training, with_features
from tillhouse.operators.joins import lookup
from tillhouse.reports.delivery import delivery_outcome
from tillhouse.runtime import materialize, scratch_folder
from tillhouse.sources.shop import ShopSource, open_shop
from tillhouse.tables import (
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    LOW_SCORE_THRESHOLD,
    ORDERS,
    PURCHASED_AT_COL,
    REVIEWS,
)

# Cap on days early or late. Larger values add no signal, and placeholder dates would dominate the fit.
DELAY_CAP_DAYS = 30

# Precision of the Gaussian prior on each coefficient, which prevents overfitting on rare statuses.
PRIOR_PRECISION = 0.5

NUMERIC_FEATURES = ("lateness", "earliness")
CATEGORICAL_FEATURES = ("outcome", "progress")


def low_review_classifier(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a score of 1 or 2 for reviews of orders purchased on or after ``training_end``.

    A logistic regression is trained on the status and delivery delay of earlier orders, and saved to the new directory
    ``model_dir``. Reviews with identical features and label are first aggregated into one weighted row, so each
    optimizer iteration reads only a few hundred rows regardless of the number of reviews.
    """
    examples = materialize(
        _build_examples(open_shop(spark, data_dir), training_end), "review-examples"
    )
    train_df = examples.filter(F.col("in_training")).groupBy(
        "is_low", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )
    train_df = materialize(
        train_df.agg(F.count("*").alias("reviews")), "review-training"
    )
    test_df = examples.filter(~F.col("in_training"))

    low_reviews = F.when(F.col("is_low"), F.col("reviews"))
    review_count, low_count = train_df.select(
        coalesce_zero(F.sum("reviews")), coalesce_zero(F.sum(low_reviews))
    ).first()
    if 0 < low_count < review_count:
        model = _fit_and_save(
            train_df, review_count, model_dir or scratch_folder(spark, "review-model")
        )
        test_df = model.transform(
            with_features(test_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # With fewer than two classes there is nothing to fit, so fall back to the smoothed base rate.
        probability = F.lit((low_count + 0.5) / (review_count + 1))
    return test_df.select(
        "review_id", "order_id", "is_low", probability.alias("low_probability")
    )


def _fit_and_save(
    train_df: DataFrame, review_count: int, model_dir: str
) -> LogisticRegressionModel:
    """Fit and save the model. Return a reloaded copy, which holds no reference to the training data."""
    estimator = LogisticRegression(
        weightCol="reviews",
        regParam=PRIOR_PRECISION / review_count,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    labelled = train_df.withColumn("label", F.col("is_low").cast("int"))
    estimator.fit(with_features(labelled, NUMERIC_FEATURES, CATEGORICAL_FEATURES)).save(
        model_dir
    )
    return LogisticRegressionModel.load(model_dir)


def _build_examples(shop: ShopSource, training_end: datetime) -> DataFrame:
    """Return the label and order-level features for each review whose order has a purchase timestamp."""

    def clamped_log(days: Column) -> Column:
        return F.log1p(clamp(days, 0, DELAY_CAP_DAYS))

    days_late = coalesce_zero(days_between(ESTIMATED_DELIVERY_COL, DELIVERED))
    orders = shop.silver(
        ORDERS,
        "order_id",
        "order_status",
        PURCHASED_AT_COL,
        DELIVERED,
        ESTIMATED_DELIVERY_COL,
    ).dropna(subset=PURCHASED_AT_COL)
    return lookup(
        shop.silver(REVIEWS, "review_id", "order_id", "review_score"),
        orders,
        "order_id",
        "inner",
    ).select(
        "review_id",
        "order_id",
        (F.col("review_score") <= LOW_SCORE_THRESHOLD).alias("is_low"),
        in_training(training_end).alias("in_training"),
        clamped_log(days_late).alias("lateness"),
        clamped_log(-days_late).alias("earliness"),
        delivery_outcome().alias("outcome"),
        F.concat_ws(
            "/", "order_status", F.col(DELIVERED).isNotNull().cast("string")
        ).alias("progress"),
    )

"""Shared helpers for supervised models: the time-based train/test split and feature vector assembly."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import time_literal
from tillhouse.tables import PURCHASED_AT_COL

TRAINING_END = datetime(2021, 7, 1)
NUM_HASH_BUCKETS = 512


def in_training(training_end: datetime) -> Column:
    """Return true for orders purchased before ``training_end``. Later orders are held out for evaluation."""
    return F.col(PURCHASED_AT_COL) < time_literal(training_end)


def with_features(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Add a ``features`` vector. Categorical columns are hashed to avoid collecting or capping a vocabulary."""
    hashed = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="_hashed",
        numFeatures=NUM_HASH_BUCKETS,
    ).transform(df)
    return (
        VectorAssembler(inputCols=[*numeric_cols, "_hashed"], outputCol="features")
        .transform(hashed)
        .drop("_hashed")
    )

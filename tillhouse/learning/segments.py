"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.runtime import materialize
from tillhouse.sources.shop import open_shop

MEASURES = ("recency_days", "orders", "spend")


def customer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer to one of ``num_segments`` k-means clusters, numbered by ascending spend.

    Measures are log-transformed and standardized, so that neither their scales nor a few outliers
    dominate the clustering.
    """
    rfm_metrics = materialize(compute_rfm_metrics(open_shop(spark, data_dir)), "buyers")
    if rfm_metrics.isEmpty():
        return rfm_metrics.withColumn("segment", F.lit(0))

    features_df = _with_standardized_logs(rfm_metrics)
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3, solver="row").fit(
        features_df
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][MEASURES.index("spend")],
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_metrics.columns, segment.cast("int").alias("segment")
    )


def _with_standardized_logs(rfm_metrics: DataFrame) -> DataFrame:
    """Add a ``features`` vector of standardized log measures. Measures with zero variance are set to zero."""
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]
    stats = rfm_metrics.select(
        *(F.struct(F.avg(log_col), F.stddev_pop(log_col)) for log_col in log_cols)
    ).first()
    z_scores = [
        (log_col - mean) / stddev if stddev else F.lit(0.0)
        for log_col, (mean, stddev) in zip(log_cols, stats, strict=True)
    ]
    return rfm_metrics.withColumn("features", array_to_vector(F.array(*z_scores)))

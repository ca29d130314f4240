"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count grows
logarithmically with path length, and no iteration adds edges. Each step is a per-node minimum and a lookup join,
so a high-degree node's neighbours are never collected in one task. Edges always point from ``high`` to ``low``.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.runtime import overwrite_parquet, scratch_folder


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum node in its component.

    Roots themselves get no row. Every iteration is checkpointed to Parquet, so losing an executor recomputes only
    the current one. Checkpoints alternate between two scratch directories, so at most two exist at a time.
    """
    checkpoint_dirs = cycle(
        [scratch_folder(edges_df.sparkSession, "links") for _ in range(2)]
    )
    oriented_df = overwrite_parquet(_orient_edges(edges_df), next(checkpoint_dirs))
    while not _has_converged(oriented_df):
        oriented_df = overwrite_parquet(
            _small_star(_large_star(oriented_df)), next(checkpoint_dirs)
        )
    return oriented_df.toDF("node", "root")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    df = edges_df.dropna().select(
        F.greatest(*edges_df.columns).alias("high"),
        F.least(*edges_df.columns).alias("low"),
    )
    return df.filter(F.col("high") != F.col("low")).distinct()


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup(edges_df, min_neighbours_df, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined_df = lookup(edges_df, _get_min_neighbours(edges_df), "high")
    return joined_df.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """True if every node with a smaller neighbour has degree 1."""
    ends_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    nodes_df = ends_df.groupBy("node").agg(
        F.bool_or(F.col("end") == "high").alias("is_leaf"), F.count("*").alias("links")
    )
    return nodes_df.filter(F.col("is_leaf") & (F.col("links") > 1)).isEmpty()

"""Many-to-one joins that tolerate skewed join keys.

Parent tables never get a broadcast hint, because they all grow with the business. Spark broadcasts a parent if it
is small enough. Otherwise it shuffles both sides, and adaptive query execution (AQE) splits each skewed partition
and replicates the matching parent partition, which amounts to salting only where it is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.names import quoted
from tillhouse.operators.identifiers import pack_ids, unpack_ids
from tillhouse.runtime import materialize

# Broadcast threshold for missing or duplicate dimension keys, and the per-row overhead used to estimate their size.
_BROADCAST_BYTES, _ROW_BYTES = 64 << 20, 64


def hide_partitioning(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (default: all) unchanged, hiding their hash partitioning on ``key`` from the planner.

    AQE splits a join's skewed partitions only if both inputs come directly from a shuffle and the next
    operator does not rely on the join's partitioning. Grouping the parent by the key just before the join, or
    grouping the result by it right after, would leave all rows of a hot key in one task.
    """

    def build_select_expr(name: str) -> str:
        column = quoted(name)
        # greatest(x, x) is a no-op that the optimizer does not simplify.
        return f"greatest({column}, {column}) AS {column}" if name in key else column

    return rows.selectExpr(*map(build_select_expr, columns or rows.columns))


def lookup(
    rows: DataFrame, parent_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its parent's columns, with nulls for unmatched rows. ``how="inner"`` drops those rows."""
    join_keys = [on] if isinstance(on, str) else list(on)
    parent_columns = [name for name in parent_df.columns if name not in join_keys]
    joined_df = rows.join(hide_partitioning(parent_df, join_keys), join_keys, how)
    return hide_partitioning(joined_df, join_keys, [*rows.columns, *parent_columns])


def with_dimension_key(
    rows: DataFrame, dimension: DataFrame, natural: str, surrogate: str
) -> DataFrame:
    """Replace a natural key with the dimension's surrogate key, which is null for unmatched values."""
    return lookup(rows, dimension.select(natural, surrogate), natural).drop(natural)


def with_hashed_key(
    rows: DataFrame, dimension: DataFrame, natural: str, surrogate: str
) -> DataFrame:
    """Like :func:`with_dimension_key`, for persisted rows and a surrogate key that hashes a string natural key.

    The key can be computed per row, so only values that are missing or duplicated in the dimension need a lookup.
    Finding those takes an extra single-column scan. If they are few enough to broadcast, ``rows`` is not shuffled.
    """
    keys_df = (
        rows.select(natural, F.lit(0).alias("_members"))
        .union(dimension.select(natural, F.lit(1)))
        .dropna()
    )
    counts_df = (
        pack_ids(keys_df, natural)
        .groupBy(natural)
        .agg(F.sum("_members").cast("int").alias("_members"))
    )
    exceptions_df = materialize(
        unpack_ids(counts_df.filter(F.col("_members") != 1), natural), "exceptions"
    )
    if (
        exceptions_df.agg(F.sum(F.octet_length(natural) + _ROW_BYTES)).first()[0] or 0
    ) <= _BROADCAST_BYTES:
        exceptions_df = F.broadcast(exceptions_df)
    match_count = F.when(F.col(natural).isNotNull(), F.coalesce("_members", F.lit(1)))
    hashed_key = F.explode_outer(F.array_repeat(surrogate_key(natural), match_count))
    return (
        lookup(rows, exceptions_df, natural)
        .withColumn(surrogate, hashed_key)
        .drop(natural, "_members")
    )


def with_current_surrogate_key(
    rows: DataFrame, versions_df: DataFrame, natural: str, surrogate: str
) -> DataFrame:
    """Replace a natural key with its current version's surrogate key. Unmatched rows are kept with a null key."""
    return with_dimension_key(
        rows, versions_df.filter(F.col("is_current")), natural, surrogate
    )


def filter_to_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in a batch using a semi join.

    Unlike an outer join from the batch, this lets Spark broadcast a small key set and filter the table
    without shuffling it.
    """
    keys_df = hide_partitioning(batch_df.select(*on).distinct(), on)
    return table_df.join(keys_df, list(on), "left_semi").select(*table_df.columns)

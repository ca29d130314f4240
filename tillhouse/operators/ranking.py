"""Distributed row numbering, ranking and running totals for data too large to sort in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero
from tillhouse.operators.dedup import distinct_values
from tillhouse.runtime import materialize

# monotonically_increasing_id stores the per-partition row index in the lower 33 bits and the partition ID above them.
_ROW_INDEX_BITS = 33


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
    final_as: str | None = None,
) -> DataFrame:
    """Add a cumulative sum per ``within`` group for each entry of ``totals``, including the current row.

    If ``final_as`` is set, also add a struct column of that name containing the group totals.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned by the sort order
    and each partition is summed independently, so only one subtotal per partition and group has to be combined.
    """
    # Wrap the join key in a struct so that null group values still match.
    slice_key = F.struct(*within, "_range").alias("_slice")
    partitioned = _materialize_range_partitions(df, [*within, *order]).select(
        "*", slice_key
    )

    group_window = Window.partitionBy(*within)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*within, "_range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = subtotals.select(
        slice_key,
        F.struct(
            *(
                coalesce_zero(F.sum(name).over(offset_window)).alias(name)
                for name in totals
            )
        ).alias("_offset"),
        F.struct(
            *(F.sum(name).over(group_window).alias(name) for name in totals)
        ).alias("_final"),
    )

    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_cols = [
        (F.col("_offset")[name] + coalesce_zero(F.sum(value).over(slice_window))).alias(
            name
        )
        for name, value in totals.items()
    ]
    if final_as:
        total_cols.append(F.col("_final").alias(final_as))
    return partitioned.join(offsets, "_slice", "left").select(*df.columns, *total_cols)


def count_preceding_rows(
    df: DataFrame, column: str, descending: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """For each distinct value, count the rows equal to it (``tied``) and the rows that sort before it (``ahead``)."""
    histogram = df.groupBy(*within, column).agg(F.count("*").alias("tied"))
    order = F.desc(column) if descending else F.asc(column)
    cumulative_counts = with_running_totals(
        histogram, [order], {"ahead": F.col("tied")}, within
    )
    return cumulative_counts.withColumn("ahead", F.col("ahead") - F.col("tied"))


def with_previous_row(
    df: DataFrame, within: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct containing the preceding row in the ``within`` group, or null for the first row.

    ``order`` must be unique within each group. As in ``with_running_totals``, large groups are range-partitioned,
    and only the last row of each partition is passed on to the next.
    """
    row_struct = F.struct(*dict.fromkeys([*within, *order, *df.columns]))
    partitioned = _materialize_range_partitions(df, [*within, *order])
    last_rows = partitioned.groupBy("_range").agg(F.max(row_struct).alias("_last"))
    boundary_rows = last_rows.select(
        "_range", F.lag("_last").over(Window.orderBy("_range")).alias("_border")
    )

    previous_in_partition = F.lag(row_struct).over(
        Window.partitionBy("_range", *within).orderBy(*order)
    )
    is_same_group = F.struct(
        *(F.col("_border")[name].alias(name) for name in within)
    ) == F.struct(*within)
    previous = F.coalesce(
        previous_in_partition, F.when(is_same_group, F.col("_border"))
    )
    return partitioned.join(boundary_rows, "_range").select(
        *df.columns, previous.alias("previous")
    )


def number_distinct_values(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Assign consecutive numbers, starting at 1, to a column's distinct non-null values in ascending order.

    The values are materialized in sorted range partitions with their row indexes, and only the partition sizes are
    collected to the driver. Reading the result needs no shuffle, and the optimizer has an accurate size estimate.
    """
    partitioned = (
        distinct_values(df, column)
        .repartitionByRange(column)
        .sortWithinPartitions(column)
    )
    indexed = materialize(
        partitioned.withColumn("_id", F.monotonically_increasing_id()), "values"
    )
    partition_id = F.shiftright("_id", _ROW_INDEX_BITS).cast("int")
    # Each partition is one file and its size only offsets later partitions, so a single file needs no count.
    sizes = (
        dict(indexed.groupBy(partition_id).count().collect())
        if len(indexed.inputFiles()) > 1
        else {}
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return indexed.select(
        (offset + F.col("_id").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)).alias(
            output_col
        ),
        column,
    )


def _materialize_range_partitions(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``.

    The result is materialized because the partition bounds are sampled and could change on recomputation.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )

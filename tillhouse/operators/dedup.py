"""Deterministic deduplication: rows are chosen by value, never by input order, so reruns give the same result.

Each task aggregates its own rows before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.names import quoted


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Build a struct of the columns that compares from left to right with nulls last.

    Spark sorts nulls first within a struct, so each value is preceded by an is-null flag.
    """
    fields = (
        f"{quoted(name)} IS NULL AS _null_{index}, {quoted(name)}"
        for index, name in enumerate(columns)
    )
    return F.expr(f"struct({', '.join(fields)})")


def deduplicate_by_min(
    df: DataFrame, key: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the minimum row per key, comparing non-key columns from left to right with nulls last.

    ``count_as`` names an extra column holding the key's row count before deduplication.
    """
    value_columns = [name for name in df.columns if name not in key]
    grouped_df = df.groupBy(*key).agg(
        F.min(nulls_last_struct(value_columns)).alias("_least"),
        F.count("*").alias("_rows"),
    )
    columns = [name if name in key else f"_least.{quoted(name)}" for name in df.columns]
    if count_as:
        columns.append(f"_rows AS {quoted(count_as)}")
    return grouped_df.selectExpr(*columns)


def deduplicate_by_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, which is the one with the greatest ``order_by`` values."""
    value_columns = [name for name in df.columns if name not in (*key, *order_by)]
    grouped_df = df.groupBy(*key).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_latest")
    )
    return grouped_df.select(
        *(name if name in key else f"_latest.{name}" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Keep the top ``n`` rows per group, numbered in ``position``. Sort directions may be mixed.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a large group.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).dropna().distinct()

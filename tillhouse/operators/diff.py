"""Compare two versions of a table by key. Duplicate keys are allowed, and row order is ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import quoted
from tillhouse.operators.identifiers import pack_ids, unpack_ids


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return each ``key_value`` that was 'added', 'removed' or 'changed', with ``old_rows`` and ``new_rows`` counts.

    A key has changed if its multiset of values differs in any column, and ``changed_columns`` lists those columns
    in table order. Rows with equal counts on both sides cancel out in the first aggregation, and only the rest are
    fully unpivoted. Every step is a sum, so hot keys do not cause skew. String columns stay packed through all
    the shuffles.
    """
    columns = [F.col(quoted(name)) for name in new_df.columns]
    df = old_df.select(*columns, F.lit(False).alias("_is_new")).union(
        new_df.select(*columns, F.lit(True))
    )
    packed = [name for name, sql_type in df.dtypes if sql_type == "string"]
    df = pack_ids(df, *packed)
    row_counts_df = df.groupBy(*columns).agg(
        F.count_if(~F.col("_is_new")).alias("_old"), F.count_if("_is_new").alias("_new")
    )

    key_index = new_df.columns.index(key)
    counts_differ = F.col("_old") != F.col("_new")
    binary_values = [
        column if name in packed else column.cast("string").cast("binary")
        for name, column in zip(new_df.columns, columns)
    ]
    cells = [
        F.struct(F.lit(i).alias("place"), value.alias("value"))
        for i, value in enumerate(binary_values)
    ]
    cells_to_count = F.when(counts_differ, F.array(*cells)).otherwise(
        F.array(cells[key_index])
    )
    value_counts_df = (
        row_counts_df.select(
            binary_values[key_index].alias("key_value"),
            "_old",
            "_new",
            F.inline(cells_to_count),
        )
        .groupBy("key_value", "place", "value")
        .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    )

    def count_rows(count_column: str) -> Column:
        return F.sum(F.when(F.col("place") == key_index, F.col(count_column)))

    changed = [
        F.when(F.bool_or(counts_differ & (F.col("place") == i)), name)
        for i, name in enumerate(new_df.columns)
    ]
    keys_df = value_counts_df.groupBy("key_value").agg(
        count_rows("_old").alias("old_rows"),
        count_rows("_new").alias("new_rows"),
        F.concat_ws(",", *changed).alias("changed"),
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    diff_df = keys_df.filter(F.col("changed") != "")
    return (unpack_ids(diff_df, "key_value") if key in packed else diff_df).select(
        F.col("key_value").cast("string"),
        change_type.alias("difference"),
        "old_rows",
        "new_rows",
        F.when(change_type == "changed", F.col("changed")).alias("changed_columns"),
    )

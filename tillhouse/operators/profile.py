"""Table profiling: row, key and null counts for checking that a load or build is complete."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import quoted, sql_string_literal
from tillhouse.operators.columns import union_all


def count_row_nulls(df: DataFrame) -> Column:
    """Count the null columns in each row."""
    return F.expr(
        " + ".join(f"CAST({quoted(name)} IS NULL AS INT)" for name in df.columns)
    )


def labelled(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union per-table results that share a schema, prepending a column with the table name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def profile_columns(
    df: DataFrame, aggregates: Mapping[str, str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per column, with its ``column_name``, 1-based ``position`` and the named aggregates.

    Each aggregate is a SQL template with a ``{column}`` placeholder. All are computed in one scan, and an empty
    table still yields one row per column.
    """

    def build_profile_expr(name: str) -> str:
        metrics = ", ".join(
            f"{sql.format(column=quoted(name))} AS {alias}"
            for alias, sql in aggregates.items()
        )
        return f"struct({sql_string_literal(name)} AS column_name, {df.columns.index(name) + 1} AS position, {metrics})"

    profile_exprs = ", ".join(map(build_profile_expr, columns or df.columns))
    return df.selectExpr(f"array({profile_exprs}) AS columns").select(
        F.inline("columns")
    )

"""Pack string identifiers into binary to reduce shuffle size.

Surrogate keys and most source identifiers are 32 hex digits, which shuffle compression cannot shrink. Packing
decodes them to 16 bytes. Other strings keep their bytes, with a one-byte prefix if they are 16 bytes or longer.
The encoding is therefore lossless and preserves equality, but it does not preserve sort order.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.functions.names import quoted

_PACK_SQL = r"""
    CASE WHEN octet_length({column}) < 16 THEN binary({column})
         WHEN {column} RLIKE r'\A[0-9a-f]{{32}}\z' THEN unhex({column})
         ELSE concat(X'00', binary({column})) END
"""

_UNPACK_SQL = """
    CASE WHEN length({column}) = 16 THEN lower(hex({column}))
         WHEN length({column}) < 16 THEN string({column})
         ELSE string(substring({column}, 2)) END
"""


def pack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Encode the named string columns as binary values that still work as join and grouping keys."""
    return _apply_sql_template(df, columns, _PACK_SQL)


def unpack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Decode packed columns back to their original strings."""
    return _apply_sql_template(df, columns, _UNPACK_SQL)


def _apply_sql_template(
    df: DataFrame, columns: Collection[str], template: str
) -> DataFrame:
    def build_select_expr(name: str) -> str:
        column = quoted(name)
        return (
            f"{template.format(column=column)} AS {column}"
            if name in columns
            else column
        )

    return df.selectExpr(*map(build_select_expr, df.columns))

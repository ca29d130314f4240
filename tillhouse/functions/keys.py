"""Deterministic keys derived from row values, which need no coordination between tasks or builds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.conversions import to_text
from tillhouse.functions.names import quoted

# How key parts are serialized before hashing. Keys stored in existing warehouses depend on these values.
KEY_SEPARATOR = "-"
KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
ATTRIBUTE_SEPARATOR = "|"


def surrogate_key(*parts: Column | str) -> Column:
    """Return the MD5 hex digest of a natural key's parts. Nulls and empty strings hash differently."""
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    serialized_parts = [
        F.coalesce(to_text(column), F.lit(KEY_NULL_PLACEHOLDER)) for column in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *serialized_parts))


def attribute_hash(*columns: str) -> Column:
    """Return the MD5 hex digest of string attributes. Nulls are treated as empty strings."""
    return F.expr(attribute_hash_sql(*columns))


def attribute_hash_sql(*columns: str) -> str:
    """Return the SQL expression for ``attribute_hash``, for use in view definitions."""
    column_list = ", ".join(map(quoted, columns))
    return f"md5(array_join(array({column_list}), '{ATTRIBUTE_SEPARATOR}', ''))"


def date_key(timestamp: Column | str) -> Column:
    """Return the integer date key (yyyymmdd), or null for a null timestamp."""
    return (
        F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )

"""String casts that return null for invalid input, regardless of the session's ANSI mode.

Spark's built-in casts accept values an export should not contain, such as non-ASCII digits and dates without a time,
and they are slow on invalid input. Values are therefore validated with a regex, and only matches are cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INTEGER_PART_PATTERN = r"^\s*[+-]?\d++(?:\.\d*+)?\s*\z"
_FRACTION_ONLY_PATTERN = r"^\s*[+-]?\.\d++\s*\z"
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)\s*\z"
_SCIENTIFIC_NOTATION_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d++\s*\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DECIMAL_UNDERFLOW_THRESHOLD = 1e-40


def to_int(text: Column) -> Column:
    """Parse a decimal string as an int, truncating any fraction. Scientific notation and overflow return null."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(_INTEGER_PART_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def to_decimal(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Parse a numeric string as a decimal, rounding half away from zero. Overflow returns null."""
    decimal_type = f"decimal({precision},{scale})"
    value = text.try_cast(decimal_type)
    # An exact cast of 1e-9999999 would first build a number with ten million digits.
    underflows = F.abs(text.try_cast("double")) < _DECIMAL_UNDERFLOW_THRESHOLD
    scientific_value = F.when(underflows, F.lit(0).cast(decimal_type)).otherwise(value)
    return F.when(text.rlike(_DECIMAL_PATTERN), value).when(
        text.rlike(_SCIENTIFIC_NOTATION_PATTERN), scientific_value
    )


def to_time(text: Column, pattern: str = TIME_FORMAT) -> Column:
    """Parse a valid date and time that exactly matches ``pattern`` as a ``timestamp_ntz``."""
    if pattern == TIME_FORMAT:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    is_valid = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(is_valid, F.to_timestamp_ntz(text, F.lit(pattern)))


def to_text(value: Column) -> Column:
    """Cast a value to string, so that identifiers are never treated as numbers."""
    return value.cast("string")

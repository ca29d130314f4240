"""Column expressions for cleaning and checking free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. Non-breaking spaces are preserved."""
    # The pattern skips single spaces, which are by far the most common case and need no replacement.
    return F.regexp_replace(text, r"\s{2,}|[\t-\r]", " ")


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def has_text(*columns: str) -> Column:
    """Return true if any column contains at least one character, including a space. The result is never null."""
    return F.concat_ws("", *columns) != ""

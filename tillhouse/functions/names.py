"""Helpers for normalizing column names from file headers and quoting them in SQL."""


def normalize_name(name: str) -> str:
    """Strip and lowercase a header name, preserving internal spaces."""
    return name.strip().lower()


def quoted(name: str) -> str:
    """Quote an identifier, so that Spark treats its dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

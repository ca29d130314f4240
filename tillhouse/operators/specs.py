"""Table schemas and validation rules shared by cleaning, loading and exporting."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.conversions import to_decimal, to_int, to_text, to_time
from tillhouse.functions.names import quoted
from tillhouse.functions.text import collapse_whitespace


@dataclass(frozen=True)
class FieldType:
    """A column's SQL type and the function that converts a trimmed string to it."""

    sql_type: str
    convert: Callable[[Column], Column]


TEXT = FieldType("string", to_text)
FREE_TEXT = FieldType("string", collapse_whitespace)
LOWER_CASE = FieldType("string", F.lower)
UPPER_CASE = FieldType("string", F.upper)
INTEGER = FieldType("int", to_int)
MONEY = FieldType("decimal(12,2)", to_decimal)
TIMESTAMP = FieldType("timestamp_ntz", to_time)


@dataclass(frozen=True)
class ValueRange:
    """An inclusive range of valid values, optionally allowing nulls."""

    least: int
    greatest: int | None = None
    allow_null: bool = False

    def allows(self, value: Column) -> Column:
        """Return a boolean column indicating whether the value is valid. The result is never null."""
        in_range = (
            value >= self.least
            if self.greatest is None
            else value.between(self.least, self.greatest)
        )
        return F.coalesce(in_range, F.lit(self.allow_null))


NON_NEGATIVE = ValueRange(0, allow_null=True)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``width`` is the maximum length in a typed table, in code points. Cleaning drops rows where a
    ``required`` column is null or a value is outside its ``limit``.
    """

    name: str
    kind: FieldType
    width: int | None = None
    required: bool = False
    limit: ValueRange | None = None

    def cleaned(self) -> Column:
        """Return an expression that trims the raw value and converts it to this field's type."""
        return self.kind.convert(F.expr(f"trim(CAST({quoted(self.name)} AS STRING))"))


# Lineage columns appended to every cleaned row: the run timestamp and the source file.
INGESTION_TIMESTAMP = "ingestion_timestamp"
SOURCE_FILE = "source_file_name"
LINEAGE_FIELDS = (
    Field(INGESTION_TIMESTAMP, TIMESTAMP, required=True),
    Field(SOURCE_FILE, TEXT, width=1000, required=True),
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and primary key.

    Range checks run before deduplication by default, so a valid row is kept over an invalid duplicate. With
    ``limits_last`` they run after deduplication, so a key is dropped entirely if its selected row fails.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    limits_last: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        """The fields of the cleaned table: the source fields followed by the lineage fields."""
        return self.fields + LINEAGE_FIELDS

    @property
    def stored_columns(self) -> list[str]:
        """The column names of the cleaned table."""
        return [field.name for field in self.stored_fields]

    @property
    def stored_schema(self) -> str:
        """The DDL schema of the cleaned table."""
        return ", ".join(
            f"{field.name} {field.kind.sql_type}" for field in self.stored_fields
        )

    @property
    def text_schema(self) -> str:
        """The DDL schema of the raw table, with every column typed as a string."""
        return ", ".join(f"{name} string" for name in self.columns)

    def limited_to(self, columns: Collection[str]) -> "TableSpec":
        """Return a spec restricted to ``columns``. A partial key is not unique, so it is dropped entirely."""
        key = self.key if all(name in columns for name in self.key) else ()
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name in columns),
            key=key,
        )

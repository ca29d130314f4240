"""Test helpers for writing small exports, querying them with DuckDB and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.expected import complete
from tillhouse.tables import (
    CHECKOUT_VISITS_SCHEMA,
    CUSTOMER_EXTRACTS_SCHEMA,
    ORDER_CHANGES_SCHEMA,
    SOURCE_LINES_SCHEMA,
    SOURCE_TABLES,
    raw_name,
)

SCHEMAS = {
    **{raw_name(table): table.text_schema for table in SOURCE_TABLES},
    "customer_extracts": CUSTOMER_EXTRACTS_SCHEMA,
    "order_changes": ORDER_CHANGES_SCHEMA,
    "source_lines": SOURCE_LINES_SCHEMA,
    "checkout_visits": CHECKOUT_VISITS_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sample_dir(scale: str) -> str:
    """Return the sample export directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_export(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write an export with the given rows. Short rows are padded with nulls, and omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with the schema of a raw table or feed."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def read_delivered_files(data_dir: str) -> dict[tuple[str, str], str]:
    """Return the contents of each delivered file, keyed by delivery and file name."""
    query = "SELECT source_dir, file_name, string_agg(line_text || chr(10), '' ORDER BY line_no) FROM source_lines"
    return {
        (delivery, name): text
        for delivery, name, text in run_duckdb_query(data_dir, f"{query} GROUP BY ALL")
    }


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, including adaptive query execution changes if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the export's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the expected results by name."""
    return connect(data_dir).sql(complete(query)).fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with a null-safe key, comparing non-float values first and using floats as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (True, 0) if value is None or isinstance(value, float) else (False, value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sort_rows(actual_df.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query on the same export."""
    expected = connect(data_dir).sql(query)
    expected_types = [
        SPARK_TYPES.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert actual_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{actual_df.dtypes} is not {expected.columns} {expected_types}"
    assert_rows_equal(actual_df, expected.fetchall())


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected

"""Tests that approximate aggregations stay within their error bounds relative to exact counts."""

import pytest

from tests.support import run_duckdb_query, sample_dir
from tillhouse.reports.customers import approx_distinct_buyers
from tillhouse.reports.delivery import approx_delivery_quantiles
from tillhouse.reports.source_audit import approx_column_profile, approx_hot_keys


@pytest.fixture(params=["large", "odd"])
def export(request, odd_export):
    return odd_export if request.param == "odd" else sample_dir("sf0.1")


def assert_close_counts(estimated, exact):
    """Assert that rows match, allowing the last column to differ by 5% or 2, whichever is larger."""
    estimated, exact = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    assert not {
        key
        for key, count in exact.items()
        if abs(estimated[key] - count) > max(0.05 * count, 2)
    }


def test_column_profile(spark, export):
    exact_sql = """
        SELECT table_name, column_name, count(*), count(*) - count(value), count(*) FILTER (trim(value, ' ') = ''),
               max(length(value)), count(DISTINCT value)
        FROM raw_cells GROUP BY ALL
    """
    assert_close_counts(
        approx_column_profile(spark, export).collect(),
        run_duckdb_query(export, exact_sql),
    )


def test_hot_keys(spark, export):
    ((total,),) = run_duckdb_query(export, "SELECT count(*) FROM raw_order_items")
    exact_sql = """SELECT column_name, trim(value, ' '), count(*) FROM raw_cells WHERE table_name = 'raw_order_items'
                 AND column_name IN ('seller_id', 'product_id') AND value IS NOT NULL GROUP BY ALL"""
    exact = {
        (column, value): count
        for column, value, count in run_duckdb_query(export, exact_sql)
    }
    estimated = {
        (column, value): (count, total_rows)
        for column, value, count, total_rows in approx_hot_keys(spark, export).collect()
    }
    assert (
        estimated.keys()
        >= {key for key, count in exact.items() if count >= 0.01 * total}
        != set()
    )
    for key, (count, total_rows) in estimated.items():
        assert (
            total_rows == total
            and exact[key] >= 0.005 * total
            and abs(count - exact[key]) <= 0.0025 * total
        )

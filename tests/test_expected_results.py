"""Tests that each query returns its expected schema and matches its reference SQL, where one exists."""

import pytest

from tests.support import executed_plan, write_export
from tillhouse.expected import has_expected_sql
from tillhouse.plans.marts import build_from_export
from tillhouse.queries import find_queries
from tillhouse.sources.shop import Export
from tillhouse.tables import REVIEWS

QUERIES = find_queries()

EQUIVALENT_QUERIES = {
    "payments_as_parquet": "silver_order_payments",
    "orders_through_view": "silver_orders",
    "model_as_table": "dim_products",
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if has_expected_sql(EQUIVALENT_QUERIES.get(name, name))
]

# Other modules validate these queries' rows against brute-force results, exact counts or held-out orders.
SCHEMAS_WITHOUT_SQL = {
    "csv_scan": f"source_dir string, {REVIEWS.text_schema}",
    "csv_scan_multiline": f"source_dir string, {REVIEWS.text_schema}",
    "normalize_headers": "source_dir string, table_name string, column_name string, position int, status string",
    "refresh_silver_mixed_files": "table_name string, raw_rows bigint, clean_rows bigint, null_values bigint",
    "approx_column_profile": (
        "table_name string, column_name string, row_count bigint, null_count bigint, blank_count bigint, "
        "max_length int, approx_distinct bigint"
    ),
    "approx_delivery_quantiles": (
        "customer_state string, orders bigint, p50_seconds bigint, p90_seconds bigint, p99_seconds bigint"
    ),
    "approx_distinct_buyers": (
        "product_category_name_english string, time_level string, period_start date, items bigint, approx_buyers bigint"
    ),
    "approx_hot_keys": "column_name string, key_value string, approx_rows bigint, total_rows bigint",
    "customer_segments": "customer_unique_id string, recency_days int, orders bigint, spend decimal(23,2), segment int",
    "delivery_time_model": "order_id string, actual_days double, predicted_days double",
    "low_review_classifier": "review_id string, order_id string, is_low boolean, low_probability double",
    "product_recommendations": "customer_unique_id string, position int, product_id string",
}

# Queries that eagerly write tables, collect aggregates or iterate, and so are prone to failing on empty input.
EAGER_QUERIES = [
    "bronze_land",
    "build_marts",
    "customer_identity_clusters",
    "customer_rfm_scores",
    "customers_snapshot",
    "fct_order_items_incremental",
    "product_abc_classes",
    "product_copurchase_rank",
    "products_bought_together",
    "purchase_calendar",
    "quality_facts",
    "silver_rejects",
]

WAREHOUSE_QUERIES = [
    "customer_moves",
    "order_summary",
    "quality_advisories",
    "sales_by_attributes",
]


def assert_no_expensive_operators(df):
    plan = executed_plan(df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.fixture(scope="module")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_export):
    return build_from_export(Export(spark, odd_export)).root


@pytest.mark.parametrize("name", SCHEMAS_WITHOUT_SQL)
def test_query_without_sql_returns_expected_schema_on_empty_export(
    spark, empty_export, name
):
    result_df = QUERIES[name](spark, empty_export)
    result_df.collect()
    assert (
        ", ".join(f"{column} {sql_type}" for column, sql_type in result_df.dtypes)
        == SCHEMAS_WITHOUT_SQL[name]
    )
    assert_no_expensive_operators(result_df)

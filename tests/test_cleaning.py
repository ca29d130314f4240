"""Tests for the cleaning, validation and deduplication of raw rows."""

from decimal import Decimal

import pytest

from tests.odd_rows import generate_dirty_tables
from tests.support import assert_rows_equal, write_export
from tillhouse.operators.cleaning import clean, clean_columns
from tillhouse.reports.source_audit import silver_rejects
from tillhouse.runtime import create_local_dataframe
from tillhouse.tables import (
    CUSTOMERS,
    ITEMS,
    PRODUCTS,
    REVIEWS,
    SOURCE_TABLES,
    raw_name,
)


def raw(spark, table, rows):
    padded_rows = [(*row, *[None] * (len(table.columns) - len(row))) for row in rows]
    return create_local_dataframe(spark, padded_rows, table.text_schema)


def test_dedup_keeps_first_row_in_code_point_order_with_nulls_last(spark):
    cities = {"a": [None, "zed"], "b": ["😀", "￮"], "c": ["b", "B", "á"]}
    rows = [
        (customer_id, "u", "1", city)
        for customer_id, values in cities.items()
        for city in values
    ]
    cleaned_df = clean(raw(spark, CUSTOMERS, rows), CUSTOMERS).select(
        "customer_id", "customer_city"
    )
    assert_rows_equal(cleaned_df, [("a", "zed"), ("b", "￮"), ("c", "B")])


def test_item_prices_compare_numerically_and_unparseable_prices_become_null(spark):
    prices = {"a": ["10", "9", "-1"], "b": ["n/a"], "c": ["-0.005"], "d": ["-0.004"]}
    rows = [
        (order_id, "1", "p", "s", None, price)
        for order_id, values in prices.items()
        for price in values
    ]
    cleaned_df = clean(raw(spark, ITEMS, rows), ITEMS).select("order_id", "price")
    assert_rows_equal(cleaned_df, [("a", Decimal(9)), ("b", None), ("d", Decimal(0))])


def test_reviews_are_deduplicated_by_id_and_require_valid_score(spark):
    rows = [
        ("r1", "o2", "5"),
        ("r1", "o1", "5.7"),
        ("r1", "o0", "6"),
        ("r2", "o1", None),
    ]
    assert_rows_equal(
        clean(raw(spark, REVIEWS, rows), REVIEWS).select(REVIEWS.columns[:3]),
        [("r1", "o1", 5)],
    )


def test_drops_product_if_deduplicated_row_has_negative_value(spark):
    rows = [
        ("gone", "c", "1"),
        ("gone", "c", "-1"),
        ("stays", "a", "1"),
        ("stays", "b", "-1"),
    ]
    assert_rows_equal(
        clean(raw(spark, PRODUCTS, rows), PRODUCTS).select("product_id"), [("stays",)]
    )
    assert_rows_equal(
        clean_columns(raw(spark, PRODUCTS, rows), PRODUCTS, ["product_id"]),
        [("stays",)],
    )


def test_skips_rules_for_missing_columns_and_preserves_extra_columns(spark):
    schema = "`Note.1` string, ` Customer_ID ` string, state string"
    raw_df = create_local_dataframe(
        spark, [(" x ", "c1", "aa"), ("y", "c1", "bb")], schema
    )
    cleaned_df = clean(raw_df.withColumnRenamed("state", "customer_state"), CUSTOMERS)
    assert cleaned_df.columns == ["customer_id", "customer_state", "note.1"]
    assert_rows_equal(cleaned_df, [("c1", "AA", "x")])


def test_does_not_deduplicate_on_partial_composite_key(spark):
    raw_df = create_local_dataframe(
        spark, [("o1", "1"), ("o1", "2")], "order_id string, price string"
    )
    assert clean(raw_df, ITEMS).count() == 2


@pytest.mark.parametrize("table", SOURCE_TABLES, ids=raw_name)
def test_clean_is_invariant_to_row_order_partitioning_and_duplicates(spark, table):
    rows = generate_dirty_tables(seed=2)[raw_name(table)]
    shuffled_df = raw(spark, table, rows[::-1] * 2).repartition(5)
    assert_rows_equal(
        clean(shuffled_df, table), clean(raw(spark, table, rows), table).collect()
    )


@pytest.mark.parametrize("table", SOURCE_TABLES, ids=raw_name)
def test_single_column_clean_matches_full_table_clean(spark, table):
    raw_df = raw(spark, table, generate_dirty_tables(seed=3)[raw_name(table)])
    cleaned_rows = clean(raw_df, table).collect()
    for column in table.columns:
        assert_rows_equal(
            clean_columns(raw_df, table, [column]),
            [(row[column],) for row in cleaned_rows],
        )


def test_quarantine_is_overwritten_with_raw_rejected_rows(spark, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")
    valid_row = (" r1", "o1", "5")
    silver_rejects(
        spark,
        write_export(tmp_path / "old", raw_order_reviews=[("old", None)]),
        quarantine_dir,
    )
    reviews = [
        valid_row,
        valid_row,
        ("r1", "o2 ", "1"),
        ("r2", "o1", "9"),
        (None, "o1", "9"),
    ]
    silver_rejects(
        spark, write_export(tmp_path / "new", raw_order_reviews=reviews), quarantine_dir
    )
    assert_rows_equal(
        spark.read.parquet(f"{quarantine_dir}/raw_order_reviews").select(
            *REVIEWS.columns[:3], "outcome"
        ),
        [
            (*row, reason)
            for row, reason in zip(
                reviews[1:],
                ["duplicate", "duplicate", "out_of_range", "missing_required"],
            )
        ],
    )

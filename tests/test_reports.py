"""Test reports against small synthetic datasets with manually calculated expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, write_export
from tillhouse.plans.customer_history import (
    customer_moves,
    scd2_hard_deletes,
    scd2_run_summary,
)
from tillhouse.reports.delivery import delivery_lanes
from tillhouse.reports.orders import order_status_transitions, payment_reconciliation
from tillhouse.reports.payments import installment_conversion_rate, payment_allocation
from tillhouse.reports.revenue import revenue_rollup
from tillhouse.reports.sellers import seller_monthly_scorecard
from tillhouse.reports.source_audit import money_waterfall

RUNS = [datetime(2021, month, 1) for month in (1, 2, 3, 4)]


def item(order_id, item_id, price, freight="0", product="p1", seller="s1"):
    return order_id, str(item_id), product, seller, None, price, freight


def payment(order_id, sequence, value, payment_type="card", installments="1"):
    return order_id, str(sequence), payment_type, installments, value


def order(order_id, customer_id, purchased=None, delivered=None, estimated=None):
    purchased, delivered, estimated = (
        day and f"2021-{day} 12:00:00" for day in (purchased, delivered, estimated)
    )
    return (
        order_id,
        customer_id,
        "delivered",
        purchased,
        None,
        None,
        delivered,
        estimated,
    )


def test_status_transitions_include_return_to_previous_status(spark, tmp_path):
    statuses = {
        1: "shipped",
        2: "returned",
        3: "RETURNED",
        4: None,
        5: "shipped",
        6: "delivered",
    }
    times = {day: datetime(2022, 1, day) for day in statuses}
    changes = [
        (day, "o1", "c1", status, *[None] * 5, times[day], times[day])
        for day, status in statuses.items()
    ]
    assert_rows_equal(
        order_status_transitions(
            spark, write_export(tmp_path, order_changes=changes * 2)
        ),
        [
            ("shipped", "returned", 1, 24, 24),
            ("returned", "shipped", 1, 72, 72),
            ("shipped", "delivered", 1, 24, 24),
        ],
    )


def test_conversion_rate_counts_each_visit_once_by_max_installments(spark, tmp_path):
    without_plan = [
        (1, [], " o1 "),
        (2, [None, -3], None),
        (3, [1, 0], " "),
        (4, [1], "O1"),
    ]
    with_plan = [
        (5, [3, None, 6], "o2"),
        (5, [3, None, 6], "o2"),
        (6, [6], "o2"),
        (7, [6], "o3"),
        (8, [6, 6], None),
    ]
    export = write_export(
        tmp_path,
        checkout_visits=[*without_plan, *with_plan, (9, None, "o1")],
        raw_orders=[order("o1", "c1"), order("o2", "c1")],
        raw_order_payments=[
            payment("o2", 1, "5"),
            *(payment(key, 2, "5", installments="6") for key in ("o2", "o3")),
        ],
    )
    assert_rows_equal(
        installment_conversion_rate(spark, export),
        [
            (1, 4, 1, 1, 1, 0, 0.25, None, None),
            (6, 4, 2, 1, 0, 2, 0.5, 0.25, math.sqrt(0.25 * 0.75 / 4 + 0.5 * 0.5 / 4)),
            (None, 1, 1, 0, 1, 0, 1.0, None, None),
        ],
    )


def test_payments_are_allocated_to_the_cent(spark, tmp_path):
    items = [item("tie", item_id, "1") for item_id in (10, 2, 3)]
    items += [
        item("mix", 1, "1", None),
        item("mix", 2, None, "2"),
        item("mix", 3, None, None),
    ]
    items += [item("free", 1, "0"), item("free", 2, None), item("unpaid", 1, "9")]
    payments = [payment("tie", 1, "0.60"), payment("tie", 2, "0.41")]
    payments += [payment("mix", 1, "1", None), payment("mix", 2, "0", "")]
    payments += [
        payment("free", 1, "0.03"),
        payment("alone", 1, "7"),
        payment("unpaid", 1, None),
    ]
    export = write_export(tmp_path, raw_order_items=items, raw_order_payments=payments)
    allocated_df = payment_allocation(spark, export)
    assert_rows_equal(
        allocated_df.selectExpr(
            "order_id", "payment_type", "order_item_id", "100 * allocated_value"
        ),
        [
            *[("tie", "card", 2, 34), ("tie", "card", 3, 34), ("tie", "card", 10, 33)],
            *[("mix", None, 1, 33), ("mix", None, 2, 67), ("mix", None, 3, 0)],
            *[("mix", "", item_id, 0) for item_id in (1, 2, 3)],
            *[
                ("free", "card", 1, 2),
                ("free", "card", 2, 1),
                ("alone", "card", None, 700),
            ],
        ],
    )


def test_reconciliation_reports_first_matching_finding(spark, tmp_path):
    items = [
        item("exact", 1, "4", "1"),
        item("exact", 2, "5"),
        item("unpaid", 1, None),
        item("short", 1, "2"),
    ]
    items += [item("vague", 1, "3"), item("vague", 2, "9", None), item("over", 1, "2")]
    payments = [
        payment("exact", 1, "3"),
        payment("exact", 2, "7"),
        payment("stray", 1, "1"),
    ]
    payments += [
        payment("short", 1, "1.99"),
        payment("vague", 1, "3"),
        payment("over", 1, "3"),
    ]
    assert_rows_equal(
        payment_reconciliation(
            spark,
            write_export(tmp_path, raw_order_items=items, raw_order_payments=payments),
        ),
        [
            ("stray", None, 1, None, "no_items"),
            ("unpaid", None, None, None, "no_payments"),
            ("vague", 3, 3, 0, "unknown_amount"),
            ("over", 2, 3, 1, "overpaid"),
            ("short", 2, Decimal("1.99"), Decimal("-0.01"), "underpaid"),
        ],
    )


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    """Export each customer's (unique ID, state) over four runs, None if absent. raw_customers matches the last run."""
    histories = {
        "mover": [("u1", "AA"), ("u1", "BB"), ("u1", "AA"), ("u1", "BB")],
        "relinked": [("u2", "AA"), ("u3", "AA"), ("u3", "AA"), ("u3", None)],
        "back": [("u4", "AA"), None, None, ("u4", "CC")],
        "brief": [None, ("u5", "AA"), (None, "AA"), None],
    }
    rows = [
        (customer_id, snapshot[0], "1", "town", snapshot[1], run_ts)
        for customer_id, history in histories.items()
        for run_ts, snapshot in zip(RUNS, history)
        if snapshot
    ]
    latest_rows = [row[:5] for row in rows if row[5] == RUNS[-1]]
    return write_export(
        tmp_path_factory.mktemp("extracts"),
        customer_extracts=rows,
        raw_customers=latest_rows,
    )


def test_customer_moves_exclude_unique_id_changes_and_reinserts(spark, extracts):
    expected = [
        ("AA", "BB", 2, 1, RUNS[3]),
        ("BB", "AA", 1, 1, RUNS[2]),
        ("AA", None, 1, 1, RUNS[3]),
    ]
    assert_rows_equal(customer_moves(spark, extracts), expected)


def test_run_summary_counts_each_customer_once_per_run(spark, extracts):
    counts = [
        (3, 0, 0, 0, 0, 3),
        (1, 0, 2, 0, 1, 3),
        (0, 0, 1, 1, 1, 2),
        (0, 1, 2, 0, 0, 3),
    ]
    assert_rows_equal(
        scd2_run_summary(spark, extracts),
        [(run_ts, *row) for run_ts, row in zip(RUNS, counts)],
    )


def test_customer_dropped_by_cleaning_counts_as_hard_delete(spark, extracts):
    expected = [("back", RUNS[1], "u4", RUNS[3], 2), ("brief", RUNS[2], "u5", None, 2)]
    assert_rows_equal(scd2_hard_deletes(spark, extracts), expected)


@pytest.fixture(scope="module")
def sales(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("sales"),
        raw_customers=[("c1", "u1", "1", "town", "aa")],
        raw_sellers=[("s1", "1", "town", "ss")],
        raw_products=[("p1", "ferramentas")],
        raw_category_translation=[("ferramentas", "tools")],
        raw_orders=[
            order("jan", "c1", "01-01", "01-03", "01-03"),
            order("feb", "c1", "02-01", "02-11", "02-05"),
            order("apr", "gone", "04-02", "04-01"),
        ],
        raw_order_items=[
            *[item("jan", 1, "1")] * 2,
            item("jan", 2, "2"),
            item("jan", 3, "3", product="p2", seller="s2"),
            item("feb", 1, "10"),
            item("feb", 2, "-4"),
            item("apr", 1, None),
            item("lost", 1, "20"),
            item(None, 1, "50"),
        ],
        raw_order_reviews=[("r1", "jan", "5"), ("r2", "jan", "2")],
    )


def test_rollup_counts_distinct_orders_and_keeps_null_groups(spark, sales):
    rollup_df = revenue_rollup(spark, sales).filter(
        "time_level != 'month' AND NOT by_state"
    )
    assert_rows_equal(
        rollup_df.select(
            "time_level",
            "by_category",
            "purchase_year",
            "category",
            "items",
            "orders",
            "revenue",
        ),
        [
            ("all", False, None, None, 6, 4, 36),
            ("all", True, None, "tools", 5, 4, 33),
            ("all", True, None, None, 1, 1, 3),
            ("year", False, 2021, None, 5, 3, 16),
            ("year", False, None, None, 1, 1, 20),
            ("year", True, 2021, "tools", 4, 3, 13),
            ("year", True, 2021, None, 1, 1, 3),
            ("year", True, None, "tools", 1, 1, 20),
        ],
    )


def test_seller_scorecard_handles_tied_ranks_shared_reviews_and_month_gaps(
    spark, sales
):
    assert_rows_equal(
        seller_monthly_scorecard(spark, sales),
        [
            ("s1", date(2021, 1, 1), 1, 3, 1, None, 2, 3.5),
            ("s2", date(2021, 1, 1), 1, 3, 1, None, 2, 3.5),
            ("s1", date(2021, 2, 1), 1, 10, 1, 3, 0, None),
            ("s1", date(2021, 4, 1), 1, 0, 1, None, 0, None),
        ],
    )


def test_delivery_lanes_count_each_order_seller_pair_once(spark, sales):
    assert_rows_equal(
        delivery_lanes(spark, sales),
        [("SS", "AA", 2, 6.0, 2, 10, 0.5), (None, "AA", 1, 2.0, 2, 2, 0.0)],
    )


def test_waterfall_drops_each_invalid_item_at_expected_step(spark, sales):
    steps = sorted(
        row
        for row in money_waterfall(spark, sales).collect()
        if row.table_name == "raw_order_items"
    )
    assert [row[-2:] for row in steps] == [
        (9, 83),
        (8, 33),
        (7, 37),
        (6, 36),
        (5, 16),
        (4, 16),
    ]

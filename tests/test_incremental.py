"""Tests that order changes propagate to the orders and sales fact tables, rewriting only affected partitions."""

from datetime import datetime

import pytest
from tests.support import assert_rows_equal, write_export
from tillhouse.plans.incremental import OrderStore, SalesFactStore
from tillhouse.plans.star import Models
from tillhouse.runtime import create_local_dataframe, materialize
from tillhouse.sources.shop import Export
from tillhouse.tables import EXPORT_TIME, ORDER_CHANGES_SCHEMA, ORDERS

LATER = datetime(2022, 1, 5)


def order(order_id, month, status="delivered"):
    return (
        order_id,
        "c1",
        status,
        month and f"2021-{month}-15 00:00:00",
        None,
        None,
        None,
        None,
    )


class IncrementalTables:
    """Order and sales fact stores initialized from an export."""

    def __init__(self, spark, data_dir, root):
        export = Export(spark, data_dir)
        models = Models(export)
        self.spark = spark
        self.customers = models["dim_customers"] = materialize(
            models["dim_customers"], "customers"
        )
        self.orders = OrderStore(spark, f"{root}/orders")
        self.sales = SalesFactStore(spark, f"{root}/sales")
        self.orders.reset(export.silver(ORDERS), EXPORT_TIME)
        self.sales.reset(models["fct_order_items"], models["dim_order_status"])

    def apply(self, changes):
        """Merge the order changes, update the fact table and return the month partitions that changed."""
        partitions_before = self.sales.table.current().parts
        self.orders.merge(
            create_local_dataframe(self.spark, changes, ORDER_CHANGES_SCHEMA)
        )
        updated_months = self.sales.update(self.orders, self.customers)
        partitions_after = self.sales.table.current().parts
        assert updated_months == sorted(
            {month for month, _ in partitions_before.items() ^ partitions_after.items()}
        )
        return updated_months


@pytest.fixture
def live(spark, tmp_path):
    orders = [
        order("jan", "01"),
        order("feb", "02"),
        order("mar", "03", "shipped"),
        order("no items", "03"),
    ]
    items = [
        (order_id, "1", "p1", "s1") for order_id in ("jan", "feb", "mar", "orphan")
    ]
    return IncrementalTables(
        spark,
        write_export(tmp_path / "export", raw_orders=orders, raw_order_items=items),
        tmp_path,
    )


def test_rewrites_only_affected_month_partitions(live):
    month_change = (1, *order("jan", "04"), LATER, LATER)
    assert live.apply([month_change]) == ["202101", "202104"]
    assert live.apply([month_change]) == []
    assert live.apply([(2, *order("no items", "02"), LATER, LATER)]) == []
    assert live.apply([(3, *order("orphan", "02"), datetime(2021, 2, 15), LATER)]) == [
        "202102",
        "unknown",
    ]
    assert sorted(live.sales.table.current().parts) == ["202102", "202103", "202104"]


def test_new_status_renumbers_status_keys_in_other_partitions(live):
    assert live.apply([(1, *order("feb", "02", "returned"), LATER, LATER)]) == [
        "202102",
        "202103",
    ]
    keys_df = live.sales.read().select("order_id", "order_status_key")
    assert_rows_equal(keys_df, [("jan", 1), ("feb", 2), ("mar", 3), ("orphan", None)])
    assert_rows_equal(
        live.sales.statuses(), [(1, "delivered"), (2, "returned"), (3, "shipped")]
    )


def test_ignores_stale_changes(live):
    live.apply([(5, *order("jan", "01", "shipped"), LATER, LATER)])
    stale_changes = [
        (4, *order("jan", "06"), LATER, LATER),
        (9, *order("feb", "06"), datetime(2021, 12, 31), LATER),
    ]
    assert live.apply(stale_changes) == []

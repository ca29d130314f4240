"""Incrementally update the stored orders and sales fact from the order change feed.

Both tables are partitioned by purchase month. Most changes affect recent orders, so an update rewrites a few
partitions and leaves the rest untouched. Only updates compact their partitions into a few files; a reset writes
without repartitioning.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import time_literal
from tillhouse.functions.keys import date_key
from tillhouse.operators.cleaning import get_dedup_candidates
from tillhouse.operators.dedup import deduplicate_by_latest
from tillhouse.operators.joins import lookup, filter_to_batch_keys
from tillhouse.plans.dimensions import build_status_dimension
from tillhouse.plans.facts import ORDER_DATE_KEYS, order_keys
from tillhouse.plans.marts import publish_live_tables, restore_catalog
from tillhouse.plans.star import ORDER_KEYS, Models
from tillhouse.runtime import materialize, run_steps_concurrently, scratch_folder
from tillhouse.sources.builds import UNKNOWN_MONTH, month_label
from tillhouse.sources.live import LiveSales
from tillhouse.sources.shop import Export, LiveWarehouseSource
from tillhouse.sources.versioned import TableVersion, VersionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import EXPORT_TIME, ITEMS, ORDERS, PURCHASED_AT_COL

# Sequence columns for changes to the same order; greater values are more recent.
RECENCY_COLUMNS = ("changed_at", "change_id")

_STORED_ORDER_COLUMNS = [*ORDERS.columns, "change_id", "changed_at"]

# Fact columns derived from the order. These are the only ones an order change can affect.
_ORDER_KEY_COLUMNS = ["customer_key", "order_status_key", *ORDER_DATE_KEYS]


class OrderStore:
    """Versioned table of cleaned orders, each with the ``change_id`` and ``changed_at`` of its last applied change."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def read(self) -> DataFrame:
        """Read the current version of the orders."""
        return self.table.read()

    def exported_at(self) -> datetime | None:
        """Return the timestamp of the export that initialized the table, or None if nothing is stored."""
        version = self.table.latest()
        return datetime.fromisoformat(version.notes["exported_at"]) if version else None

    def reset(
        self, orders: DataFrame, exported_at: datetime, build_number: int | None = None
    ) -> None:
        """Overwrite the table from a full export, recording the number of the warehouse build made from it."""
        null_change_cols = {
            "change_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
        }
        df = orders.withColumns(null_change_cols).select(*_STORED_ORDER_COLUMNS)
        metadata = {"exported_at": exported_at.isoformat(), "build": build_number}
        self.table.commit(self.table.latest(), df, _order_month(), notes=metadata)

    def merge(self, raw_changes: DataFrame) -> list[str]:
        """Atomically upsert the latest change for each order and return the rewritten months.

        A change replaces the whole row unless the stored row is newer, meaning it came from a later change or
        from an export taken after the change. Merges are therefore idempotent and independent of batch order.
        """
        version = self.table.current()
        upserts = self._winning_changes(version, raw_changes)
        months = _collect_distinct_months(upserts, F.col("old_month"), _order_month())
        if months:
            unchanged = self.table.read(version, months).join(
                upserts, "order_id", "left_anti"
            )
            merged = unchanged.unionByName(upserts.select(*_STORED_ORDER_COLUMNS))
            self.table.commit(
                version,
                merged,
                _order_month(),
                replacing=months,
                notes=version.notes,
                gather_parts=True,
            )
        return sorted(months)

    def _winning_changes(
        self, version: TableVersion, raw_changes: DataFrame
    ) -> DataFrame:
        """Return the changes newer than the stored data, each with the ``old_month`` of the order it replaces."""
        changes = get_dedup_candidates(
            raw_changes.select(*_STORED_ORDER_COLUMNS), ORDERS
        )
        changes = materialize(
            deduplicate_by_latest(changes, ORDERS.key, RECENCY_COLUMNS), "changes"
        )

        last_applied = F.when(
            F.col("change_id").isNotNull(), F.struct(*RECENCY_COLUMNS)
        )
        existing = filter_to_batch_keys(self.table.read(version), changes, ORDERS.key)
        existing = existing.select(
            "order_id", last_applied.alias("applied"), _order_month().alias("old_month")
        )
        is_newer = (
            F.when(F.col("old_month").isNull(), True)
            .when(
                F.col("applied").isNull(),
                F.col("changed_at") >= time_literal(self.exported_at()),
            )
            .otherwise(F.struct(*RECENCY_COLUMNS) > F.col("applied"))
        )
        return materialize(
            changes.join(existing, "order_id", "left").filter(is_newer).drop("applied"),
            "winners",
        )


class SalesFactStore(LiveSales):
    """Keeps the live sales fact in sync with the stored orders."""

    def reset(self, fact: DataFrame, statuses: DataFrame) -> None:
        """Overwrite the fact from a full build."""
        self._commit(self.table.latest(), fact, None, statuses, orders_seen={})

    def update(self, orders: OrderStore, customers: DataFrame) -> list[str]:
        """Update the fact to match a full rebuild from the changed orders and return the rewritten months.

        A partition is rewritten if it loses or gains a row whose keys changed, and is dropped if left empty.
        ``customers`` is the dimension the fact was built with. The fact tracks which order partition folders
        it has processed, so the next update catches up after a missed or interrupted one.
        """
        fact_version = self.table.current()
        orders_version = orders.table.current()
        processed_parts = fact_version.notes["orders_seen"]
        current_parts = orders_version.parts
        if processed_parts == current_parts:
            return []
        unchanged_months = {
            month
            for month, folder in current_parts.items()
            if processed_parts.get(month) == folder
        }

        statuses = build_status_dimension(orders.table.read(orders_version))
        unprocessed_orders = orders.table.read(
            orders_version, current_parts.keys() - unchanged_months
        )
        changed = order_keys(
            unprocessed_orders.filter(F.col("change_id").isNotNull()),
            customers,
            statuses,
        )
        new_keys = materialize(
            changed.select("order_id", F.struct(*_ORDER_KEY_COLUMNS).alias("fresh")),
            "fresh-keys",
        )
        # Items are still in their order's previous month partition, or in "unknown" if the order was missing.
        candidate_months = (fact_version.parts.keys() - unchanged_months) | {
            UNKNOWN_MONTH
        }
        months = _find_months_with_stale_keys(
            self.table.read(fact_version, candidate_months), new_keys
        )

        # Materialize so Spark knows the mapping's size and avoids shuffling the fact on a low-cardinality key.
        status_key_mapping = materialize(
            _build_status_key_mapping(self.statuses(), statuses), "renumbering"
        )
        if not status_key_mapping.isEmpty():
            to_remap = filter_to_batch_keys(
                self.table.read(fact_version), status_key_mapping, ["order_status_key"]
            )
            months |= _collect_distinct_months(to_remap, _fact_month())

        fact = lookup(
            self.table.read(fact_version, months),
            status_key_mapping,
            "order_status_key",
        )
        fact = fact.withColumn(
            "order_status_key", F.coalesce("new_key", "order_status_key")
        ).drop("new_key")
        self._commit(
            fact_version,
            _refresh_order_keys(fact, new_keys),
            months,
            statuses,
            orders_seen=current_parts,
        )
        return sorted(months)

    def _commit(
        self,
        base: TableVersion | None,
        fact: DataFrame,
        months: Collection[str] | None,
        statuses: DataFrame,
        orders_seen: Mapping[str, str],
    ) -> None:
        # The fact's commit references its status dimension version, so both change atomically.
        status_version = self.numberings.commit(self.numberings.latest(), statuses)
        metadata = {"statuses": status_version.number, "orders_seen": orders_seen}
        self.table.commit(
            base,
            fact,
            _fact_month(),
            replacing=months,
            notes=metadata,
            gather_parts=months is not None,
        )


def apply_order_changes(
    warehouse: Warehouse, raw_changes: DataFrame
) -> tuple[OrderStore, SalesFactStore]:
    """Apply changes to a warehouse's live orders and live sales fact, resetting both if there is a new build."""
    build = warehouse.builds.latest()
    if build is None or build.run_ts != warehouse.history.last_run():
        raise RuntimeError(
            "The latest run has not been built yet. Finish it before merging changes."
        )
    restore_catalog(warehouse)
    orders = OrderStore(warehouse.spark, warehouse.live_orders_root)
    sales = SalesFactStore(warehouse.spark, warehouse.live_sales_root)
    if not LiveWarehouseSource(warehouse).is_current():
        # Reset the orders last, because their build number marks the reset as complete.
        sales.reset(
            warehouse.model("fct_order_items"), warehouse.model("dim_order_status")
        )
        orders.reset(warehouse.model("stg_orders"), build.run_ts, build.number)
    orders.merge(raw_changes)
    sales.update(orders, warehouse.model("dim_customers"))
    publish_live_tables(warehouse)
    return orders, sales


def orders_upsert(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Write an export's cleaned orders, upsert the change feed, and return the stored result.

    New orders are inserted and none are deleted. Changes that predate the export are already reflected in it and
    are ignored. ``change_id`` and ``changed_at`` are null for orders with no applied change.
    """
    export = Export(spark, data_dir, run_ts)
    orders = OrderStore(spark, scratch_folder(spark, "orders"))
    orders.reset(export.silver_to_store(ORDERS), run_ts)
    orders.merge(export.order_changes())
    return orders.read()


def fct_order_items_incremental(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Write an export's sales fact partitioned by month, apply the change feed, and return the stored result.

    The result matches a full rebuild from the changed orders: items move to their order's purchase month, get keys
    from late-arriving orders, and have their status keys remapped if the set of statuses changes.
    """
    export = Export(spark, data_dir, run_ts)
    models = Models(export)
    orders = OrderStore(spark, scratch_folder(spark, "orders"))
    sales = SalesFactStore(spark, scratch_folder(spark, "sales"))
    *_, items = run_steps_concurrently(
        spark,
        lambda: orders.reset(export.silver_to_store(ORDERS), run_ts),
        lambda: models.share("dim_customers"),
        lambda: materialize(export.silver_to_store(ITEMS), "items"),
    )
    models["stg_order_items"] = items

    # This snapshot of the orders stays readable while the merge writes the next version.
    exported_orders = orders.read()
    statuses = build_status_dimension(exported_orders)
    models[ORDER_KEYS] = order_keys(exported_orders, models["dim_customers"], statuses)
    run_steps_concurrently(
        spark,
        lambda: sales.reset(models["fct_order_items"], statuses),
        lambda: orders.merge(export.order_changes()),
    )
    sales.update(orders, models["dim_customers"])
    return sales.read()


def _build_status_key_mapping(
    old_statuses: DataFrame, new_statuses: DataFrame
) -> DataFrame:
    """Map each changed ``order_status_key`` to its ``new_key``."""
    joined = old_statuses.join(
        new_statuses.withColumnRenamed("order_status_key", "new_key"), "order_status"
    )
    return joined.filter(F.col("order_status_key") != F.col("new_key")).drop(
        "order_status"
    )


def _find_months_with_stale_keys(fact: DataFrame, new_keys: DataFrame) -> set[str]:
    """Return the source and target month partitions of fact rows whose order keys have changed."""
    stored_keys = fact.select(
        "order_id", F.struct(*_ORDER_KEY_COLUMNS).alias("stored")
    ).distinct()
    stale = stored_keys.join(new_keys, "order_id").filter(
        F.col("stored") != F.col("fresh")
    )
    return _collect_distinct_months(
        stale,
        *(
            month_label(F.col(keys_col)["purchase_date_key"])
            for keys_col in ("stored", "fresh")
        )
    )


def _refresh_order_keys(fact: DataFrame, new_keys: DataFrame) -> DataFrame:
    new_values = F.col("fresh")
    updates = {
        name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
        for name in _ORDER_KEY_COLUMNS
    }
    return lookup(fact, new_keys, "order_id").withColumns(updates).drop("fresh")


def _order_month() -> Column:
    return month_label(date_key(PURCHASED_AT_COL))


def _fact_month() -> Column:
    return month_label(F.col("purchase_date_key"))


def _collect_distinct_months(df: DataFrame, *month_cols: Column) -> set[str]:
    """Collect the distinct month labels to the driver. Four-digit years bound the size of the result."""
    return {
        month
        for (month,) in df.select(F.explode(F.array(*month_cols)))
        .dropna()
        .distinct()
        .collect()
    }

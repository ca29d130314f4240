"""Write full or partial builds of the star schema to a warehouse, and compare builds."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import WIDE_MONEY_TOTAL, money_sum
from tillhouse.operators.cleaning import MAYBE_DUPLICATE, flag_possible_duplicates
from tillhouse.operators.days import DateRange
from tillhouse.operators.diff import diff_tables
from tillhouse.operators.identifiers import pack_ids
from tillhouse.operators.profile import labelled, count_row_nulls
from tillhouse.plans.star import (
    DIMENSIONS,
    FACTS,
    ORDER_KEYS,
    Models,
    get_model_and_dependents,
)
from tillhouse.plans.views import load_typed_tables, publish_views
from tillhouse.runtime import (
    create_local_dataframe,
    run_steps_concurrently,
    map_concurrently,
)
from tillhouse.sources.builds import Build
from tillhouse.sources.shop import (
    Export,
    LiveWarehouseSource,
    Loaded,
    ShopSource,
    clean_extracts,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import ORDERS, SOURCE_TABLES

# The measure column summed for each fact in the build summary.
MAIN_MEASURES = {
    "fct_order_items": "total_item_value",
    "fct_order_payments": "payment_value",
    "fct_order_reviews": "review_score",
}


def rebuild_marts(warehouse: Warehouse, calendar: DateRange | None = None) -> None:
    """Publish the views and rebuild all dimensions and facts from the typed tables and the stored history.

    Status and payment type keys can change between builds, so facts and dimensions must come from the same build.
    A build is therefore committed and published only after all its tables are written; an interrupted build
    leaves the previous one in place. ``calendar`` defaults to the previous build's date range.
    """
    build_number = warehouse.builds.log.last_number() + 1
    run_ts = warehouse.history.last_run()
    _finalize_build(
        warehouse,
        Build(build_number, run_ts, calendar or Loaded(warehouse).calendar(), {}),
        DIMENSIONS + FACTS,
    )


def rebuild_dependents(warehouse: Warehouse, model: str) -> list[str]:
    """Atomically rebuild the stored tables for a model and its downstream dependents, and return their names.

    The new build reuses the previous build's folders for all other tables. The history is not modified.
    """
    table_names = [
        name for name in get_model_and_dependents(model) if name in DIMENSIONS + FACTS
    ]
    previous_build = warehouse.builds.current()
    if table_names:
        _finalize_build(
            warehouse,
            replace(previous_build, number=previous_build.number + 1),
            table_names,
        )
    else:
        restore_catalog(warehouse)
    return table_names


def restore_catalog(warehouse: Warehouse) -> None:
    """Restore the catalog entries for the typed tables, views, history, latest build and live tables from storage."""
    warehouse.create_typed_tables(SOURCE_TABLES)
    _publish_models(warehouse)


def publish_live_tables(warehouse: Warehouse) -> None:
    """Point the three ``live_*`` views at the latest orders, sales and statuses. No-op before the first merge."""
    live = LiveWarehouseSource(warehouse)
    if live.is_current():
        warehouse.publish_view(
            "live_orders",
            f"SELECT * EXCEPT (change_id, changed_at) FROM ({live.orders.query()})",
        )
        warehouse.publish_view("live_fct_order_items", live.sales.table.query())
        warehouse.publish_view(
            "live_dim_order_status", live.sales.numberings.query(live.sales.numbering())
        )
    elif live.orders.latest():
        staged_orders = warehouse.typed_table(ORDERS)
        warehouse.publish_view(
            "live_orders", f"SELECT {', '.join(ORDERS.columns)} FROM {staged_orders}"
        )
        for name in ("fct_order_items", "dim_order_status"):
            warehouse.publish_view(
                f"live_{name}", f"SELECT * FROM {warehouse.model_name(name)}"
            )


def load_built_models(shop: ShopSource) -> Models:
    """Return a shop's models, reading any stored dimensions and facts instead of recomputing them."""
    models = Models(shop)
    for name in DIMENSIONS + FACTS:
        if (df := shop.stored_model(name)) is not None:
            models[name] = df
    return models


def diff_builds(spark: SparkSession, old: Build, new: Build) -> DataFrame:
    """Return the keys that differ between two builds, even across warehouses. A table's key is its first column."""

    def diff_model(name: str) -> DataFrame:
        return diff_tables(
            old.tables[name].read(spark),
            new.tables[name].read(spark),
            new.tables[name].schema.names[0],
        )

    return labelled({name: diff_model(name) for name in DIMENSIONS + FACTS})


def summarize_marts(warehouse: Warehouse) -> DataFrame:
    """Return row, distinct key and null counts for each stored table, plus the total of each fact's main measure.

    Only possible duplicate keys are shuffled and compared. The rest are counted within their partitions.
    """

    def select_summary_inputs(name: str) -> DataFrame:
        df = warehouse.model(name)
        measure = F.col(MAIN_MEASURES[name]) if name in MAIN_MEASURES else F.lit(None)
        key = F.col(df.columns[0]).cast("string")
        return df.select(
            key.alias("key"),
            count_row_nulls(df).alias("nulls"),
            measure.alias("measure"),
        )

    names = DIMENSIONS + FACTS
    flagged = flag_possible_duplicates(
        labelled({name: select_summary_inputs(name) for name in names}),
        ["table_name", "key"],
    )
    possible_duplicate_key = F.when(F.col(MAYBE_DUPLICATE), F.col("key"))
    by_table = pack_ids(
        flagged.withColumn("suspect", possible_duplicate_key), "suspect"
    ).groupBy("table_name")
    totals = by_table.agg(
        F.count("*").alias("row_count"),
        (F.count("key") - F.count("suspect") + F.count_distinct("suspect")).alias(
            "distinct_keys"
        ),
        F.sum("nulls").alias("null_values"),
        money_sum("measure", WIDE_MONEY_TOTAL).alias("measure_total"),
    )
    count_cols = ["row_count", "distinct_keys", "null_values"]
    return (
        create_local_dataframe(
            warehouse.spark, [(name,) for name in names], "table_name string"
        )
        .join(totals, "table_name", "left")
        .fillna(0, count_cols)
        .select("table_name", *count_cols, "measure_total")
    )


def build_from_export(export: Export) -> Warehouse:
    """Build a scratch warehouse directly from a folder of raw tables, without enforcing column width limits."""
    warehouse = Warehouse.scratch(export.spark)
    warehouse.create_typed_tables(SOURCE_TABLES, limit_widths=False)
    run_steps_concurrently(
        export.spark,
        lambda: load_typed_tables(warehouse, export),
        lambda: warehouse.history.extend(
            clean_extracts(export.all_extracts(), sift=True), export.all_run_times()
        ),
    )
    rebuild_marts(warehouse)
    return warehouse


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all views, dimensions and facts from an export, and summarize the nine stored tables."""
    return summarize_marts(build_from_export(Export(spark, data_dir)))


def _finalize_build(
    warehouse: Warehouse, build: Build, table_names: Collection[str]
) -> None:
    """Write the given tables, then commit and publish the build. ``build`` must already contain all other tables."""
    spark = warehouse.spark
    tables = dict(build.tables)
    models = Models(Loaded(warehouse), build.calendar)
    for name in tables.keys() - table_names:
        models[name] = tables[name].read(spark)

    def write_model(name: str) -> None:
        date_key_col = "purchase_date_key" if name in FACTS else None
        tables[name] = warehouse.builds.write_table(
            build.number, name, models[name], date_key_col
        )
        if name in DIMENSIONS:
            models[name] = tables[name].read(spark)

    def write_models() -> None:
        map_concurrently(
            spark, write_model, [name for name in DIMENSIONS if name in table_names]
        )
        if fact_names := [name for name in FACTS if name in table_names]:
            models.share(ORDER_KEYS)
            map_concurrently(spark, write_model, fact_names)

    warehouse.create_typed_tables(SOURCE_TABLES)
    run_steps_concurrently(spark, write_models, lambda: _publish_models(warehouse))
    warehouse.builds.add(replace(build, tables=tables))
    _publish_latest_build(warehouse)


def _publish_models(warehouse: Warehouse) -> None:
    publish_views(warehouse)
    warehouse.publish_history()
    _publish_latest_build(warehouse)


def _publish_latest_build(warehouse: Warehouse) -> None:
    def publish_table(name: str) -> None:
        warehouse.publish_table(
            name, build.tables[name].folder, build.tables[name].schema
        )

    if build := warehouse.builds.latest():
        map_concurrently(warehouse.spark, publish_table, build.tables)
        publish_live_tables(warehouse)

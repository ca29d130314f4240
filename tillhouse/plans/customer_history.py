"""Maintain the SCD Type 2 history of customer accounts and report on their changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.history import (
    RUN_TS,
    HistorySpec,
    find_absences,
    number_runs,
    classify_run_events,
    join_version_as_of,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.specs import INGESTION_TIMESTAMP
from tillhouse.plans.star import Models
from tillhouse.runtime import materialize, run_steps_concurrently, scratch_folder
from tillhouse.sources.history_store import HistoryStore
from tillhouse.sources.shop import Export, clean_extracts, open_shop, get_run_timestamps
from tillhouse.tables import (
    CUSTOMER_HISTORY,
    CUSTOMERS,
    EXPORT_TIME,
    ORDERS,
    PURCHASED_AT_COL,
)


def backfill(store: HistoryStore, extracts: DataFrame) -> bool:
    """Clean raw customer extracts and apply all runs newer than the stored history in a single commit."""
    return store.extend(
        clean_extracts(extracts, sift=True), get_run_timestamps(extracts)
    )


def scd2_initial(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Run the initial SCD2 load from an export, with one open version per customer, and return the stored history."""
    store = _create_scratch_store(spark)
    store.apply(_materialize_clean_customers(Export(spark, data_dir, run_ts)), run_ts)
    return store.read()


def scd2_backfill(
    spark: SparkSession, data_dir: str, store: HistoryStore | None = None
) -> DataFrame:
    """Backfill the history from all retained extracts and persist it for incremental daily runs.

    A version spans a maximal sequence of consecutive runs in which the account's person ID and address are unchanged.
    It ends at the following run, so an absence closes the version and a reappearance opens a new one.
    """
    store = store or _create_scratch_store(spark)
    backfill(store, Export(spark, data_dir).customer_extracts())
    return store.read()


def customers_snapshot(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Merge an export's customers into the history built from earlier extracts and return the stored versions.

    The export is applied twice to simulate a job retry. The merge is idempotent, so the second call is a no-op.
    """
    store, customers = _prepare_history_and_batch(Export(spark, data_dir, run_ts))
    store.apply(customers, run_ts)
    store.apply(customers, run_ts)
    return store.read()


def scd2_apply_changes(
    spark: SparkSession, data_dir: str, run_ts: datetime = EXPORT_TIME
) -> DataFrame:
    """Upsert a possibly partial export and return the history. Missing customers are not treated as deleted."""
    store, customers = _prepare_history_and_batch(Export(spark, data_dir, run_ts))
    store.apply(customers, run_ts, close_missing=False)
    return store.read()


def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hard delete of an account, with its person ID and the time it reappeared, if any.

    ``deleted_at`` is the first run without the account and ``runs_absent`` is the number of runs it missed. An
    account whose rows were all dropped by cleaning counts as absent, as it does in the SCD2 history.
    """
    extracts, runs = _prepare_extracts_and_runs(
        Export(spark, data_dir), ["customer_id", "customer_unique_id"]
    )
    absences = find_absences(extracts, runs, CUSTOMER_HISTORY)
    return absences.select(
        "customer_id", "deleted_at", "customer_unique_id", "returned_at", "runs_absent"
    )


def scd2_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by change type for each run. A spike in deletions usually indicates a truncated extract.

    Each account in a run is new, returned after an absence, changed or unchanged. These counts sum to
    ``open_versions``. ``deleted`` counts accounts present in the previous run but missing from this one.
    """
    extracts, runs = _prepare_extracts_and_runs(
        Export(spark, data_dir), CUSTOMERS.columns
    )
    event = F.col("event")
    conditions = {
        "new_customers": event == "new",
        **{
            name: event == name
            for name in ("returned", "changed", "unchanged", "deleted")
        },
        "open_versions": event != "deleted",
    }
    events = classify_run_events(extracts, runs, CUSTOMER_HISTORY)
    counts = events.groupBy(RUN_TS).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return runs.join(counts, RUN_TS, "left").select(
        RUN_TS, *(coalesce_zero(name).alias(name) for name in conditions)
    )


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer version valid at purchase time, plus the current key used by the fact tables.

    ``match_status`` is 'matched' or the reason no version matched: 'unknown_customer', 'no_purchase_time',
    'before_history' (the purchase predates the first extract containing the account) or 'deleted'.
    """
    shop = open_shop(spark, data_dir)
    dimension_spec = HistorySpec(
        key="customer_id",
        tracked=("customer_key", "customer_city", "customer_state"),
        valid_from="effective_date",
        valid_to="end_date",
    )
    orders = shop.silver(ORDERS, "order_id", "customer_id", PURCHASED_AT_COL)
    joined = join_version_as_of(
        orders, PURCHASED_AT_COL, Models(shop)["dim_customers"], dimension_spec
    )
    current_key = F.col("current.customer_key").alias("current_customer_key")
    status_mapping = {"unknown_key": "unknown_customer", "no_time": "no_purchase_time"}
    return joined.replace(status_mapping, subset=["match_status"]).select(
        "order_id", "customer_id", "version.*", current_key, "match_status"
    )


def customer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count address changes by origin and destination state. Reappearing after a deletion is not a move."""
    valid_from = CUSTOMER_HISTORY.valid_from
    valid_to = CUSTOMER_HISTORY.valid_to
    window = Window.partitionBy("customer_id").orderBy(valid_from)
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    is_contiguous = F.lag(valid_to).over(window) == F.col(valid_from)
    versions = open_shop(spark, data_dir).customer_versions()
    moves = versions.withColumn(
        "old_address", F.when(is_contiguous, F.lag(address).over(window))
    )
    return (
        moves.filter(F.col("old_address") != address)
        .groupBy(
            F.col("old_address.customer_state").alias("from_state"),
            F.col("customer_state").alias("to_state"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.max(valid_from).alias("last_moved_at"),
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that have ever shared a person ID, directly or transitively.

    Most accounts only ever have one person ID, so each account is anchored to its minimum person ID and the iterative
    connected components search runs only on IDs connected by a relinked account. Blank person IDs create no edges.
    The cluster ID is the minimum ``customer_id`` in the cluster.
    """
    person = F.nullif("customer_unique_id", F.lit("")).alias("person")
    edges = (
        open_shop(spark, data_dir)
        .customer_versions()
        .select("customer_id", person)
        .distinct()
    )
    edges = materialize(
        edges.withColumn(
            "anchor", F.min("person").over(Window.partitionBy("customer_id"))
        ),
        "ties",
    )
    components = find_connected_components(edges.select("person", "anchor"))

    accounts = edges.filter(F.col("person") == F.col("anchor"))
    accounts = lookup(
        accounts, components.withColumnRenamed("node", "anchor"), "anchor"
    )
    members = accounts.select("customer_id", F.coalesce("root", "anchor").alias("root"))
    clusters = (
        members.groupBy("root")
        .agg(F.min("customer_id").alias("cluster_id"), F.count("*").alias("accounts"))
        .join(
            components.groupBy("root").agg(F.count("*").alias("other_persons")),
            "root",
            "left",
        )
        .select(
            "root",
            "cluster_id",
            "accounts",
            (coalesce_zero("other_persons") + 1).alias("persons"),
        )
    )
    unlinked_accounts = edges.filter(F.col("anchor").isNull()).select(
        "customer_id",
        F.col("customer_id").alias("cluster_id"),
        F.lit(1).alias("accounts"),
        F.lit(0).alias("persons"),
    )
    return lookup(members, clusters, "root").drop("root").unionByName(unlinked_accounts)


def _create_scratch_store(spark: SparkSession) -> HistoryStore:
    return HistoryStore(spark, scratch_folder(spark, "history"), CUSTOMER_HISTORY)


def _materialize_clean_customers(export: Export) -> DataFrame:
    """Materialize the cleaned customers because the store reads them twice: for key validation and for the merge."""
    return materialize(export.silver(CUSTOMERS), "customers")


def _prepare_history_and_batch(export: Export) -> tuple[HistoryStore, DataFrame]:
    """Return a history store backfilled with the runs before the export, and the export's cleaned customers."""
    store = _create_scratch_store(export.spark)
    _, customers = run_steps_concurrently(
        export.spark,
        lambda: backfill(store, export.earlier_extracts()),
        lambda: _materialize_clean_customers(export),
    )
    return store, customers


def _prepare_extracts_and_runs(
    export: Export, leading_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the leading columns of all cleaned extracts, and the numbered runs."""
    extracts = export.customer_extracts().select(*leading_columns, INGESTION_TIMESTAMP)
    return clean_extracts(extracts), number_runs(get_run_timestamps(extracts))

"""Data quality reports on an export's raw tables and the effect of cleaning them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, coalesce_zero
from tillhouse.operators.cleaning import (
    KEPT,
    convert,
    get_dropped_rows,
    is_dedup_candidate,
    has_required_values,
    trim_strings,
)
from tillhouse.operators.columns import select_without_inlining
from tillhouse.operators.joins import lookup
from tillhouse.operators.profile import labelled, profile_columns
from tillhouse.operators.quality import find_duplicate_values
from tillhouse.operators.specs import Field, TableSpec
from tillhouse.runtime import (
    create_local_dataframe,
    overwrite_parquet,
    map_concurrently,
    scratch_folder,
)
from tillhouse.sources.shop import Export
from tillhouse.tables import ITEMS, ORDERS, PAYMENTS, SOURCE_TABLES, raw_name

# With this many counters the sketch error is below 0.1% of the row count, so the threshold includes every key with
# at least 1% of the rows and none with under 0.5%. At most 1 / 0.0065 keys can pass it.
HOT_KEY_COUNTERS = 4096
HOT_KEY_SHARE = 0.0075
MAX_HOT_KEYS = 200


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows before and after cleaning, without writing anything."""
    export = Export(spark, data_dir)

    def count_rows(table: TableSpec) -> tuple[str, int, int]:
        return (
            raw_name(table),
            export.raw(table).count(),
            export.silver(table, *table.key).count(),
        )

    schema = "table_name string, raw_rows bigint, clean_rows bigint"
    return create_local_dataframe(
        spark, map_concurrently(spark, count_rows, SOURCE_TABLES), schema
    )


def silver_rejects(
    spark: SparkSession, data_dir: str, quarantine_root: str | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning drops, with its reason, and count each table's rows by outcome.

    The outcomes are: missing required value, out of range, duplicate key, or kept. Each table is written to a
    Parquet folder under ``quarantine_root``, which is overwritten on a rerun.
    """
    export = Export(spark, data_dir)
    quarantine_root = quarantine_root or scratch_folder(spark, "quarantine")

    def quarantine_rejects(table: TableSpec) -> list[tuple[str, str, int]]:
        raw_df = export.raw(table)
        quarantined_df = overwrite_parquet(
            get_dropped_rows(raw_df, table), f"{quarantine_root}/{raw_name(table)}"
        )
        outcome_counts = dict(quarantined_df.groupBy("outcome").count().collect())
        outcome_counts[KEPT] = raw_df.count() - sum(outcome_counts.values())
        return [
            (raw_name(table), outcome, count)
            for outcome, count in outcome_counts.items()
            if count
        ]

    counts = [
        row
        for rows in map_concurrently(spark, quarantine_rejects, SOURCE_TABLES)
        for row in rows
    ]
    return create_local_dataframe(
        spark, counts, "table_name string, outcome string, row_count bigint"
    )


def money_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile item prices and payment values from the raw export to the rows attributable to a customer.

    Reports the row count and amount remaining after each step, which explains why a report's total differs from
    the source system's.
    """
    export = Export(spark, data_dir)
    orders = export.with_customer(
        export.silver(ORDERS, "order_id", "customer_id"), "customer_unique_id"
    )

    def build_waterfall(table: TableSpec, amount_col: str) -> DataFrame:
        typed_df = convert(export.raw(table), table)
        joined_df = lookup(
            export.silver(table, "order_id", amount_col), orders, "order_id"
        )
        cleaning_steps = {
            "exported": F.lit(True),
            "complete": has_required_values(table),
            "in_range": is_dedup_candidate(table),
        }
        join_steps = {
            "deduplicated": F.lit(True),
            "known_order": F.col("customer_id").isNotNull(),
            "known_customer": F.col("customer_unique_id").isNotNull(),
        }
        cleaning_totals = _aggregate_by_step(
            typed_df, amount_col, cleaning_steps, first_step=1
        )
        return cleaning_totals.union(
            _aggregate_by_step(
                joined_df, amount_col, join_steps, first_step=len(cleaning_steps) + 1
            )
        )

    amount_cols = {ITEMS: "price", PAYMENTS: "payment_value"}
    return labelled(
        {
            raw_name(table): build_waterfall(table, amount_col)
            for table, amount_col in amount_cols.items()
        }
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, successful casts and failed casts for each numeric and date/time column.

    Cleaning silently turns failed casts into nulls, so ``example`` shows the most frequent value that failed.
    """
    export = Export(spark, data_dir)
    key_cols = ["table_name", "column_name"]
    typed_fields = {
        table: [field for field in table.fields if field.kind.sql_type != "string"]
        for table in SOURCE_TABLES
    }
    cells = labelled(
        {
            raw_name(table): _unpivot_cells(export.raw(table), fields)
            for table, fields in typed_fields.items()
            if fields
        }
    )

    count = F.col("count")
    cast_failed = F.col("failed_text").isNotNull()
    outcomes = {
        "missing": ~F.col("converts") & ~cast_failed,
        "converted": F.col("converts"),
        "failed": cast_failed,
    }
    totals = (
        cells.groupBy(*key_cols, "converts", "failed_text")
        .count()
        .groupBy(*key_cols)
        .agg(
            *(
                F.sum(F.when(condition, count)).alias(name)
                for name, condition in outcomes.items()
            ),
            F.min_by(
                "failed_text", F.when(cast_failed, F.struct(-count, "failed_text"))
            ).alias("example"),
        )
    )
    column_keys = [
        (raw_name(table), field.name)
        for table, fields in typed_fields.items()
        for field in fields
    ]
    declared_columns = create_local_dataframe(
        spark, column_keys, "table_name string, column_name string"
    )
    return declared_columns.join(totals, key_cols, "left").withColumns(
        {name: coalesce_zero(name) for name in outcomes}
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate values of an export's single-column keys. ``n_variants`` above 1 means the rows conflict."""
    export = Export(spark, data_dir)

    def find_duplicate_keys(table: TableSpec) -> DataFrame:
        (key,) = table.key
        return find_duplicate_values(trim_strings(export.raw(table)), key).select(
            F.lit(key).alias("column_name"),
            F.col(key).alias("key_value"),
            "n_records",
            "n_variants",
        )

    return labelled(
        {
            raw_name(table): find_duplicate_keys(table)
            for table in SOURCE_TABLES
            if len(table.key) == 1
        }
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns in one scan per table: null and blank counts, max length and approximate distinct count.

    Only the distinct count is estimated, using a HyperLogLog sketch with 2^14 registers (standard error below 1%).
    """
    export = Export(spark, data_dir)
    metrics = {
        "row_count": "count(*)",
        "null_count": "count_if({column} IS NULL)",
        "blank_count": "count_if(trim({column}) = '')",
        "max_length": "max(length({column}))",
        # The sketch ignores the empty string, so count it separately.
        "approx_distinct": "hll_sketch_estimate(hll_sketch_agg({column}, 14)) + least(count_if({column} = ''), 1)",
    }
    profile_df = labelled(
        {
            raw_name(table): profile_columns(export.raw(table), metrics)
            for table in SOURCE_TABLES
        }
    )
    return profile_df.drop("position")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and products with about 1% or more of the raw items, in one scan and bounded memory."""
    metrics = {
        "total_rows": "count(*)",
        "frequent": f"approx_top_k(trim({{column}}), {MAX_HOT_KEYS}, {HOT_KEY_COUNTERS})",
    }
    profile_df = profile_columns(
        Export(spark, data_dir).raw(ITEMS), metrics, ["seller_id", "product_id"]
    )
    top_keys = profile_df.select(
        "column_name",
        F.inline("frequent").alias("key_value", "approx_rows"),
        "total_rows",
    )
    return top_keys.filter(
        F.col("key_value").isNotNull()
        & (F.col("approx_rows") >= F.col("total_rows") * HOT_KEY_SHARE)
    )


def _aggregate_by_step(
    df: DataFrame, amount_col: str, steps: dict[str, Column], first_step: int
) -> DataFrame:
    """Return one row per step with the count and total amount of the rows matching its condition, in one scan."""
    totals = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            F.count_if(condition).alias("row_count"),
            money_sum(F.when(condition, F.col(amount_col))).alias("amount"),
        )
        for step_no, (step, condition) in enumerate(steps.items(), first_step)
    ]
    return df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def _unpivot_cells(raw_df: DataFrame, fields: list[Field]) -> DataFrame:
    """Unpivot to one row per cell. Only failed casts keep their text, so the rest aggregate before the shuffle."""

    def build_cell_struct(field: Field) -> Column:
        text = F.trim(field.name)
        cast_succeeded = F.col(f"{field.name}_converts")
        failed_text = F.when(~cast_succeeded & (text != ""), text).alias("failed_text")
        return F.struct(
            F.lit(field.name).alias("column_name"),
            cast_succeeded.alias("converts"),
            failed_text,
        )

    cast_flags = [
        field.cleaned().isNotNull().alias(f"{field.name}_converts") for field in fields
    ]
    flagged_df = select_without_inlining(
        raw_df, *(field.name for field in fields), *cast_flags
    )
    return flagged_df.select(F.inline(F.array(*map(build_cell_struct, fields))))

"""Run data quality checks for the declared constraints and list the rows that violate them.

Each check produces one result row: ``model``, ``column_name``, ``check_name``, the number of ``failures``, and
whether it ``passed``. A failed check never stops the others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.operators.profile import labelled
from tillhouse.operators.quality import (
    NOT_NULL,
    RELATIONSHIPS,
    Check,
    evaluate_checks,
    find_null_violations,
    find_orphans,
)
from tillhouse.plans import constraints
from tillhouse.plans.marts import build_from_export, load_built_models
from tillhouse.plans.star import FACTS, ORDER_KEYS, Models
from tillhouse.plans.views import STAGING
from tillhouse.runtime import map_concurrently
from tillhouse.sources.shop import Export, open_shop
from tillhouse.sources.warehouse import Warehouse


def check_warehouse(
    warehouse: Warehouse, checks: Sequence[Check] = constraints.ALL_CHECKS
) -> DataFrame:
    """Evaluate checks on a warehouse's published views and stored tables, listing their files concurrently."""
    names = sorted(
        {check.model for check in checks}
        | {check.parent.model for check in checks if check.parent}
    )
    models = dict(zip(names, map_concurrently(warehouse.spark, warehouse.model, names)))
    return evaluate_checks(
        warehouse.spark,
        checks,
        lambda model, columns: models[model].select(*columns),
        sift=True,
    )


def check_models(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks on models that need not be persisted, as a dry run of a build."""

    def read_model(model: str, columns: list[str]) -> DataFrame:
        return (
            models.shop.silver(STAGING[model], *columns)
            if model in STAGING
            else models[model]
        )

    return evaluate_checks(models.shop.spark, checks, read_model)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from an export and run all 112 checks against that build."""
    return check_warehouse(build_from_export(Export(spark, data_dir)))


def quality_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keys of the cleaned tables and their six foreign key relationships."""
    return check_models(Models(open_shop(spark, data_dir)), constraints.STAGING_CHECKS)


def quality_intermediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the key, status and total columns of the intermediate models."""
    return check_models(
        Models(open_shop(spark, data_dir)), constraints.INTERMEDIATE_CHECKS
    )


def quality_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the surrogate and natural keys of the six dimensions."""
    return check_models(
        Models(open_shop(spark, data_dir)), constraints.DIMENSION_CHECKS
    )


def quality_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact tables' keys, measures and referential integrity against the dimensions."""
    models = Models(open_shop(spark, data_dir))
    models.share("dim_customers", ORDER_KEYS)
    return check_models(models, constraints.FACT_CHECKS)


def quality_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for issues that pass the daily checks but distort reports, such as sales without a product key."""
    models = load_built_models(open_shop(spark, data_dir))
    models.share("dim_customers", "dim_products", "dim_sellers")
    models["current_customers"] = models["dim_customers"].filter(F.col("is_current"))
    return check_models(models, constraints.ADVISORY_CHECKS)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per not-null violation in the fact tables, with the fact key and order ID for tracing."""
    models = Models(open_shop(spark, data_dir))
    models.share(ORDER_KEYS)

    def find_violations(fact: str) -> DataFrame:
        df = models[fact]
        required_cols = [
            check.column
            for check in constraints.FACT_CHECKS
            if (check.model, check.kind) == (fact, NOT_NULL)
        ]
        fact_key = F.col(df.columns[0]).alias("fact_key")
        return find_null_violations(df, required_cols).select(
            "column_name", fact_key, "order_id"
        )

    return labelled({fact: find_violations(fact) for fact in FACTS}, "model")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per foreign key violation in the cleaned tables, with the unmatched value and order ID."""
    shop = open_shop(spark, data_dir)

    def find_violations(fk_check: Check) -> DataFrame:
        child_df = shop.silver(
            STAGING[fk_check.model], *sorted({"order_id", fk_check.column})
        )
        parent_df = shop.silver(STAGING[fk_check.parent.model], fk_check.parent.column)
        return find_orphans(
            child_df, fk_check.column, parent_df, fk_check.parent.column
        ).select(
            F.lit(fk_check.model).alias("model"),
            F.lit(fk_check.column).alias("column_name"),
            F.lit(fk_check.parent.model).alias("parent_model"),
            F.col(fk_check.column).alias("missing_value"),
            "order_id",
        )

    return union_all(
        find_violations(check)
        for check in constraints.STAGING_CHECKS
        if check.kind == RELATIONSHIPS
    )

"""Reports on payment methods and how installments relate to order value and conversion."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, coalesce_zero, ratio
from tillhouse.operators.allocation import allocate
from tillhouse.runtime import materialize
from tillhouse.sources.shop import Export, ShopSource, open_shop
from tillhouse.tables import ITEMS, ORDERS, PAYMENTS

# Plan length assigned to visits that only offered payment in full.
SINGLE_INSTALLMENT = 1

# Estimates this close to zero depend on floating-point summation order, so they are reported as zero.
FLOAT_TOLERANCE = 1e-9


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, total value, value share and mean installments per payment type.

    Payments for unknown orders are included and null types form their own group, so the shares sum to one.
    """
    payments = open_shop(spark, data_dir).silver(
        PAYMENTS, "payment_type", "payment_installments", "payment_value"
    )
    type_totals = payments.groupBy("payment_type").agg(
        F.count("*").alias("payments"),
        money_sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("mean_installments"),
    )
    type_totals = materialize(type_totals, "payment-types")
    share = ratio(
        F.col("total_value"), type_totals.select(F.sum("total_value")).scalar()
    ).alias("value_share")
    return type_totals.select(
        "payment_type", "payments", "total_value", share, "mean_installments"
    )


def installments_vs_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total and mean amount paid, grouped by each order's maximum installment count."""
    return (
        _aggregate_payments_by_order(open_shop(spark, data_dir))
        .groupBy("max_installments")
        .agg(
            F.count("*").alias("orders"),
            money_sum("paid").alias("total_paid"),
            ratio(F.sum("paid"), F.count("paid")).alias("mean_paid"),
        )
    )


def installment_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least squares regression of log order value on installment count for each customer state.

    The slope approximates the relative increase in order value per installment. Estimates are null for states in
    which either variable is constant.
    """
    shop = open_shop(spark, data_dir)
    x, y = F.col("max_installments"), F.log("paid")
    order_payments = _aggregate_payments_by_order(shop).filter(
        x.isNotNull() & (F.col("paid") > 0)
    )
    orders = order_payments.join(
        shop.silver(ORDERS, "order_id", "customer_id"), "order_id", "left"
    )
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))

    def clean_estimate(estimate: Column) -> Column:
        return F.when(
            has_variance,
            F.when(F.abs(estimate) > FLOAT_TOLERANCE, estimate).otherwise(0.0),
        )

    return (
        shop.with_customer(orders, "customer_state")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("orders"),
            clean_estimate(F.regr_slope(y, x)).alias("slope"),
            clean_estimate(F.regr_intercept(y, x)).alias("intercept"),
            clean_estimate(F.regr_r2(y, x)).alias("r_squared"),
        )
    )


def installment_conversion_rate(
    spark: SparkSession, data_dir: str, visits: DataFrame | None = None
) -> DataFrame:
    """Compare checkout conversion rates by the longest installment plan offered.

    ``longest_plan`` is 1 if no plan was offered, and null if the offer was not logged. A visit is ``converted`` if it
    references a known order of any status, and counts in ``unknown_orders`` if its order ID has no match.
    ``no_payment`` and ``paid_in_installments`` are subsets of the converted visits. ``rate_difference`` is a plan's
    rate minus the no-plan baseline. ``visits`` overrides the ``checkout_visits`` table in ``data_dir``.
    """
    shop = open_shop(spark, data_dir)
    offered = F.col("offered_installments")
    plan = F.col("longest_plan")
    distinct_visits = (
        (Export(spark, data_dir).checkout_visits() if visits is None else visits)
        .select(
            "visit_id",
            F.when(
                offered.isNotNull(),
                F.greatest(F.array_max(offered), F.lit(SINGLE_INSTALLMENT)),
            ).alias("longest_plan"),
            F.nullif(F.trim("order_id"), F.lit("")).alias("order_id"),
        )
        .distinct()
    )
    # Pre-aggregate to one row per order and plan, which also collapses the many visits with a null join key.
    outcomes = (
        distinct_visits.groupBy("order_id", plan)
        .count()
        .join(
            shop.silver(ORDERS, "order_id").withColumn("is_known", F.lit(True)),
            "order_id",
            "left",
        )
        .join(
            _aggregate_payments_by_order(shop).withColumn("is_paid", F.lit(True)),
            "order_id",
            "left",
        )
    )
    conditions = {
        "visits": F.lit(True),
        "converted": F.col("is_known"),
        "unknown_orders": F.col("order_id").isNotNull() & F.col("is_known").isNull(),
        "no_payment": F.col("is_known") & F.col("is_paid").isNull(),
        "paid_in_installments": F.col("is_known") & (F.col("max_installments") > 1),
    }
    counts = [
        coalesce_zero(F.sum(F.when(cond, F.col("count")))).alias(name)
        for name, cond in conditions.items()
    ]
    rate = F.col("converted") / F.col("visits")
    variance = rate * (1 - rate) / F.col("visits")

    def get_baseline(metric: Column) -> Column:
        # The unpartitioned window is safe because there is only one row per plan.
        return F.max(F.when(plan == SINGLE_INSTALLMENT, metric)).over(
            Window.partitionBy()
        )

    rate_metrics = {
        "conversion_rate": rate,
        "rate_difference": F.when(plan > SINGLE_INSTALLMENT, rate - get_baseline(rate)),
        "standard_error": F.when(
            plan > SINGLE_INSTALLMENT, F.sqrt(variance + get_baseline(variance))
        ),
    }
    return outcomes.groupBy(plan).agg(*counts).withColumns(rate_metrics)


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's total per payment type pro rata across its items, exact to the cent.

    Items are weighted by price plus freight, with nulls treated as 0. For an order without items, each total stays on
    one row with null item columns, so ``allocated_value`` always sums to the total of all non-null payment values.
    """
    shop = open_shop(spark, data_dir)
    payments = shop.silver(
        PAYMENTS, "order_id", "payment_type", "payment_value"
    ).dropna(subset="payment_value")
    payment_totals = payments.groupBy("order_id", "payment_type").agg(
        money_sum("payment_value").alias("amount")
    )
    items = shop.silver(ITEMS, *ITEMS.key, "price", "freight_value")
    item_weights = items.select(
        *ITEMS.key,
        (coalesce_zero("price") + coalesce_zero("freight_value")).alias("weight")
    )
    return allocate(payment_totals, item_weights, on="order_id").withColumnRenamed(
        "share", "allocated_value"
    )


def _aggregate_payments_by_order(shop: ShopSource) -> DataFrame:
    payments = shop.silver(
        PAYMENTS, "order_id", "payment_installments", "payment_value"
    ).groupBy("order_id")
    return payments.agg(
        F.max("payment_installments").alias("max_installments"),
        F.sum("payment_value").alias("paid"),
    )

"""Allocate monetary amounts pro rata using the largest remainder method, preserving totals to the cent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TOTAL
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_running_totals


def allocate(amounts: DataFrame, parts: DataFrame, on: str) -> DataFrame:
    """Compute each part's ``share`` of every ``amount`` that matches it on the join key ``on``.

    The remaining columns on each side form its row key. ``amount`` and ``weight`` must be non-negative monetary
    values. Shares are rounded down, and leftover cents go to the parts with the largest remainders, with ties broken
    by the lowest part key. If all weights are 0, the amount is split evenly. An amount with no matching parts is
    returned in full, with nulls in the part columns.
    """
    amount_key = [name for name in amounts.columns if name != "amount"]
    part_key = [name for name in parts.columns if name not in (on, "weight")]
    parts = parts.withColumn("weight", _to_cents("weight", digits=15))
    totals = parts.groupBy(on).agg(
        F.sum("weight").alias("total_weight"), F.count("*").alias("part_count")
    )
    amounts_with_totals = amounts.withColumn(
        "amount", _to_cents("amount", digits=22)
    ).join(totals, on, "left")

    # Keep parts on the left so that Spark can split the skewed join when one amount matches a large share of them.
    joined = lookup(parts, amounts_with_totals, on, "inner")
    joined = joined.unionByName(
        amounts_with_totals.filter(F.col("part_count").isNull()),
        allowMissingColumns=True,
    )
    is_weighted = F.col("total_weight") > 0
    numerator = F.col("amount") * F.when(is_weighted, F.col("weight")).otherwise(1)
    denominator = F.when(is_weighted, F.col("total_weight")).otherwise(
        F.coalesce("part_count", F.lit(1))
    )
    remainder = numerator % denominator
    base_share = ((numerator - remainder) / denominator).cast("decimal(22,0)")
    rounded = joined.select(
        *amount_key,
        *part_key,
        "amount",
        base_share.alias("floor"),
        remainder.alias("lost"),
    )

    order_by = [F.desc("lost"), *map(F.asc_nulls_last, part_key)]
    ranked = with_running_totals(
        rounded,
        order_by,
        {"rank": F.lit(1), "given": F.col("floor")},
        amount_key,
        final_as="all",
    )
    extra_cent = (F.col("rank") <= F.col("amount") - F.col("all.given")).cast("int")
    return ranked.select(
        *amount_key,
        *part_key,
        ((F.col("floor") + extra_cent) / 100).cast(MONEY_TOTAL).alias("share"),
    )


def _to_cents(col_name: str, digits: int) -> Column:
    return (F.col(col_name) * 100).cast(f"decimal({digits},0)")

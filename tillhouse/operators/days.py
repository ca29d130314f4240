"""Date spines and daily totals over date intervals."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero

DAY = "full_date"

# Start date (inclusive) and end date (exclusive).
DateRange = tuple[date, date]


class WeightedInterval(NamedTuple):
    """An interval that contributes ``weight`` to each day from ``first`` (inclusive) to ``end`` (exclusive).

    It is ignored if ``first`` is null, and open-ended if ``end`` is null.
    """

    first: Column
    end: Column
    weight: Column | int = 1


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets_df = spark.range(0, max((end - start).days, 0), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(DAY)
    )


def in_date_range(day: Column, calendar: DateRange) -> Column:
    """True if ``day`` is in the half-open range ``calendar``, using the same bounds as ``date_spine``."""
    start, end = calendar
    return (day >= F.lit(start)) & (day < F.lit(end))


def sum_active_by_day(
    df: DataFrame, intervals: Mapping[str, WeightedInterval], calendar: DateRange
) -> DataFrame:
    """Return the total weight of the rows active on each calendar day, with one column per named interval.

    Regardless of length, an interval emits a positive delta at its start and a negative one at its end. Deltas are
    summed per day before the shuffle, so the final running sum, though single-task, sees only one row per day.
    """

    def build_delta(name: str, day: Column, delta: Column) -> Column:
        delta_columns = [
            (delta if other == name else F.lit(None)).alias(other)
            for other in intervals
        ]
        return F.struct(day.alias(DAY), *delta_columns)

    deltas = []
    for name, interval in intervals.items():
        start = F.greatest(interval.first, F.lit(calendar[0]))
        is_nonempty = interval.first.isNotNull() & (
            interval.end.isNull() | (start < interval.end)
        )
        deltas.append(
            F.when(is_nonempty, build_delta(name, start, F.lit(interval.weight)))
        )
        deltas.append(
            F.when(
                is_nonempty, build_delta(name, interval.end, -F.lit(interval.weight))
            )
        )

    daily_deltas_df = (
        df.select(F.inline(F.array(*deltas)))
        .filter(in_date_range(F.col(DAY), calendar))
        .groupBy(DAY)
        .agg(*(F.sum(name).alias(name) for name in intervals))
    )
    running_window = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    days_df = date_spine(df.sparkSession, *calendar).join(daily_deltas_df, DAY, "left")
    return days_df.select(
        DAY,
        *(
            coalesce_zero(F.sum(name).over(running_window)).alias(name)
            for name in intervals
        )
    )

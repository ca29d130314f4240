"""Projection and union helpers that need no shuffle."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_without_inlining(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``select``, but prevent expensive expressions from being inlined into downstream filters.

    Predicate pushdown copies a projection's expressions into the filters that follow it, so a regex would be
    re-evaluated for each. The optimizer does not look inside a generator, which here yields one row per input row.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)

"""Declarative data quality checks: list one check's violations, or count failures for many in a single pass."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.functions.names import quoted
from tillhouse.operators.cleaning import MAYBE_DUPLICATE, flag_possible_duplicates
from tillhouse.operators.columns import union_all
from tillhouse.operators.identifiers import pack_ids
from tillhouse.operators.joins import hide_partitioning
from tillhouse.runtime import create_local_dataframe

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"

# Every aggregated value carries one counter per check in its group, so groups are kept small.
_CHECKS_PER_GROUP = 4

# Takes a model name and the required columns, and returns the model's DataFrame.
ModelReader = Callable[[str, list[str]], DataFrame]


class ModelColumn(NamedTuple):
    """A column of a named model."""

    model: str
    column: str


@dataclass(frozen=True)
class Check:
    """A constraint on one column. A relationship (foreign key) check also names the referenced ``parent`` column."""

    model: str
    column: str
    kind: str
    parent: ModelColumn | None = None

    def __post_init__(self) -> None:
        if self.kind not in (NOT_NULL, UNIQUE, RELATIONSHIPS):
            raise ValueError(f"Unknown kind of check: {self.kind!r}")
        if (self.kind == RELATIONSHIPS) != (self.parent is not None):
            raise ValueError("Relationships, and only they, have a parent.")


class _CheckGroup(NamedTuple):
    """Checks that are evaluated by counting the same base values. The ``pool`` column holds the group's ID.

    Base values come from a unique or parent ``column`` of ``model``. If ``column`` is None, they are bitmasks,
    one per row that fails a not-null check, with a bit set for each failure.
    """

    model: str
    column: str | None
    checks: tuple[Check, ...]


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the offending column in ``column_name``."""
    names_if_null = [F.when(F.col(name).isNull(), name) for name in columns]
    invalid_df = df.filter(F.coalesce(*names_if_null).isNotNull())
    return invalid_df.withColumn(
        "column_name", F.explode(F.array_compact(F.array(*names_if_null)))
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their row count (``n_records``) and distinct row count (``n_variants``)."""
    variants_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    counts_df = variants_df.groupBy(column).agg(
        F.sum("_copies").alias("n_records"), F.count("*").alias("n_variants")
    )
    return counts_df.filter(F.col("n_records") > 1)


def find_orphans(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent."""
    parent_keys_df = hide_partitioning(
        parent_df.select(F.col(parent_column or column).alias(column)), [column]
    )
    return (
        child_df.filter(F.col(column).isNotNull())
        .join(parent_keys_df, column, "left_anti")
        .select(*child_df.columns)
    )


def evaluate_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    read_model: ModelReader,
    sift: bool = False,
) -> DataFrame:
    """Return each check's ``failures`` count and ``passed`` flag, using one scan per model and one large shuffle.

    Failures are null rows, duplicate values or orphaned child rows. A parent's values are counted together with
    those of all its children, so they are shuffled once and need no join. Partial aggregation before the shuffle
    keeps hot keys from causing skew. A child column should have the same type as its parent.

    Use ``sift`` for persisted models: columns that only need to be unique get an extra, eager scan, and then only
    their possible duplicates are shuffled. The results are the same.
    """
    groups = _group_checks(checks)
    columns_by_model = defaultdict(set)
    for check in checks:
        columns_by_model[check.model].add(check.column)
        if check.parent:
            columns_by_model[check.parent.model].add(check.parent.column)
    unfiltered_models = {check.model for check in checks if check.kind != NOT_NULL}
    unfiltered_models |= {check.parent.model for check in checks if check.parent}

    def read_rows_to_check(model: str) -> DataFrame:
        """Read a model, filtering to rows with nulls if only those matter. Spark pushes this below a view's joins."""
        names = sorted(columns_by_model[model])
        df = read_model(model, names)
        return (
            df
            if model in unfiltered_models
            else df.filter(" OR ".join(f"{quoted(name)} IS NULL" for name in names))
        )

    model_dfs = {model: read_rows_to_check(model) for model in columns_by_model}
    groups_by_id = dict(enumerate(groups))
    values_df = union_all(
        _unpivot_check_values(model, df, groups_by_id)
        for model, df in model_dfs.items()
    )
    unique_groups = {
        i: group
        for i, group in groups_by_id.items()
        if all(check.kind == UNIQUE for check in group.checks)
    }
    if sift and unique_groups:
        key_models = dict.fromkeys(group.model for group in unique_groups.values())
        keys_df = union_all(
            _unpivot_check_values(model, model_dfs[model], unique_groups)
            for model in key_models
        )
        flagged_df = flag_possible_duplicates(
            values_df, ["pool", "text", "number"], among=keys_df
        )
        values_df = flagged_df.filter(
            F.col(MAYBE_DUPLICATE) | ~F.col("pool").isin(*unique_groups)
        ).drop(MAYBE_DUPLICATE)

    # Role 0 marks a group's base values. The roles of its checks are numbered from 1.
    role_counts = F.array(
        *(
            F.count(F.when(F.col("role") == role, 1))
            for role in range(_CHECKS_PER_GROUP + 1)
        )
    )
    # Spark groups faster on non-nullable keys.
    filled_df = values_df.dropna("all", subset=["text", "number"]).fillna(
        {"pool": 0, "text": "", "number": 0}
    )
    counts_df = (
        pack_ids(filled_df, "text")
        .groupBy("pool", "text", "number")
        .agg(role_counts.alias("per_role"))
    )
    base_count = F.col("per_role")[0]
    not_null_group_ids = [
        group_id for group_id, group in enumerate(groups) if group.column is None
    ]
    violations_df = (
        counts_df.filter((base_count != 1) | F.col("pool").isin(not_null_group_ids))
        .select("*", F.posexplode("per_role").alias("role", "rows"))
        .groupBy("pool", "role")
        .agg(
            F.sum(base_count * F.getbit("number", "role")).alias(NOT_NULL),
            F.count_if(base_count > 1).alias(UNIQUE),
            F.sum(F.when(base_count == 0, F.col("rows"))).alias(RELATIONSHIPS),
        )
    )
    check_rows = [
        (group_id, role, check.model, check.column, check.kind)
        for group_id, group in enumerate(groups)
        for role, check in enumerate(group.checks, 1)
    ]
    kinds = (NOT_NULL, UNIQUE, RELATIONSHIPS)
    failures = F.coalesce(
        *(F.when(F.col("check_name") == kind, F.col(kind)) for kind in kinds), F.lit(0)
    )
    return (
        create_local_dataframe(
            spark,
            check_rows,
            "pool int, role int, model string, column_name string, check_name string",
        )
        .join(violations_df, ["pool", "role"], "left")
        .select(
            "model",
            "column_name",
            "check_name",
            failures.alias("failures"),
            (failures == 0).alias("passed"),
        )
    )


def _group_checks(checks: Sequence[Check]) -> list[_CheckGroup]:
    grouped = defaultdict(list)
    for check in checks:
        grouped[
            check.parent
            or (check.model, check.column if check.kind == UNIQUE else None)
        ].append(check)
    return [
        _CheckGroup(*key, batch)
        for key, group in grouped.items()
        for batch in batched(group, _CHECKS_PER_GROUP)
    ]


def _unpivot_check_values(
    model: str, df: DataFrame, groups: Mapping[int, _CheckGroup]
) -> DataFrame:
    """Unpivot a model into its values for each check group. Integers go in ``number``, other types in ``text``."""

    def to_value_sql(column: str) -> str:
        name = quoted(column)
        is_integer = isinstance(df.schema[column].dataType, IntegralType)
        return (
            f"string(NULL), bigint({name})"
            if is_integer
            else f"string({name}), bigint(NULL)"
        )

    def to_null_mask_sql(checks: Sequence[Check]) -> str:
        bits = (
            f"if({quoted(check.column)} IS NULL, {1 << role}L, 0L)"
            for role, check in enumerate(checks, 1)
        )
        return f"string(NULL), nullif({' + '.join(bits)}, 0L)"

    exprs = []
    for i, group in groups.items():
        if group.model == model:
            exprs.append(
                f"{i}, 0, {to_null_mask_sql(group.checks) if group.column is None else to_value_sql(group.column)}"
            )
        fk_checks = [
            (role, check)
            for role, check in enumerate(group.checks, 1)
            if check.parent and check.model == model
        ]
        exprs += [
            f"{i}, {role}, {to_value_sql(check.column)}" for role, check in fk_checks
        ]
    return df.selectExpr(
        f"stack({len(exprs)}, {', '.join(exprs)}) AS (pool, role, text, number)"
    )

"""Clean raw string data into typed, deduplicated rows using one projection, one filter and one shuffle."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.calendar import time_literal
from tillhouse.functions.names import normalize_name, quoted
from tillhouse.operators.columns import select_without_inlining
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.joins import lookup
from tillhouse.operators.specs import INGESTION_TIMESTAMP, SOURCE_FILE, Field, TableSpec
from tillhouse.runtime import materialize

# Possible cleaning outcomes for a raw row.
MISSING_REQUIRED = "missing_required"
OUT_OF_RANGE = "out_of_range"
DUPLICATE = "duplicate"
KEPT = "kept"

# Flag column for rows whose key is not known to be unique.
MAYBE_DUPLICATE = "_may_repeat"

# Hash width used to count keys. With a billion keys, the false positive rate is about 0.1%.
_HASH_BITS = 40

# The duplicate key bitmap holds at most 2^19 64-bit words, regardless of table size.
_WORD_BITS = 19


def normalize_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case the column names."""
    names = [normalize_name(name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def convert_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to the named columns, skipping any that are missing from ``df``."""
    return df.withColumns(
        {name: transform(F.col(quoted(name))) for name in names if name in df.columns}
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column. A blank value becomes '', not null."""
    return convert_columns(df, _string_columns(df), F.trim)


def add_lineage(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Put the ingestion timestamp and source file last. The reader must have added the source file column."""
    data_columns = [
        quoted(name)
        for name in df.columns
        if name not in (INGESTION_TIMESTAMP, SOURCE_FILE)
    ]
    return df.select(
        *data_columns, time_literal(run_ts).alias(INGESTION_TIMESTAMP), SOURCE_FILE
    )


def convert(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert the declared columns and put them first. Trim undeclared string columns, except the source file."""
    trimmable = set(_string_columns(raw_df)) - {SOURCE_FILE}
    declared = [field.cleaned().alias(field.name) for field in spec.fields]
    undeclared = [
        F.trim(quoted(name)).alias(name) if name in trimmable else quoted(name)
        for name in raw_df.columns
        if name not in spec.columns
    ]
    return select_without_inlining(raw_df, *declared, *undeclared)


def has_required_values(spec: TableSpec) -> Column:
    """True if no required column of a converted row is null. '' counts as a value."""
    return _all_of(
        F.col(field.name).isNotNull() for field in spec.fields if field.required
    )


def is_within_limits(spec: TableSpec) -> Column:
    """True if every value of a converted row is within its limit."""
    return _all_of(
        field.limit.allows(F.col(field.name)) for field in spec.fields if field.limit
    )


def is_dedup_candidate(spec: TableSpec) -> Column:
    """True if a converted row passes the validation rules that apply before deduplication."""
    return (
        has_required_values(spec)
        if spec.limits_last
        else has_required_values(spec) & is_within_limits(spec)
    )


def get_dedup_candidates(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert and filter rows without deduplicating them. Also supports streaming DataFrames."""
    spec = spec.limited_to(raw_df.columns)
    return convert(raw_df, spec).filter(is_dedup_candidate(spec))


def clean(
    raw_df: DataFrame,
    spec: TableSpec,
    observation: Observation | None = None,
    sift: bool = False,
) -> DataFrame:
    """Convert, filter and deduplicate to the minimum row per key. Rules on missing columns are skipped.

    ``observation`` receives ``raw_rows`` once the result is written. The count is carried through the shuffle and
    observed in the last stage, so it needs no second scan and task retries do not inflate it.
    Without an observation, the optimizer pushes the filter below the shuffle.

    ``sift`` gives the same result using three scans, the first of them eager, and shuffles only possible
    duplicates. Other rows stay in source order, which compresses better. Use it for persisted tables.
    """
    raw_df = normalize_names(raw_df)
    spec = spec.limited_to(raw_df.columns)

    def convert_and_deduplicate(
        subset_df: DataFrame, may_have_duplicates: bool
    ) -> DataFrame:
        df = convert(subset_df, spec).withColumn("_candidate", is_dedup_candidate(spec))
        if may_have_duplicates:
            return deduplicate_by_min(
                df, [*spec.key, "_candidate"], count_as="_raw_rows"
            )
        return df.withColumn("_raw_rows", F.lit(1))

    if sift and spec.key:
        unique_df, maybe_duplicate_df = split_possible_duplicates(raw_df, spec)
        df = convert_and_deduplicate(unique_df, False).union(
            convert_and_deduplicate(maybe_duplicate_df, True)
        )
    else:
        df = convert_and_deduplicate(raw_df, bool(spec.key))
    if observation is not None:
        df = df.observe(observation, F.sum("_raw_rows").alias("raw_rows"))
    return _apply_post_dedup_limits(df.filter(F.col("_candidate")), spec).drop(
        "_candidate", "_raw_rows"
    )


def clean_columns(
    raw_df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``clean(raw_df, spec).select(*columns)`` while reading and shuffling fewer columns.

    Rows are compared from left to right, so columns after the last requested one only break ties between
    rows that produce identical output. The optimizer cannot infer that they are safe to prune.
    """
    required = [field.name for field in spec.fields if field.required]
    range_checked = [field.name for field in spec.fields if field.limit]
    used_after_shuffle = [*columns, *range_checked] if spec.limits_last else columns
    last_used_index = max(spec.columns.index(name) for name in used_after_shuffle)
    shuffle_columns = [
        name
        for index, name in enumerate(spec.columns)
        if index <= last_used_index or name in spec.key
    ]
    read_columns = [
        name
        for name in spec.columns
        if name in (*shuffle_columns, *required, *range_checked)
    ]

    df = deduplicate_by_min(
        get_dedup_candidates(raw_df.select(*read_columns), spec).select(
            *shuffle_columns
        ),
        spec.key,
    )
    return _apply_post_dedup_limits(df, spec).select(*columns)


def get_dropped_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the raw rows that :func:`clean` drops, unchanged, with the rejection reason in ``outcome``."""
    # Row IDs distinguish identical rows. Materialize them because recomputation could assign different IDs.
    df = materialize(
        _get_possible_rejects(raw_df, spec).withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        "suspects",
    )
    converted_df = _convert_preserving_raw(
        df, spec.fields, raw_df.columns, F.col("_row")
    )
    deduped_df = deduplicate_by_min(
        converted_df.drop("_raw").filter(is_dedup_candidate(spec)), spec.key
    )
    outcome = (
        F.when(~has_required_values(spec), MISSING_REQUIRED)
        .when(~is_dedup_candidate(spec), OUT_OF_RANGE)
        .when(F.col("_row") != F.col("_kept_row"), DUPLICATE)
        .when(~is_within_limits(spec), OUT_OF_RANGE)
    )
    joined_df = lookup(
        converted_df,
        deduped_df.select(*spec.key, F.col("_row").alias("_kept_row")),
        spec.key,
    )
    return joined_df.select("_raw.*", outcome.alias("outcome")).dropna(subset="outcome")


def split_possible_duplicates(
    raw_df: DataFrame, spec: TableSpec, *extra_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those with a guaranteed unique key and those that may be duplicates.

    The ``extra_keys`` columns are treated as part of the key.
    """
    df = flag_possible_duplicates(raw_df, [*_cleaned_key_columns(spec), *extra_keys])
    names = list(map(quoted, raw_df.columns))
    return df.filter(~F.col(MAYBE_DUPLICATE)).select(names), df.filter(
        F.col(MAYBE_DUPLICATE)
    ).select(names)


def flag_possible_duplicates(
    df: DataFrame, key: Sequence[Column | str], among: DataFrame | None = None
) -> DataFrame:
    """Append ``MAYBE_DUPLICATE``, true for every row whose key is duplicated in ``among`` (default: ``df``).

    Keys are scanned eagerly, and only their truncated hashes are shuffled. Each duplicate hash sets one bit in a
    fixed-size bitmap, which is safe to broadcast. Collisions cause false positives, so flagged rows must still
    be compared by value. The input must be deterministic across reads.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(*key), 64 - _HASH_BITS).alias(
        "_key_hash"
    )
    word_index = F.shiftrightunsigned("_key_hash", _HASH_BITS - _WORD_BITS).alias(
        "_word"
    )
    bit_mask = F.expr("shiftleft(1L, int(_key_hash & 63))")
    duplicate_hashes_df = (
        (df if among is None else among)
        .groupBy(key_hash)
        .count()
        .filter(F.col("count") > 1)
    )
    bitmap_df = materialize(
        duplicate_hashes_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits")),
        "repeated-keys",
    )
    joined_df = (
        df.select("*", key_hash)
        .select("*", word_index)
        .join(F.broadcast(bitmap_df), "_word", "left")
    )
    is_bit_set = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined_df.select(*map(quoted, df.columns), is_bit_set.alias(MAYBE_DUPLICATE))


def _get_possible_rejects(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the raw rows that fail validation or may be duplicates, usually a small fraction of the table.

    Duplicates are found by counting key hashes, so that shuffle carries no strings, and a collision only adds a
    harmless false positive. If there are few duplicate hashes, Spark broadcasts them and no full rows are shuffled.
    """
    key_hash = _key_hash(spec)
    duplicate_hashes_df = materialize(
        raw_df.groupBy(key_hash).count().filter(F.col("count") > 1), "repeated-keys"
    )
    checked_fields = [field for field in spec.fields if field.required or field.limit]
    df = lookup(
        _convert_preserving_raw(raw_df, checked_fields, raw_df.columns, key_hash),
        duplicate_hashes_df,
        "_key_hash",
    )
    return df.filter(
        F.col("count").isNotNull()
        | ~has_required_values(spec)
        | ~is_within_limits(spec)
    ).select("_raw.*")


def _cleaned_key_columns(spec: TableSpec) -> list[Column]:
    return [field.cleaned() for field in spec.fields if field.name in spec.key]


def _key_hash(spec: TableSpec) -> Column:
    return F.xxhash64(*_cleaned_key_columns(spec)).alias("_key_hash")


def _convert_preserving_raw(
    df: DataFrame, fields: Sequence[Field], raw_columns: Sequence[str], extra: Column
) -> DataFrame:
    """Select the converted ``fields``, the original ``raw_columns`` in a ``_raw`` struct, and then ``extra``."""
    converted = [field.cleaned().alias(field.name) for field in fields]
    return select_without_inlining(
        df, *converted, F.struct(*map(quoted, raw_columns)).alias("_raw"), extra
    )


def _apply_post_dedup_limits(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.filter(is_within_limits(spec)) if spec.limits_last else df


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def _string_columns(df: DataFrame) -> list[str]:
    return [name for name, sql_type in df.dtypes if sql_type == "string"]

"""SCD Type 2 history: one row per version of a key, valid from one run (inclusive) to a later one (exclusive).

Every input is a full extract, so a key that is absent from a run has been deleted. Extracts hold at most
one row per key and run. A window over one key therefore sees at most one row per run, regardless of skew in
the raw data.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import time_literal
from tillhouse.operators.identifiers import pack_ids, unpack_ids
from tillhouse.operators.joins import hide_partitioning, lookup
from tillhouse.operators.ranking import number_distinct_values
from tillhouse.runtime import materialize

RUN_TS = "run_ts"


@dataclass(frozen=True)
class HistorySpec:
    """The natural key, tracked columns and validity column names of an SCD Type 2 table."""

    key: str
    tracked: tuple[str, ...]
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"

    def is_open(self) -> Column:
        """True for a version whose ``valid_to`` is null."""
        return F.col(self.valid_to).isNull()


def create_initial_versions(
    extract_df: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Open a version at ``run_ts`` for every row."""
    null_ts = F.lit(None).cast("timestamp_ntz")
    return extract_df.withColumns(
        {spec.valid_from: time_literal(run_ts), spec.valid_to: null_ts}
    )


def apply_extract(
    open_versions_df: DataFrame,
    extract_df: DataFrame,
    spec: HistorySpec,
    run_ts: datetime,
    close_missing: bool = True,
) -> DataFrame:
    """Merge one extract into the open versions, returning both the existing and the newly opened versions.

    A new key opens a version. A change in a tracked column (null-safe comparison) closes the current version and
    opens the next. With ``close_missing``, an absent key's version is closed without a successor. An unchanged
    version also keeps its untracked column values. The merge uses a single join.
    """
    row_struct = F.struct(*open_versions_df.columns)
    packable = [
        name
        for name in _packable_columns(open_versions_df, spec)
        if name in _packable_columns(extract_df, spec)
    ]
    old_df = pack_ids(open_versions_df, *packable).select(
        spec.key, row_struct.alias("old")
    )
    new_df = create_initial_versions(
        pack_ids(extract_df, *packable), spec, run_ts
    ).select(spec.key, row_struct.alias("new"))

    old, new = F.col("old"), F.col("new")
    has_changed = F.struct(*(old[name] for name in spec.tracked)) != F.struct(
        *(new[name] for name in spec.tracked)
    )
    should_close = F.when(new.isNull(), close_missing).otherwise(has_changed)
    existing_version = old.withField(
        spec.valid_to, F.when(should_close, time_literal(run_ts))
    )
    new_version = F.when(old.isNull() | has_changed, new)
    versions_df = (
        old_df.join(new_df, spec.key, "full")
        .select(F.explode(F.array(existing_version, new_version)).alias("version"))
        .filter(F.col("version").isNotNull())
        .select("version.*")
    )
    return unpack_ids(versions_df, *packable)


def number_runs(run_times_df: DataFrame) -> DataFrame:
    """Return each distinct ``run_ts`` with its ``run_no`` and ``next_run_ts``.

    Materializing the result makes its size known before a join, which avoids shuffling on low-cardinality ``run_ts``.
    """
    runs_df = number_distinct_values(run_times_df, RUN_TS, "run_no")
    next_runs_df = runs_df.select(
        (F.col("run_no") - 1).alias("run_no"), F.col(RUN_TS).alias("next_run_ts")
    )
    return materialize(runs_df.join(next_runs_df, "run_no", "left"), "runs")


def build_history(
    extracts_df: DataFrame, runs_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Build the history of any number of runs in one shuffle, as if they had been applied sequentially.

    ``extracts_df`` has a ``run_ts`` column and ``runs_df`` comes from :func:`number_runs`. A row that already has a
    ``valid_from``, such as a persisted open version, keeps it.
    """
    if spec.valid_from not in extracts_df.columns:
        extracts_df = extracts_df.withColumn(spec.valid_from, F.col(RUN_TS))
    window = Window.partitionBy(spec.key).orderBy("run_no")

    def build_state(run_offset: int) -> Column:
        return F.struct((F.col("run_no") + run_offset).alias("run_no"), *spec.tracked)

    # A version starts unless the previous run has the same values, and ends unless the next run does.
    is_start = F.col("_starts")
    is_end = F.col("_ends")
    packable = _packable_columns(extracts_df, spec)
    flagged_df = lookup(pack_ids(extracts_df, *packable), runs_df, RUN_TS).withColumns(
        {
            "_starts": ~F.lag(build_state(0)).over(window).eqNullSafe(build_state(-1)),
            "_ends": ~F.lead(build_state(0)).over(window).eqNullSafe(build_state(1)),
        }
    )
    # Once intermediate rows are filtered out, a version's first row is directly followed by its last.
    valid_to = F.when(is_end, F.col("next_run_ts")).otherwise(
        F.lead("next_run_ts").over(window)
    )
    versions_df = (
        flagged_df.filter(is_start | is_end)
        .withColumn(spec.valid_to, valid_to)
        .filter(is_start)
    )
    return unpack_ids(versions_df, *packable).select(
        *(name for name in extracts_df.columns if name != RUN_TS), spec.valid_to
    )


def find_absences(
    extracts_df: DataFrame, runs_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the last record before each deletion of a key, with ``deleted_at``, ``returned_at`` and ``runs_absent``."""
    window = Window.partitionBy(spec.key).orderBy("run_no")
    next_seen_run = F.lead("run_no", default=runs_df.count() + 1).over(window)
    records_df = lookup(extracts_df, runs_df, RUN_TS).select(
        *extracts_df.columns,
        F.col("next_run_ts").alias("deleted_at"),
        F.lead(RUN_TS).over(window).alias("returned_at"),
        (next_seen_run - F.col("run_no") - 1).alias("runs_absent"),
    )
    return records_df.filter(F.col("runs_absent") > 0)


def classify_run_events(
    extracts_df: DataFrame, runs_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Classify the change ``event`` for each key and run as new, returned, changed, unchanged or deleted."""
    window = Window.partitionBy(spec.key).orderBy("run_no")
    run_no = F.col("run_no")
    tracked_values = F.struct(*spec.tracked)
    last_seen_run = F.lag(run_no).over(window)
    event_type = (
        F.when(last_seen_run.isNull(), "new")
        .when(last_seen_run < run_no - 1, "returned")
        .when(F.lag(tracked_values).over(window) != tracked_values, "changed")
        .otherwise("unchanged")
    )
    deleted_at = F.when(
        ~F.lead(run_no).over(window).eqNullSafe(run_no + 1), F.col("next_run_ts")
    )
    events_df = lookup(extracts_df, runs_df, RUN_TS).withColumns(
        {"event": event_type, "deleted_at": deleted_at}
    )

    delete_event = F.struct(
        F.col("deleted_at").alias(RUN_TS), F.lit("deleted").alias("event")
    )
    return events_df.select(
        spec.key, F.inline(F.array(F.struct(RUN_TS, "event"), delete_event))
    ).dropna(subset=RUN_TS)


def join_version_as_of(
    events_df: DataFrame, time_column: str, versions_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Join each event to the ``version`` of its key that was valid at ``time_column``, and to the ``current`` one.

    Both are structs of the tracked columns, or null. ``match_status`` is the first that applies of
    'unknown_key', 'no_time', 'matched', 'before_history' and 'deleted'. Each event matches exactly one period of its
    key in a single join, so no deduplication is needed and a hot key's events can be split across tasks.
    """
    event_ts = F.col(time_column)
    start = F.col("_since")
    end = F.col("_until")
    # An event with a null timestamp matches the only period with a null start.
    in_period = (start.isNull() | (start <= event_ts)) & F.coalesce(
        event_ts < end, F.lit(True)
    )
    periods_df = hide_partitioning(_fill_validity_gaps(versions_df, spec), ["_key"])
    joined_df = events_df.join(
        periods_df, (F.col(spec.key) == F.col("_key")) & in_period, "left"
    )
    status = (
        F.when(F.col("_key").isNull(), "unknown_key")
        .when(event_ts.isNull(), "no_time")
        .otherwise(F.col("_status"))
    )
    return joined_df.select(
        *events_df.columns, "version", "current", status.alias("match_status")
    )


def _packable_columns(df: DataFrame, spec: HistorySpec) -> list[str]:
    """Return the string columns that are only compared for equality, and so can be packed for a shuffle."""
    return [
        name
        for name, sql_type in df.dtypes
        if sql_type == "string" and name in (spec.key, *spec.tracked)
    ]


def _fill_validity_gaps(versions_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build gapless periods for each key: its versions, the time before the first, and the time after deletions."""
    window = Window.partitionBy(spec.key).orderBy(spec.valid_from)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_from = F.col(spec.valid_from)
    valid_to = F.col(spec.valid_to)
    tracked_values = F.struct(*spec.tracked)
    windowed_df = versions_df.withColumns(
        {
            "_is_first": F.lag(valid_from).over(window).isNull(),
            "_next_start": F.lead(valid_from).over(window),
            "current": F.last(F.when(spec.is_open(), tracked_values)).over(
                unbounded_window
            ),
        }
    )

    def build_period(
        status: str, start: Column | None, end: Column, version: Column | None = None
    ) -> Column:
        fields = {"_status": status, "_since": start, "_until": end, "version": version}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    next_start = F.col("_next_start")
    periods = F.array(
        F.when(F.col("_is_first"), build_period("before_history", None, valid_from)),
        build_period("matched", valid_from, valid_to, tracked_values),
        F.when(
            ~valid_to.eqNullSafe(next_start),
            build_period("deleted", valid_to, next_start),
        ),
    )
    return windowed_df.select(
        F.col(spec.key).alias("_key"), "current", F.inline(periods)
    ).dropna(subset="_status")

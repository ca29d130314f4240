"""Persisted SCD Type 2 history, the only warehouse state that cannot be rebuilt from the current export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import format_path_timestamp, time_literal
from tillhouse.operators.history import (
    RUN_TS,
    HistorySpec,
    apply_extract,
    create_initial_versions,
    number_runs,
    build_history,
)
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.versioned import TableVersion, VersionedTable

_OPEN = "open"


class RefusedExtract(ValueError):
    """Raised when an extract would corrupt the history."""


class HistoryStore:
    """An SCD Type 2 table that applies each run atomically and idempotently.

    Closed versions are immutable, so they are written once, by the run that closes them. A run reads and
    rewrites only the open versions, regardless of the size of the history.
    """

    def __init__(self, spark: SparkSession, root: str, spec: HistorySpec):
        self.table = VersionedTable(spark, root)
        self.spec = spec

    def read(self) -> DataFrame:
        """Read all stored record versions."""
        return self.table.read()

    def last_run(self) -> datetime | None:
        """Return the timestamp of the last applied run, or None if the store is empty."""
        return _last_run(self.table.latest())

    def apply(
        self, extract: DataFrame, run_ts: datetime, close_missing: bool = True
    ) -> bool:
        """Merge one extract. Return False without making changes if this run was already applied.

        The extract is treated as a full snapshot, so missing keys are closed unless ``close_missing`` is False.
        """
        base_version = self.table.latest()
        last_run_ts = _last_run(base_version)
        if run_ts == last_run_ts:
            return False
        if last_run_ts and run_ts < last_run_ts:
            raise RefusedExtract(
                f"The history already reaches {last_run_ts}, so it cannot take a run of {run_ts}."
            )
        self._require_sound_keys(extract)
        if base_version:
            history_df = apply_extract(
                self.table.read(base_version, [_OPEN]),
                extract,
                self.spec,
                run_ts,
                close_missing,
            )
        else:
            history_df = create_initial_versions(extract, self.spec, run_ts)
        self._commit(base_version, history_df, run_ts)
        return True

    def extend(self, extracts: DataFrame, run_timestamps: DataFrame) -> bool:
        """Merge multiple runs in one commit. Return False if none is newer than the last applied run.

        Both inputs have a ``run_ts`` column. ``run_timestamps`` also includes runs with no rows, and
        ``extracts`` holds at most one row per key and run. Runs at or before the last applied run are skipped.
        """
        base_version = self.table.latest()
        last_run_ts = _last_run(base_version)
        if base_version:
            # Treat the open versions as the last run's extract, so they form the baseline for the new runs.
            is_new = F.col(RUN_TS) > time_literal(last_run_ts)
            open_versions = self.table.read(base_version, [_OPEN]).drop(
                self.spec.valid_to
            )
            new_extracts = extracts.filter(is_new).withColumn(
                self.spec.valid_from, F.col(RUN_TS)
            )
            extracts = open_versions.withColumn(
                RUN_TS, time_literal(last_run_ts)
            ).unionByName(new_extracts)
            last_run_df = create_local_dataframe(
                self.table.spark, [(last_run_ts,)], f"{RUN_TS} timestamp_ntz"
            )
            run_timestamps = last_run_df.union(
                run_timestamps.select(RUN_TS).filter(is_new)
            )
        runs = number_runs(run_timestamps)
        max_run_ts = runs.agg(F.max(RUN_TS)).first()[0]
        if base_version and max_run_ts == last_run_ts:
            return False
        self._commit(
            base_version,
            build_history(extracts, runs, self.spec),
            max_run_ts or datetime.min,
        )
        return True

    def _require_sound_keys(self, extract: DataFrame) -> None:
        key = self.spec.key
        violation = (
            extract.groupBy(key)
            .count()
            .filter(F.col(key).isNull() | (F.col("count") > 1))
            .first()
        )
        if violation:
            raise RefusedExtract(
                f"{key} must be filled and unique, but {violation['count']} rows have {violation[key]!r}."
            )

    def _commit(
        self, base_version: TableVersion | None, history_df: DataFrame, run_ts: datetime
    ) -> None:
        partition = F.when(self.spec.is_open(), _OPEN).otherwise(
            f"closed-{format_path_timestamp(run_ts)}"
        )
        self.table.commit(
            base_version,
            history_df,
            partition,
            replacing=[_OPEN],
            notes={"last_run": run_ts.isoformat()},
        )


def _last_run(version: TableVersion | None) -> datetime | None:
    return datetime.fromisoformat(version.notes["last_run"]) if version else None

"""Daily pipeline that loads a directory of CSV files into a validated star schema with customer history."""

import logging
import time
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import format_path_timestamp
from tillhouse.operators.days import DateRange
from tillhouse.plans.checks import check_warehouse
from tillhouse.plans.loading import load_typed_tables
from tillhouse.plans.marts import rebuild_marts, restore_catalog, summarize_marts
from tillhouse.plans.silver import refresh_silver
from tillhouse.runtime import overwrite_parquet
from tillhouse.sources import files
from tillhouse.sources.history_store import RefusedExtract
from tillhouse.sources.landing import LANDED, SPLIT_BYTES, land_files
from tillhouse.sources.shop import Loaded
from tillhouse.sources.versioned import CommitLog
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CUSTOMERS

logger = logging.getLogger(__name__)

# Each stage is a DailyRun method. It may return counts, one row per source table, which are saved in its report.
STAGES = ("land", "clean", "load", "snapshot", "build", "check")


class InvalidRerunError(ValueError):
    """Raised when the requested rerun is not allowed. No state has been modified."""


class IncompleteDelivery(RuntimeError):
    """Raised when a source file is missing or empty.

    Continuing would truncate its table or close every open customer version.
    """


@dataclass
class DailyRun:
    """A single pipeline run, identified by its timestamp.

    Each completed stage persists a small report as a checkpoint. Restarting the same run, from any process, resumes
    at the first stage without a report. Restarting a completed run changes no data.
    """

    warehouse: Warehouse
    source_dir: str
    run_ts: datetime
    calendar: DateRange | None = None
    multi_line: bool = False
    retries: int = 2
    retry_delay: timedelta = timedelta(0)
    piece_bytes: int = SPLIT_BYTES

    def run(self, from_stage: str | None = None) -> DataFrame:
        """Run the pending stages in order and return the data quality check results.

        Pass ``from_stage`` to rerun that stage and all later ones, e.g. after correcting a source or the calendar.
        The rerun is rejected if an earlier stage is incomplete. Rerunning from ``snapshot`` or earlier is also
        rejected once this run has been committed to the history, which would otherwise no longer match the tables.

        A stage that exhausts its retries raises, and no later stage starts. Failed checks do not raise or
        roll back the build; the caller decides how to handle them.
        """
        reports = self._reports_before(from_stage) if from_stage else self.reports()
        pending = [stage for stage in STAGES if stage not in reports]
        if pending:
            self._require_latest_run()
        if from_stage:
            self._record(reports)
        if "build" not in pending:
            restore_catalog(self.warehouse)
        for stage in pending:
            reports[stage] = self._with_retries(stage)
            self._record(reports)
        return self.verdicts()

    def land(self) -> DataFrame:
        """Copy the source files into the bronze layer as a delivery named after the run."""
        bronze_root = self.warehouse.bronze_root
        statuses = land_files(
            self._spark,
            self.source_dir,
            bronze_root,
            self._label,
            piece_bytes=self.piece_bytes,
        )
        if errors := [
            f"{row.table_name} is {row.status}"
            for row in statuses.collect()
            if row.status != LANDED
        ]:
            raise IncompleteDelivery(f"In {self.source_dir}, {' and '.join(errors)}.")
        return statuses

    def clean(self) -> DataFrame:
        """Overwrite the silver tables from this run's delivery."""
        bronze_root = self.warehouse.bronze_root
        silver_root = self.warehouse.silver_root
        return refresh_silver(
            self._spark,
            bronze_root,
            silver_root,
            self.run_ts,
            self._label,
            self.multi_line,
        )

    def load(self) -> DataFrame:
        """Reload the typed tables."""
        return load_typed_tables(self.warehouse)

    def snapshot(self) -> None:
        """Merge the loaded customers into the SCD2 history."""
        self.warehouse.history.apply(
            Loaded(self.warehouse).silver(CUSTOMERS), self.run_ts
        )

    def build(self) -> None:
        """Publish the views and rebuild the dimension and fact tables."""
        rebuild_marts(self.warehouse, self.calendar)

    def check(self) -> None:
        """Evaluate all checks and write the results to the run directory."""
        overwrite_parquet(check_warehouse(self.warehouse), f"{self._folder}/checks")

    def reports(self) -> dict[str, dict[str, Any]]:
        """Return each completed stage's ``attempts``, last attempt duration (``seconds``) and counts (``tables``)."""
        commit_number = self._log.last_number()
        return self._log.read(commit_number) if commit_number else {}

    def verdicts(self) -> DataFrame:
        """Read the stored check results of a completed run."""
        return self._spark.read.parquet(f"{self._folder}/checks")

    def summary(self) -> DataFrame:
        """Summarize the stored dimension and fact tables, including the number of failed checks for each."""
        failed_count = F.count_if(~F.col("passed")).alias("failed_checks")
        failures = (
            self.verdicts()
            .groupBy(F.col("model").alias("table_name"))
            .agg(failed_count)
        )
        return summarize_marts(self.warehouse).join(failures, "table_name", "left")

    @property
    def _spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def _label(self) -> str:
        return format_path_timestamp(self.run_ts)

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.runs_root}/{self._label}"

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self._spark, f"{self._folder}/reports")

    def _record(self, reports: dict[str, dict[str, Any]]) -> None:
        self._log.add(self._log.last_number() + 1, reports)

    def _reports_before(self, stage: str) -> dict[str, dict[str, Any]]:
        """Validate a rerun from ``stage`` and return the reports of its upstream stages."""
        if stage not in STAGES:
            raise InvalidRerunError(
                f"There is no stage {stage!r}. The stages are {', '.join(STAGES)}."
            )
        upstream_stages = STAGES[: STAGES.index(stage)]
        reports = self.reports()
        if pending := [name for name in upstream_stages if name not in reports]:
            raise InvalidRerunError(
                f"The run cannot go on from {stage} while {pending[0]} is unfinished."
            )
        if (
            "snapshot" not in upstream_stages
            and self.warehouse.history.last_run() == self.run_ts
        ):
            raise InvalidRerunError(
                f"The history has already taken the run {self._label}. Load corrections as a later run."
            )
        return {name: reports[name] for name in upstream_stages}

    def _require_latest_run(self) -> None:
        """Raise if a newer run has started, since the silver and typed tables may already contain its rows."""
        started_runs = [
            name
            for name in files.list_child_names(self._spark, self.warehouse.runs_root)
            if name[0].isdigit()
        ]
        if last_snapshot := self.warehouse.history.last_run():
            started_runs.append(format_path_timestamp(last_snapshot))
        if newer_runs := [label for label in started_runs if label > self._label]:
            raise RefusedExtract(
                f"The warehouse has already begun the run {max(newer_runs)}; {self._label} is older."
            )

    def _with_retries(self, stage: str) -> dict[str, Any]:
        for attempt in range(1, self.retries + 1):
            try:
                return self._attempt(stage, attempt)
            except Exception:
                logger.warning(
                    "%s failed; trying again in %s",
                    stage,
                    self.retry_delay,
                    exc_info=True,
                )
                time.sleep(self.retry_delay.total_seconds())
        return self._attempt(stage, self.retries + 1)

    def _attempt(self, stage: str, attempt: int) -> dict[str, Any]:
        logger.info(
            "Run %s: %s, attempt %d of %d",
            self._label,
            stage,
            attempt,
            self.retries + 1,
        )
        start_time = time.monotonic()
        counts = getattr(self, stage)()
        table_counts = (
            [] if counts is None else [row.asDict() for row in counts.collect()]
        )
        return {
            "attempts": attempt,
            "seconds": round(time.monotonic() - start_time, 1),
            "tables": table_counts,
        }

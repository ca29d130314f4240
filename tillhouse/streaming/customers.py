"""Update the SCD Type 2 customer history as full extracts arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import time_literal
from tillhouse.operators.specs import INGESTION_TIMESTAMP
from tillhouse.plans.customer_history import backfill
from tillhouse.sources.history_store import HistoryStore
from tillhouse.streaming.jobs import StreamJob
from tillhouse.streaming.merge_table import MergeTable
from tillhouse.tables import CUSTOMER_EXTRACTS_SCHEMA, CUSTOMER_HISTORY

logger = logging.getLogger(__name__)


class CustomerHistory(StreamJob):
    """Apply each batch's extract runs to the history table in a single commit.

    Runs must arrive complete and in chronological order, since a customer missing from a run is treated as deleted.
    Move a run's directory into place only once it is complete; setting ``files_per_batch`` raises an error. Rows
    that arrive after their run was applied are quarantined and logged as an error. Replaying a batch is a no-op.
    """

    input_schemas = (CUSTOMER_EXTRACTS_SCHEMA,)
    allows_partial_batches = False

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.history = HistoryStore(spark, f"{root}/history", CUSTOMER_HISTORY)
        self.quarantine = MergeTable(spark, f"{root}/quarantine")

    def transform(self, *streams: DataFrame) -> DataFrame:
        # Defer cleaning to the sink, which must also see runs that have no valid rows.
        (extracts,) = streams
        return extracts

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the quarantine first because it depends on the pre-batch history. A replay skips committed writes.
        if not self.quarantine.has_taken(batch_id):
            last_run = self.history.last_run()
            late_rows = batch_df.filter(
                F.col(INGESTION_TIMESTAMP) <= time_literal(last_run)
                if last_run
                else F.lit(False)
            )
            if late_count := late_rows.count():
                logger.error(
                    "Quarantining %d rows of runs up to %s, which were already applied",
                    late_count,
                    last_run,
                )
            self.quarantine.upsert(late_rows, batch_id)
        backfill(self.history, batch_df)

    def result(self) -> DataFrame:
        return self.history.read()

    def quarantined(self) -> DataFrame:
        return self.quarantine.read()

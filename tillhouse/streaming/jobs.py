"""Shared building blocks for streaming jobs: file sources, checkpointing and deduplication."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# By default, Spark ignores files over a week older than the newest one, which would drop late-arriving files.
_MAX_FILE_AGE = "36500d"

# A stream has a fixed schema, so a mismatched CSV header fails the query instead of misaligning columns.
FILE_FORMATS = {
    "parquet": {},
    "csv": {"header": True, "escape": '"', "enforceSchema": False},
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a directory and its subdirectories using an explicit schema."""
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **FILE_FORMATS[file_format]
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir)


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears. The query must run in update mode.

    Rows with the same key must be exact duplicates. ``dropDuplicates`` would shuffle them all to one task, whereas
    an aggregation combines them map-side first. The timestamp is constant within a batch, so a key is new when its
    min and max batch timestamps are equal. A watermark on a key column lets Spark evict state for old keys.
    """
    batch_time = F.col("_batch_time")
    value_aggs = [
        F.first(name).alias(name) for name in stream.columns if name not in key_cols
    ]
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"), *value_aggs)
        .filter(F.col("_is_new"))
        .select(*stream.columns)
    )


class StreamJob(ABC):
    """Base class for a streaming query whose output tables and checkpoint share a root directory.

    Restarting a job with the same root resumes from its checkpoint. Spark replays at most the last batch, which
    the output tables detect, so no data is lost or duplicated.
    """

    input_schemas: tuple[str, ...]
    # Whether files that arrive together may be split across micro-batches.
    allows_partial_batches = True

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw streams, one per input, into the stream written to the sink."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last completed batch."""

    def quarantined(self) -> DataFrame | None:
        """Return the rows the job could not apply, or ``None`` if it has no quarantine."""
        return None

    def start(
        self,
        *input_dirs: str,
        file_format: str = "parquet",
        every: str | None = None,
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, reading one directory per input.

        The query stops after processing all available files, or runs indefinitely if ``every`` sets a trigger interval.

        ``partitions`` overrides the session's shuffle partition count for this query. Spark fixes that
        count on the first start, so size it for the job's expected state growth.
        """
        if files_per_batch and not self.allows_partial_batches:
            raise ValueError(
                f"{type(self).__name__} must see all files that have arrived, and takes no limit on them."
            )
        inputs = zip(input_dirs, self.input_schemas, strict=True)
        streams = [
            read_file_stream(
                self.spark, input_dir, schema, file_format, files_per_batch
            )
            for input_dir, schema in inputs
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
        )
        # A query copies the session config when it starts, so the original value can be restored immediately.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(_SHUFFLE_PARTITIONS, partitions or original_partitions)
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)

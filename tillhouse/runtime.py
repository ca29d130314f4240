"""Spark session setup, shared scratch storage and helpers that run Spark jobs eagerly."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum number of concurrent Spark jobs per step. A step has about one job per source table.
CONCURRENT_JOBS = 8

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One daily run generates several hundred classes, and the default cache of 100 would compile many twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARQUET_CODEC = "spark.sql.parquet.compression.codec"

# Defaults that the cluster configuration or the caller can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The tables are mostly hex identifiers, which zstd stores in 40% less space than Snappy.
    _PARQUET_CODEC: "zstd",
    # Split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the input, so keep it on disk in RocksDB with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The name is unique to this process, so the folder is safe to delete.
_SCRATCH_FOLDER_NAME = f"tillhouse-{uuid.uuid4().hex}"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If ``master`` is omitted, ``spark-submit`` sets it.

    The settings only affect performance. Every job gives the same result in an externally created session.
    """
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec or else the project default, even in an externally created session."""
    return spark.conf.get(_PARQUET_CODEC, DEFAULT_SETTINGS[_PARQUET_CODEC])


def is_local_session(spark: SparkSession) -> bool:
    """Return True in local mode, where tasks share the driver's file system and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that all executors can access and that is deleted when the application exits."""
    file_system, scratch_root = files.resolve(
        spark, f"{_checkpoint_folder(spark)}/{_SCRATCH_FOLDER_NAME}"
    )
    file_system.mkdirs(scratch_root)
    file_system.deleteOnExit(scratch_root)
    return f"{file_system.makeQualified(scratch_root)}/{label}-{uuid.uuid4().hex}"


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_session(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    The copy survives executor loss, truncates the lineage and gives the optimizer accurate size statistics, so Spark
    broadcasts it only if it really is small. Filters on ``partition_by`` benefit from partition pruning.
    """
    folder = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(folder, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        files.without_wildcards(folder)
    )


def overwrite_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet folder with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(
        folder, compression=parquet_codec(rows.sparkSession)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(
        files.without_wildcards(folder)
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow so that no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose output is much larger than its input."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently, so small tables use the cores that large ones leave idle.

    Results are returned in input order. The first failure is raised only after all jobs have finished, so a
    retry never races with a straggler from the previous attempt.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def run_ahead(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Iterator[Result]]:
    """Run ``job`` on the items sequentially in a background thread while the ``with`` block consumes the results.

    A failure is raised only when the block reaches that item. No job is left running after the block exits.
    """
    pool = ThreadPoolExecutor(max_workers=1)
    try:
        yield pool.map(inheritable_thread_target(spark)(job), items)
    finally:
        pool.shutdown(cancel_futures=True)


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)

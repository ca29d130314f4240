"""Run NumPy code on blocks of texts inside Spark tasks."""

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.arrays import BLOCK_BYTES, iter_blocks
from tillhouse.llm.documents import sanitize_text
from tillhouse.runtime import is_local_session, scratch_folder
from tillhouse.sources import files

# By default Spark allows Arrow batches of up to 64 MB, and the JVM and the Python worker each hold copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_ARCHIVE_NAME = "tillhouse-tasks.zip"
_SESSION_SETUP_LOCK = threading.Lock()


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array | np.ndarray | list],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` in an Arrow UDF. It receives a block of non-null texts and returns one value per text."""
    prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_blocks(texts: pa.Array) -> pa.Array:
        results = (
            kernel(block) for block in iter_blocks(texts.cast(pa.string()), block_bytes)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(process_blocks, result_type)(sanitize_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield tuples of columns in ``schema`` order."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(pa.array, columns, arrow_schema.types)), schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def prepare_session(spark: SparkSession) -> None:
    """Make this library importable on executors, and lower the Arrow batch size unless the user has set it."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _SESSION_SETUP_LOCK:
        if is_local_session(spark):
            python_paths = [
                str(_PACKAGE_DIR.parent),
                *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
            ]
            sc.environment["PYTHONPATH"] = os.pathsep.join(
                dict.fromkeys(filter(None, python_paths))
            )
        elif not any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
            archive_path = f"{scratch_folder(spark, 'library')}/{_ARCHIVE_NAME}"
            files.write_bytes_atomically(spark, archive_path, build_library_zip())
            sc.addPyFile(archive_path)


def build_library_zip() -> bytes:
    """Package the library's modules as an importable ZIP archive."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()

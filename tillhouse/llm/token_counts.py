"""Incrementally maintain token totals by source, language and tokenizer version without recounting the corpus.

Every change is a signed delta: an insert adds a document's counts, a delete subtracts them, and an update does both.
A commit adds one batch of deltas to the stored totals, so its cost scales with the batch size and number of groups.
"""

import hashlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.tasks import map_texts
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.runtime import create_local_dataframe, materialize
from tillhouse.sources import files
from tillhouse.sources.versioned import TableVersion, VersionedTable

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in MEASURE_COLUMNS),
    ]
)


def count_tokens(
    documents: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Count tokens per document and tokenizer version, returning ``doc_id``, ``GROUP_COLUMNS`` and ``MEASURE_COLUMNS``.

    Texts are never truncated, and null or empty text counts as a document with zero tokens. Duplicate rows are all
    counted, and a null id, source or language stays null. Other columns are ignored, and empty input produces an
    empty result. Store the result to delete or update documents later without needing their old texts.
    """
    broadcast_vocabs = documents.sparkSession.sparkContext.broadcast(
        list(vocabularies.values())
    )

    def count_block_tokens(texts: pa.Array) -> pa.Array:
        counts = np.column_stack(
            [
                np.diff(vocabulary.encode(texts)[1])
                for vocabulary in broadcast_vocabs.value
            ]
        )
        return to_list_array(
            counts.ravel(), np.arange(len(texts) + 1) * counts.shape[1]
        )

    by_version = F.map_from_arrays(
        F.lit(list(vocabularies)), map_texts("text", count_block_tokens, "array<long>")
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long")
    doc_counts = documents.select(
        "doc_id", "source", "lang", n_bytes.alias("n_bytes"), by_version.alias("counts")
    )
    exploded = doc_counts.select(
        "*", F.explode_outer("counts").alias("tokenizer_version", "n_tokens")
    )
    return exploded.withColumn("n_documents", F.lit(1).cast("long")).select(
        "doc_id", *GROUP_COLUMNS, *MEASURE_COLUMNS
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add the counts of inserted documents."""
    return counts.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract the counts of deleted documents."""
    return counts.select(
        *GROUP_COLUMNS, *((-F.col(name)).alias(name) for name in MEASURE_COLUMNS)
    )


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones, which may belong to different groups."""
    return delete_deltas(old_counts).unionByName(insert_deltas(new_counts))


class TokenRollup:
    """Persistent token totals that apply each batch exactly once, even if replayed. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = VersionedTable(spark, root)

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas atomically. Return False without reading them if ``batch_id`` is already committed.

        A null source, language or version forms its own group, null measures count as 0, and duplicate rows all count.
        A group is dropped when all its totals reach 0. Raises ``ValueError`` if any total would become negative.
        """
        base_version = self.table.latest()
        self._leave_receipt(base_version)
        if files.exists(self.spark, self._receipt(batch_id)):
            return False
        typed_deltas = deltas.select(
            *(
                F.col(name).cast(dtype)
                for name, dtype in self._read(base_version).dtypes
            )
        )
        summed = _sum_measures(
            self._read(base_version).unionByName(typed_deltas), GROUP_COLUMNS
        )
        totals = materialize(
            summed.filter(
                (F.least(*MEASURE_COLUMNS) != 0) | (F.greatest(*MEASURE_COLUMNS) != 0)
            ),
            "token-totals",
        )
        if negative_row := totals.filter(F.least(*MEASURE_COLUMNS) < 0).first():
            raise ValueError(
                f"Batch {batch_id!r} takes away more than was counted: {negative_row.asDict()}"
            )
        self.table.commit(base_version, totals, notes={"batch_id": batch_id})
        return True

    def totals(self, by: Sequence[str] = ("source", "lang")) -> DataFrame:
        """Return totals grouped by any subset of source and language.

        Results are always grouped by tokenizer version as well, because every version counts the same texts.
        """
        return _sum_measures(
            self._read(self.table.latest()), [*by, "tokenizer_version"]
        )

    def _read(self, version: TableVersion | None) -> DataFrame:
        return (
            self.table.read(version)
            if version
            else create_local_dataframe(self.spark, [], _TOTALS_SCHEMA)
        )

    def _leave_receipt(self, version: TableVersion | None) -> None:
        """Write a marker file for the latest commit's batch id, so replays are detected without scanning the log.

        Only the commit itself has to succeed: its marker is written before the next commit is attempted.
        """
        if version and not files.exists(
            self.spark, marker_path := self._receipt(version.notes["batch_id"])
        ):
            files.write_text_atomically(self.spark, marker_path, str(version.number))

    def _receipt(self, batch_id: str) -> str:
        return f"{self.root}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"


def _sum_measures(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURE_COLUMNS)
    )

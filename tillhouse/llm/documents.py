"""Shared helpers for document tables: text sanitization, join keys and training samples."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import hide_partitioning, filter_to_batch_keys
from tillhouse.runtime import create_local_dataframe, materialize


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key(documents: DataFrame) -> Column:
    """Build a compact join key from the document id and text hash. The key is never null, so joins are null-safe."""
    return F.struct(
        documents["doc_id"].alias("doc_id"),
        F.xxhash64(documents["text"]).alias("text_hash"),
    )


def filter_by_keys(documents: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep documents whose ``document_key`` is in the ``key`` column of ``keys``, or drop them if ``keep`` is false."""
    join_keys = hide_partitioning(keys, ["key"], ["key"])
    return documents.join(
        join_keys,
        document_key(documents) == join_keys["key"],
        "left_semi" if keep else "left_anti",
    )


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes for a classifier's training sample."""

    documents: int = 20_000
    text_bytes: int = 48 << 20


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample the ``text`` and ``label`` of labelled documents, up to ``limits``.

    ``labels`` has the columns ``doc_id`` and ``label``. Null labels are ignored. Texts are deduplicated, and
    conflicting labels resolve to the maximum. Sampling is hash-based, so it does not depend on row order.
    Only ids are shuffled to select the sample; the texts are then fetched with a broadcast join.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = _bottom_k_by_hash(
        materialize(
            filter_to_batch_keys(doc_labels, documents, ["doc_id"]), "labelled"
        ),
        limits.documents,
    )
    texts = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))
    sample = materialize(
        deduplicated.withColumns(
            {"draw": F.xxhash64("text"), "size": F.octet_length("text")}
        ),
        "sample",
    )

    remaining_bytes = limits.text_bytes
    selected_rows = []
    for text_hash, size in (
        sample.select("draw", "size").orderBy("draw").limit(limits.documents).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_rows.append((text_hash,))
    selected_hashes = create_local_dataframe(
        documents.sparkSession, selected_rows, "draw long"
    )
    return sample.join(F.broadcast(selected_hashes), "draw", "left_semi").select(
        "text", "label"
    )


def _bottom_k_by_hash(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows with the smallest id hashes, dropping those far above the expected cutoff before sorting."""
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash < (2 * k + 100) / max(df.count(), 1))
        .orderBy(normalized_hash, "doc_id")
        .limit(k)
    )

"""Pack documents into training sequences by concatenating their tokens and splitting them into fixed-size windows.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum over the partition
totals makes those offsets global, and the second pass splits at window boundaries. Tokens are never shuffled, and
only the last sequence can be short. Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import pack
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.runtime import create_local_dataframe, materialize

ID_BYTES = 4


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill sequences without gaps.

    Each piece has its ``doc_id`` and ``doc_tokens``, its ``start`` in the document, its ``length`` and ``ids``, and
    its ``sequence_id`` and ``offset`` in that sequence. Null or empty text produces only ``end_id``, and long text
    spans as many sequences as needed. Every row is packed, including duplicates and rows with null ids. Other columns
    are ignored, and empty input produces an empty result. Documents are packed in read order, so shuffle them first
    if sequences should mix sources.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    # Materialize so that both passes see the same partitions even if tasks are retried.
    tokenized = materialize(_tokenize(documents, vocabulary, end_id), "tokens")
    with_offsets = tokenized.join(
        F.broadcast(_partition_offsets(tokenized)), "partition"
    ).select(
        "doc_id",
        "doc_tokens",
        "ids",
        (F.col("partition_offset") + F.col("local_offset")).alias("first"),
    )

    def window_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(sequence_length))

    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("doc_tokens")
    pieces = with_offsets.withColumn(
        "sequence_id",
        F.explode(F.sequence(window_id(doc_start), window_id(doc_end - 1))),
    )
    window_start = F.col("sequence_id") * sequence_length
    piece_start = F.greatest(doc_start, window_start)
    start = piece_start - doc_start
    length = F.least(doc_end, window_start + sequence_length) - piece_start
    return pieces.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - window_start).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into ``ids``, with ``n_tokens`` and the piece ``boundaries``.

    A short sequence is padded to ``sequence_length`` unless its own length is a power of two. The boundaries tell a
    trainer where to reset attention masks and position ids.
    """
    boundary = F.struct("offset", "length", "doc_id", "start").alias("boundary")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias("pieces"),
    )
    padding = F.lit(np.full(sequence_length, pad_id, "<u4").tobytes())
    padded = F.concat(
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        ),
        padding,
    )
    length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    ids = F.substring(padded, 1, (length * ID_BYTES).cast("int"))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.boundary").alias("boundaries"),
    )


def _tokenize(documents: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in batches:
            ids, bounds = broadcast_vocab.value.encode(batch["text"], (end_id,))
            offsets = batch_offset + bounds[:-1]
            yield batch["doc_id"], np.full(len(batch), partition_id), offsets, np.diff(
                bounds
            ), pack(ids, bounds)
            batch_offset += bounds[-1]

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    schema = (
        "doc_id long, partition int, local_offset long, doc_tokens long, ids binary"
    )
    return map_batches(texts, tokenize_partition, schema)


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute each partition's global token offset. Collects only one small row per first-pass task."""
    totals = sorted(tokenized.groupBy("partition").agg(F.sum("doc_tokens")).collect())
    offsets = accumulate((token_count for _, token_count in totals), initial=0)
    rows = [
        (partition_id, offset) for (partition_id, _), offset in zip(totals, offsets)
    ]
    return create_local_dataframe(
        tokenized.sparkSession, rows, "partition int, partition_offset long"
    )

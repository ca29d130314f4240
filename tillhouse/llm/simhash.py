"""Find near-duplicate documents using SimHash fingerprints (Charikar, 2002).

Texts are read once, after which only ids and fingerprints are shuffled. Fingerprints are deduplicated before the
search, so a text that makes up a third of the corpus costs no more than any other.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    Words,
    sizes_to_bounds,
    hash_items,
    parent_indices,
    ranges,
)
from tillhouse.llm.documents import document_key, filter_by_keys
from tillhouse.llm.pigeonring import RingConfig, connected_fingerprints, with_roots
from tillhouse.llm.tasks import map_texts
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's 64-bit SimHash: a bit is 1 if it is set in the XXH64 of more than half of the word shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle, and null or blank text has fingerprint 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int, ring: RingConfig
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    Two documents are linked if their fingerprints differ in at most ``ring.max_distance`` bits. Texts without words
    are linked like any others, and long texts are not truncated. Returns one row per input row, including rows with
    null or duplicate ids; ``component_id`` is null only if every id in the group is null. Other columns are ignored,
    and empty input produces an empty result.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words).select(
        "key.doc_id", "fingerprint"
    )
    clustered = with_roots(fingerprints, connected_fingerprints(fingerprints, ring))
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup(clustered, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int, ring: RingConfig
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group from ``near_duplicate_groups``.

    Ties are broken by the text hash, and rows with the same id and text are deduplicated. The output has the same
    columns as the input.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    clustered = with_roots(fingerprints, connected_fingerprints(fingerprints, ring))
    canonical_keys = clustered.groupBy("root").agg(min_key.alias("key"))
    canonical_docs = filter_by_keys(
        documents, materialize(canonical_keys.select("key"), "survivors"), keep=True
    )
    # Duplicate rows share a key. Dropping them requires another shuffle of the texts, so check for them first.
    if fingerprints.groupBy("key").count().filter(F.col("count") > 1).isEmpty():
        return canonical_docs
    return canonical_docs.dropDuplicates(["doc_id", "text"])


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    df = documents.select(
        document_key(documents).alias("key"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    return materialize(df, "simhashes")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = ranges(words.bounds[:-1], shingle_counts)
    hashes = hash_items(
        words.phrases(
            shingle_starts, shingle_starts + np.repeat(widths, shingle_counts)
        )
    )

    # Deriving bit counts from a histogram of each of the 8 bytes takes an eighth of the work of counting 64 bits.
    offsets = parent_indices(sizes_to_bounds(shingle_counts)) * 256
    histograms = (
        np.bincount(offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )

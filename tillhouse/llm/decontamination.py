"""Detect benchmark contamination by finding passages that documents share with benchmark items.

Both sides are fingerprinted with winnowing and joined on fingerprint. Each candidate match is expanded to its full
windows and verified word for word, so the result is exact. The corpus is scanned once and never shuffled: tasks use a
fixed-size bitmap to filter out fingerprints that cannot match. The benchmark can be any size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sizes_to_bounds, to_list_array, to_struct_array
from tillhouse.llm.documents import document_key, filter_by_keys
from tillhouse.llm.tasks import map_texts
from tillhouse.llm.winnowing import HashedWords, Passages
from tillhouse.operators.joins import lookup, filter_to_batch_keys
from tillhouse.runtime import materialize

_PASSAGES_TYPE = (
    "array<struct<fingerprint: long, width: int, start: int, words: string>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Overlap settings. A match is any ``window_words`` consecutive words of an item, or an entire shorter item.

    The other settings only affect performance. A smaller ``gram_words`` gives fewer fingerprints but more false
    positives. The bitmap has ``2 ** bitmap_bits`` bits, and works best with at least ten bits per benchmark word.
    """

    window_words: int = 10
    gram_words: int = 6
    bitmap_bits: int = 26


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report each document's overlap with ``benchmark`` (``item_id``, ``text``).

    The result has ``doc_id``, ``n_words``, ``n_hit`` (the number of words in matching windows), ``item_ids`` (distinct
    and ascending) and ``spans`` (maximal runs of matched words, as zero-based ``start`` and exclusive ``end``). Matching
    ignores ASCII case and punctuation. Null and empty texts never match. Items with a null id still match but are
    omitted from ``item_ids``, and duplicate items count once. Each document row is checked in full and gets its own
    result, even if its id is null or duplicated. Extra columns are ignored, and either table may be empty.
    """
    scanned, matches = _scan(documents, benchmark, config)
    matched_positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("width") - 1))
    )
    per_document = matches.groupBy("key").agg(
        F.sort_array(F.array_distinct(matched_positions)).alias("covered"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    overlaps = per_document.select(
        "key",
        F.size("covered").alias("n_hit"),
        "item_ids",
        _spans("covered").alias("spans"),
    )
    return lookup(scanned.select("key", "n_words"), overlaps, "key").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the rows with no overlap according to ``find_contamination``, preserving all columns and duplicates."""
    _, matches = _scan(documents, benchmark, config)
    return filter_by_keys(
        documents,
        materialize(matches.select("key").distinct(), "contaminated"),
        keep=False,
    )


def _scan(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents (one row each) and the matches (one row per benchmark window occurrence)."""
    windows = materialize(_benchmark_windows(benchmark, config), "benchmark-windows")
    winnowed = documents.select(
        document_key(documents).alias("key"),
        _candidate_passages(windows, config).alias("found"),
    )
    scanned = materialize(winnowed.select("key", "found.*"), "winnowed")

    candidates = filter_to_batch_keys(
        scanned.select("key", F.inline("passages")), windows, ["fingerprint"]
    )
    tokenized = candidates.withColumn("words", F.split("words", " "))
    exploded = tokenized.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    )
    candidate_windows = exploded.select(
        "key",
        "width",
        (F.col("start") + F.col("shift")).alias("start"),
        F.array_join(F.slice("words", F.col("shift") + 1, F.col("width")), " ").alias(
            "words"
        ),
    )
    return scanned, lookup(
        candidate_windows, windows.select("words", "item_ids"), "words", "inner"
    )


def _benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct benchmark window with its ``words``, ``fingerprint``, ``width`` and source ``item_ids``."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = HashedWords(texts)
        widths = np.minimum(words.counts, config.window_words)
        windows = {
            width: words.windows(width, config.gram_words)
            for width in np.unique(widths[widths > 0]).tolist()
        }
        return _group_passages_by_text(
            words,
            {
                width: passages[widths[passages.text] == width]
                for width, passages in windows.items()
            },
        )

    item_windows = benchmark.select(
        "item_id", map_texts("text", extract_windows, _PASSAGES_TYPE).alias("windows")
    )
    windows = item_windows.select("item_id", F.inline_outer("windows")).filter(
        F.col("words").isNotNull()
    )
    return windows.groupBy("words", "fingerprint", "width").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _candidate_passages(windows: DataFrame, config: MatchConfig) -> Column:
    """Return a struct of each text's ``n_words`` and the ``passages`` whose fingerprints pass the bitmap filter."""
    widths = [row.width for row in windows.select("width").distinct().collect()]
    bitmap = windows.sparkSession.sparkContext.broadcast(
        _fingerprint_bitmap(windows, config.bitmap_bits)
    )

    def find_candidates(texts: pa.Array) -> pa.Array:
        words, candidates = HashedWords(texts), {}
        for width in widths:
            passages = words.winnow(width, config.gram_words)
            bit_indices = passages.fingerprints & ((1 << config.bitmap_bits) - 1)
            candidates[width] = passages[
                np.flatnonzero(bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1)
            ]
        return to_struct_array(
            n_words=words.counts, passages=_group_passages_by_text(words, candidates)
        )

    return map_texts(
        "text", find_candidates, f"struct<n_words: long, passages: {_PASSAGES_TYPE}>"
    )


def _fingerprint_bitmap(windows: DataFrame, bitmap_bits: int) -> np.ndarray:
    """Build a bitmap of 64-bit blocks, setting the bit indexed by the low ``bitmap_bits`` bits of each fingerprint."""
    bit_indices = windows.select(
        F.col("fingerprint").bitwiseAND((1 << bitmap_bits) - 1).alias("bit")
    )
    blocks = bit_indices.groupBy(F.shiftright("bit", 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))"))
    )
    positions, values = (column.to_numpy() for column in blocks.toArrow().columns)
    bitmap = np.zeros(1 << max(bitmap_bits - 6, 0), np.int64)
    bitmap[positions] = values
    return bitmap


def _group_passages_by_text(
    words: HashedWords, passages_by_width: dict[int, Passages]
) -> pa.Array:
    """Return an Arrow list array with one list of passages per text."""
    passages_by_width = passages_by_width or {0: Passages(*[np.zeros(0, np.int64)] * 4)}
    struct_arrays = [
        to_struct_array(
            fingerprint=passages.fingerprints,
            width=np.full(len(passages.text), width),
            start=passages.first - words.bounds[passages.text],
            words=pa.array(words.phrases(passages.first, passages.end), pa.string()),
        )
        for width, passages in passages_by_width.items()
    ]
    text_indices = np.concatenate(
        [passages.text for passages in passages_by_width.values()]
    )
    bounds = sizes_to_bounds(np.bincount(text_indices, minlength=len(words.counts)))
    return to_list_array(
        pa.concat_arrays(struct_arrays).take(np.argsort(text_indices, kind="stable")),
        bounds,
    )


def _spans(positions: str) -> Column:
    """Merge consecutive positions in an ascending array into ``[start, end)`` spans."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )

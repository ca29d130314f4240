"""Count the tokens in a corpus and build the language model's vocabulary from the most frequent ones.

A text is tokenized into its words, with ASCII letters lowercased, followed by an end token (the empty string).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Words, iter_blocks, hash_items, unpack
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.maxent import OUTPUTS
from tillhouse.llm.tasks import map_batches

# Number of suffix hash buckets. These take the first output ids; each remaining output maps to one frequent token.
ENDINGS = 256
# Tokens below this count are represented in contexts by their suffix bucket, which generalizes better.
MIN_CONTEXT_COUNT = 30
# Each distinct word in a block costs one lookup, so larger blocks amortize that cost over more repeats.
WORD_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class BlockTokens:
    """Dictionary-encoded tokens for a block of texts: ``distinct`` values, indices into them and per-text bounds."""

    distinct: pa.Array
    positions: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "BlockTokens":
        """Tokenize a block of texts."""
        words = Words(texts)
        distinct, word_ids = words.distinct()
        token_ids = np.insert(word_ids, words.bounds[1:], len(distinct))
        return cls(
            pa.concat_arrays([distinct, pa.array([b""])]),
            token_ids,
            words.bounds + np.arange(len(texts) + 1),
        )

    def endings(self) -> np.ndarray:
        """Hash the last two bytes of each distinct token into one of ``ENDINGS`` suffix buckets."""
        data, bounds = unpack(self.distinct)
        padded = np.append(np.zeros(2, np.uint8), data)
        sizes = np.diff(bounds)
        suffixes = padded[bounds[1:]] * (sizes > 1) * np.int64(256) + padded[
            bounds[1:] + 1
        ] * (sizes > 0)
        return (suffixes * 0x9E3779B1 >> 24) % ENDINGS


def count_all_tokens(documents: DataFrame) -> DataFrame:
    """Return the ``count`` and ``ending`` (suffix bucket) of each distinct ``token``, pre-aggregating per block."""

    def count_block_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for tokens in map(
                BlockTokens.of,
                iter_blocks(batch["text"].cast(pa.string()), WORD_BLOCK_BYTES),
            ):
                yield tokens.distinct, tokens.endings(), np.bincount(tokens.positions)

    texts = documents.select(sanitize_text().alias("text"))
    partial_counts = map_batches(
        texts, count_block_tokens, "token binary, ending int, count long"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class LexiconEntries:
    """The result of a lexicon lookup. Tokens missing from the lexicon have a count of 0."""

    counts: np.ndarray
    codes: np.ndarray
    outputs: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens, sorted by 64-bit hash, with their counts and zero-based frequency ranks."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    context_tokens: int

    @classmethod
    def of_most_frequent(
        cls, counts: DataFrame, max_size: int, context_tokens: int
    ) -> "Lexicon":
        """Collect up to ``max_size`` top tokens. A histogram of the counts sets the cutoff, avoiding a global sort."""
        histogram = counts.groupBy(F.floor(F.log2("count") * 8)).agg(
            F.max("count").alias("most"), F.count("*")
        )
        remaining, cutoff = max_size, 0
        for _, max_count, num_tokens in sorted(histogram.collect(), reverse=True):
            remaining -= num_tokens
            if remaining < 0:
                cutoff = max_count
                break
        frequent = counts.filter(F.col("count") > cutoff).select(
            F.xxhash64("token").alias("hash"), "count"
        )
        hashes, token_counts = (
            column.to_numpy() for column in frequent.toArrow().sort_by("hash").columns
        )
        ranks = np.argsort(np.argsort(-token_counts, kind="stable")).astype(np.int32)
        return cls(hashes, token_counts, ranks, context_tokens)

    def has_own_output(self) -> np.ndarray:
        """Return a boolean mask of the entries that have a dedicated output."""
        return self.ranks < OUTPUTS - ENDINGS

    def look_up(self, tokens: BlockTokens) -> LexiconEntries:
        """Return the count, context code and output id of each distinct token in a block."""
        hashes = hash_items(tokens.distinct).view(np.int64)
        order = np.argsort(hashes)
        entry_idx, end_idx = (
            np.searchsorted(self.hashes, hashes[order], side)
            for side in ("left", "right")
        )
        matched_idx = order[end_idx > entry_idx]
        entry_idx = entry_idx[end_idx > entry_idx]
        counts = np.zeros(len(hashes), np.int64)
        ranks = np.full(len(hashes), OUTPUTS)
        counts[matched_idx], ranks[matched_idx] = (
            self.counts[entry_idx],
            self.ranks[entry_idx],
        )

        ids, buckets = ENDINGS + ranks, tokens.endings()
        codes = np.where(
            (counts >= MIN_CONTEXT_COUNT) & (ranks < self.context_tokens), ids, buckets
        )
        return LexiconEntries(
            counts,
            codes.astype(np.uint32),
            np.where(ids < OUTPUTS, ids, buckets).astype(np.uint32),
        )


def output_masses(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Sum the add-one smoothed token counts for each output. Each suffix bucket also includes one unknown token."""
    masses = np.zeros(OUTPUTS)
    masses[:ENDINGS] = 1
    has_own_output = lexicon.has_own_output()
    masses[ENDINGS + lexicon.ranks[has_own_output]] = lexicon.counts[has_own_output] + 1
    bucketed_tokens = counts.filter(
        ~F.xxhash64("token").isin(lexicon.hashes[has_own_output].tolist())
    )
    for bucket, mass in (
        bucketed_tokens.groupBy("ending").agg(F.sum(F.col("count") + 1)).collect()
    ):
        masses[bucket] += mass
    return masses

"""Score texts with a hashed maximum-entropy language model trained on the full corpus.

A token's probability factors into P(class) * P(output | class) * P(token | output). The first two factors depend on
the preceding tokens. The last is 1 for a frequent token; rarer tokens share the output of their suffix bucket in
proportion to their count + 1. Counts are exact: those of the most frequent tokens are broadcast, and the rest are
looked up with a join, which therefore has no hot keys.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero
from tillhouse.llm.arrays import (
    to_list_array,
    pack,
    to_struct_array,
    segment_sums,
    unpack,
)
from tillhouse.llm.lexicon import (
    WORD_BLOCK_BYTES,
    BlockTokens,
    Lexicon,
    count_all_tokens,
    output_masses,
)
from tillhouse.llm.maxent import OUTPUTS, MaxEnt, Tokens, ascent_step
from tillhouse.llm.tasks import map_batches, map_texts
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

# Number of weights per shard when aggregating counts and computing updates.
_SHARD_WEIGHTS = 1 << 11


@dataclass(frozen=True)
class Training:
    """Model size and training hyperparameters. Training runs one epoch, with documents assigned to steps by hash.

    Each context has ``2 ** row_bits`` rows, so the weights take 8 MB by default. Each task emits counts for all
    weights, so scale ``tokens_per_task`` with the model size. ``lexicon_size`` caps the number of broadcast counts.
    """

    steps: int = 6
    rate: float = 0.4
    rate_decay: float = 0.15
    damping: float = 2.0
    row_bits: int = 13
    tokens_per_task: int = 3 << 20
    lexicon_size: int = 1 << 20

    def __post_init__(self):
        if self.steps < 1 or not 3 <= self.row_bits <= 22:
            raise ValueError(
                "Training needs at least one step, and from 3 to 22 row bits."
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` has ``distinct_tokens`` rows, whose counts sum to ``train_tokens``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    masses: np.ndarray
    maxent: MaxEnt

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

        ``score`` comes from the model, and ``base_score`` from a unigram baseline with add-one smoothing. Texts are
        not truncated, and a null or empty text is scored as a single end token. Rows are scored independently, even
        with null or duplicate ids. Other columns are ignored, and empty input gives empty output.
        """
        partial_scores = documents.select(
            "doc_id", self._read_texts().alias("read")
        ).select("doc_id", "read.*")
        materialized = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id()), "scored"
        )
        rare_tokens = materialized.select("row", F.explode("rare").alias("token"))
        rare_counts = lookup(
            rare_tokens, self.counts.select("token", "count"), "token", "inner"
        )
        log_count = F.log10(F.col("count") + 1)
        rare_totals = rare_counts.groupBy("row").agg(
            F.count("*").alias("n_rare"), F.sum(log_count).alias("log_rare")
        )

        log_counts = F.col("log_counts") + coalesce_zero(F.col("log_rare"))
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return lookup(materialized.drop("rare"), rare_totals, "row").select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + coalesce_zero(F.col("n_rare"))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_per_count")).alias("score"),
        )

    def _read_texts(self) -> Column:
        """Compute each text's map-side score terms and list its ``rare`` tokens, whose counts require a join."""
        sc = self.counts.sparkSession.sparkContext
        broadcast_model = sc.broadcast(
            (self.lexicon, np.log10(self.masses.clip(1)), self.maxent)
        )

        def compute_partial_scores(texts: pa.Array) -> pa.Array:
            lexicon, log_masses, maxent = broadcast_model.value
            block = BlockTokens.of(texts)
            entries = lexicon.look_up(block)
            tokens = Tokens(
                entries.codes[block.positions],
                entries.outputs[block.positions],
                block.bounds,
            )
            rare_indices = np.flatnonzero((entries.counts == 0)[block.positions])
            rare_bounds = np.searchsorted(rare_indices, block.bounds)
            return to_struct_array(
                n_tokens=np.diff(block.bounds),
                n_frequent=np.diff(block.bounds - rare_bounds),
                log_counts=segment_sums(
                    np.log10(entries.counts + 1)[block.positions], block.bounds
                ),
                log_per_count=segment_sums(
                    maxent.log10_probabilities(tokens) - log_masses[tokens.outputs],
                    block.bounds,
                ),
                rare=to_list_array(
                    block.distinct.take(block.positions[rare_indices]), rare_bounds
                ),
            )

        fields = "n_tokens: long, n_frequent: long, log_counts: double, log_per_count: double, rare: array<binary>"
        return map_texts(
            "text", compute_partial_scores, f"struct<{fields}>", WORD_BLOCK_BYTES
        )


def fit_language_model(
    documents: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Count all tokens in the documents and train for one epoch. Rows are not deduplicated.

    The model is initialized to the unigram distribution, which is returned unchanged for empty input.
    """
    counts = materialize(count_all_tokens(documents), "token-counts")
    train_tokens, distinct_tokens = counts.agg(
        coalesce_zero(F.sum("count")), F.count("*")
    ).first()
    lexicon = Lexicon.of_most_frequent(
        counts, config.lexicon_size, context_tokens=1 << config.row_bits - 2
    )
    masses = output_masses(counts, lexicon)

    maxent = MaxEnt.unigram(masses, config.row_bits)
    encoded = materialize(
        _encode(documents, lexicon, config.steps), "encoded", partition_by="step"
    )
    num_partitions = max(1, round(train_tokens / config.steps / config.tokens_per_task))
    for step in range(config.steps):
        minibatch = (
            encoded.filter(F.col("step") == step)
            .select("tokens")
            .coalesce(num_partitions)
        )
        update = _compute_weight_update(
            minibatch,
            maxent,
            config.rate / (1 + config.rate_decay * step),
            config.damping,
        )
        maxent = replace(maxent, weights=maxent.weights + update)
    return LanguageModel(counts, train_tokens, distinct_tokens, lexicon, masses, maxent)


def _encode(documents: DataFrame, lexicon: Lexicon, num_steps: int) -> DataFrame:
    """Assign each document a training ``step`` and encode its ``tokens``, packing code and output into 32 bits."""
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    def encode(texts: pa.Array) -> pa.Array:
        block = BlockTokens.of(texts)
        entries = broadcast_lexicon.value.look_up(block)
        return pack(
            (entries.codes * OUTPUTS + entries.outputs)[block.positions], block.bounds
        )

    step = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_steps))
    return documents.select(
        map_texts("text", encode, "binary", WORD_BLOCK_BYTES).alias("tokens"),
        step.alias("step"),
    )


def _compute_weight_update(
    minibatch: DataFrame, maxent: MaxEnt, learning_rate: float, damping: float
) -> np.ndarray:
    """Compute one gradient step: count features per partition under the current weights, then aggregate by shard."""
    broadcast_model = minibatch.sparkSession.sparkContext.broadcast(maxent)
    shape = maxent.weights.shape
    num_shards = maxent.weights.size // _SHARD_WEIGHTS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros((2, *shape), np.int32)
        for batch in batches:
            values, bounds = unpack(batch["tokens"], "u4")
            broadcast_model.value.add_counts(
                Tokens(*np.divmod(values, OUTPUTS), bounds), *counts
            )
        by_shard = counts.reshape(2, num_shards, -1).swapaxes(0, 1).ravel()
        yield np.arange(num_shards), pack(
            by_shard, np.arange(num_shards + 1) * 2 * _SHARD_WEIGHTS
        )

    def compute_shard_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        totals = defaultdict(lambda: np.zeros((2, _SHARD_WEIGHTS), np.int64))
        for batch in batches:
            counts = unpack(batch["counts"], "i4")[0].reshape(-1, 2, _SHARD_WEIGHTS)
            for shard, shard_counts in zip(batch["shard"].to_pylist(), counts):
                totals[shard] += shard_counts
        yield list(totals), [
            ascent_step(*counts, learning_rate, damping).tobytes()
            for counts in totals.values()
        ]

    partial_counts = map_batches(
        minibatch, count_features, "shard int, counts binary"
    ).repartition("shard")
    update = np.zeros((num_shards, _SHARD_WEIGHTS), np.float32)
    for shard, shard_update in map_batches(
        partial_counts, compute_shard_updates, "shard int, step binary"
    ).collect():
        update[shard] = np.frombuffer(shard_update, np.float32)
    broadcast_model.destroy()
    return update.reshape(shape)

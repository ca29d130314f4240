"""A hashed maximum-entropy model with a class-factored softmax (Goodman 2001, Mikolov et al. 2011), in NumPy.

The model predicts one of ``OUTPUTS`` outputs in two levels: first a class, then a member of that class. Each level is
a softmax over the sum of a bias and one hashed weight row per context, so each token accesses only a few rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import ranges

# Number of classes, and number of members per class.
WIDTH = 32
OUTPUTS = WIDTH * WIDTH
# Token lags for each context: bigram, trigram, and skip-grams that skip one and two tokens.
CONTEXTS = ((1,), (1, 2), (2,), (3,))

_TOKEN_BATCH_SIZE = 1 << 12
# Clipping logits to this range keeps their exponentials, and ratios of those, finite and positive in float32.
_LOGIT_LIMITS = (-60, 20)
_MULTIPLIER = np.uint32(0x9E3779B1)
# Multiplying by this matrix computes row-wise cumulative sums several times faster than np.cumsum.
_CUMSUM_MATRIX = np.triu(np.ones((WIDTH, WIDTH), np.float32))


@dataclass(frozen=True)
class Tokens:
    """A block of encoded texts: each token's context code and output id, and the per-text bounds."""

    codes: np.ndarray
    outputs: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class _SoftmaxLevel:
    """One of the two softmax levels for the token slice ``part``. ``odds`` holds the unnormalized probabilities."""

    number: int
    part: slice
    rows: np.ndarray
    chosen: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model. ``weights`` is indexed by softmax level, context, hashed row and class or member."""

    class_bias: np.ndarray
    member_bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(cls, masses: np.ndarray, row_bits: int) -> "MaxEnt":
        """Create a model that predicts each output in proportion to its mass, regardless of context."""
        probs = (
            np.maximum(masses / masses.sum(), 1e-20)
            .reshape(WIDTH, WIDTH)
            .astype(np.float32)
        )
        weights = np.zeros((2, len(CONTEXTS), 1 << row_bits, WIDTH), np.float32)
        return cls(np.log(probs.sum(axis=1))[None], np.log(probs), weights)

    def log10_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each token's output, given the preceding tokens in its text."""
        log_probs = np.zeros(len(tokens.codes))
        for level in self._choices(tokens):
            target_scores = level.odds.take(
                np.arange(len(level.chosen)) * WIDTH + level.chosen
            )
            log_probs[level.part] += np.log10(
                target_scores / (level.odds @ np.ones(WIDTH, np.float32))
            )
        return log_probs

    def add_counts(
        self, tokens: Tokens, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate feature counts in place: ``observed`` from the texts, ``expected`` from one model sample per token.

        The difference is an unbiased estimate of the log-likelihood gradient that touches only two weights per row.
        Sampling is seeded by token hashes, so the counts do not depend on how the texts are partitioned.
        """
        seeds = _mix_hashes(
            _mix_hashes(
                _mix_hashes(tokens.codes.astype(np.uint32), tokens.outputs),
                ranges(0, np.diff(tokens.bounds)),
            ),
            1,
        )
        for level in self._choices(tokens):
            cumulative = level.odds @ _CUMSUM_MATRIX
            uniform = (
                _mix_hashes(seeds[level.part], level.rows.sum(axis=0)) >> 8
            ).astype(np.float32) / (1 << 24)
            sampled = (cumulative > (uniform * cumulative[:, -1])[:, None]).argmax(
                axis=1
            )
            for counts, labels in ((observed, level.chosen), (expected, sampled)):
                for table, row in zip(counts[level.number], level.rows):
                    np.add.at(table.ravel(), row * WIDTH + labels, table.dtype.type(1))

    def _choices(self, tokens: Tokens) -> Iterator[_SoftmaxLevel]:
        hashes = _context_hashes(tokens)
        shift = 33 - self.weights.shape[2].bit_length()
        for start in range(0, len(tokens.codes), _TOKEN_BATCH_SIZE):
            batch_slice = slice(start, start + _TOKEN_BATCH_SIZE)
            classes, members = np.divmod(
                tokens.outputs[batch_slice].astype(np.intp), WIDTH
            )
            level_inputs = (
                (np.zeros_like(classes), self.class_bias, classes),
                (classes, self.member_bias, members),
            )
            for level_idx, (parent, bias, targets) in enumerate(level_inputs):
                rows = (_mix_hashes(hashes[:, batch_slice], parent) >> shift).astype(
                    np.intp
                )
                logits = bias.take(parent, axis=0)
                for table, row in zip(self.weights[level_idx], rows):
                    logits += table.take(row, axis=0)
                logits.clip(*_LOGIT_LIMITS, out=logits)
                yield _SoftmaxLevel(
                    level_idx, batch_slice, rows, targets, np.exp(logits, out=logits)
                )


def ascent_step(
    observed: np.ndarray, expected: np.ndarray, learning_rate: float, damping: float
) -> np.ndarray:
    """Return the gradient step divided by each weight's estimated curvature. ``damping`` shrinks rare-feature updates."""
    return (
        learning_rate * (observed - expected) / ((observed + expected) / 2 + damping)
    ).astype(np.float32)


def _context_hashes(tokens: Tokens) -> np.ndarray:
    """Compute one hash per context and token. Texts are left-padded with a value distinct from every token code."""
    positions = ranges(0, np.diff(tokens.bounds))
    lagged_codes = {
        lag: np.roll(tokens.codes + 1, lag) * (positions >= lag)
        for lag in set().union(*CONTEXTS)
    }
    hashes = np.zeros((len(CONTEXTS), len(positions)), np.uint32)
    for context_idx, lags in enumerate(CONTEXTS):
        for lag in lags:
            hashes[context_idx] = _mix_hashes(hashes[context_idx], lagged_codes[lag])
    return hashes


def _mix_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    return ((hashes ^ (hashes >> 15)) + np.asarray(values, np.uint32)) * _MULTIPLIER

"""Score toxicity with a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss so that scores are probabilities.
Character n-grams need no word list and also catch inflected and misspelled insults. They are limited to a single
word and its surrounding spaces, because cross-word n-grams mostly capture words that are next to an insult by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    SPACE,
    iter_blocks,
    sizes_to_bounds,
    to_list_array,
    parent_indices,
    run_starts,
    to_struct_array,
)
from tillhouse.llm.documents import SampleLimits, sample_labelled_documents
from tillhouse.llm.optimize import minimize, sigmoid
from tillhouse.llm.tasks import map_batches, map_texts

NGRAM_LENGTHS = (4, 5, 6, 7)
# Hashing n-grams into a fixed number of buckets bounds the size of the collected counts and the broadcast model.
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS

# Smoothing pseudo-count added to each n-gram's document frequency, split between the classes like the observed counts.
PRIOR_DOCUMENTS = 40
# Feature selection thresholds: the minimum absolute log-count ratio and the minimum G statistic (p < 0.01).
LEAST_RATIO, LEAST_G = 0.5, 6.63
# A feature is the square root of its n-gram's count per 1000 characters. The padding dampens very short texts, and the
# density floor keeps an insult from being diluted in very long ones. Only the most discriminative n-gram gets the full
# floor, since a long enough text contains most of the weak ones by chance.
LENGTH_PADDING, LEAST_DENSITY = 200, 0.25


@dataclass(frozen=True)
class GramFeatures:
    """The hash buckets of the discriminative n-grams, in ascending order, and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    @classmethod
    def from_counts(
        cls, buckets: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray
    ) -> "GramFeatures":
        """Select and scale features using each bucket's toxic and clean document frequencies."""
        prior = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
        ratios = np.log1p(n_toxic / (PRIOR_DOCUMENTS * prior)) - np.log1p(
            n_clean / (PRIOR_DOCUMENTS * (1 - prior))
        )
        g_statistic = sum(
            2
            * count
            * np.log(np.maximum(count, 1) / ((n_toxic + n_clean) * expected_rate))
            for count, expected_rate in ((n_toxic, prior), (n_clean, 1 - prior))
        )
        selected = np.flatnonzero(
            (np.abs(ratios) >= LEAST_RATIO) & (g_statistic >= LEAST_G)
        )
        selected = selected[np.argsort(buckets[selected])]
        return cls(buckets[selected], ratios[selected])

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: text indices, feature indices and values."""
        bounds, ngram_buckets = _ngram_buckets(texts)
        keys = []
        for buckets in ngram_buckets:
            positions = np.flatnonzero(self._is_feature.take(buckets))
            keys.append(
                (np.searchsorted(bounds, positions, "right") - 1) * BUCKETS
                + buckets[positions]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_idx, bucket_idx = np.divmod(unique_keys, BUCKETS)
        feature_idx = np.searchsorted(self.buckets, bucket_idx)
        density = 1000 * counts / (np.diff(bounds)[text_idx] + LENGTH_PADDING)
        return (
            text_idx,
            feature_idx,
            self.ratios[feature_idx]
            * np.sqrt(np.maximum(density, self._floors[feature_idx])),
        )

    @cached_property
    def _floors(self) -> np.ndarray:
        return (
            LEAST_DENSITY
            * (self.ratios / np.abs(self.ratios).max(initial=LEAST_RATIO)) ** 4
        )

    @cached_property
    def _is_feature(self) -> np.ndarray:
        mask = np.zeros(BUCKETS, bool)
        mask[self.buckets] = True
        return mask


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier."""

    features: GramFeatures
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, scoring the full text without truncation.

        Null and empty texts score the same as a text with no matching features. Other rows and columns have no effect.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: broadcast_model.value.probabilities(texts), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score one block of texts."""
        text_idx, feature_idx, values = self.features.of(texts)
        return sigmoid(
            np.bincount(text_idx, self.weights[feature_idx] * values, len(texts))
            + self.bias
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a classifier on a bounded sample of documents labelled 1 (toxic) or 0 in ``labels`` (``doc_id``, ``label``).

    N-gram counting and feature extraction run on executors. Only the sample's sparse matrix is collected to fit the
    L2-regularized weights. Null labels are ignored and texts are deduplicated. If there are no toxic examples (e.g.
    the input is empty), every text scores 0.
    """
    sample = sample_labelled_documents(
        documents, labels.select("doc_id", F.col("label").cast("int")), limits
    )
    partial_counts = map_batches(
        sample, _count_ngrams, "bucket int, toxic int, clean int"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("toxic").cast("int"), F.sum("clean").cast("int"))
        .toArrow()
    )
    features = GramFeatures.from_counts(
        *(column.to_numpy() for column in totals.columns)
    )

    def vectorize(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx, values = features.of(texts)
        return to_list_array(
            to_struct_array(feature=feature_idx, value=values),
            sizes_to_bounds(np.bincount(text_idx, minlength=len(texts))),
        )

    row = map_texts("text", vectorize, "array<struct<feature: int, value: float>>")
    matrix = (
        sample.select(F.xxhash64("text").alias("order"), "label", row.alias("row"))
        .toArrow()
        .sort_by("order")
    )
    targets = matrix["label"].to_numpy()
    if not targets.any():
        return ToxicityModel(features, np.zeros(len(features.buckets)), -np.inf)
    weights = _fit_logistic(
        matrix["row"].combine_chunks(), targets, len(features.buckets), l2_penalty
    )
    return ToxicityModel(features, weights[:-1], weights[-1])


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns and duplicates. Does not shuffle."""
    return documents.filter(model.score() < threshold)


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the texts' character offsets and, for each n-gram length, the hash bucket at every position.

    Texts are lowercased and padded with spaces. Bucket 0 is reserved for n-grams that cross a word boundary.
    """
    padded = [f" {text.lower()} " for text in texts.to_numpy(zero_copy_only=False)]
    bounds = sizes_to_bounds([len(text) for text in padded])
    joined = "".join([*padded, " " * max(NGRAM_LENGTHS)])
    # Replace newlines, tabs and other control characters with spaces.
    code_points = np.maximum(np.frombuffer(joined.encode("utf-32-le"), "<u4"), SPACE)
    hashes = np.zeros(bounds[-1], np.uint32)
    within_word = np.ones(bounds[-1], bool)
    ngram_buckets = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        last_chars = code_points[length - 1 :][: len(hashes)]
        hashes = (hashes + last_chars) * np.uint32(0x9E3779B1)
        if length in NGRAM_LENGTHS:
            ngram_buckets.append(
                np.maximum(hashes >> (32 - BUCKET_BITS), 1) * within_word
            )
        if length > 1:
            within_word &= last_chars != SPACE
    return bounds, ngram_buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Compute each bucket's toxic and clean document frequencies within a partition."""
    counts = np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        for label in (0, 1):
            for texts in iter_blocks(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                bounds, ngram_buckets = _ngram_buckets(texts)
                buckets = np.stack(ngram_buckets)
                keys = np.sort(
                    (parent_indices(bounds) * BUCKETS + buckets)[buckets > 0]
                )
                np.add.at(counts[label], keys[run_starts(keys)] % BUCKETS, np.int32(1))
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    yield nonempty_buckets, counts[1, nonempty_buckets], counts[0, nonempty_buckets]


def _fit_logistic(
    rows: pa.Array, targets: np.ndarray, num_features: int, l2_penalty: float
) -> np.ndarray:
    """Fit a logistic regression and return the feature weights followed by the bias, which is barely regularized."""
    text_idx = pc.list_parent_indices(rows).to_numpy()
    feature_idx, values = (field.to_numpy() for field in rows.flatten().flatten())
    penalties = np.append(np.full(num_features, l2_penalty), 1e-3)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            np.bincount(text_idx, weights[feature_idx] * values, len(targets))
            + weights[-1]
        )
        errors = sigmoid(log_odds) - targets
        gradient = np.append(
            np.bincount(feature_idx, errors[text_idx] * values, num_features),
            errors.sum(),
        )
        log_loss = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + penalties @ weights**2 / 2, gradient + penalties * weights

    return minimize(compute_loss_and_gradient, num_features + 1)

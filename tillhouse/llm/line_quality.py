"""Score document quality line by line with a linear-chain conditional random field (CRF).

Each non-blank line is classified as good or bad. The CRF uses the features of the line and its two neighbours, and
favours equal labels on adjacent lines. A document's score is the expected fraction of its characters in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.llm import crf
from tillhouse.llm.arrays import (
    to_list_array,
    parent_indices,
    pack,
    to_struct_array,
    segment_sums,
    unpack,
)
from tillhouse.llm.documents import SampleLimits, sample_labelled_documents
from tillhouse.llm.line_features import (
    FEATURE_NAMES,
    LineFeatures,
    extract_line_features,
)
from tillhouse.llm.tasks import map_texts

# Keep the sample small: the model has only about 50 weights, and fitting holds every sampled line in memory.
LINE_SAMPLE_LIMITS = SampleLimits(documents=10_000, text_bytes=24 << 20)


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted CRF, with the mean and standard deviation (``spread``) used to standardize each feature."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    stickiness: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the length-weighted mean probability that a line is good, with no limit on the number of lines.

        Null or blank text scores 0. The score does not depend on any other row or column.
        """

        def compute_scores(texts: pa.Array) -> np.ndarray:
            lines = extract_line_features(texts)
            expected_good_chars = segment_sums(
                self._marginals(lines) * lines.lengths, lines.bounds
            )
            return expected_good_chars / np.maximum(
                segment_sums(lines.lengths, lines.bounds), 1
            )

        return map_texts(text, compute_scores, "double")

    def label_lines(self, text: Column | str = "text") -> Column:
        """Return each non-blank line's zero-based ``number``, ``probability`` of being good, and ``good`` flag."""

        def predict_labels(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            marginals = self._marginals(lines)
            return to_list_array(
                to_struct_array(
                    number=lines.numbers, probability=marginals, good=marginals >= 0.5
                ),
                lines.bounds,
            )

        return map_texts(
            text,
            predict_labels,
            "array<struct<number: int, probability: double, good: boolean>>",
        )

    def _marginals(self, lines: LineFeatures) -> np.ndarray:
        unary_scores = (
            _with_neighbour_features(
                (lines.features - self.mean) / self.spread, lines.bounds
            )
            @ self.weights
        )
        return crf.marginals(unary_scores, self.stickiness, lines.bounds)


def fit_line_quality(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = LINE_SAMPLE_LIMITS,
    penalty: float = 1.0,
) -> LineQualityModel:
    """Fit a model on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``); 1 is good and 0 is bad.

    A label is either an array with one entry per line, including blank lines, or a scalar applied to every line of
    the document. Missing or null array entries default to good. Null labels are ignored and texts are deduplicated.
    If there are no labelled lines, as with empty input, the model scores every non-blank text 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        features = pack(lines.features.ravel(), lines.bounds * len(FEATURE_NAMES))
        return to_struct_array(
            features=features, numbers=to_list_array(lines.numbers, lines.bounds)
        )

    def get_line_label(line_number: Column) -> Column:
        is_per_line = isinstance(labels.schema["label"].dataType, ArrayType)
        return F.coalesce(
            (F.get("label", line_number) if is_per_line else F.col("label")).cast(
                "double"
            ),
            F.lit(1.0),
        )

    lines = map_texts(
        "text", featurize, "struct<features: binary, numbers: array<int>>"
    )
    sample = sample_labelled_documents(documents, labels, limits).withColumn(
        "lines", lines
    )
    line_labels = F.transform("lines.numbers", get_line_label).alias("good")
    table = (
        sample.select(F.xxhash64("text").alias("order"), "lines.features", line_labels)
        .toArrow()
        .sort_by("order")
    )

    values, value_bounds = unpack(table["features"].combine_chunks(), "f4")
    features = values.reshape(-1, len(FEATURE_NAMES)).astype(np.float64)
    bounds = value_bounds // len(FEATURE_NAMES)
    mean = features.sum(axis=0) / max(len(features), 1)
    # Clip the standard deviation so that features that are near-constant in the sample don't blow up on unseen texts.
    std = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(len(features), 1)).clip(
        min=0.05
    )
    targets = table["good"].combine_chunks().flatten().to_numpy()
    weights, transition_weight = crf.fit(
        _with_neighbour_features((features - mean) / std, bounds),
        targets,
        bounds,
        penalty,
    )
    return LineQualityModel(mean, std, weights, transition_weight)


def drop_low_quality(
    documents: DataFrame, model: LineQualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least ``threshold``. Preserves all columns and duplicate rows, and does not shuffle."""
    return documents.filter(model.score() >= threshold)


def _with_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, indicators for whether those lines exist, and a bias term."""
    text_idx = parent_indices(bounds)
    line_idx = np.arange(len(features))
    has_previous = (line_idx > bounds[text_idx])[:, None]
    has_next = (line_idx + 1 < bounds[text_idx + 1])[:, None]
    previous = np.roll(features, 1, axis=0) * has_previous
    following = np.roll(features, -1, axis=0) * has_next
    return np.hstack(
        [features, previous, following, has_previous, has_next, np.ones_like(has_next)]
    )

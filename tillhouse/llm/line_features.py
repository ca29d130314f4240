"""Extract language-independent numeric features from the lines of a text."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    WHITE_SPACE,
    Words,
    sizes_to_bounds,
    parent_indices,
    run_starts,
    segment_sums,
    unpack,
)

# Character classes whose per-line fractions are used as features. Non-ASCII characters are counted by their lead byte.
CHARACTER_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": WHITE_SPACE,
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
SENTENCE_ENDS = b".!?\"'"
SHORT_WORD_BYTES = 3

FEATURE_NAMES = (
    *CHARACTER_KINDS,
    "length",
    "word_length",
    "short_words",
    "repeated_words",
    "stuttered_words",
    "ends_a_sentence",
    "repeated_line",
)


@dataclass(frozen=True)
class LineFeatures:
    """The feature vector and character length of each non-blank line in a block of texts."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    # Zero-based line numbers within each text, counting blank lines.
    numbers: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and compute the features in ``FEATURE_NAMES`` for each non-blank line."""
    split = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(split.flatten())
    non_blank_idx = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(non_blank_idx)
    text_idx = pc.list_parent_indices(split).to_numpy()[non_blank_idx]
    lengths = pc.utf8_length(lines).to_numpy()
    data, byte_bounds = unpack(lines)

    line_keys = text_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
    _, group_ids, group_sizes = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    features = [
        *np.sqrt(_count_character_kinds(data, byte_bounds).T / lengths),
        np.log(lengths),
        *_word_features(Words(lines)),
        np.isin(data[byte_bounds[1:] - 1], list(SENTENCE_ENDS)),
        group_sizes[group_ids] > 1,
    ]
    bounds = sizes_to_bounds(np.bincount(text_idx, minlength=len(texts)))
    return LineFeatures(
        np.column_stack(features).astype(np.float32),
        lengths,
        bounds,
        non_blank_idx - split.offsets.to_numpy()[text_idx],
    )


def _count_character_kinds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the characters in each line by character class."""
    width = len(CHARACTER_KINDS) + 1
    byte_to_class = np.full(256, width - 1, np.uint8)
    for class_id, members in enumerate(CHARACTER_KINDS.values()):
        byte_to_class[list(members)] = class_id
    counts = np.bincount(
        parent_indices(bounds) * width + byte_to_class.take(data),
        minlength=(len(bounds) - 1) * width,
    )
    return counts.reshape(-1, width)[:, :-1]


def _word_features(words: Words) -> list[np.ndarray]:
    """Return each line's log mean word length and its fractions of short, repeated and consecutively repeated words."""
    distinct, word_ids = words.distinct()
    word_lengths = np.diff(words.offsets) - 1
    line_word_keys = parent_indices(words.bounds) * len(distinct) + word_ids

    def adjacent_duplicate_fraction(values: np.ndarray) -> np.ndarray:
        return (
            1
            - np.diff(np.searchsorted(run_starts(values), words.bounds)) / words.counts
        )

    return [
        np.log(segment_sums(word_lengths, words.bounds) / words.counts),
        segment_sums(word_lengths <= SHORT_WORD_BYTES, words.bounds) / words.counts,
        adjacent_duplicate_fraction(np.sort(line_word_keys)),
        adjacent_duplicate_fraction(line_word_keys),
    ]

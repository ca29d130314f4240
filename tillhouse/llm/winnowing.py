"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): fingerprint each window of words by its minimum k-gram hash.

Identical windows have identical fingerprints, so any shared span at least one window long is detected. Adjacent
windows usually share their minimum k-gram, so a text has several times fewer fingerprints than words.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    NOT_ALPHANUMERIC,
    Words,
    sizes_to_bounds,
    hash_items,
    parent_indices,
    ranges,
    run_starts,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Repetitive text can keep one fingerprint indefinitely. Split runs at multiples of this to bound passage length.
_LONGEST_RUN = 256


@dataclass(frozen=True)
class Passages:
    """Word spans ``[first, end)``, each within one ``text`` and made up of windows that share a fingerprint."""

    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    fingerprints: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Passages":
        return Passages(
            self.text[index],
            self.first[index],
            self.end[index],
            self.fingerprints[index],
        )


class HashedWords(Words):
    """Texts tokenized into hashed words. A word is a run of ASCII letters, digits and non-ASCII characters."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, NOT_ALPHANUMERIC)
        unique_words, inverse_indices = self.distinct()
        self.hashes = hash_items(unique_words)[inverse_indices]

    def windows(self, window_size: int, kgram_size: int) -> Passages:
        """Fingerprint every sliding window of ``window_size`` words. ``kgram_size`` is capped at the window size."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        starts = ranges(self.bounds[:-1], window_counts)
        kgram_size = min(kgram_size, window_size)
        # Seed the hash with the window size so that different sizes produce different fingerprints.
        kgram_hashes = np.uint64(window_size)
        for word_hashes in _shifted_slices(self.hashes, kgram_size):
            kgram_hashes = (kgram_hashes + word_hashes) * _MULTIPLIER
        min_hashes = reduce(
            np.minimum,
            _shifted_slices(kgram_hashes.view(np.int64), window_size - kgram_size + 1),
        )
        return Passages(
            parent_indices(sizes_to_bounds(window_counts)),
            starts,
            starts + window_size,
            min_hashes[starts],
        )

    def winnow(self, window_size: int, kgram_size: int) -> Passages:
        """Merge consecutive windows with the same fingerprint into one passage."""
        windows = self.windows(window_size, kgram_size)
        starts = run_starts(
            windows.text, windows.fingerprints, windows.first // _LONGEST_RUN
        )
        ends = np.append(starts, len(windows.first))[1:] - 1
        return Passages(
            windows.text[starts],
            windows.first[starts],
            windows.end[ends],
            windows.fingerprints[starts],
        )


def _shifted_slices(values: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Return ``window_size`` slices, where slice i holds the i-th value of every sliding window."""
    num_windows = max(len(values) - window_size + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(window_size)]

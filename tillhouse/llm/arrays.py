"""Vectorized helpers for processing batches of text as flat NumPy arrays.

A ragged array is stored as flat values plus offsets (``bounds``): list ``i`` is ``values[bounds[i]:bounds[i+1]]``.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# This block size keeps NumPy's temporary arrays small enough to make good use of the CPU cache.
BLOCK_BYTES = 1 << 20
# Matches the seed of Spark's xxhash64, so that hashes computed in Python and in SQL agree.
HASH_SEED = 42

SPACE = ord(" ")
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(bounds) - 1)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=np.float64
    )
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical consecutive rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def unpack(items: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with the item offsets."""
    items = items.cast(pa.large_binary())
    _, offsets, data = items.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        items.offset : items.offset + len(items) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of each list. This is the inverse of ``unpack``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_blocks(items: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``block_bytes`` from a string or binary array, without splitting any item."""
    _, bounds = unpack(items)
    starts = run_starts(bounds[:-1] // block_bytes)
    for start, end in zip(starts, [*starts[1:], len(items)]):
        yield items[start:end]


def hash_items(items: Iterable[bytes] | pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each item."""
    if isinstance(items, pa.Array):
        items = items.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, items, repeat(HASH_SEED)), "<u8")


class Words:
    """A batch of tokenized texts, with ASCII letters lowercased. A word is a run of bytes not in ``separators``.

    ``data`` holds every word followed by one space, ``offsets`` holds each word's byte offset in ``data``, and
    ``bounds`` holds each text's offset in the word sequence.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        raw_bytes, text_bounds = unpack(pc.binary_join_element_wise(texts, "", " "))
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        normalized = np.frombuffer(
            raw_bytes.tobytes().translate(translation_table), np.uint8
        )
        in_word = normalized != SPACE
        after_word = np.roll(in_word, 1) & ~in_word
        self.data = normalized[in_word | after_word]
        self.offsets = np.append(0, np.flatnonzero(self.data == SPACE) + 1)
        self.bounds = np.searchsorted(np.flatnonzero(after_word), text_bounds)
        self.counts = np.diff(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary as a binary array and each word's index in it."""
        encoded = pack(self.data, self.offsets).dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the space-joined words in each range from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        data = self.data.tobytes()
        return (
            data[start:stop]
            for start, stop in zip(
                self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist()
            )
        )

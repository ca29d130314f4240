"""Link 64-bit fingerprints within a Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d`` bits, there is a
starting segment from which every chain of ``n`` consecutive segments has at most ``n * d / m`` differing bits. The
shuffle key enforces the first segments of such a chain, and the rest prune candidates before the full comparison.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    ranges,
    run_starts,
    segment_sums,
)
from tillhouse.llm.tasks import map_batches
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize, task_count

_BITS = 64
_PAIR_BATCH_SIZE = 1 << 19
_BUCKET_KEYS = ("bucket", "probe")
_TILE_KEYS = (*_BUCKET_KEYS, "tile")


@dataclass(frozen=True)
class RingConfig:
    """Segments and shuffle keys for a maximum Hamming distance. The other two settings affect only performance.

    ``keyed_chain`` is the number of chain segments included in the keys. At distance 4, a chain of 2, 3, 4 or 5 gives
    each fingerprint 10, 25, 70 or 210 keys of about 19, 26, 32 or 38 bits. A bucket with more than ``slice_rows``
    fingerprints is *skewed* and is split into slices of about that size. A *tile* is one slice or a pair of slices.
    """

    max_distance: int
    keyed_chain: int = 3
    slice_rows: int = 1024

    def __post_init__(self):
        if (
            not 0 <= self.max_distance < _BITS // 2
            or min(self.keyed_chain, self.slice_rows) < 1
        ):
            raise ValueError(
                f"The distance must be from 0 to {_BITS // 2 - 1}, and the other settings positive."
            )

    @property
    def segments(self) -> int:
        """The number of segments: ``max_distance + 1``, so that a chain starts with an exactly matching segment."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def halves(self, start: int) -> list[int]:
        """Return the bit masks for both halves of every segment, in ring order from segment ``start``."""
        bounds = [
            _BITS * half // (2 * self.segments) for half in range(2 * self.segments + 1)
        ]
        masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        return masks[2 * start :] + masks[: 2 * start]

    def chains(self, start: int) -> list[int]:
        """Return the bit masks for chains of increasing length that begin at segment ``start``."""
        return list(accumulate(self.halves(start), operator.or_))[1::2]

    def probes(self) -> list[tuple[int, int]]:
        """Return the start segment and bit mask of each shuffle key.

        Two fingerprints with a chain within budget match under at least one mask. Each differing bit affects at most
        one half-segment, so there is a mask for every combination of excluded halves that the budgets allow.
        """
        length = min(self.keyed_chain, self.segments)
        exclusions = [
            excluded
            for excluded in combinations(range(2 * length), self.budget(length))
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(excluded, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    mask
                    for half, mask in enumerate(self.halves(start)[: 2 * length])
                    if half not in excluded
                ),
            )
            for start in range(self.segments)
            for excluded in exclusions
        ]


def connected_fingerprints(fingerprints: DataFrame, ring: RingConfig) -> DataFrame:
    """Map each ``fingerprint`` to its ``root``, the minimum of its connected component. Roots themselves are omitted.

    Fingerprints within ``ring.max_distance`` share an edge, and tasks return only a spanning forest of the edges they
    find. A skewed bucket is first searched slice by slice, which connects nearly all of a dense cluster at linear
    cost. Only its *outliers*, the fingerprints still outside its largest component, are compared with all its members.
    """
    num_tasks = task_count(fingerprints.sparkSession)
    # Repartition explicitly: Spark would size tasks by the fingerprints, which are far smaller than the exploded keys.
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    ).repartition(num_tasks)
    masks = (
        np.array([mask for _, mask in ring.probes()], np.uint64).view(np.int64).tolist()
    )
    buckets = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    keyed = distinct.select(
        "fingerprint", F.posexplode(buckets).alias("probe", "bucket")
    )

    slice_counts = keyed.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / ring.slice_rows).alias("slices")
    )
    skewed = materialize(slice_counts.filter(F.col("slices") > 1), "crowded-buckets")
    slice_id = _slice_id(F.coalesce("slices", F.lit(1)))
    roots = find_connected_components(
        _search(
            _assign_tiles(lookup(keyed, skewed, _BUCKET_KEYS), slice_id, side=0), ring
        )
    )
    if not skewed.isEmpty():
        members = with_roots(
            lookup(keyed, skewed, _BUCKET_KEYS, "inner"),
            roots.toDF("fingerprint", "root"),
        )
        tiles = _outlier_tiles(
            materialize(members, "crowded-members").repartition(num_tasks), ring
        )
        roots = find_connected_components(roots.union(_search(tiles, ring)))
    return roots.toDF("fingerprint", "root")


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``fingerprint``, using the result of ``connected_fingerprints``."""
    return lookup(df, roots, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _outlier_tiles(members: DataFrame, ring: RingConfig) -> DataFrame:
    """Build tiles that pair each slice of a bucket's outliers with each slice of all its members."""
    components = members.groupBy(*_BUCKET_KEYS, "root").count().groupBy(*_BUCKET_KEYS)
    outlier_slices = F.ceil((F.sum("count") - F.max("count")) / ring.slice_rows)
    largest = components.agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        outlier_slices.alias("stray_slices"),
    )
    unresolved = lookup(
        members, largest.filter(F.col("stray_slices") > 0), _BUCKET_KEYS, "inner"
    )

    def replicate(count_column: str, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))
        )

    outliers = replicate("slices", unresolved.filter(F.col("root") != F.col("main")))
    outlier_tile = _slice_id(F.col("stray_slices")) * F.col("slices") + F.col("other")
    member_tile = F.col("other") * F.col("slices") + _slice_id(F.col("slices"))
    return _assign_tiles(outliers, outlier_tile, -1).union(
        _assign_tiles(replicate("stray_slices", unresolved), member_tile, 1)
    )


def _slice_id(num_slices: Column) -> Column:
    """Hash each fingerprint to a slice, salted by probe so that each probe yields different candidate pairs."""
    return F.pmod(F.xxhash64("fingerprint", "probe"), num_slices)


def _assign_tiles(df: DataFrame, tile: Column, side: int) -> DataFrame:
    return df.select(
        "fingerprint", *_BUCKET_KEYS, tile.alias("tile"), F.lit(side).alias("side")
    )


def _search(tiles: DataFrame, ring: RingConfig) -> DataFrame:
    """Find matching pairs within each tile and return a spanning forest of those edges."""
    shuffled = tiles.repartition(
        task_count(tiles.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "side")
    return map_batches(
        shuffled, partial(_link_tiles, ring), "fingerprint long, linked long"
    )


def _link_tiles(ring: RingConfig, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    chain_masks = np.array(
        [ring.chains(start) for start, _ in ring.probes()], np.uint64
    ).T
    for batch, bounds in _rebatch_by_tile(batches):
        fingerprints, node_ids = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        bits = fingerprints.view(np.uint64)[node_ids]
        probe_ids = batch["probe"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in _candidate_pairs(batch["side"].to_numpy(), bounds):
            diff_bits = bits[left] ^ bits[right]
            # The last chain covers the whole ring, so the final iteration checks the full Hamming distance.
            for length in range(
                min(ring.keyed_chain, ring.segments), ring.segments + 1
            ):
                viable = np.bitwise_count(
                    diff_bits & chain_masks[length - 1][probe_ids[left]]
                ) <= ring.budget(length)
                left = left[viable]
                right = right[viable]
                diff_bits = diff_bits[viable]
            roots = _union_sets(roots, node_ids[left], node_ids[right])
        is_non_root = roots != np.arange(len(fingerprints))
        yield fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup sorted batches so that no tile spans two batches, and yield each batch with its tile bounds."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        tile_starts = run_starts(*(combined[name].to_numpy() for name in _TILE_KEYS))
        yield combined[: tile_starts[-1]], tile_starts
        remainder = combined[tile_starts[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _candidate_pairs(
    side: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs to compare in each tile: side -1 against side 1, or side 0 against itself."""
    tile_ids = parent_indices(bounds)
    right_starts = bounds[:-1] + segment_sums(side < 0, bounds).astype(np.int64)
    candidate_starts = np.where(
        side == 0, np.arange(len(side)) + 1, right_starts[tile_ids]
    )
    pair_counts = np.where(side > 0, 0, bounds[tile_ids + 1] - candidate_starts)
    left_rows = np.flatnonzero(pair_counts)
    for chunk in np.split(
        left_rows,
        run_starts(sizes_to_bounds(pair_counts[left_rows])[:-1] // _PAIR_BATCH_SIZE)[
            1:
        ],
    ):
        yield np.repeat(chunk, pair_counts[chunk]), ranges(
            candidate_starts[chunk], pair_counts[chunk]
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of linked nodes (union-find). ``roots`` maps each node to the smallest node in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots

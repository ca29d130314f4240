"""Tests for SimHash fingerprints, pigeonring search and near-duplicate groups against brute-force references."""

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    random_article,
    create_documents_df,
    edge_case_documents,
    random_sentence,
    split_words,
)
from tests.support import assert_rows_equal
from tillhouse.llm import pigeonring
from tillhouse.llm.pigeonring import RingConfig, connected_fingerprints
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillhouse.runtime import create_local_dataframe


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_near_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@pytest.mark.parametrize(
    "keyed_chain, keys", [(1, 5), (2, 10), (3, 25), (4, 70), (5, 210)]
)
def test_every_four_bit_difference_matches_a_probe_within_chain_thresholds(
    keyed_chain, keys
):
    ring = RingConfig(4, keyed_chain)
    # Only the half-segment containing a bit matters, and up to four bits can fall in the same one.
    bits = [(half & -half) << shift for half in ring.halves(0) for shift in range(4)]
    diff_masks = np.array(
        [sum(flipped_bits) for flipped_bits in combinations(bits, 4)], np.uint64
    )
    matched = np.zeros(len(diff_masks), bool)
    for start, mask in ring.probes():
        distances = [
            np.bitwise_count(diff_masks & np.uint64(chain))
            for chain in ring.chains(start)
        ]
        viable = np.all(
            [
                distance <= ring.budget(length)
                for length, distance in enumerate(distances, 1)
            ],
            axis=0,
        )
        matched |= viable & (diff_masks & np.uint64(mask) == 0)
    assert matched.all() and len(ring.probes()) == keys


@pytest.mark.parametrize(
    "ring",
    [
        RingConfig(4),
        RingConfig(4, 2, slice_rows=7),
        RingConfig(2, 5, slice_rows=16),
        RingConfig(7),
        RingConfig(0),
    ],
)
def test_connected_components_match_all_pairs_search(spark, configure, ring):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        for _ in range(450)
    ]
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    edges = connected_fingerprints(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"), ring
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, ring.max_distance)
    )


def test_intermediate_row_count_is_linear_in_dense_cluster_size(spark, monkeypatch):
    row_counts = []

    def search_spy(tiles, ring, original_search=pigeonring._search):
        edges_df = original_search(tiles, ring).cache()
        row_counts.append((tiles.count(), edges_df.count()))
        return edges_df

    monkeypatch.setattr(pigeonring, "_search", search_spy)
    # The 4096 possible 12-bit values form 1.6 million near-duplicate pairs.
    roots_df = connected_fingerprints(
        spark.range(4096).toDF("fingerprint"), RingConfig(4, slice_rows=64)
    )
    assert_rows_equal(roots_df, [(fingerprint, 0) for fingerprint in range(1, 4096)])
    assert all(sum(counts) <= 25 * 4096 for counts in zip(*row_counts))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(2)
    original = random_article(rng)
    words = random_sentence(rng, 900).split()
    near_duplicates = [
        " ".join([*words[:index], "changed", *words[index + 1 :]])
        for index in range(0, 900, 60)
    ]
    texts = [
        *near_duplicates,
        *[original] * 20,
        original.replace(" ", "\t "),
        *(random_article(rng) for _ in range(20)),
    ]
    return [*edge_case_documents(), *enumerate(texts, 100), (None, original)]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple[int | None, int, int | None]]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = reference_components(fingerprints, find_near_pairs(fingerprints, 4))

    def get_min_doc_id(fingerprint: int) -> int | None:
        doc_ids = {
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint]
        }
        return min(doc_ids - {None}, default=None)

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows, expected):
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 100
            }
        )
        > 3
    )
    assert_rows_equal(
        near_duplicate_groups(create_documents_df(spark, rows), 4, RingConfig(4)),
        expected,
    )


def test_deduplication_keeps_one_document_per_group(spark, rows, expected):
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df, 4, RingConfig(4))
    assert deduplicated_df.columns == documents_df.columns
    expected_rows = {
        row
        for row, (doc_id, _, min_doc_id) in zip(rows, expected)
        if doc_id == min_doc_id
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(
        create_documents_df(spark, []), 4, RingConfig(4)
    ).isEmpty()

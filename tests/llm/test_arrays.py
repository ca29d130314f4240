"""Tests for flat word arrays, the optimizer, labelled document sampling and the library zip for executors."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, split_words
from tests.support import assert_rows_equal
from tillhouse.llm.arrays import Words, iter_blocks, pack, segment_sums, unpack
from tillhouse.llm.documents import (
    SampleLimits,
    sample_labelled_documents,
    sanitize_text,
)
from tillhouse.llm.optimize import minimize
from tillhouse.llm.tasks import build_library_zip
from tillhouse.runtime import create_local_dataframe

TEXTS = st.lists(
    st.text("aBÉ \n\t\0.\N{NO-BREAK SPACE}", max_size=12), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 30))
def test_word_splitting_matches_regex_for_any_block_size(texts, block_bytes):
    actual = []
    for words in map(Words, iter_blocks(pa.array(texts), block_bytes)):
        distinct_words, indices = words.distinct()
        for doc_word_indices in np.split(indices, words.bounds[1:-1]):
            actual.append(
                [
                    word.decode()
                    for word in distinct_words.take(doc_word_indices).to_pylist()
                ]
            )
    assert actual == [split_words(text) for text in texts]


def test_pack_and_segment_sums_preserve_empty_segments():
    values = np.arange(5, dtype="u4")
    bounds = np.array([0, 0, 2, 2, 5, 5])
    unpacked, unpacked_bounds = unpack(pack(values, bounds)[2:], "u4")
    assert (unpacked.tolist(), unpacked_bounds.tolist()) == ([2, 3, 4], [0, 0, 3, 3])
    assert segment_sums(values, bounds).tolist() == [0, 1, 0, 9, 0]


def test_optimizer_solves_ill_conditioned_problem():
    scales = np.logspace(0, 3, 8)
    target = np.arange(8)
    weights = minimize(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)),
        8,
        tolerance=1e-12,
    )
    assert np.allclose(weights, target, atol=1e-3)


def test_sanitize_text_replaces_invalid_utf8(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    assert (
        spark.sql("SELECT string(X'61FF') AS text").select(sanitize_text()).first()[0]
        == "a\N{REPLACEMENT CHARACTER}"
    )


def test_sampling_deduplicates_texts_and_ignores_null_ids_and_labels(spark):
    documents_df = create_documents_df(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")]
    )
    label_rows = [(1, 0), (2, 1), (3, 0), (3, 0), (4, None), (None, 1), (9, 1)]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id long, label int")
    assert_rows_equal(
        sample_labelled_documents(documents_df, labels_df, SampleLimits()),
        [("a", 1), ("", 0)],
    )


def test_sampling_respects_document_and_byte_limits(spark):
    documents_df = create_documents_df(
        spark,
        [(0, "x" * 500), *((doc_id, f"{doc_id:010d}") for doc_id in range(1, 900))],
    )
    labels_df = documents_df.selectExpr("doc_id", "1 AS label")
    assert (
        sample_labelled_documents(
            documents_df, labels_df, SampleLimits(documents=7)
        ).count()
        == 7
    )
    assert (
        sample_labelled_documents(
            documents_df, labels_df, SampleLimits(text_bytes=205)
        ).count()
        == 20
    )


def test_operators_are_importable_from_library_zip(tmp_path):
    (tmp_path / "library.zip").write_bytes(build_library_zip())
    script = "import sys; sys.path.insert(0, 'library.zip'); import tillhouse.llm.queries as m; print(m.__file__)"
    assert b"library.zip" in subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path
    )

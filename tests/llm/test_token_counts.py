"""Tests for token counting and the incremental rollup of signed deltas."""

import pytest

from tests.llm.corpus import create_documents_df, edge_case_documents
from tests.support import assert_rows_equal
from tillhouse.llm.token_counts import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.versioned import CommitLog

SCHEMA = "doc_id long, text string, source string, lang string"
BYTES = {bytes([value]): value for value in range(256)}
# Two synthetic tokenizer versions: v1 emits one token per byte, and v2 adds a single merge.
VERSIONS = {"v1": Vocabulary(BYTES, {}), "v2": Vocabulary(BYTES | {b"ta": 256}, {})}


def counts(spark, *rows: tuple):
    df = create_local_dataframe(spark, rows, "source string, lang string, n_tokens int")
    return df.selectExpr(
        "*", "'v1' AS tokenizer_version", "1 AS n_documents", "0 AS n_bytes"
    )


def test_counts_edge_case_documents_for_each_tokenizer_version(spark):
    rows = [(doc_id, text, None, "en") for doc_id, text in edge_case_documents()]
    expected = [
        (doc_id, None, "en", version, 1, len(text_bytes) - merge_count, len(text_bytes))
        for doc_id, text_bytes in (
            (doc_id, (text or "").encode()) for doc_id, text in edge_case_documents()
        )
        for version, merge_count in (("v1", 0), ("v2", text_bytes.count(b"ta")))
    ]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, rows, SCHEMA), VERSIONS), expected
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().isEmpty()
    crawled_df = counts(
        spark, ("web", "en", 5), ("web", "en", 5), ("web", "de", 7), (None, None, None)
    )
    rollup.commit("crawl", insert_deltas(crawled_df))
    rollup.commit(
        "empty",
        insert_deltas(count_tokens(create_documents_df(spark, [], SCHEMA), VERSIONS)),
    )
    rollup.commit(
        "revise",
        update_deltas(counts(spark, ("web", "en", 5)), counts(spark, ("web", "fr", 9))),
    )
    rollup.commit("delete", delete_deltas(counts(spark, ("web", "de", 7))))
    expected = [
        ("web", "en", "v1", 1, 5, 0),
        ("web", "fr", "v1", 1, 9, 0),
        (None, None, "v1", 1, 0, 0),
    ]
    assert_rows_equal(rollup.totals(), expected)
    assert_rows_equal(
        rollup.totals(by=["source"]), [("web", "v1", 2, 14, 0), (None, "v1", 1, 0, 0)]
    )


def test_commit_is_idempotent_even_after_later_batches(spark, tmp_path):
    deltas_df = insert_deltas(counts(spark, ("web", "en", 5)))
    committed = [
        TokenRollup(spark, str(tmp_path)).commit(batch_id, deltas_df)
        for batch_id in ("a/1", "a/1", "b", "a/1", "b")
    ]
    assert committed == [True, False, True, False, False]
    assert_rows_equal(
        TokenRollup(spark, str(tmp_path)).totals(by=[]), [("v1", 2, 10, 0)]
    )


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit("first", insert_deltas(counts(spark, ("web", "en", 5))))
    with pytest.raises(ValueError, match="more than was counted"):
        rollup.commit("second", delete_deltas(counts(spark, ("web", "en", 6))))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CommitLog, "add", raise_connection_error)
        rollup.commit("second", insert_deltas(counts(spark, ("web", "en", 2))))
    assert_rows_equal(rollup.totals(by=[]), [("v1", 1, 5, 0)])
    assert rollup.commit("second", insert_deltas(counts(spark, ("web", "en", 2))))
    assert_rows_equal(rollup.totals(by=[]), [("v1", 2, 7, 0)])

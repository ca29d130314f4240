"""Tests for Merkle trees: root hashes match only for equal texts, and applying the edits reproduces the new text."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, edge_case_documents, random_sentence
from tests.support import assert_rows_equal
from tillhouse.llm.merkle import (
    HASH_BYTES,
    compare_trees,
    fingerprint_documents,
    merkle_tree,
)
from tillhouse.runtime import create_local_dataframe


def compare_text_pairs(spark, pairs: list[tuple[str, str]]) -> list:
    pairs_df = create_local_dataframe(spark, pairs, "old string, new string")
    return pairs_df.select(
        "old",
        "new",
        compare_trees(merkle_tree("old"), merkle_tree("new")).alias("result"),
    ).collect()


def test_root_hashes_match_iff_texts_are_equal(spark):
    rows = [
        *edge_case_documents(),
        *enumerate(
            ["a", "a\n", "a\n\n", "\na", "a ", "a\nb", "b\na", "a\n\nb", "A"], 100
        ),
    ]
    results = (
        create_documents_df(spark, rows)
        .select("doc_id", F.coalesce("text", F.lit("")), merkle_tree()["root"])
        .collect()
    )
    doc_ids, texts, roots = zip(*results)
    assert len(results) == len(rows) and len(set(roots)) == len(set(texts)) == len(
        set(zip(roots, texts))
    )
    assert_rows_equal(
        fingerprint_documents(create_documents_df(spark, rows)).drop("tree"),
        zip(doc_ids, roots),
    )
    assert fingerprint_documents(create_documents_df(spark, [])).isEmpty()


def test_applying_edits_reproduces_new_text(spark):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "# Title",
        "é",
        "one",
        "two",
        "three",
        "four\r",
        "A. B!  C? ",
        "A. 3.1。D",
    ]
    pairs = [
        tuple("\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in "ab")
        for _ in range(400)
    ]
    for old, new, (similarity, edits) in compare_text_pairs(
        spark, [*pairs, ("same", "same"), ("a\nb", "b\na")]
    ):
        patched = old + "\n"
        for edit in reversed(edits):
            patched = (
                patched[: edit.old_start]
                + (new + "\n")[edit.new_start : edit.new_end]
                + patched[edit.old_end :]
            )
        assert patched == new + "\n"
        assert 0 <= similarity <= 1 and (similarity == 1) == (old == new)


def test_diff_locates_inserted_and_changed_paragraphs(spark):
    rng = random.Random(2)
    paragraphs = [random_sentence(rng, 12) + "\n" for _ in range(300)]
    edited = [
        *paragraphs[:10],
        "Inserted.\n",
        *paragraphs[10:200],
        "Changed.\n",
        *paragraphs[201:],
    ]
    ((old, new, (similarity, edits)),) = compare_text_pairs(
        spark, [("".join(paragraphs), "".join(edited))]
    )
    replacements = [
        (old[edit.old_start : edit.old_end], new[edit.new_start : edit.new_end])
        for edit in edits
    ]
    assert replacements == [("", "Inserted.\n"), (paragraphs[200], "Changed.\n")]
    assert similarity == pytest.approx(
        1 - sum(len(a + b) for a, b in replacements) / (len(old + new) + 2)
    )

    trees = (
        create_local_dataframe(spark, [(old,), (new,)], "text string")
        .select(merkle_tree()["sections"])
        .collect()
    )
    old_hashes, new_hashes = (
        {
            hashes[offset : offset + HASH_BYTES]
            for offset in range(0, len(hashes), HASH_BYTES)
        }
        for (hashes,) in trees
    )
    assert len(old_hashes) > 20 and len(old_hashes - new_hashes) <= 3


@pytest.mark.parametrize("stop", [". ", "?!  ", "。"])
def test_diff_locates_changed_sentence_within_paragraph(spark, stop):
    sentences = [f"Step {number} takes 1.5 hours{stop}" for number in range(20)]
    edited = [*sentences[:7], f"Step 7 takes 1.6 hours{stop}", *sentences[8:]]
    ((old, new, (similarity, (edit,))),) = compare_text_pairs(
        spark, [("".join(sentences), "".join(edited))]
    )
    assert (old[edit.old_start : edit.old_end], new[edit.new_start : edit.new_end]) == (
        sentences[7],
        edited[7],
    )
    assert 0.9 < similarity < 1


def test_unrelated_texts_have_zero_similarity_and_null_tree_returns_null(spark):
    assert compare_text_pairs(spark, [("one\ntwo", "three")])[0].result.likeness == 0
    trees_df = create_local_dataframe(spark, [("a",)], "text string").select(
        merkle_tree().alias("tree")
    )
    assert (
        trees_df.select(
            compare_trees("tree", F.when(F.col("tree.root") == "", F.col("tree")))
        ).first()[0]
        is None
    )

"""Tests for the corpus pipeline on synthetic documents with known outcomes and on edge cases."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    random_article,
    create_documents_df,
    random_toxic_article,
    random_junk_line,
    edge_case_documents,
    random_sentence,
)
from tillhouse.runtime import create_local_dataframe, materialize


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write a test corpus: IDs 0-199 are clean, 2xx toxic, 3xx low quality, 4xx duplicates and 500 contaminated."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    question = random_sentence(rng, 20)
    long_text = "\n".join(random_article(rng) for _ in range(40))
    rows = [
        *enumerate([long_text, *(random_article(rng) for _ in range(199))]),
        *enumerate((random_toxic_article(rng) for _ in range(60)), 200),
        *enumerate(
            (f"{random_junk_line(rng)}\n{random_junk_line(rng)}" for _ in range(60)),
            300,
        ),
        (360, None),
        (400, long_text),
        (401, long_text.replace(" ", " also ", 1)),
        (500, f"{random_article(rng)} {question}"),
    ]
    labels = [
        (doc_id, int(doc_id // 100 != 3), int(doc_id // 100 == 2))
        for doc_id, _ in rows
        if doc_id % 4
    ]
    create_documents_df(spark, [*rows, rows[5]]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_local_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    create_local_dataframe(
        spark, [(1, question)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_packs_only_clean_documents_exactly_once(spark, data_dir):
    first_chunks_df = corpus_pipeline.run(spark, data_dir).filter(F.col("start") == 0)
    assert sorted(row.doc_id for row in first_chunks_df.collect()) == list(range(200))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    documents_df = create_documents_df(spark, edge_case_documents())
    result_df = materialize(stage(spark, documents_df, data_dir), name)
    if stage is corpus_pipeline.pack:
        assert result_df.filter(F.col("start") == 0).count() == len(
            edge_case_documents()
        )
    else:
        assert (
            result_df.columns == documents_df.columns
            and result_df.exceptAll(documents_df).isEmpty()
        )
        assert (
            result_df.filter(F.col("doc_id").isNull() | (F.col("doc_id") == 9)).count()
            == 3
        )
    assert stage(spark, documents_df.limit(0), data_dir).isEmpty()

"""Tests for the queries on the sample tables, using reference SQL where possible and held-out documents otherwise."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, sample_dir
from tillhouse.expected import expected_sql
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).fetchall()


def test_benchmark_overlap_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_rows_equal(
        queries.benchmark_overlap(spark, data_dir),
        run_duckdb_query(data_dir, expected_sql("benchmark_overlap")),
    )


def test_url_rules_match_reference_sql_and_unmatched_urls_are_classified(spark):
    data_dir = sample_dir("sf0.01")
    verdicts_df = queries.url_verdicts(spark, data_dir).filter(
        F.col("verdict").isin("allow", "block")
    )
    rule_verdicts_df = verdicts_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNotNull(), F.col("verdict")),
    )
    assert_rows_equal(
        rule_verdicts_df, run_duckdb_query(data_dir, expected_sql("ruled_urls"))
    )


def test_cli_finds_all_declared_licenses(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    main(["licenses", f"--data={data_dir}", f"--output={tmp_path}/found"])
    pattern = "(?i)(licensed|released) under|all rights reserved"
    licensed_df = (
        spark.read.parquet(f"{tmp_path}/found")
        .filter(F.size("licenses") > 0)
        .select("doc_id")
    )
    assert_rows_equal(
        licensed_df,
        run_duckdb_query(
            data_dir,
            f"SELECT doc_id FROM documents WHERE regexp_matches(text, '{pattern}')",
        ),
    )


@pytest.mark.parametrize(
    "query, label, fold",
    [
        (queries.toxicity_scores, "toxic", queries.TOXICITY_FOLD),
        (queries.quality_scores, "quality", queries.QUALITY_FOLD),
    ],
)
def test_classifiers_are_accurate_on_held_out_fold(spark, query, label, fold):
    data_dir = sample_dir("sf0.1")
    rows = (
        query(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out
        == (zlib.crc32(str(row.doc_id).encode()) % fold.folds == fold.remainder)
        for row in rows
    )
    for true_class in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row[label] == true_class
        ]
        assert predictions.count(true_class) > 0.92 * len(predictions)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = (
        queries.language_model_scores(spark, sample_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert sum(row.score > row.base_score for row in rows) > 0.95 * len(rows)
    assert sum(row.score for row in rows) > 0.95 * sum(row.base_score for row in rows)

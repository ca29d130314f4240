"""Tests for shuffle volume and write compression, and that disk optimizations preserve results."""

import re
from datetime import datetime
from hashlib import md5
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows_equal, executed_plan, write_export
from tillhouse.functions.keys import surrogate_key
from tillhouse.operators.cleaning import clean
from tillhouse.operators.diff import diff_tables
from tillhouse.operators.history import (
    HistorySpec,
    apply_extract,
    create_initial_versions,
    number_runs,
)
from tillhouse.operators.identifiers import pack_ids, unpack_ids
from tillhouse.operators.joins import with_dimension_key, with_hashed_key
from tillhouse.operators.quality import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    ModelColumn,
    evaluate_checks,
)
from tillhouse.plans.checks import check_warehouse
from tillhouse.plans.customer_history import backfill
from tillhouse.plans.incremental import fct_order_items_incremental
from tillhouse.plans.marts import build_from_export, summarize_marts
from tillhouse.plans.star import DIMENSIONS, FACTS
from tillhouse.runtime import create_local_dataframe, overwrite_parquet
from tillhouse.sources.shop import Export, clean_extracts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import ITEMS, PRODUCTS, SELLERS

DIGEST = md5(b"one").hexdigest()

# Synthetic IDs that resemble hex digests or have the same length as a packed digest.
EDGE_CASE_IDS = [
    DIGEST,
    DIGEST.upper(),
    f"{DIGEST}\n",
    DIGEST[1:],
    "61" * 16,
    "a" * 16,
    "a" * 15,
    "é" * 8,
    "",
    None,
]


@pytest.fixture
def written_plans(configure, monkeypatch):
    """Capture the physical plan of each Parquet write by output path, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = {}

    def capture_plan_and_write(
        writer, folder, original_write=DataFrameWriter.parquet, **options
    ):
        plans[folder] = executed_plan(writer._df)
        original_write(writer, folder, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def one_sale(tmp_path):
    return write_export(
        tmp_path,
        raw_order_items=[("o", "1", "p", "s")],
        raw_orders=[("o", "c", "shipped")],
    )


def shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan)


def test_packed_ids_stay_distinct_and_round_trip(spark):
    id_rows = [(value,) for value in EDGE_CASE_IDS]
    packed_df = pack_ids(create_local_dataframe(spark, id_rows, "id string"), "id")
    assert packed_df.first().id == bytes.fromhex(DIGEST)
    assert_rows_equal(unpack_ids(packed_df.distinct(), "id"), id_rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_hashed_key_matches_dimension_lookup(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("tillhouse.operators.joins._BROADCAST_BYTES", broadcast_bytes)
    fact_df = create_local_dataframe(
        spark,
        enumerate(["once", "once", "twice", "unknown", DIGEST, "", None]),
        "n int, id string",
    )
    dim_df = create_local_dataframe(
        spark,
        [("once",), ("twice",), ("twice",), ("unused",), ("",), (None,)],
        "id string",
    )
    args = fact_df, dim_df.withColumn("key", surrogate_key("id")), "id", "key"
    assert_rows_equal(with_hashed_key(*args), with_dimension_key(*args).collect())


def test_build_shuffles_order_items_only_by_order_id(spark, one_sale, written_plans):
    build = build_from_export(Export(spark, one_sale)).builds.current()
    assert shuffle_keys(written_plans[build.tables["fct_order_items"].folder]) == [
        "order_id",
        "order_id",
    ]


def get_shuffle_metrics(df, capsys):
    """Return (uncompressed bytes, row count) for each shuffle stage. The DataFrame must already be collected."""
    df.explain("formatted")
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
    matches = re.findall(stage_pattern, capsys.readouterr().out)
    return [
        (float(size) * 1024 ** "BKM".index(unit[0]), float(count))
        for size, unit, count in matches
    ]


def test_diff_shuffles_fewer_bytes_per_row_than_unpacked_ids(spark, capsys):
    df = spark.range(1000).selectExpr(
        *(f"md5(string(id + {i})) AS c{i}" for i in range(6))
    )
    diff_df = diff_tables(df, df, "c0")
    assert_rows_equal(diff_df, [])
    size, count = max(get_shuffle_metrics(diff_df, capsys))
    assert size / count < 6 * len(DIGEST)


def test_diff_distinguishes_edge_case_ids(spark):
    inputs = (
        zip(EDGE_CASE_IDS, values)
        for values in (EDGE_CASE_IDS, [*EDGE_CASE_IDS[1:], DIGEST])
    )
    diff_df = diff_tables(
        *(create_local_dataframe(spark, rows, "k string, v string") for rows in inputs),
        "k",
    )
    assert_rows_equal(diff_df, [(key, "changed", 1, 1, "v") for key in EDGE_CASE_IDS])


@pytest.mark.parametrize("chosen, suffix", [(None, ".zstd"), ("snappy", ".snappy")])
def test_tables_use_same_compression_codec_in_external_session(
    spark, tmp_path, chosen, suffix
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    warehouse = Warehouse.scratch(session, str(tmp_path))
    df = session.range(1, numPartitions=1)
    warehouse.create_typed_tables([SELLERS])
    session.sql(
        f"INSERT INTO {warehouse.typed_table(SELLERS)} (seller_id) VALUES ('s')"
    )
    overwrite_parquet(df, warehouse.silver_root)
    warehouse.history.table.commit(None, df)
    warehouse.builds.write_table(1, "dimension", df)
    warehouse.builds.write_table(1, "fact", df, "id")
    assert [file.suffixes[-2] for file in tmp_path.rglob("*.parquet")] == [suffix] * 5


def test_clean_with_prefilter_shuffles_only_duplicate_keys(spark, capsys):
    raw_df = spark.range(2010).selectExpr(
        "string(id % 2000) AS seller_id", "repeat('x', 1000) AS seller_city"
    )
    cleaned_df = clean(raw_df, SELLERS, sift=True)
    assert len(cleaned_df.collect()) == 2000
    assert [count for _, count in get_shuffle_metrics(cleaned_df, capsys)] == [20]


@pytest.mark.parametrize("table", [ITEMS, PRODUCTS], ids=lambda table: table.name)
@pytest.mark.parametrize("word_bits", [1, 19])
def test_prefilter_preserves_results_for_any_bitmap_size(
    spark, odd_export, monkeypatch, table, word_bits
):
    monkeypatch.setattr("tillhouse.operators.cleaning._WORD_BITS", word_bits)
    raw_df = Export(spark, odd_export).raw(table)
    assert_rows_equal(clean(raw_df, table, sift=True), clean(raw_df, table).collect())


def test_not_null_checks_on_join_shuffle_only_failing_rows(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items_df = spark.range(5000).selectExpr(
        "id % 10 AS parent", "nullif(id, 7) AS price", "nullif(id, -1) AS freight"
    )
    joined_df = items_df.join(
        spark.range(20).selectExpr("id % 10 AS parent"), "parent", "left"
    )
    result_df = evaluate_checks(
        spark,
        [Check("items", name, NOT_NULL) for name in ("price", "freight")],
        lambda *_: joined_df,
    )
    assert_rows_equal(
        result_df,
        [
            ("items", "price", NOT_NULL, 2, False),
            ("items", "freight", NOT_NULL, 0, True),
        ],
    )
    assert max(count for _, count in get_shuffle_metrics(result_df, capsys)) == 20


def test_number_runs_avoids_join_that_would_distort_size_estimate(spark):
    runs_df = number_runs(spark.range(3).toDF("run_ts")).select(
        "run_no", "run_ts", "next_run_ts"
    )
    assert "Join" not in executed_plan(runs_df)
    assert_rows_equal(runs_df, [(1, 0, 1), (2, 1, 2), (3, 2, None)])


def test_silver_to_store_does_not_shuffle_unique_rows(spark, tmp_path, capsys):
    export = Export(
        spark, write_export(tmp_path, raw_sellers=[(str(i % 500),) for i in range(503)])
    )
    silver_df = export.silver_to_store(SELLERS)
    assert_rows_equal(silver_df, export.silver(SELLERS).collect())
    assert [count for _, count in get_shuffle_metrics(silver_df, capsys)] == [3]


def test_incremental_fact_initial_load_shuffles_items_once(
    spark, one_sale, written_plans
):
    assert fct_order_items_incremental(spark, one_sale).count() == 1
    (plan,) = (
        plan for folder, plan in written_plans.items() if "/rows/data/1-" in folder
    )
    assert set(shuffle_keys(plan)) == {"order_id", "customer_id", "order_status"}


def make_stub_warehouse(df):
    """Create a stub warehouse that returns the given DataFrame for every model."""
    return SimpleNamespace(spark=df.sparkSession, model=lambda _: df)


@pytest.fixture
def keyed_rows(spark):
    """Return a DataFrame with 2,000 distinct keys, three of them duplicated, plus two rows with null keys."""
    measures = (
        f"1 AS {name}" for name in ("total_item_value", "payment_value", "review_score")
    )
    return spark.range(2005, numPartitions=2).selectExpr(
        "if(id < 2003, md5(string(id % 2000)), NULL) AS k", *measures
    )


def test_backfill_cleans_extracts_without_shuffling_unique_rows(
    spark, tmp_path, capsys
):
    rows = [
        (
            f"{i % 500}{' ' * (i // 500)}",
            "person",
            str(999 - i),
            None,
            None,
            datetime(2021, month, 1),
        )
        for month in (1, 2)
        for i in range(503)
    ]
    extracts_df = Export(
        spark, write_export(tmp_path, customer_extracts=rows)
    ).customer_extracts()
    cleaned_df = backfill(SimpleNamespace(extend=lambda df, _: df), extracts_df)
    assert_rows_equal(cleaned_df, clean_extracts(extracts_df).collect())
    assert [count for _, count in get_shuffle_metrics(cleaned_df, capsys)] == [6]


def test_warehouse_unique_checks_shuffle_only_duplicate_values(keyed_rows, capsys):
    result_df = check_warehouse(
        make_stub_warehouse(keyed_rows), [Check(model, "k", UNIQUE) for model in "ab"]
    )
    assert_rows_equal(result_df, [(model, "k", UNIQUE, 3, False) for model in "ab"])
    assert max(count for _, count in get_shuffle_metrics(result_df, capsys)) == 2 * 6


def test_mart_summary_shuffles_only_duplicate_keys(keyed_rows, capsys):
    summary_df = summarize_marts(make_stub_warehouse(keyed_rows)).drop("measure_total")
    assert_rows_equal(
        summary_df, [(name, 2005, 2000, 2) for name in DIMENSIONS + FACTS]
    )
    assert max(count for _, count in get_shuffle_metrics(summary_df, capsys)) < 100


def test_hash_collisions_do_not_affect_check_results_or_summary(
    keyed_rows, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.cleaning._HASH_BITS", 14)
    monkeypatch.setattr("tillhouse.operators.cleaning._WORD_BITS", 8)
    warehouse = make_stub_warehouse(keyed_rows)
    fk_check = Check(
        "b", "review_score", RELATIONSHIPS, ModelColumn("b", "payment_value")
    )
    result_df = check_warehouse(
        warehouse, [Check("a", "k", UNIQUE), Check("a", "k", NOT_NULL), fk_check]
    )
    assert_rows_equal(
        result_df.select("check_name", "failures"),
        [(UNIQUE, 3), (NOT_NULL, 2), (RELATIONSHIPS, 0)],
    )
    assert_rows_equal(summarize_marts(warehouse).select("distinct_keys"), [(2000,)] * 9)


def test_scd2_merge_distinguishes_edge_case_ids(spark):
    spec = HistorySpec("k", ("v",))
    initial_ts = datetime(2021, 1, 1)
    run_ts = datetime(2021, 2, 1)
    old, new = (
        list(zip(EDGE_CASE_IDS[:-1], values))
        for values in (EDGE_CASE_IDS, EDGE_CASE_IDS[1:])
    )
    initial_df, extract_df = (
        create_local_dataframe(spark, [*rows, ("same", DIGEST)], "k string, v string")
        for rows in (old, new)
    )
    versions_df = apply_extract(
        create_initial_versions(initial_df, spec, initial_ts), extract_df, spec, run_ts
    )
    closed_rows = [(*row, initial_ts, run_ts) for row in old]
    open_rows = [(*row, run_ts, None) for row in new]
    assert_rows_equal(
        versions_df, [*closed_rows, *open_rows, ("same", DIGEST, initial_ts, None)]
    )

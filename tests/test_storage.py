"""Test atomic commits to versioned tables and batch upserts into merge tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, write_export
from tillhouse.cli import main
from tillhouse.plans.models import dim_sellers
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.versioned import CommitLog, VersionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.steps import storing
from tillhouse.streaming.merge_table import KeyedMergeTable, MergeTable


def rows(spark, **values):
    return create_local_dataframe(spark, values.items(), "key string, value bigint")


def test_commit_log_finds_latest_commit_at_any_length(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for length in range(20):
        assert log.last_number() == length
        log.add(length + 1, {})


def test_commit_replaces_only_specified_partitions(spark, tmp_path, capsys):
    table = VersionedTable(spark, str(tmp_path))
    first_version = table.commit(None, rows(spark, a=1, b=1, c=1), F.col("key"))
    second_version = table.commit(
        first_version, rows(spark, b=2, d=2), F.col("key"), replacing=["b", "c"]
    )
    assert_rows_equal(table.read(), [("a", 1), ("b", 2), ("d", 2)])
    assert_rows_equal(table.read(first_version, ["c"]), [("c", 1)])
    assert second_version.parts["a"] == first_version.parts["a"]

    main(["obsolete", "--table", str(tmp_path)])
    obsolete_dirs = capsys.readouterr().out.split()
    assert obsolete_dirs == [f"{tmp_path}/{first_version.parts[name]}" for name in "bc"]
    assert all(Path(directory).exists() for directory in obsolete_dirs)


def test_commit_rejects_write_conflicts_and_rows_in_unreplaced_partitions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    first_version = table.commit(None, rows(spark, a=1), F.col("key"))
    with pytest.raises(FileExistsError):
        table.commit(None, rows(spark, a=2))
    with pytest.raises(ValueError, match="not being replaced"):
        table.commit(first_version, rows(spark, a=3), F.col("key"), replacing=["b"])
    assert_rows_equal(table.read(), [("a", 1)])


def test_empty_table_preserves_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(None, rows(spark))
    for empty_df in (table.read(), spark.sql(table.query())):
        assert (empty_df.dtypes, empty_df.count()) == (
            [("key", "string"), ("value", "bigint")],
            0,
        )


def test_upsert_is_idempotent_and_compacts_parts(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = MergeTable(spark, str(tmp_path), sum_by_key, fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5):
        table.upsert(rows(spark, each=1, **{f"only_{batch_id}": 1}), batch_id)
    assert_rows_equal(
        table.read(), [("each", 6), *((f"only_{batch_id}", 1) for batch_id in range(6))]
    )
    assert sorted(table.table.current().parts) == ["1-5", "2-3"]


@pytest.mark.parametrize("stored_rows", [500, 5000])
def test_lookup_scan_stays_bounded_as_table_grows(spark, tmp_path, stored_rows):
    table = KeyedMergeTable(
        spark, str(tmp_path), lambda df: df.distinct(), ["id"], bucket_rows=100
    )
    table.upsert(spark.range(stored_rows), batch_id=0)
    matched_df = table.read_matching(spark.range(-1, 2))
    assert_rows_equal(matched_df, [(0,), (1,)])
    assert spark.read.parquet(*matched_df.inputFiles()).count() < 400


def test_rerun_overwrites_parquet_table_and_view_data(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    output_dir = str(tmp_path / "payments")
    for keys in (["a", "b"], ["c"]):
        data = [(key, "1") for key in keys]
        export = write_export(
            tmp_path / keys[0],
            raw_order_payments=data,
            raw_orders=data,
            raw_products=data,
            raw_sellers=data,
        )
        expected = [(key,) for key in keys]
        assert_rows_equal(
            storing.payments_as_parquet(spark, export, output_dir).select("order_id"),
            expected,
        )
        assert_rows_equal(
            storing.orders_through_view(spark, export, warehouse).select("order_id"),
            expected,
        )
        assert_rows_equal(
            storing.model_as_table(spark, export, warehouse).select("product_id"),
            expected,
        )
        dim_sellers(spark, export, warehouse)
        assert_rows_equal(warehouse.model("dim_sellers").select("seller_id"), expected)

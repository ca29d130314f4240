"""Test query plan properties that affect performance at scale."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, sample_dir
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.dedup import top_n_per_group, deduplicate_by_min
from tillhouse.operators.joins import lookup
from tillhouse.operators.quality import find_orphans
from tillhouse.plans.deliveries import csv_scan
from tillhouse.plans.silver import silver_order_items, silver_orders, silver_products
from tillhouse.reports.delivery import delivery_vs_reviews
from tillhouse.reports.source_audit import cast_failure_report
from tillhouse.runtime import scratch_folder

# The JVM interprets methods above this bytecode size instead of JIT-compiling them, which is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000

# Make Spark plan a few thousand rows as if they were a large table.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def hot_rows(spark, configure):
    """Return a skewed DataFrame with key 0 in half its rows, and a parent DataFrame deduplicated on the join key."""
    configure(LARGE_SCALE_SETTINGS)
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(if(id % 2 = 0, 0, id)) AS key", "hash(id) AS own"
    )
    parent_df = deduplicate_by_min(
        spark.range(50_000).selectExpr("string(id) AS key", "id AS detail"), ["key"]
    )
    return df, parent_df


def test_lookup_uses_skew_join_between_aggregations_on_join_key(hot_rows):
    totals_df = (
        lookup(*hot_rows, "key")
        .groupBy("key")
        .agg(F.sum("own"), F.count("detail").alias("found"))
    )
    assert {row.key: row.found for row in totals_df.collect()}["0"] == 30_000
    assert "skew=true" in executed_plan(totals_df)


def test_find_orphans_uses_skew_join(hot_rows):
    df, parent_df = hot_rows
    orphans_df = find_orphans(df, "key", parent_df)
    assert len(orphans_df.collect()) == 5000
    assert "skew=true" in executed_plan(orphans_df)


def test_top_n_limits_rows_before_shuffle(hot_rows):
    df, _ = hot_rows
    plan = executed_plan(top_n_per_group(df, ["key"], ["own"], 10))
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_full_catalog_basket_avoids_pair_explosion(spark):
    full_basket_df = spark.range(200_000).selectExpr(
        "'all' AS basket", "string(id) AS item"
    )
    two_item_baskets_df = spark.range(1000).selectExpr(
        "string(id div 2) AS basket", "string(id) AS item"
    )
    baskets = Baskets(full_basket_df.union(two_item_baskets_df), "basket", "item")
    assert baskets.repeated_pairs().groupBy("together").count().collect() == [(2, 500)]
    assert baskets.neighbour_counts().groupBy("neighbours").count().collect() == [
        (199_999, 200_000)
    ]


def test_large_overlapping_baskets_avoid_pair_explosion(spark):
    baskets_df = spark.range(600_000).selectExpr(
        "id div 200000 AS basket", "id - id div 200000 * 100000 AS item"
    )
    counts_df = (
        Baskets(baskets_df, "basket", "item")
        .neighbour_counts()
        .groupBy("neighbours")
        .count()
    )
    assert sorted(counts_df.collect()) == [(199_999, 200_000), (299_999, 200_000)]


def test_cleaning_uses_one_scan_and_one_shuffle(spark):
    plan = executed_plan(silver_order_items(spark, sample_dir("sf0.001")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_min" in plan


@pytest.mark.parametrize(
    "query",
    [silver_order_items, silver_orders, silver_products, csv_scan, cast_failure_report],
)
def test_generated_methods_stay_below_jit_size_limit(spark, configure, capsys, query):
    configure({"spark.sql.adaptive.enabled": "false"})
    query(spark, sample_dir("sf0.001")).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(method_sizes) < MAX_COMPILED_METHOD_BYTES


def test_reports_do_not_read_review_comments(spark):
    assert "review_comment" not in executed_plan(
        delivery_vs_reviews(spark, sample_dir("sf0.001"))
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark, "test")
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ) in scratch_dir

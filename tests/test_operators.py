"""Tests comparing distributed operators with pure Python reference implementations on small edge case inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, pairwise, permutations, product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.days import WeightedInterval, sum_active_by_day
from tillhouse.operators.diff import diff_tables
from tillhouse.operators.quality import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    ModelColumn,
    evaluate_checks,
)
from tillhouse.operators.ranking import (
    number_distinct_values,
    with_running_totals,
    with_previous_row,
)
from tillhouse.plans.constraints import ALL_CHECKS
from tillhouse.runtime import create_local_dataframe

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure(MANY_PARTITIONS)
    rng = random.Random(1)
    sizes = {"a": 3, "b": 200, None: 50}
    groups = {
        group: [rng.choice([1, 5, None]) for _ in range(size)]
        for group, size in sizes.items()
    }
    expected = [
        (group, -position, value, total, sum(filter(None, values)))
        for group, values in groups.items()
        for position, (value, total) in enumerate(
            zip(values, accumulate(value or 0 for value in values))
        )
    ]
    df = create_local_dataframe(
        spark, [row[:3] for row in expected], "g string, place int, value int"
    )
    totals_df = with_running_totals(
        df, [F.desc("place")], {"total": F.col("value")}, ["g"], final_as="all"
    )
    assert_rows_equal(totals_df.withColumn("all", F.col("all.total")), expected)


def test_numbers_distinct_values_across_range_partitions(spark, configure):
    configure(MANY_PARTITIONS)
    values = ["b", "", None, "a", "B", "b", "😀", "￮", "é"]
    numbered_df = number_distinct_values(
        create_local_dataframe(spark, [(value,) for value in values], "v string"),
        "v",
        "n",
    )
    assert numbered_df.dtypes == [("n", "bigint"), ("v", "string")]
    assert_rows_equal(numbered_df, enumerate(sorted(set(values) - {None}), 1))


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 500)
    path = nodes[:300]
    star = nodes[300:450]
    cycle = nodes[450:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
        (2000, None),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(create_local_dataframe(spark, edges, "a int, b int")),
        expected,
    )


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(3)
    sizes = [40, 35, 35, 12, 12, *(rng.randint(1, 5) for _ in range(60))]
    baskets = {
        f"i{index}": [f"i{item}" for item in rng.sample(range(70), size)]
        for index, size in enumerate(sizes)
    }
    return {**baskets, "alone": ["hermit"], "": ["", "i1"]}


def make_baskets(spark, items_by_basket, block_size):
    rows = [
        (basket, item)
        for basket, items in items_by_basket.items()
        for item in items + items[:1]
    ]
    return Baskets(
        create_local_dataframe(spark, rows, "b string, i string"), "b", "i", block_size
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_pair_and_neighbour_counts_are_exact_for_any_block_size(
    spark, contents, block_size
):
    pair_counts = Counter(
        pair for items in contents.values() for pair in permutations(items, 2)
    )
    baskets = make_baskets(spark, contents, block_size)
    assert_rows_equal(
        baskets.repeated_pairs(),
        [(a, b, count) for (a, b), count in pair_counts.items() if a < b and count > 1],
    )
    neighbour_counts = Counter(item for item, _ in pair_counts)
    assert_rows_equal(
        baskets.neighbour_counts(),
        {
            (item, neighbour_counts[item])
            for items in contents.values()
            for item in items
        },
    )


def test_page_rank_matches_power_iteration_over_explicit_edges(spark, contents):
    edge_weights = defaultdict(Counter)
    for items in contents.values():
        for item, neighbour in permutations(items, 2):
            edge_weights[item][neighbour] += 1
    all_items = Counter({item for items in contents.values() for item in items})
    scores = dict.fromkeys(all_items, 1 / len(all_items))
    for _ in range(7):
        contributions = Counter()
        for item, score in scores.items():
            targets = edge_weights[item] or all_items
            contributions.update(
                {
                    target: score * weight / targets.total()
                    for target, weight in targets.items()
                }
            )
        scores = {
            item: 0.15 / len(all_items) + 0.85 * contributions[item]
            for item in all_items
        }
    assert_rows_equal(
        make_baskets(spark, contents, 64).page_rank(steps=7), scores.items()
    )


def test_counts_failures_for_each_check_type(spark):
    staff = [
        ("a", None),
        ("a", "a"),
        ("a", "x"),
        ("", "x"),
        ("", ""),
        (None, "A"),
        (None, "b"),
        ("b", None),
    ]
    models = {
        "staff": create_local_dataframe(spark, staff, "id string, boss string"),
        "nobody": create_local_dataframe(spark, [], "id string"),
    }
    expected_failures = {
        Check("staff", "id", NOT_NULL): 2,
        Check("staff", "id", UNIQUE): 2,
        Check("staff", "boss", NOT_NULL): 2,
        Check("staff", "boss", UNIQUE): 1,
        Check("staff", "boss", RELATIONSHIPS, ModelColumn("staff", "id")): 3,
        Check("staff", "id", RELATIONSHIPS, ModelColumn("nobody", "id")): 6,
        Check("nobody", "id", NOT_NULL): 0,
        Check("nobody", "id", RELATIONSHIPS, ModelColumn("staff", "id")): 0,
    }
    result_df = evaluate_checks(
        spark, list(expected_failures), lambda model, _: models[model]
    )
    assert_rows_equal(
        result_df,
        [
            (check.model, check.column, check.kind, n, n == 0)
            for check, n in expected_failures.items()
        ],
    )


@pytest.mark.parametrize(
    "kind, parent",
    [("positive", None), (RELATIONSHIPS, None), (UNIQUE, ModelColumn("m", "c"))],
)
def test_rejects_invalid_check_definition(kind, parent):
    with pytest.raises(ValueError):
        Check("staff", "id", kind, parent)


def test_sum_active_by_day_matches_brute_force(spark):
    days = [None, *(date(2020, 2, 26) + timedelta(offset) for offset in range(8))]
    intervals = [
        (start, end, 2**i) for i, (start, end) in enumerate(product(days[:6], days))
    ]
    expected = [
        (
            day,
            sum(
                weight
                for start, end, weight in intervals
                if start and start <= day < (end or date.max)
            ),
        )
        for day in days[3:7]
    ]
    df = create_local_dataframe(spark, intervals, "first date, end date, weight bigint")
    interval = WeightedInterval(F.col("first"), F.col("end"), F.col("weight"))
    assert_rows_equal(
        sum_active_by_day(df, {"level": interval}, calendar=(days[3], days[7])),
        expected,
    )


def test_warehouse_declares_112_checks():
    assert len(set(ALL_CHECKS)) == 112
    assert Counter(check.kind for check in ALL_CHECKS) == {
        NOT_NULL: 65,
        UNIQUE: 22,
        RELATIONSHIPS: 25,
    }


def test_finds_previous_row_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (group, step)
        for group, size in ((None, 9), ("a", 1), ("hot", 60), ("z", 2))
        for step in range(size)
    ]
    result_df = with_previous_row(
        create_local_dataframe(spark, rows, "g string, step int").repartition(3),
        ["g"],
        ["step"],
    )
    assert_rows_equal(
        result_df.select("g", "step", "previous.step"),
        [(*row, row[1] - 1 if row[1] else None) for row in rows],
    )


def test_diff_compares_column_values_as_multisets(spark):
    unchanged = [(1, "x", None), (1, "x", None)]
    old = [
        *unchanged,
        (2, "a", 1),
        (2, "b", 2),
        (3, None, 1),
        (4, "x", 1),
        (5, "x", 1),
        (None, "x", 1),
    ]
    new = [
        *unchanged,
        (2, "a", 2),
        (2, "b", 1),
        (3, "", 1),
        (4, "x", 1),
        (4, "x", 1),
        (6, "x", 1),
        (None, "y", 2),
    ]
    assert_rows_equal(
        diff_tables(
            *(
                create_local_dataframe(spark, rows, "k int, s string, n int")
                for rows in (old, new)
            ),
            "k",
        ),
        [
            ("3", "changed", 1, 1, "s"),
            ("4", "changed", 1, 2, "k,s,n"),
            ("5", "removed", 1, 0, None),
            ("6", "added", 0, 1, None),
            (None, "changed", 1, 1, "s,n"),
        ],
    )

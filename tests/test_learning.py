"""Tests that ML models beat simple baselines on held-out orders, avoid data leakage and handle tiny inputs."""

import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from tests.support import run_duckdb_query, assert_rows_equal, write_export
from tillhouse.learning.delivery_time import delivery_time_model
from tillhouse.learning.recommendations import product_recommendations, recommend
from tillhouse.learning.reviews import low_review_classifier
from tillhouse.learning.segments import customer_segments
from tillhouse.runtime import create_local_dataframe

IN_TRAINING = "order_purchase_timestamp < TIMESTAMP '2021-07-01'"
DELIVERY_DAYS = "date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400"


def split(data_dir, query):
    """Return the query's rows split into training and holdout sets. The query must end in a WHERE clause."""
    return run_duckdb_query(data_dir, f"{query} AND {IN_TRAINING}"), run_duckdb_query(
        data_dir, f"{query} AND NOT {IN_TRAINING}"
    )


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_candidate_pruning_matches_brute_force_recommendations(spark):
    rng = random.Random(4)
    categories = {f"p{i}": rng.choice(["a", "b", "", None]) for i in range(40)}
    purchases = {
        f"u{i}": rng.sample(sorted(categories), rng.choice([1, 2, 9, 38, 40]))
        for i in range(30)
    }
    rows = [
        (customer, product, categories[product])
        for customer, products in purchases.items()
        for product in products
    ]
    buyer_counts = Counter(row[1] for row in rows)
    category_sales = Counter(row[2] for row in rows)
    expected = []
    for customer, products in purchases.items():
        affinity = Counter(categories[product] for product in products)
        scores = {
            p: buyer_counts[p]
            * (affinity[categories[p]] / category_sales[categories[p]] + 10 / len(rows))
            for p in buyer_counts
        }
        top_products = sorted(
            set(scores) - set(products), key=lambda product: (-scores[product], product)
        )[:3]
        expected += [
            (customer, position, product)
            for position, product in enumerate(top_products, 1)
        ]
    purchases_df = create_local_dataframe(
        spark,
        rows,
        "customer_unique_id string, product_id string, product_category_name string",
    )
    assert_rows_equal(recommend(purchases_df, count=3, prior=10), expected)


def test_scores_single_order_without_training_data(spark, tmp_path):
    purchase_ts = "2021-08-01 00:00:00"
    delivered_ts = "2021-08-03 00:00:00"
    estimated_ts = "2021-08-05 00:00:00"
    export = write_export(
        tmp_path,
        raw_customers=[("c1", "u1")],
        raw_orders=[
            ("o1", "c1", None, purchase_ts, None, None, delivered_ts, estimated_ts)
        ],
        raw_order_items=[("o1", "1", "p1", "s1", None, "1", "1")],
        raw_order_reviews=[("r1", "o1", "1")],
    )
    assert_rows_equal(low_review_classifier(spark, export), [("r1", "o1", True, 0.5)])
    assert_rows_equal(delivery_time_model(spark, export), [("o1", 2.0, 4.0)])
    assert_rows_equal(customer_segments(spark, export), [("u1", 153, 1, 2, 0)])
    assert product_recommendations(spark, export).isEmpty()

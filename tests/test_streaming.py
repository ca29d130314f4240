"""Test that streaming jobs match their batch equivalents across restarts and post-commit failures."""

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import generate_dirty_tables
from tests.support import (
    run_duckdb_query,
    assert_rows_equal,
    executed_plan,
    write_export,
    write_rows,
)
from tillhouse.cli import CHECKS_FAILED, FAILURE, SUCCESS, main
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.shop import Export
from tillhouse.sources.versioned import CommitLog
from tillhouse.streaming.alerts import LateDeliveryAlerts
from tillhouse.streaming.customers import CustomerHistory
from tillhouse.streaming.items import DailyRevenue, SilverItems
from tillhouse.streaming.order_feed import FeedMonitor, OrderActivity, OrderStatus
from tillhouse.tables import ITEMS, ORDER_CHANGES_SCHEMA

DIRTY_TABLES = generate_dirty_tables(seed=1)


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Run a job after each batch of input files. On the second batch, fail after the first commit, then restart."""

    def commit_then_fail(log, number, record, original_add=CommitLog.add):
        original_add(log, number, record)
        raise OSError("The machine is gone.")

    def run_batches(job, **batches_by_table):
        input_dirs = [str(tmp_path / "inbox" / table) for table in batches_by_table]
        for batch_index, batches in enumerate(zip(*batches_by_table.values())):
            for table, rows in zip(batches_by_table, batches):
                write_rows(
                    tmp_path / "inbox" / table / f"{batch_index}.parquet", table, rows
                )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="machine is gone"
                ):
                    patch.setattr(CommitLog, "add", commit_then_fail)
                    job.start(*input_dirs, partitions=2).awaitTermination()
            job.start(*input_dirs, partitions=2).awaitTermination()
        return job.result()

    return run_batches


def split_into_thirds(rows):
    return [rows[start::3] for start in range(3)]


def january(day, hour=0):
    return datetime(2022, 1, day, hour)


def change(
    change_id, order_id, status, changed_at, loaded_at, customer="c1", delivered=None
):
    return (
        change_id,
        order_id,
        customer,
        status,
        None,
        None,
        None,
        delivered,
        None,
        changed_at,
        loaded_at,
    )


def test_silver_items(spark, odd_export, feed, tmp_path):
    result = feed(
        SilverItems(spark, f"{tmp_path}/job"),
        raw_order_items=split_into_thirds(DIRTY_TABLES["raw_order_items"]),
    )
    expected_sql = "SELECT * EXCLUDE (ingestion_timestamp, source_file_name) FROM silver_order_items"
    assert_rows_equal(result, run_duckdb_query(odd_export, expected_sql))


def test_csv_stream_validates_header_against_schema(spark, tmp_path):
    job = SilverItems(spark, f"{tmp_path}/job")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "0.csv").write_text(
        ",".join(ITEMS.columns) + '\n"o ""1""",1,p,s,,2.50\n'
    )
    job.start(str(input_dir), file_format="csv").awaitTermination()
    (input_dir / "1.csv").write_text(
        ",".join(reversed(ITEMS.columns)) + "\n1,1,,s,p,1,o2\n"
    )
    with pytest.raises(StreamingQueryException, match="CSV header does not conform"):
        job.start(str(input_dir), file_format="csv").awaitTermination()
    assert_rows_equal(
        job.result(), [('o "1"', 1, "p", "s", None, Decimal("2.5"), None)]
    )


def test_revenue_becomes_null_when_only_price_is_replaced_with_null(
    spark, feed, tmp_path
):
    job = DailyRevenue(
        spark, f"{tmp_path}/job", Export(spark, write_export(tmp_path / "export"))
    )
    batches = [
        [("o", "1", "p", "s", None, "5", "1")],
        [("o", "1", "p", "s", "2021-01-01 00:00:00", None, "2")],
    ]
    assert_rows_equal(
        feed(job, raw_order_items=batches), [(None, None, 1, None, Decimal(2))]
    )


def test_customer_history(spark, odd_export, feed, tmp_path):
    run_times = sorted({row[5] for row in DIRTY_TABLES["customer_extracts"]})
    run_groups = (run_times[:1], run_times[1:4], run_times[2:4], run_times[4:])
    batches = [
        [row for row in DIRTY_TABLES["customer_extracts"] if row[5] in group]
        for group in run_groups
    ]
    job = CustomerHistory(spark, f"{tmp_path}/job")
    assert_rows_equal(
        feed(job, customer_extracts=batches),
        run_duckdb_query(odd_export, "SELECT * FROM scd2_backfill"),
    )
    assert_rows_equal(job.quarantined(), batches[2])


def test_multi_file_extract_is_applied_atomically_or_rejected(spark, tmp_path):
    def write_extract_file(customer):
        row = (customer, "u", "", "", "", january(1))
        write_rows(tmp_path / f"inbox/{customer}.parquet", "customer_extracts", [row])

    command = [
        "stream",
        "--job=customer-history",
        f"--inbox={tmp_path}/inbox",
        f"--root={tmp_path}/job",
    ]
    write_extract_file("c1")
    write_extract_file("c2")
    assert main([*command, "--files-per-batch=1"]) == FAILURE
    assert main(command) == SUCCESS
    write_extract_file("c3")
    assert main(command) == CHECKS_FAILED
    job = CustomerHistory(spark, f"{tmp_path}/job")
    assert_rows_equal(job.result().select("customer_id"), [("c1",), ("c2",)])
    assert_rows_equal(job.quarantined().select("customer_id"), [("c3",)])


def test_order_status(spark, feed, tmp_path):
    shipped = change(
        2, "o1", " Shipped", january(3), january(4), delivered="2022-01-03 00:00:00"
    )
    without_customer = change(9, "o2", "lost", january(9), january(9), customer=None)
    batches = [
        [shipped, shipped, change(7, "o2", "created", january(1), january(2))],
        [shipped, change(3, " o1", None, january(3), january(4)), without_customer],
        [shipped, change(4, "o1", "created", january(1), january(9))],
    ]
    assert_rows_equal(
        feed(OrderStatus(spark, f"{tmp_path}/job"), order_changes=batches),
        [
            ("o1", None, None, 3, january(3), 3, january(1)),
            ("o2", "created", None, 7, january(1), 1, january(1)),
        ],
    )


def test_order_activity(spark, feed, tmp_path):
    past_ts = datetime(1969, 1, 1)
    future_ts = datetime(2099, 1, 1)
    first_change = change(1, "o1", "Created", january(1, 5), january(2))
    batches = [
        [
            change(0, "o0", "created", past_ts, past_ts),
            first_change,
            change(2, "o2", None, future_ts, january(2)),
        ],
        [first_change, change(3, "o3", "created", january(1, 9), january(4, 9))],
        [
            change(
                4, "o4", "created", january(1, 9), january(4, 9) + timedelta(seconds=1)
            ),
            change(5, None, "created", january(20), january(20)),
            change(6, "o6", "created", january(20), january(20)),
        ],
    ]
    assert_rows_equal(
        feed(OrderActivity(spark, f"{tmp_path}/job"), order_changes=batches),
        [
            (past_ts, "created", 1, past_ts),
            (january(1), "created", 2, january(1, 9)),
            (january(20), "created", 1, january(20)),
            (future_ts, None, 1, future_ts),
        ],
    )


def test_feed_monitor(spark, feed, tmp_path):
    shop = Export(
        spark,
        write_export(
            tmp_path / "export", raw_customers=[("c1", "u1"), ("dropped", None)]
        ),
    )
    valid = change(1, "o1", "created", january(6), january(9), " c1", delivered=" ")
    invalid = change(
        2, None, "created", january(5), january(9), "dropped", delivered="soon"
    )
    batches = [
        [valid, invalid],
        [invalid, invalid, change(3, "o3", "created", january(1), january(2), None)],
        [valid],
    ]
    assert_rows_equal(
        feed(FeedMonitor(spark, f"{tmp_path}/job", shop), order_changes=batches),
        [(january(9), 5, 2, 1, 1, 1, 1), (january(2), 1, 1, 1, 0, 0, 0)],
    )


def test_feed_monitor_avoids_shuffling_customers_above_broadcast_threshold(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    shop = Export(
        spark,
        write_export(
            tmp_path / "export", raw_customers=[(f"c{n}", "u") for n in range(20_000)]
        ),
    )
    job = FeedMonitor(spark, f"{tmp_path}/job", shop)
    plans = []

    def capture_plan(counts_df, _):
        counts_df.collect()
        plans.append(executed_plan(counts_df))

    job.loads.upsert = capture_plan
    batch_df = create_local_dataframe(
        spark,
        [change(1, "o1", "created", january(1), january(2))],
        ORDER_CHANGES_SCHEMA,
    )
    job.store(job.transform(batch_df), batch_id=0)
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*(\n.*(Filter|ColumnarToRow).*)*\n.*FileScan",
        plans[0],
    )


def test_late_delivery_alerts(spark, feed, tmp_path):
    def order(order_id, delivered):
        return (
            order_id,
            "c1",
            None,
            None,
            None,
            None,
            str(delivered),
            str(january(1, 23)),
        )

    def review(review_id, order_id, score, answered_at):
        return review_id, order_id, score, None, None, None, str(answered_at)

    cutoff = january(3) + timedelta(hours=720)
    after_cutoff = cutoff + timedelta(seconds=1)
    orders = [
        [order("on day", january(1))],
        [order("late", january(3))],
        [order("late", january(2, 1))] * 2,
    ]
    reviews = [
        [
            review("before its order", "late", "1", january(3)),
            review("punctual", "on day", "1", january(3)),
        ],
        [
            review("just in time", "late", "2.5", cutoff),
            review("content", "late", "3", january(3)),
        ],
        [
            review("before its order", "late", "1", january(4)),
            review("past", "late", "1", after_cutoff),
        ],
    ]
    assert_rows_equal(
        feed(
            LateDeliveryAlerts(spark, f"{tmp_path}/job"),
            raw_orders=orders,
            raw_order_reviews=reviews,
        ),
        [
            ("before its order", "late", 1, 2),
            ("before its order", "late", 1, 1),
            ("just in time", "late", 2, 2),
        ],
    )


def test_stream_command_processes_multiple_micro_batches(spark, tmp_path):
    for batch_index in range(4):
        rows = [
            change(i, "o1", "created", january(i + 1), january(9))
            for i in range(batch_index + 1)
        ]
        write_rows(tmp_path / f"inbox/{batch_index}.parquet", "order_changes", rows)
    options = [
        "--job=order-status",
        f"--inbox={tmp_path}/inbox",
        f"--root={tmp_path}/job",
        "--files-per-batch=1",
    ]
    assert main(["stream", *options]) == SUCCESS
    assert_rows_equal(
        OrderStatus(spark, f"{tmp_path}/job").result().select("change_id", "changes"),
        [(3, 4)],
    )

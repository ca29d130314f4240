"""The daily job and its commands, from CSV files to verdicts."""

import uuid
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, write_rows
from tillhouse.cli import CHECKS_FAILED, FAILURE, SUCCESS, main
from tillhouse.plans.daily import DailyRun, IncompleteDelivery
from tillhouse.plans.incremental import SalesFactStore
from tillhouse.plans.models import (
    dim_customers,
    dim_order_status,
    int_customers_deduped,
)
from tillhouse.reports.orders import open_order_backlog, order_summary
from tillhouse.reports.revenue import daily_revenue_trend, revenue_by_category
from tillhouse.reports.source_audit import check_unique
from tillhouse.reports.star_sales import sales_by_attributes
from tillhouse.sources.builds import Builds
from tillhouse.sources.history_store import RefusedExtract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import SOURCE_TABLES, file_name

MONDAY = datetime(2022, 1, 3)
TUESDAY = datetime(2022, 1, 4)
NOON = "2021-05-06 12:00:00"

# A shop that passes every check, made up for the tests.
VALID_RECORDS = {
    "customers": ["c1,u1,00123, old  port ,aa", "c2,u2,00124,old port,aa"],
    "orders": [f"o1,c1,Delivered,{NOON}", f"o2,c2,shipped,{NOON}"],
    "order_items": [f"o1,1,p1,s1,{NOON},10.005,1", f"o2,1,p1,s1,{NOON},5,1"],
    "order_payments": ["o1,1,card,2,11.01"],
    "order_reviews": [f'r1,o1,5,,"fine, ""really""",{NOON},{NOON}'],
    "products": ["p1,ferramentas,1,1,1,1,1,1,1"],
    "sellers": ["s1,00999,new town,bb"],
    "product_category_name_translation": ["ferramentas,tools"],
}


def write_delivery(folder, **changed):
    folder.mkdir()
    for table in SOURCE_TABLES:
        lines = [
            ",".join(table.columns).upper(),
            *changed.get(table.name, VALID_RECORDS[table.name]),
        ]
        (folder / file_name(table)).write_text("\n".join(lines))
    return str(folder)


def run_command(command, **options):
    return main(
        [
            command,
            *(
                f"--{option.replace('_', '-')}={value}"
                for option, value in options.items()
            ),
        ]
    )


@pytest.fixture
def place(tmp_path):
    return {
        "warehouse": str(tmp_path / "ware house"),
        "prefix": f"test_{uuid.uuid4().hex}_",
    }


@pytest.fixture
def warehouse(spark, place):
    return Warehouse(spark, *place.values())


def test_two_days_keep_history_and_report_failed_checks(
    spark, tmp_path, place, warehouse
):
    assert (
        run_command(
            "daily",
            source=write_delivery(tmp_path / "monday"),
            run_time=MONDAY,
            **place,
        )
        == SUCCESS
    )
    report = str(tmp_path / "report")
    sliced = str(tmp_path / "sliced")
    assert (
        run_command(
            "query", name="revenue_by_category", data=place["warehouse"], output=report
        )
        == SUCCESS
    )
    assert_rows_equal(
        spark.read.parquet(report),
        [("tools", 2021, 2, 2, Decimal("15.01"), Decimal(2))],
    )
    assert (
        run_command("sales", by="customer_city", data=place["warehouse"], output=sliced)
        == SUCCESS
    )
    assert_rows_equal(
        spark.read.parquet(sliced), [("old port", 2, Decimal("15.01"), Decimal(2))]
    )

    tuesday = write_delivery(
        tmp_path / "tuesday", customers=["c1,u1,00123,new town,bb"], order_reviews=[]
    )
    assert (
        run_command("daily", source=tuesday, run_time=TUESDAY, **place) == CHECKS_FAILED
    )
    assert_rows_equal(
        warehouse.model("dim_customers").select(
            "customer_id", "customer_city", "effective_date", "end_date"
        ),
        [
            ("c1", "old port", MONDAY, TUESDAY),
            ("c1", "new town", TUESDAY, None),
            ("c2", "old port", MONDAY, TUESDAY),
        ],
    )
    assert_rows_equal(
        spark.table(f"{warehouse.snapshots}.customers_snapshot"),
        warehouse.history.read().collect(),
    )
    loaded = DailyRun(warehouse, tuesday, TUESDAY).reports()["load"]["tables"]
    assert loaded[0] == {
        "table_name": "stg_customers_raw",
        "loaded_rows": 1,
        "rejected_rows": 0,
    }

    written = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    failed = (
        DailyRun(warehouse, tuesday, TUESDAY).run().filter("NOT passed").drop("passed")
    )
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == written
    assert_rows_equal(
        failed,
        [
            ("stg_orders", "customer_id", "relationships", 1),
            ("fct_order_items", "customer_key", "not_null", 1),
        ],
    )
    with pytest.raises(RefusedExtract):
        DailyRun(warehouse, tuesday, datetime(2022, 1, 1)).run()


def test_the_stages_run_as_separate_commands(
    spark, tmp_path, place, warehouse, monkeypatch
):
    root = place["warehouse"]
    write_rows(
        tmp_path / "extracts/0.parquet",
        "customer_extracts",
        [("c1", "u0", "", "", "", datetime(2020, 1, 1))],
    )
    assert (
        run_command("backfill", warehouse=root, table=tmp_path / "extracts") == SUCCESS
    )
    assert (
        run_command(
            "land",
            source=write_delivery(tmp_path / "monday"),
            bronze=f"{root}/bronze",
            delivery="d1",
        )
        == SUCCESS
    )
    assert (
        run_command(
            "clean", bronze=f"{root}/bronze", silver=f"{root}/silver", run_time=MONDAY
        )
        == SUCCESS
    )
    assert run_command("load", **place) == SUCCESS
    assert run_command("snapshot", warehouse=root, run_time=MONDAY) == SUCCESS
    assert run_command("build", **place) == SUCCESS
    assert (
        run_command("check", warehouse=root, prefix=f"another_{place['prefix']}")
        == SUCCESS
    )
    assert warehouse.model("dim_customers").count() == 3

    change = (1, "o2", "c2", "approved", NOON, None, None, None, None, TUESDAY, TUESDAY)
    write_rows(tmp_path / "changes/0.parquet", "order_changes", [change])
    assert run_command("merge-changes", table=tmp_path / "changes", **place) == SUCCESS
    live_sales = SalesFactStore(spark, f"{warehouse.live_root}/sales").read()
    assert_rows_equal(
        live_sales.select("order_id", "order_status_key"), [("o1", 2), ("o2", 1)]
    )
    for folder, status in ((root, "shipped"), (f"{root}/live", "approved")):
        orders = order_summary(spark, folder)
        sales = sales_by_attributes(spark, folder, ["order_status"])
        assert_rows_equal(
            orders.select("order_id", "order_status"),
            [("o1", "delivered"), ("o2", status)],
        )
        assert_rows_equal(sales.select("order_status"), [("delivered",), (status,)])
    statuses = warehouse.model("live_dim_order_status")
    published = warehouse.model("live_fct_order_items").join(
        statuses, "order_status_key"
    )
    assert_rows_equal(
        published.select("order_id", "order_status"),
        [("o1", "delivered"), ("o2", "approved")],
    )
    assert int_customers_deduped(spark, root).count() == 2
    assert run_command("snapshot", warehouse=root, run_time=TUESDAY) == SUCCESS
    assert run_command("merge-changes", table=tmp_path / "changes", **place) == FAILURE

    def fail_on_facts(builds, number, name, *rest, write=Builds.write_table):
        if "fct_" in name:
            raise OSError("The disk is gone.")
        return write(builds, number, name, *rest)

    spark.sql(
        f"INSERT INTO {warehouse.staging}.stg_orders_raw (order_id, order_status) VALUES ('o3', 'approved')"
    )
    monkeypatch.setattr(Builds, "write_table", fail_on_facts)
    assert run_command("build", **place) == FAILURE
    assert run_command("rebuild", model="stg_orders", **place) == FAILURE
    assert_rows_equal(
        warehouse.model("dim_order_status"), [(1, "delivered"), (2, "shipped")]
    )


def test_queries_run_on_source_files_once_they_are_stored_as_parquet(spark, tmp_path):
    source = write_delivery(tmp_path / "source", sellers=["s1", " s1 ,x"])
    export = str(tmp_path / "export")
    assert run_command("to-parquet", source=source, output=export) == SUCCESS
    assert_rows_equal(
        check_unique(spark, export), [("raw_sellers", "seller_id", "s1", 2, 2)]
    )
    assert_rows_equal(
        dim_customers(spark, export).select("customer_id", "is_current"),
        [("c1", True), ("c2", True)],
    )


def test_a_run_cleans_quoted_line_breaks_from_files_that_it_landed_in_pieces(
    spark, tmp_path, warehouse
):
    source = write_delivery(
        tmp_path / "source",
        order_reviews=['r1,o1,5,,"' + "fine\n" * 100 + 'really"', "r2,o2,1"],
    )
    run = DailyRun(warehouse, source, MONDAY, multi_line=True, piece_bytes=250)
    run.land()
    run.clean()
    assert len(list(tmp_path.rglob("pieces_of=order_reviews.csv/part-*"))) == 3
    reviews = spark.read.parquet(f"{warehouse.silver_root}/order_reviews")
    assert_rows_equal(
        reviews.select("review_id", "review_comment_message"),
        [("r1", "fine " * 100 + "really"), ("r2", None)],
    )


def test_cleaning_stops_at_the_first_failing_table(spark, tmp_path):
    (tmp_path / "bronze/customers").mkdir(parents=True)
    (tmp_path / "bronze/customers/0.csv").write_text("customer_id\nc1\n")
    assert (
        run_command(
            "clean",
            bronze=tmp_path / "bronze",
            silver=tmp_path / "silver",
            run_time=MONDAY,
        )
        == FAILURE
    )
    assert [folder.name for folder in (tmp_path / "silver").iterdir()] == ["customers"]


def test_an_empty_source_stops_the_run_before_cleaning(tmp_path, warehouse):
    source = write_delivery(tmp_path / "monday")
    (tmp_path / "monday/customers.csv").write_text("")
    with pytest.raises(IncompleteDelivery, match="customers is empty"):
        DailyRun(warehouse, source, MONDAY, retries=0).run()
    assert not (tmp_path / "ware house/silver").exists()


def test_a_stopped_run_cannot_resume_once_a_later_one_has_begun(
    tmp_path, warehouse, monkeypatch
):
    def clean(_):
        raise OSError("The disk is gone.")

    monkeypatch.setattr(DailyRun, "clean", clean)
    source = write_delivery(tmp_path / "source")
    for run_ts in (MONDAY, TUESDAY):
        with pytest.raises(OSError):
            DailyRun(warehouse, source, run_ts, retries=0).run()
    with pytest.raises(RefusedExtract, match="already begun"):
        DailyRun(warehouse, source, MONDAY).run()


def test_a_stage_is_retried_twice_and_finished_stages_are_not_redone(
    spark, warehouse, monkeypatch
):
    calls, failures = [], {"load": 2, "build": 4}

    def scripted(name):
        def stage(_):
            calls.append(name)
            if calls.count(name) <= failures.get(name, 0):
                raise OSError("The disk is gone.")

        stage.__name__ = name
        return stage

    for name in ("land", "clean", "load", "snapshot", "build", "check", "verdicts"):
        monkeypatch.setattr(DailyRun, name, scripted(name))
    run = DailyRun(warehouse, "unused", MONDAY)
    with pytest.raises(OSError):
        run.run()
    assert calls == ["land", "clean", *["load"] * 3, "snapshot", *["build"] * 3]
    replace(run, warehouse=Warehouse.scratch(spark, warehouse.root)).run()
    assert calls[9:] == ["build", "build", "check", "verdicts"]
    assert [report["attempts"] for report in run.reports().values()] == [
        1,
        1,
        3,
        1,
        2,
        1,
    ]

"""Tests that files landed in bronze are byte-identical to their sources. The malformed files are synthetic."""

import gzip
from pathlib import Path
from urllib.parse import unquote, unquote_plus

import pytest

from tests.support import assert_rows_equal, read_delivered_files, write_rows
from tillhouse.cli import FAILURE, SUCCESS, main
from tillhouse.plans.deliveries import bronze_land
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.csv_files import read_csv_folder
from tillhouse.sources.landing import land_files, land_lines
from tillhouse.tables import (
    CUSTOMERS,
    ORDERS,
    SELLERS,
    SOURCE_LINES_SCHEMA,
    SOURCE_TABLES,
    file_name,
)

UNDECODABLE_LINES = b"".join(b"%d,\xff\xfe x \r\n" % i for i in range(40))
EDGE_CASE_BYTES = b"\xef\xbb\xbfA, b \r\n\n  \n" + UNDECODABLE_LINES + b"last,line"


def read_concatenated_files(folder: Path) -> bytes:
    files = [path for path in sorted(folder.rglob("*")) if path.is_file()]
    return b"".join(
        path.read_bytes()
        for path in files
        if not any(part[0] in "._" for part in path.parts[1:])
    )


@pytest.mark.parametrize("piece_bytes", [None, 7, 100])
def test_landing_preserves_bytes_and_rows_for_any_chunk_size(
    spark, tmp_path, piece_bytes
):
    (tmp_path / "orders.csv").write_bytes(EDGE_CASE_BYTES)
    status_df = land_files(
        spark, str(tmp_path), f"{tmp_path}/bronze", "monday", [ORDERS], piece_bytes
    )
    assert_rows_equal(
        status_df.drop("source_dir"), [("orders", "landed", len(EDGE_CASE_BYTES))]
    )
    assert (
        read_concatenated_files(tmp_path / "bronze/orders/delivery=monday")
        == EDGE_CASE_BYTES
    )
    first_column_df = read_csv_folder(spark, f"{tmp_path}/bronze/orders").select("a")
    assert_rows_equal(first_column_df, [("last",), *((str(i),) for i in range(40))])


def test_preserves_quoted_newlines_across_chunks_and_input_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "70"})
    rows = [(str(i), "one\n\ntwo,\nthree") for i in range(20)]
    (tmp_path / "orders.csv").write_text(
        "a,b\n" + "".join(f'{a},"{b}"\r\n' for a, b in rows), newline=""
    )
    land_files(
        spark, str(tmp_path), f"{tmp_path}/bronze", "monday", [ORDERS], piece_bytes=150
    )
    assert len(list(tmp_path.rglob("part-*.txt"))) > 2
    assert_rows_equal(
        read_csv_folder(spark, f"{tmp_path}/bronze/orders", multi_line=True).select(
            "a", "b"
        ),
        rows,
    )


def test_land_lines_part_files_are_read_as_one_file(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [
        ("d", "orders.csv", line_no, str(line_no) if line_no > 1 else "a")
        for line_no in range(1, 30)
    ]
    land_lines(
        create_local_dataframe(spark, lines, SOURCE_LINES_SCHEMA),
        str(tmp_path),
        [ORDERS],
    )
    assert len(list(tmp_path.rglob("part-*.txt"))) > 2
    assert_rows_equal(
        read_csv_folder(spark, f"{tmp_path}/orders").select("a"),
        [line[3:] for line in lines[1:]],
    )


def test_compressed_files_in_directory_are_not_split(spark, tmp_path):
    compressed = gzip.compress(EDGE_CASE_BYTES)
    (tmp_path / "orders.csv").mkdir()
    (tmp_path / "orders.csv/0.csv.gz").write_bytes(compressed)
    land_files(
        spark, str(tmp_path), f"{tmp_path}/bronze", "monday", [ORDERS], piece_bytes=10
    )
    assert (
        tmp_path / "bronze/orders/delivery=monday/orders.csv/0.csv.gz"
    ).read_bytes() == compressed


def test_rerun_overwrites_only_its_delivery_partition(spark, tmp_path):
    for delivery, content in (
        ("monday", EDGE_CASE_BYTES),
        ("tuesday", EDGE_CASE_BYTES),
        ("monday", b"a\n1\n"),
    ):
        (tmp_path / "orders.csv").write_bytes(content)
        land_files(
            spark,
            str(tmp_path),
            f"{tmp_path}/bronze",
            delivery,
            [ORDERS],
            piece_bytes=100,
        )
    assert (
        read_concatenated_files(tmp_path / "bronze/orders/delivery=monday") == b"a\n1\n"
    )
    assert (
        read_concatenated_files(tmp_path / "bronze/orders/delivery=tuesday")
        == EDGE_CASE_BYTES
    )


def test_reports_missing_and_empty_files_without_blocking_valid_files(spark, tmp_path):
    (tmp_path / "orders.csv").write_bytes(b"")
    (tmp_path / "sellers.csv").write_bytes(b"seller_id\n")
    status_df = land_files(
        spark, str(tmp_path), f"{tmp_path}/bronze", "d", [CUSTOMERS, ORDERS, SELLERS]
    )
    expected = [
        ("customers", "missing", None),
        ("orders", "empty", None),
        ("sellers", "landed", 10),
    ]
    assert_rows_equal(status_df.drop("source_dir"), expected)
    assert (
        main(
            [
                "land",
                "--source",
                str(tmp_path),
                "--bronze",
                f"{tmp_path}/other",
                "--delivery",
                "d",
            ]
        )
        == FAILURE
    )
    assert read_concatenated_files(tmp_path / "other") == b"seller_id\n"


def test_rejects_path_traversal_in_delivery_name(spark, tmp_path):
    (tmp_path / "orders.csv").write_bytes(b"a\n")
    with pytest.raises(ValueError, match="delivery's name"):
        land_files(spark, str(tmp_path), f"{tmp_path}/bronze", "x/../..", [ORDERS])


def test_bronze_land_reconstructs_source_files_idempotently(
    spark, odd_export, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for _ in range(2):
        bronze_land(spark, odd_export, str(tmp_path))
    landed_files = {}
    for folder in tmp_path.glob("*/delivery=*"):
        encoded = folder.name.removeprefix("delivery=").replace(
            "__HIVE_DEFAULT_PARTITION__", ""
        )
        delivery = unquote_plus(unquote(encoded))
        landed_files[delivery, f"{folder.parent.name}.csv"] = read_concatenated_files(
            folder
        ).decode()
    expected_names = set(map(file_name, SOURCE_TABLES))
    source_files = read_delivered_files(odd_export).items()
    assert landed_files == {
        file: text
        for file, text in source_files
        if file[1] in expected_names and text.strip("\n")
    }


@pytest.mark.parametrize("last_line, status", [("a", SUCCESS), ("", FAILURE)])
def test_land_lines_exit_code_reflects_file_validity(
    spark, tmp_path, last_line, status
):
    file_contents = ["a"] * 7 + [last_line]
    lines = [
        ("d", file_name(table), 1, text)
        for table, text in zip(SOURCE_TABLES, file_contents, strict=True)
    ]
    write_rows(tmp_path / "lines/0.parquet", "source_lines", lines)
    assert (
        main(["land-lines", f"--table={tmp_path}/lines", f"--bronze={tmp_path}/bronze"])
        == status
    )
    assert read_concatenated_files(tmp_path / "bronze/customers") == b"a\n"

"""Tests for both CSV readers against a character-by-character reference parser. The malformed files are synthetic."""

import gzip
import random
import re

import pytest

from tests.support import assert_rows_equal, read_delivered_files
from tillhouse.plans import deliveries
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.csv_files import CsvFolders, read_csv_folder
from tillhouse.sources.csv_lines import (
    parse_single_line_records,
    parse_multi_line_records,
    read_records,
)
from tillhouse.tables import REVIEWS, SOURCE_LINES_SCHEMA, SOURCE_TABLES, file_name

TABLES = {file_name(table): table for table in SOURCE_TABLES}


def reference_split_csv(text, multi_line=False):
    """Split CSV text into a list of fields per record, skipping blank records."""
    records = []
    fields = [""]
    state = "start"
    raw_record = ""
    for character in re.sub("\r\n?", "\n", text.removeprefix("\N{BYTE ORDER MARK}")):
        raw_record += character
        if character == "\n" and not (multi_line and state == "quoted"):
            records += [fields] if raw_record.strip(" \n") else []
            fields, state, raw_record = [""], "start", ""
        elif character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "plain"
    return records


def reference_read_csv(text, columns, multi_line=False):
    header, *body = reference_split_csv(text, multi_line) or [[]]
    header_names = [name.strip().lower() for name in header]
    padded_rows = [fields + [""] * len(header_names) for fields in body]
    return [
        tuple(
            name in header_names and fields[header_names.index(name)] or None
            for name in columns
        )
        for fields in padded_rows
    ]


def create_lines_df(spark, file_contents):
    rows = [
        ("d", name, line_no, line)
        for name, text in file_contents.items()
        for line_no, line in enumerate(text.removesuffix("\n").split("\n"), 1)
    ]
    return create_local_dataframe(spark, rows, SOURCE_LINES_SCHEMA).repartition(3)


def random_csv_text(rng):
    def random_field():
        if rng.random() < 0.5:
            return rng.choice(["", " ", "x", 'a"b', ' "', "\\", "é "])
        return (
            '"'
            + "".join(
                rng.choices(
                    ["x", ",", '""', "\n", "\n", "\r\n", " ", "\\"], k=rng.randrange(7)
                )
            )
            + '"'
        )

    header = rng.choice(["a,b,c", '\N{BYTE ORDER MARK}"C", A ,,a', "\n \nb,x,a\r"])
    return (
        "\n".join(
            [
                header,
                *(
                    ",".join(random_field() for _ in range(rng.randrange(5)))
                    for _ in range(25)
                ),
            ]
        )
        + "\n"
    )


RANDOM_FILES = {f"f{seed}": random_csv_text(random.Random(seed)) for seed in range(30)}


def test_parses_one_record_per_line(spark):
    valid_line_pattern = re.compile(
        r'(("([^"]|"")*"|([^",][^,]*)?),)*("([^"]|"")*"?|([^",][^,]*)?)\r?'
    )
    file_contents = {
        name: "".join(
            f"{line}\n"
            for line in text.split("\n")
            if valid_line_pattern.fullmatch(line)
        )
        for name, text in RANDOM_FILES.items()
    }
    expected = [
        ("d", name, *row)
        for name, text in file_contents.items()
        for row in reference_read_csv(text, "abc")
    ]
    assert_rows_equal(
        read_records(
            parse_single_line_records(create_lines_df(spark, file_contents)),
            list("abc"),
        ),
        expected,
    )


@pytest.mark.parametrize("block_lines", [1, 2, 5, 1000])
def test_preserves_quoted_newlines_across_block_boundaries(spark, block_lines):
    expected = [
        ("d", name, *row)
        for name, text in RANDOM_FILES.items()
        for row in reference_read_csv(text, "abc", True)
    ]
    assert_rows_equal(
        read_records(
            parse_multi_line_records(create_lines_df(spark, RANDOM_FILES), block_lines),
            list("abc"),
        ),
        expected,
    )


@pytest.mark.parametrize("block_lines", [1, 4, 8192])
def test_unterminated_quote_closes_at_end_of_line(spark, block_lines):
    text = 'a,b\n"x\ny\nz","open ""1""\n' + "".join(
        f'{index},""\n' for index in range(30)
    )
    records_df = read_records(
        parse_multi_line_records(
            create_lines_df(spark, {"f": text, "g": 'a\n"\n'}), block_lines
        ),
        ["a", "b"],
    )
    expected = [
        ("x\ny\nz", 'open "1"'),
        (None, None),
        *((str(index), None) for index in range(30)),
    ]
    assert_rows_equal(records_df.select("a", "b"), expected)


def test_long_field_is_not_truncated(spark):
    value = 'say ""no"",\n' * 30_000
    records_df = read_records(
        parse_multi_line_records(create_lines_df(spark, {"f": f'a,b\n"{value}",z\n'})),
        ["a", "b"],
    )
    assert records_df.select("a", "b").collect() == [(value.replace('""', '"'), "z")]


@pytest.mark.parametrize(
    "scan, multi_line",
    [(deliveries.csv_scan, False), (deliveries.csv_scan_multiline, True)],
)
def test_reviews_scan_matches_reference_parser(spark, any_export, scan, multi_line):
    expected = [
        (delivery, *row)
        for (delivery, name), text in read_delivered_files(any_export).items()
        if name == file_name(REVIEWS)
        for row in reference_read_csv(text, REVIEWS.columns, multi_line)
    ]
    assert_rows_equal(scan(spark, any_export), expected)


def test_validates_headers_against_table_schema(spark, any_export):
    expected = []
    for (delivery, name), text in read_delivered_files(any_export).items():
        if name in TABLES and (records := reference_split_csv(text)):
            table, header_names = TABLES[name], [
                field.strip().lower() for field in records[0]
            ]
            for column in set(header_names):
                status = "expected" if column in table.columns else "unexpected"
                expected.append(
                    (
                        delivery,
                        table.name,
                        column,
                        header_names.index(column) + 1,
                        status,
                    )
                )
            expected += [
                (delivery, table.name, column, None, "missing")
                for column in set(table.columns) - set(header_names)
            ]
    assert_rows_equal(deliveries.normalize_headers(spark, any_export), expected)


def test_read_csv_folder_resolves_headers_per_file(spark, tmp_path):
    file_contents = {
        "one.csv": 'a,b\n1," x,""y"" "\n\n  \nshort\n1,2,long\n,""\na,b\n#c\\,"open ""15""\n',
        "sub [1]/two é.csv": '\N{BYTE ORDER MARK}" B ",C,,A,b\r\n1,2,3,4,5\r\n',
        "late header.csv": "\n \nc\n7",
        "header only.csv": "a,b\n",
        "nothing.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"c,a\n8,9\n"))

    actual_df = read_csv_folder(spark, str(tmp_path))
    expected = [
        row
        for text in file_contents.values()
        for row in reference_read_csv(text + "\n", "abc")
    ]
    assert_rows_equal(actual_df.select(*"abc"), [*expected, ("9", None, "8")])
    assert (
        actual_df.filter("a = '9'").first().source_file_name.endswith("/packed.csv.gz")
    )


def test_read_csv_folder_preserves_quoted_newlines_in_multi_line_mode(spark, tmp_path):
    (tmp_path / "f.csv").write_text('a,b\n"one\n\ntwo",z\n')
    assert_rows_equal(
        read_csv_folder(spark, str(tmp_path), multi_line=True).select("a", "b"),
        [("one\n\ntwo", "z")],
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_standalone_files_named_like_part_files_use_their_own_headers(
    spark, tmp_path, multi_line
):
    (tmp_path / "part-00000.txt").write_text("a,b\n1,2\n")
    (tmp_path / "part-00001.txt").write_text("b,a\n4,3\n")
    assert_rows_equal(
        read_csv_folder(spark, str(tmp_path), multi_line).select("a", "b"),
        [("1", "2"), ("3", "4")],
    )


def test_corrupt_file_does_not_affect_other_paths(spark, tmp_path):
    (tmp_path / "sound.csv").write_text("a\n1\n")
    # Deliberately uncompressed despite the .gz extension.
    (tmp_path / "broken.csv.gz").write_text("a\n1\n")
    valid_path = f"{tmp_path}/sound.csv"
    corrupt_path = f"{tmp_path}/broken.csv.gz"
    folders = CsvFolders(spark, [valid_path, corrupt_path])
    assert folders.read(valid_path).count() == 1
    with pytest.raises(OSError, match="broken.csv.gz"):
        folders.read(corrupt_path)

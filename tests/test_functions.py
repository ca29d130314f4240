"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from hashlib import md5
from itertools import product

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    calendar_attributes,
    seconds_between,
    format_timestamp,
)
from tillhouse.functions.conversions import to_decimal, to_int, to_time
from tillhouse.functions.keys import attribute_hash, date_key, surrogate_key
from tillhouse.functions.text import collapse_whitespace, has_text
from tillhouse.operators.days import date_spine
from tillhouse.plans.star import Models
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.shop import Export

CENT = Decimal("0.01")

# The malformed strings below are synthetic test data.
INTEGERS = {
    "3.0": 3,
    "3.7": 3,
    "-3.7": -3,
    " 7 ": 7,
    "\t+07\n": 7,
    "-.4": 0,
    "5.": 5,
    "3." + "9" * 40: 3,
    "-2147483648": -2147483648,
} | dict.fromkeys(["1e2", "abc", "", ".", "2147483648", "1 2", "٣", "\x013", None])

AMOUNTS = {
    "10.005": "10.01",
    "-10.005": "-10.01",
    "-0.004": "0",
    "1e2": "100",
    ".5": "0.5",
    "1e-99999999": "0",
    "0e99": "0",
    "9999999999.99": "9999999999.99",
} | dict.fromkeys(
    ["1,5", "10000000000", "9999999999.995", "1e999", "NaN", "$1", "1d", "٣", None]
)

TIMES = {
    "2018-01-02 03:04:05": datetime(2018, 1, 2, 3, 4, 5),
    "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    "2018-01-02": None,
    "2018-1-2 3:4:5": None,
    "2018-02-30 00:00:00": None,
    "2018-01-02 24:00:00": None,
    "0000-01-01 00:00:00": None,
    "2018-01-02 03:04:60": None,
    "2018-01-02 03:04:05\n": None,
    "2018-01-02 03:04:05Z": None,
}


def applied(spark, transform, inputs):
    return dict(
        create_local_dataframe(spark, [(text,) for text in inputs], "t string")
        .select("t", transform(F.col("t")))
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions_return_null_for_invalid_input(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert applied(spark, to_int, INTEGERS) == INTEGERS
    assert applied(spark, to_decimal, AMOUNTS) == {
        text: value and Decimal(value) for text, value in AMOUNTS.items()
    }
    assert applied(spark, to_time, TIMES) == TIMES


def test_numeric_parsing_matches_python_for_all_short_strings(spark):
    inputs = [
        "".join(characters)
        for length in range(6)
        for characters in product("059.-+e ", repeat=length)
    ]

    def parse_decimal(text):
        try:
            return Decimal(text)
        except InvalidOperation:
            return None

    parsed = {
        text: value for text in inputs if (value := parse_decimal(text)) is not None
    }
    integers = {text: int(value) for text, value in parsed.items() if "e" not in text}
    amounts = {
        text: value.quantize(CENT, ROUND_HALF_UP)
        for text, value in parsed.items()
        if abs(value) < 10**10
    }
    assert applied(spark, to_int, inputs) == dict.fromkeys(inputs) | integers
    assert applied(spark, to_decimal, inputs) == dict.fromkeys(inputs) | amounts


def test_to_time_accepts_custom_format(spark):
    expected = {
        "14/03/2021 02:30": datetime(2021, 3, 14, 2, 30),
        "31/02/2021 00:00": None,
        "soon": None,
    }
    assert (
        applied(spark, lambda column: to_time(column, "dd/MM/yyyy HH:mm"), expected)
        == expected
    )


def test_collapses_only_ascii_whitespace(spark):
    nbsp_text = "a\N{NO-BREAK SPACE}\N{NO-BREAK SPACE}b"
    expected = {
        "a \t\n b": "a b",
        "\ta\t": " a ",
        "a\vb\fc\rd e": "a b c d e",
        nbsp_text: nbsp_text,
    }
    assert applied(spark, collapse_whitespace, expected) == expected


def test_has_text_is_true_for_single_space(spark):
    df = create_local_dataframe(
        spark, [(None, None), ("", None), (None, " "), ("a", "")], "a string, b string"
    )
    assert [flag for (flag,) in df.select(has_text("a", "b")).collect()] == [
        False,
        False,
        True,
        True,
    ]


def test_keys_serialize_nulls_and_timestamps_consistently(spark):
    df = create_local_dataframe(
        spark,
        [("o1", None, datetime(2021, 3, 14, 2, 30, 0, 7))],
        "a string, b string, t timestamp_ntz",
    )
    keys_df = df.select(
        surrogate_key("a", "b"),
        surrogate_key("a", format_timestamp("t")),
        attribute_hash("b", "a", "b"),
    )
    expected_hashes = [
        md5(payload).hexdigest() for payload in (b"o1-2021-03-14 02:30:00", b"|o1|")
    ]
    assert list(keys_df.first()) == [
        "7e4018e939159a50148519fa0b18a3a8",
        *expected_hashes,
    ]
    assert tuple(df.select(date_key("t"), date_key(F.lit(None))).first()) == (
        20210314,
        None,
    )


def test_durations_ignore_daylight_saving_time(spark):
    dst_interval = (datetime(2021, 3, 14, 1), datetime(2021, 3, 14, 4))
    df = create_local_dataframe(
        spark, [dst_interval], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(seconds_between("a", "b")).first()[0] == 3 * 3600


def test_date_dimension_has_correct_attributes_for_every_date(spark):
    dim_date_df = Models(Export(spark, "unused"))["dim_date"]
    assert dim_date_df.columns == [
        "date_key",
        "full_date",
        *calendar_attributes("full_date"),
    ]
    rows = dim_date_df.collect()
    assert (len(rows), rows[0].full_date, rows[-1].full_date) == (
        2557,
        date(2015, 1, 1),
        date(2021, 12, 31),
    )
    for row in rows:
        day = row.full_date
        assert tuple(row) == (
            *(
                int(f"{day:%Y%m%d}"),
                day,
                day.day,
                int(f"{day:%w}"),
                f"{day:%A}",
                day.isocalendar().week,
            ),
            *(
                day.month,
                f"{day:%B}",
                (day.month + 2) // 3,
                day.year,
                day.weekday() > 4,
            ),
        )


def test_date_spine_is_empty_for_reversed_range(spark):
    assert date_spine(spark, date(2020, 1, 2), date(2020, 1, 1)).isEmpty()
